"""Accepting or blocking URLs, by rules first and by how they are spelled otherwise.

URLs that a rule decides train two character models, one for allowed and one
for blocked URLs.  Each is a variable-order Markov model: the chance of a
character after the longest known context, smoothed with that after shorter
ones.  A URL that no rule fits is blocked if its mean log-likelihood ratio per
character lies below a threshold calibrated on held-out URLs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
START, STOP = "\x02", "\x03"
CHARACTERS = 0x110000


class MarkovModel:
    """Character model whose contexts hold up to ``ORDER`` characters (Witten-Bell smoothing)."""

    def __init__(self, urls: list[str]):
        self.count: Counter[str] = Counter()
        for url in urls:
            text = START + url + STOP
            for end in range(2, len(text) + 1):
                self.count.update(text[max(0, start):end] for start in range(end - 1 - ORDER, end))
        self.total: Counter[str] = Counter()
        self.kinds: Counter[str] = Counter()
        for gram, n in self.count.items():
            self.total[gram[:-1]] += n
            self.kinds[gram[:-1]] += 1

    def log_likelihood(self, url: str) -> float:
        text, result = START + url + STOP, 0.0
        for end in range(2, len(text) + 1):
            chance = 1 / CHARACTERS
            for start in range(end - 1, max(0, end - 1 - ORDER) - 1, -1):
                context = text[start:end - 1]
                if context not in self.total:
                    break
                total, kinds = self.total[context], self.kinds[context]
                chance = (self.count[text[start:end]] + kinds * chance) / (total + kinds)
            result += math.log(chance)
        return result


@dataclass
class UrlModel:
    allowed: MarkovModel
    blocked: MarkovModel
    threshold: float

    def ratio(self, url: str) -> float:
        """Mean log-likelihood ratio per character; above 0 speaks for allowing."""
        return (self.allowed.log_likelihood(url) - self.blocked.log_likelihood(url)) / (len(url) + 1)


def calibrate(allowed: list[float], blocked: list[float]) -> float:
    """The threshold that errs least often, both classes counting alike; 0 if one has no URLs."""
    if not allowed or not blocked:
        return 0.0
    marks = sorted([(x, 1 / len(allowed)) for x in allowed] + [(x, -1 / len(blocked)) for x in blocked])
    best, error, where = 1.0, 1.0, marks[0][0] - 1e-9
    for k, (ratio, step) in enumerate(marks):
        error += step
        after = marks[k + 1][0] if k + 1 < len(marks) else ratio + 2e-9
        if error < best and after > ratio:
            best, where = error, (ratio + after) / 2
    return where


def fit_urls(allowed: list[str], blocked: list[str]) -> UrlModel:
    """Fit both models on four fifths of the URLs and calibrate the threshold on the rest."""
    rest = [urls[::5] if len(urls) >= 5 else [] for urls in (allowed, blocked)]
    fit = [[x for k, x in enumerate(urls) if k % 5 or len(urls) < 5] for urls in (allowed, blocked)]
    model = UrlModel(MarkovModel(fit[0]), MarkovModel(fit[1]), 0.0)
    model.threshold = calibrate(*[[model.ratio(url) for url in urls] for urls in rest])
    return model


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    after = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (pages.withColumn("host", F.coalesce(lower, F.lit("")))
            .withColumn("path", F.coalesce(path, F.lit(""))))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null.

    A rule like ``example.com/en/`` fits its host and all subdomains where the
    path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def filter_urls(pages: DataFrame, rules: dict[str, str], max_urls: int = 20_000) -> DataFrame:
    """Add host, path, the deciding ``rule`` and the ``verdict`` (allow or block) to every page.

    ``rules`` maps rules to verdicts.  The models learn from at most
    ``max_urls`` distinct URLs per verdict, chosen by a hash, which bounds
    them whatever the corpus.  A null URL is judged as an empty one.
    """
    judged = with_host_and_path(pages.drop("host", "path", "rule", "verdict")).withColumn("rule", matching_rule(rules))
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    known = judged.select("url", verdict.alias("verdict"))

    def sample(wanted: str) -> list[str]:
        urls = known.where((F.col("verdict") == wanted) & F.col("url").isNotNull()).select("url").distinct()
        return [row["url"] for row in urls.orderBy(F.xxhash64("url"), "url").limit(max_urls).collect()]

    shared = pages.sparkSession.sparkContext.broadcast(fit_urls(sample("allow"), sample("block")))

    @F.pandas_udf("double")
    def ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield urls.fillna("").map(shared.value.ratio).astype(float)

    ruled = judged.where("rule is not null").withColumn("verdict", verdict)
    others = judged.where("rule is null").withColumn(
        "verdict", F.when(ratio("url") < shared.value.threshold, "block").otherwise("allow"))
    return ruled.unionByName(others)

"""Quality rules judged per document and per host.

Every document gets counts of its words, symbols, repeated lines and repeated
passages.  Rule failures are then added up by host, and each host's failure
rates are shrunk towards the rate of all hosts with a beta prior fitted to
them, so that a host with few documents is not condemned by one bad page.
Documents of a host whose shrunk rate is too high are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volcast.llm.text import WORD
from volcast.session import materialize

WINDOW = 8
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
BASE_RULES = ("too_short", "repetitive")


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(words: Column) -> Column:
    """The number of words inside ``WINDOW``-word windows that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(at - F.get(starts, k - 1), F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def repeated(pairs: Column) -> Column:
        same = F.filter(pairs, lambda pair, k: pair["hash"].eqNullSafe(F.get(pairs, k - 1)["hash"])
                        | pair["hash"].eqNullSafe(F.get(pairs, k + 1)["hash"]))
        return _bind(F.sort_array(F.transform(same, lambda pair: pair["at"])), covered)

    def of(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda x, k: F.struct(x.alias("hash"), k.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _bind(F.sort_array(pairs), repeated))

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_bind(hashes, of))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and the counts that the rules read, for every whole text (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    found = docs.select("doc_id", "source", text.alias("text")).select(
        "doc_id", "source",
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))).alias("lines"),
        _bind(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
              lambda x: F.struct(F.size(x).alias("all"), _repeat_words(x).alias("repeated"))).alias("words"))
    return found.select(
        "doc_id", "source", F.col("words.all").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.col("lines.all") - F.col("lines.own")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"), F.col("lines.all").cast("long").alias("n_lines"))


def host_rates(counts: DataFrame) -> DataFrame:
    """Each host's number of documents and its shrunk failure rate for every rule.

    The prior of a rule is the beta distribution behind the hosts' failures, by
    moments of the beta-binomial, worth 1 to 1000 documents.  What differs only
    because hosts have few documents doesn't count as a difference of hosts.
    """
    hosts = counts.where("source is not null").groupBy("source").agg(
        F.count("*").alias("n_docs"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()])
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs").cast("double") ** 2).alias("squares"), *[
        total for name in RULES for total in (F.sum(name).alias(name), F.sum(F.col(name).cast("double") ** 2 / F.col("n_docs")).alias(f"{name}_spread"))]).first()
    docs, chance = sums["docs"] or 1, sums["hosts"] - 1
    rates = []
    for name in RULES:
        mean = (sums[name] or 0) / docs
        spread = (sums[f"{name}_spread"] or 0.0) - docs * mean ** 2
        room = docs - (sums["squares"] or 0.0) / docs - chance
        alike = (spread / (mean * (1 - mean)) - chance) / room if 0 < mean < 1 and room > 1e-9 else 0.0
        worth = min(1000.0, max(1.0, 1 / alike - 1)) if alike > 0 else 1000.0
        rates.append(((F.col(name) + mean * worth) / (F.col("n_docs") + worth)).alias(f"{name}_rate"))
    return hosts.select("source", "n_docs", *rates)


def judge_hosts(docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Counts and verdicts of every document; ``source`` names its host.

    ``base_failed`` tells whether the document itself is too short or too
    repetitive.  ``kept`` is false for those and for all documents of a host
    where the shrunk rate of any rule exceeds ``max_rate``.  Documents
    without a host are judged by themselves.  Rows that repeat are judged
    each; an empty table gives an empty result.
    """
    counts = materialize(docs.sparkSession, text_counts(docs), "text-counts")
    worst = F.greatest(*[F.col(f"{name}_rate") for name in RULES])
    verdicts = host_rates(counts).select("source", worst.alias("host_rate"))
    failed = F.expr(" or ".join(RULES[name] for name in BASE_RULES))
    return (counts.join(verdicts, "source", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "source", "host_rate"))

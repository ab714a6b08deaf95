"""Mixing sources to target weights.

Each source gets a word budget.  Whole copies of the source fill as much of it
as they can; the rest is filled with single documents chosen by length, so
that their lengths add up to the remaining budget: an even share of every
length first, then a bounded knapsack for what is still missing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volcast.llm.text import WORD
from volcast.session import materialize

CELLS = 4096
KNAPSACK_WORDS = 50_000


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                   share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """The word budget of each source.

    ``share`` times all words are split by weight.  No source gets more than
    ``most`` times its own words; what it can't take is split again among the
    others.
    """
    left, open_, targets = share * sum(sizes.values()), set(sizes), {}
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if weight == 0 or left * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def fill_budget(lengths: Iterable[tuple[int, int]], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their words come to ``budget`` or just below.

    ``lengths`` pairs each length with its number of documents.
    """
    have = {length: n for length, n in lengths if length > 0}
    total = sum(length * n for length, n in have.items())
    if budget >= total:
        return have
    take = {length: n * budget // total for length, n in have.items()}
    left = budget - sum(length * n for length, n in take.items())
    for length in sorted(have, reverse=True):  # brings the rest into the knapsack's range
        more = min(have[length] - take[length], max(0, left - KNAPSACK_WORDS // 2) // length)
        take[length] += more
        left -= more * length
    while left > KNAPSACK_WORDS:
        length = max((x for x in have if take[x] < have[x] and x <= left), default=None)
        if length is None:
            return take
        take[length] += 1
        left -= length
    items = []
    for length, n in sorted(have.items(), reverse=True):
        n, step = min(n - take[length], left // length), 1
        while n > 0:  # 1, 2, 4, ... at a time reach every count up to n
            items.append((length, min(step, n)))
            n, step = n - step, 2 * step
    mask, reach = (1 << (left + 1)) - 1, [1]
    for length, n in items:  # bit k of a number tells whether k words can be reached
        reach.append((reach[-1] | reach[-1] << length * n) & mask)
        if reach[-1] >> left:
            break
    at = reach[-1].bit_length() - 1
    for k in range(len(reach) - 1, 0, -1):
        if not reach[k - 1] >> at & 1:
            length, n = items[k - 1]
            take[length] += n
            at -= length * n
    return take


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 7,
                cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """How many copies of each document the mix holds.

    Returns doc_id, source, size (words; null text: 0), source_size, target,
    copies and taken (words times copies).  Without ``weights``, sources in
    code point order, null last, take those of ``cycle`` in turn.  Documents
    of one length are chosen by a seeded hash of their id, so reruns agree;
    rows that repeat count each.  There is one target per source, so the
    list of sources passes through the driver.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = materialize(spark, sized, "mix-sizes")
    sizes = {row["source"]: row["n"] for row in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: cycle[k % len(cycle)] for k, s in enumerate(order)}
    targets = source_targets(sizes, weights)
    rows = []
    for k, s in enumerate(order):
        copies = math.floor(targets[s] / sizes[s]) if sizes[s] else 0
        rows.append((k, s, sizes[s], float(targets[s]), copies, round(targets[s] - copies * sizes[s])))
    plan = F.broadcast(spark.createDataFrame(
        rows, "source_no int, source string, source_size long, target double, whole int, budget long"))
    sized = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    cell = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CELLS)).cast("int")
    sized = sized.withColumn("cell", cell)
    cells = sized.groupBy("source_no", "size", "cell").agg(F.count("*").alias("n"), F.first("budget").alias("budget"))

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        take = fill_budget(zip(part["size"].tolist(), part["n"].tolist(), strict=True), int(part["budget"].iloc[0]))
        return pd.DataFrame({"source_no": part["source_no"].iloc[0], "size": list(take), "take": list(take.values())})

    lengths = cells.groupBy("source_no", "size").agg(F.sum("n").alias("n"), F.first("budget").alias("budget"))
    chosen = lengths.groupBy("source_no").applyInPandas(choose, "source_no int, size long, take long")
    earlier = Window.partitionBy("source_no", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    quota = (cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .join(chosen, ["source_no", "size"], "left")
             .select("source_no", "size", "cell", (F.coalesce("take", F.lit(0)) - F.col("before")).alias("quota")))
    place = F.row_number().over(Window.partitionBy("source_no", "size", "cell").orderBy(F.xxhash64("doc_id"), "doc_id"))
    copies = F.col("whole") + F.when(F.col("place") <= F.col("quota"), 1).otherwise(0)
    return (sized.withColumn("place", place).join(quota, ["source_no", "size", "cell"])
            .withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))

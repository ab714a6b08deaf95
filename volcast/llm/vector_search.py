"""Exact search for the vectors with the highest inner products.

Queries and candidates are dealt into blocks of bounded size, and every query
block meets every candidate block once.  There the candidates are turned into
one list of postings per component.  Each query scatters the postings of its
own components, times its weights, into one array of scores, picks its best by
partition selection, and the picks of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
#: Whole components are held to this size, so that sums over 2,000 of them fit in 64 bits.
LARGEST = 1 << 26


def whole_components(vector: str) -> Column:
    """floor(``SCALE`` * x) for each component x; null if any is missing or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), SCALE * x.cast("double")))).cast("int"))
    return F.when(sound, scaled)


class Postings:
    """For each component, the vectors where it isn't zero, with its values."""

    def __init__(self, vectors: pa.ListArray):
        values, ends = vectors.flatten().to_numpy().astype(np.int64), np.cumsum(vectors.value_lengths().to_numpy())
        sizes = np.diff(ends, prepend=0)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(values)) - np.repeat(ends - sizes, sizes)
        used = np.flatnonzero(values)
        used = used[np.argsort(place[used], kind="stable")]
        cuts = np.searchsorted(place[used], np.arange(1, sizes.max(initial=0)))
        self.count = len(sizes)
        self.values = np.split(values[used], cuts)
        # A component that all vectors have needs no list of places.
        self.owners = [slice(None) if len(x) == self.count else x for x in np.split(owner[used], cuts)]

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The inner product of ``query`` with every vector; components beyond the shorter one count as zero."""
        total = np.zeros(self.count, np.int64)
        for k in np.flatnonzero(query[:len(self.values)]):
            total[self.owners[k]] += query[k] * self.values[k]
        return total


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, query_rows: int = 1 << 14,
                candidate_rows: int = 1 << 13) -> DataFrame:
    """The ``k`` best candidates of every query: query_id, rank (from 1), vec_id and score.

    Both tables hold vec_id and ``embedding``.  Scores are inner products of
    components scaled by ``SCALE`` and rounded down.  A query never meets rows
    with its own id.  Equal scores rank by smaller vec_id.  Rows without an id,
    and vectors that are null or hold null or non-finite components, take no
    part.  Candidates that repeat count each; of queries that share an id, one
    with the least vector counts.  Other columns are ignored.
    """
    candidates, asked = [rows.select(F.col("vec_id").cast("long"), whole_components("embedding").alias("vector")).dropna()
                         for rows in (vectors, queries)]
    asked = asked.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = {name: 1 + rows.count() // size for name, rows, size in
              (("ask", queries, query_rows), ("have", vectors, candidate_rows))}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in blocks of their own kind, each sent to all blocks of the other kind."""
        return rows.select("*", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks[own])).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other))

    def search(asking: pa.Table, having: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and having.num_rows:
            postings, ids = Postings(having["vector"].combine_chunks()), having["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            for query, vector in zip(asking["vec_id"].to_pylist(), asking["vector"].combine_chunks(), strict=True):
                scores = postings.scores(np.asarray(vector.values, np.int64))
                own = order[np.searchsorted(ids, query, "left", order):np.searchsorted(ids, query, "right", order)]
                others, names = (np.delete(scores, own), np.delete(ids, own)) if len(own) else (scores, ids)
                picks = best(others, names, k)
                found.append((np.full(len(picks), query), names[picks], others[picks]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["ask", "have"]
    found = dealt(asked, "ask", "have").groupBy(*keys).cogroup(dealt(candidates, "have", "ask").groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two sets as similar as asked for must share a token among the first few of
each set under *any* fixed order of all tokens.  Pairs are found under the
first order, rare tokens first, whose groups stay small, and must then pass
the same test under two more orders before their overlap is counted.

A group of near copies is not compared pair by pair.  Each group first links
its members to two pivots, one of them the set with the most common tokens,
which is usually the text that the others were copied from.  After that only
pairs from different components are left to compare, and all of those are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from volcast.llm.components import connected_components
from volcast.llm.text import as_bytes, frees_memory, shingles
from volcast.session import materialize

SLOT_BITS = 20
MARK_BITS = 2048
PERCENT = 75


def prefix_length(size: int) -> int:
    """How many first tokens of a set must meet those of every similar set."""
    return size - math.ceil(PERCENT * size / 100) + 1


def _set_id(tokens: np.ndarray) -> int:
    return xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def _marks(tokens: np.ndarray) -> bytes:
    """One bit for each hash slot with an odd number of tokens.

    Two sets differ in at least as many tokens as their marks in bits, which
    rules out most pairs without their tokens.
    """
    counts = np.bincount((tokens >> np.uint64(17)).astype(np.int64) % MARK_BITS, minlength=MARK_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def token_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How often tokens occur over all documents, counted in a fixed number of hash slots.

    Tokens that share a slot share a count; as the counts only order the
    tokens, that costs some speed and no result.  The table has one size for
    any corpus.
    """
    pieces = 64

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in as_bytes(batch["text"]):
                total[(shingles(text, width) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(pieces), pa.int32()), pa.array([x.tobytes() for x in np.split(total, pieces)])],
            ["piece", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in part["counts"].to_pylist())
        return pa.table({"piece": part["piece"][:1], "counts": pa.array([total.tobytes()])})

    schema = "piece int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).collect()
    found = {row["piece"]: np.frombuffer(row["counts"], np.int64) for row in rows}
    return np.concatenate([found[k] for k in range(pieces)]) if found else np.zeros(1 << SLOT_BITS, np.int64)


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's id, size, marks and first tokens with the rare ones first.

    ``common`` is the mean log frequency of all its tokens.  Edits bring in
    rare tokens, so of several near copies the original has the highest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(token_frequencies(docs, width))

    @frees_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in batches:
            ids, sizes, common, marks, firsts = [], [], [], [], []
            for text in as_bytes(batch["text"]):
                tokens = shingles(text, width)
                counts = often[(tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
                first = tokens[np.argsort(counts, kind="stable")[:prefix_length(len(tokens))]]
                ids.append(_set_id(tokens))
                sizes.append(len(tokens))
                common.append(float(np.log1p(counts).mean()) if len(tokens) else 0.0)
                marks.append(np.frombuffer(_marks(tokens), np.int64))
                firsts.append(first.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(common, pa.float64()),
                 pa.array(marks, pa.list_(pa.int64())), pa.array(firsts, pa.list_(pa.int64()))],
                ["doc_id", "set_id", "size", "common", "marks", "first"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, set_id long, size int, common double, marks array<long>, first array<long>")


def _whole_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The tokens of the ``wanted`` sets (doc_id, set_id) in ascending order.

    Texts are not moved: a table of fixed size marks the hash slots of the
    wanted documents, only texts in marked slots are read again, and a join
    on the exact ids follows.
    """
    chosen = np.zeros(1 << SLOT_BITS, bool)
    slot = F.pmod(F.col("doc_id"), F.lit(1 << SLOT_BITS)).cast("int")
    chosen[[row[0] for row in wanted.select(slot).distinct().toLocalIterator()]] = True
    shared = docs.sparkSession.sparkContext.broadcast(chosen)

    @frees_memory
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for whole in batches:
            keys = whole["doc_id"].fill_null(0).to_numpy() % (1 << SLOT_BITS)
            batch, ids, found = whole.filter(pa.array(shared.value[keys])), [], []
            for text in as_bytes(batch["text"]):
                one = shingles(text, width)
                if len(one) and (key := _set_id(one)) not in seen:
                    seen.add(key)
                    ids.append(key)
                    found.append(one.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                             ["set_id", "tokens"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokens, "set_id long, tokens array<long>")
    return found.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def _worth_comparing(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets can't be told apart by their marks."""
    both = (pairs.join(marks.select(F.col("set_id").alias("a"), F.col("size").alias("m"), F.col("marks").alias("x")), "a")
            .join(marks.select(F.col("set_id").alias("b"), F.col("size").alias("n"), F.col("marks").alias("y")), "b"))
    apart = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, k: total + k)
    return both.where((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("m") + F.col("n"))).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that pass the filters of two more orders and share enough tokens."""
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("y")), "b"))

    def first(tokens: str) -> Column:
        return (F.size(tokens) - F.ceil(PERCENT * F.size(tokens) / 100) + 1).cast("int")

    ascending = F.arrays_overlap(F.slice("x", 1, first("x")), F.slice("y", 1, first("y")))
    descending = F.arrays_overlap(F.slice("x", -first("x"), first("x")), F.slice("y", -first("y"), first("y")))
    common = F.size(F.array_intersect("x", "y"))
    return (both.where(ascending & descending)
            .where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _sizes_fit(one: str, other: str) -> Column:
    return (100 * F.col(one) >= PERCENT * F.col(other)) & (100 * F.col(other) >= PERCENT * F.col(one))


def _can_overlap(size: str, place: str, other_size: str, other_place: str) -> Column:
    """Whether two sets are similar enough if no token before these places is in both."""
    rest = F.least(F.col(size) - F.col(place), F.col(other_size) - F.col(other_place))
    return (100 + PERCENT) * rest >= PERCENT * (F.col(size) + F.col(other_size))


def _pivot_pairs(groups: DataFrame) -> DataFrame:
    """Each member of a token's group with the group's pivots: its most common set and one by hash."""
    pivots = groups.groupBy("token").agg(*[
        F.max(F.struct(order.alias("order"), "set_id", "size")).alias(name)
        for name, order in (("original", F.col("common")), ("other", F.xxhash64("set_id")))])
    pivots = pivots.select("token", F.explode(F.array_distinct(F.array(
        *[F.struct(F.col(f"{name}.set_id").alias("set_id"), F.col(f"{name}.size").alias("size"))
          for name in ("original", "other")]))).alias("p"))
    pairs = groups.join(pivots, "token").where("set_id <> p.set_id").withColumn("other", F.col("p.size"))
    return pairs.where(_sizes_fit("size", "other")).select(
        F.greatest("set_id", "p.set_id").alias("a"), F.least("set_id", "p.set_id").alias("b")).distinct()


def _pairs_across(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs within a token's group whose members are in different components."""
    marked = (groups.join(labels, groups["set_id"] == labels["a"], "left")
              .select("token", "set_id", "size", "place", F.coalesce("label", "set_id").alias("label")))
    counts = marked.groupBy("token", "label").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("token").agg(F.max_by("label", F.struct("n", "label")).alias("main"),
                                        F.count("*").alias("parts")).where("parts > 1").select("token", "main")
    members = marked.join(mixed, "token")
    others = members.where("label <> main").select("token", *[
        F.col(name).alias(new) for name, new in (("set_id", "u"), ("size", "u_size"), ("place", "u_place"), ("label", "u_label"))])
    once = (F.col("label") == F.col("main")) | (F.col("u") < F.col("set_id"))
    pairs = others.join(members, "token").where((F.col("u_label") != F.col("label")) & once & _sizes_fit("u_size", "size")
                                                & _can_overlap("u_size", "u_place", "size", "place"))
    return pairs.select(F.greatest("u", "set_id").alias("a"), F.least("u", "set_id").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """The component of every document: doc_id, n_shingles and component_id.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of 0.75 or more; ``component_id`` is the smallest doc_id
    reachable by links.  A text without words has no shingles and links with
    nothing.  Rows that repeat are all returned.  Other columns are ignored.
    """
    spark = docs.sparkSession
    described = materialize(spark, document_sets(docs, width), "document-sets")
    filled = described.where("size > 0")
    tokens = filled.select("set_id", "size", "common", "first").dropDuplicates(["set_id"]).select(
        "set_id", "size", "common", F.posexplode("first").alias("place", "token"))
    order = Window.partitionBy("token").orderBy("size", "set_id")
    before, after = F.lag("size").over(order), F.lead("size").over(order)  # if any size in the group fits, the next one does
    fits = (100 * before >= PERCENT * F.col("size")) | (100 * F.col("size") >= PERCENT * after)
    groups = materialize(spark, tokens.withColumn("fits", fits).where("fits").drop("fits"), "token-groups")

    owners = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    marks = filled.select("set_id", "size", "marks").dropDuplicates(["set_id"])

    def linked(pairs: DataFrame) -> DataFrame:
        likely = materialize(spark, _worth_comparing(pairs, marks), "likely-pairs")
        members = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        sets = materialize(spark, _whole_sets(docs, owners.join(members, "set_id", "left_semi"), width), "token-sets")
        return materialize(spark, _similar(likely, sets), "links")

    tried = materialize(spark, _pivot_pairs(groups), "pivot-pairs")
    links = linked(tried)
    labels = connected_components(links, "label")
    links = links.union(linked(_pairs_across(groups, labels).join(tried, ["a", "b"], "left_anti")))
    labels = connected_components(links, "label")

    named = owners.join(labels, owners["set_id"] == labels["a"], "left").select(
        "set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    lowest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = named.join(lowest, "label").select("set_id", "component_id")
    empty = described.where("size = 0").select("doc_id", F.lit(0).cast("long").alias("n_shingles"),
                                               F.col("doc_id").alias("component_id"))
    return filled.join(found, "set_id").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id").union(empty)

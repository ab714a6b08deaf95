"""The trie of conversation prefixes, from sorted conversations.

Conversations that begin alike stand next to each other once they are sorted.
How many turns two neighbours share is kept in a sparse table of range minima.
Every prefix of every conversation then finds its own members by two binary
searches in that table, one to either side, without looking at other prefixes.

The sorted list is cut into parts of bounded size.  A prefix whose members
reach over a cut has a piece in each part, and the pieces are added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128

from volcast.llm.digests import EMPTY, joined_digests
from volcast.session import materialize

TURN = "struct<one:bigint,two:int,size:int>"
PIECE = """key string, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
parent_key string, parent_conv_id long, ends_sha256 string"""


class RangeMinimum:
    """Minima of any stretch of ``values``, from those of all stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << len(self.levels) - 1) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, way: int) -> np.ndarray:
        """How far each search gets from ``start`` (excluded to the right, included to the left) over values >= ``least``."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            low = at + 1 if way > 0 else at + 1 - (1 << k)
            inside = (low >= 1) & (low + (1 << k) <= len(self.levels[0]))
            further = inside & (self.levels[k][np.where(inside, low, 0)] >= least)
            at += way * further * (1 << k)
        return at


def _prefix_keys(turns: np.ndarray) -> list[str]:
    """A digest of each prefix of a conversation, the empty one included."""
    running = xxh3_128()
    keys = [running.hexdigest()]
    for turn in turns:
        running.update(turn.tobytes())
        keys.append(running.hexdigest())
    return keys


def part_nodes(part: pa.Table) -> pa.Table:
    """The pieces of nodes in one part of the sorted list.

    ``before`` and ``after`` tell how many turns the part's ends share with
    the next conversation outside (-1: there is none).  A piece that goes on
    outside has a ``key``.
    """
    part = part.sort_by("place").combine_chunks()
    sequences, ids = part["turns"].chunk(0), part["conv_id"].to_numpy()
    turns = np.stack([x.to_numpy().astype(np.int64) for x in sequences.flatten().flatten()], axis=1)
    sizes, count = sequences.value_lengths().to_numpy().astype(np.int64), len(sequences)
    first = np.cumsum(sizes) - sizes

    # Turns that each conversation shares with the one before it.
    row = np.repeat(np.arange(count), sizes)
    place = np.arange(len(row)) - first[row]
    other = np.flatnonzero((row > 0) & (place < sizes[row - 1]))
    unlike = other[(turns[other] != turns[first[row[other] - 1] + place[other]]).any(axis=1)]
    shared = np.minimum(sizes, np.append(0, sizes[:-1]))
    np.minimum.at(shared, row[unlike], place[unlike])
    table = RangeMinimum(shared)

    # Every prefix searches for its first and last member; the first member stands for the node.
    row = np.repeat(np.arange(count), sizes + 1)
    start = np.cumsum(sizes + 1) - sizes - 1
    depth = np.arange(len(row)) - start[row]
    left, right = table.reach(row, depth, -1), table.reach(row, depth, 1)
    node = np.flatnonzero(left == row)
    number = np.cumsum(left == row) - 1
    parent = np.where(depth[node] > 0, number[start[left[node - 1]] + depth[node] - 1], -1)
    left, right, depth = left[node], right[node], depth[node]

    before, after = part["before"][0].as_py(), part["after"][0].as_py()
    begins, ends = (left > 0) | (depth > before), (right < count - 1) | (depth > after)
    members = np.append(0, np.cumsum(part["copies"].to_numpy()))
    n_convs = members[right + 1] - members[left]
    size = np.where(depth > 0, turns[np.minimum(first[left] + depth - 1, len(turns) - 1), 2], 0) if len(turns) else 0 * depth

    # Nodes stand in preorder, so the nodes below one are those up to its last member's.
    last = np.searchsorted(left, right, "right")

    def below(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[last] - total[np.arange(len(node))]

    lowest = RangeMinimum(ids).between(left, right)
    heads, tails = _prefix_keys(turns[:sizes[0]]), _prefix_keys(turns[first[-1]:])
    keys = np.array([None if a and b else tails[d] if a else heads[d] for a, b, d in zip(begins, ends, depth, strict=True)], object)
    inner = parent >= 0
    return pa.table({
        "key": pa.array(keys, pa.string()), "depth": depth, "conv_id": lowest, "n_convs": n_convs,
        "n_children": np.bincount(parent[inner & begins], minlength=len(node)),
        "n_leaves": below(ends & (sizes[right] == depth)), "saved_tokens": below(n_convs * size - begins * size),
        "parent_key": pa.array(np.where(inner, keys[parent], None), pa.string()),
        "parent_conv_id": pa.array(lowest[parent], mask=~inner),
        "ends_sha256": pa.array(np.where(sizes[left] == depth, np.array(part["sha256"].to_pylist(), object)[left], None), pa.string())})


def _shared_turns(one: str, other: Column) -> Column:
    same = F.zip_with(one, other, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.array_position(same, F.lit(False)) - 1, F.lit(-1)).cast("int")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, part_turns: int = 500_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is a sequence of turns, equal in role and text, that some
    conversation starts with; the root is the empty one.  Returns conv_id (the
    smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (characters that need not be stored again when members share
    their turns, over the node and all below) and ends_sha256 (of the ids of
    members that end here, ascending, joined by commas).

    ``conv_ids`` can name more conversations, which have no turns.  Turns sort
    by number, null first; equal numbers in an order of their own.  Null role
    or text is empty.  Rows without conv_id are left out, repeated rows are
    turns of their own, and an empty table has no nodes.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("one"), F.hash(role, text).alias("two"), F.length(text).alias("size"))
    found = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conv_ids is not None:
        found = found.join(conv_ids.select(F.col("conv_id").cast("long")).dropna().distinct(), "conv_id", "full")
    plain = F.transform(F.coalesce("turns", F.array()), lambda x: F.struct(x["one"], x["two"], x["size"]))
    found = found.select("conv_id", plain.cast(f"array<{TURN}>").alias("turns"))
    found = materialize(spark, found.select("*", F.concat_ws(" ", F.xxhash64("turns"), F.hash("turns")).alias("same")), "turn-sequences")

    # Conversations that are alike throughout become one.
    ends = joined_digests(found.select("same", "conv_id", F.col("conv_id").cast("string").alias("piece")), "same", "conv_id", ",")
    alike = found.groupBy("same").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.first("turns").alias("turns"))
    total = found.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    dealt = alike.join(ends, "same").drop("same").repartitionByRange(1 + total // part_turns, "turns").sortWithinPartitions("turns")
    dealt = materialize(spark, dealt.withColumn("place", F.monotonically_increasing_id()), "sorted-conversations")
    dealt = dealt.withColumn("part", F.shiftright("place", 33))

    order = Window.orderBy("part")
    cuts = dealt.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high")).select(
        "part", _shared_turns("low", F.lag("high").over(order)).alias("before"),
        _shared_turns("high", F.lead("low").over(order)).alias("after"))
    pieces = materialize(spark, dealt.join(cuts, "part").groupBy("part").applyInArrow(part_nodes, PIECE), "trie-pieces")

    numbers = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    cut = pieces.where("key is not null").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in numbers],
        F.max("parent_key").alias("parent_key"), F.lit(None).cast("long").alias("parent_conv_id"), F.max("ends_sha256").alias("ends_sha256"))
    nodes = pieces.where("key is null").unionByName(cut)
    above = cut.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.where("parent_key is null").unionByName(nodes.where("parent_key is not null").drop("parent_conv_id").join(above, "parent_key"))
    return nodes.select("conv_id", "depth", "parent_conv_id", *numbers, F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"))

"""Repairs of conversation structure by the cheapest edits, with an audit of what was done.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation.  Turns are read in order, and for each role
that a repaired conversation can have reached, the cheapest history of edits is
kept.  Histories share their beginnings as linked nodes, so adding an edit
costs the same however long they are, and equally cheap ones are compared
where they first differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volcast.llm.digests import EMPTY, joined_digests
from volcast.session import materialize

#: Initials of the roles that may follow each one, and the start.
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
PRIME, BASE = (1 << 61) - 1, 1_000_003
SPACE = " \t\n\x0b\f\r"
EDITS = "conv_id long, number long, edit string, place long, role string, cost int"


class Histories:
    """Sequences of edits that share their beginnings.

    A node is a sequence's last edit.  It knows the nodes 1, 2, 4, ... edits
    before it and a rolling hash of the whole sequence.
    """

    def __init__(self):
        self.edit, self.size, self.hash, self.back, self.note = [""], [0], [0], [()], [None]

    def add(self, node: int, edit: str, note: tuple | None = None) -> int:
        back = [node] if node or self.size[node] == 0 else []
        while len(back) <= len(self.back[back[-1]]):
            back.append(self.back[back[-1]][len(back) - 1])
        self.edit.append(edit)
        self.size.append(self.size[node] + 1)
        self.hash.append((self.hash[node] * BASE + ord(edit)) % PRIME)
        self.back.append(tuple(back))
        self.note.append(note)
        return len(self.edit) - 1

    def path(self, node: int) -> list[int]:
        nodes = []
        while node:
            nodes.append(node)
            node = self.back[node][0]
        return nodes[::-1]

    def spell(self, node: int) -> str:
        return "".join(self.edit[k] for k in self.path(node))

    def same(self, a: int, b: int) -> bool:
        """Whether two sequences of one length are equal: by hash, then edit by edit as far as they are stored apart."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.back[a][0], self.back[b][0]
        return True

    def before(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` sort before those of ``b``."""
        x, y = a, b
        for k in range(abs(self.size[a] - self.size[b]).bit_length() - 1, -1, -1):
            if self.size[x] - self.size[y] >= 1 << k:
                x = self.back[x][k]
            elif self.size[y] - self.size[x] >= 1 << k:
                y = self.back[y][k]
        if self.same(x, y):
            return self.size[a] < self.size[b]
        for k in range(len(self.back[x]) - 1, -1, -1):
            if k < len(self.back[x]) and self.hash[self.back[x][k]] != self.hash[self.back[y][k]]:
                x, y = self.back[x][k], self.back[y][k]
        if self.edit[x] != self.edit[y] and self.same(self.back[x][0], self.back[y][0]):
            return self.edit[x] < self.edit[y]
        return self.spell(a) < self.spell(b)  # two different beginnings share a hash


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self, most_nodes: int = 100_000):
        self.nodes, self.most_nodes = Histories(), most_nodes
        self.best: dict[str, tuple[int, int]] = {"": (0, 0)}
        self._insert()

    def _offer(self, best: dict, state: str, cost: int, parent: int, edit: str, note: tuple) -> None:
        old = best.get(state)
        if old is None or cost <= old[0]:
            node = self.nodes.add(parent, edit, note)
            if old is None or cost < old[0] or self.nodes.before(node, old[1]):
                best[state] = cost, node

    def _insert(self) -> None:
        for new in "ua":
            for state, follows in AFTER.items():
                if new in follows and state in self.best:
                    cost, node = self.best[state]
                    self._offer(self.best, new, cost + COST["I"], node, "I", (None, ROLES[new], COST["I"]))

    def read(self, place: int, initial: str, fault: str | None) -> None:
        """Take the next turn: its place, its role's first letter and its fault."""
        new: dict[str, tuple[int, int]] = {}
        more = TRUNCATED_COST * (fault == "truncated")
        for state, (cost, node) in self.best.items():
            self._offer(new, state, cost + COST["D"], node, "D", (place, None, COST["D"]))
            for role in AFTER[state] if fault in (None, "truncated") else "":
                if role == initial:
                    self._offer(new, role, cost + COST["K"] + more, node, "K", (place, None, COST["K"] + more))
                elif role in ROLES:
                    self._offer(new, role, cost + COST["R"] + more, node, "R", (place, ROLES[role], COST["R"] + more))
        self.best = new
        self._insert()
        # After an assistant turn all can follow that can follow here, but for a system turn, which then has to go.
        for state, spare in (("", COST["D"]), ("s", 0)):
            if state in self.best and "a" in self.best and self.best[state][0] > self.best["a"][0] + spare:
                del self.best[state]

    def settled(self) -> list[tuple]:
        """Edits that all histories agree on, once many nodes are stored; they are handed out and forgotten."""
        if len(self.nodes.edit) <= self.most_nodes:
            return []
        old, paths = self.nodes, {state: self.nodes.path(node) for state, (_, node) in self.best.items()}
        agreed = 0
        while all(len(path) > agreed for path in paths.values()) and len({path[agreed] for path in paths.values()}) == 1:
            agreed += 1
        done, moved, self.nodes = next(iter(paths.values()))[:agreed], {}, Histories()
        for state, path in paths.items():
            node = 0
            for k in path[agreed:]:
                node = moved[k] if k in moved else moved.setdefault(k, self.nodes.add(node, old.edit[k], old.note[k]))
            self.best[state] = self.best[state][0], node
        self.most_nodes = max(self.most_nodes, 2 * len(self.nodes.edit))
        return [(old.edit[k], *old.note[k]) for k in done]

    def finish(self) -> list[tuple]:
        """The edits (edit, place, role, cost) not handed out yet."""
        ends = [self.best[state] for state in ("", "a") if state in self.best]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and self.nodes.before(other, node):
                node = other
        return [(self.nodes.edit[k], *self.nodes.note[k]) for k in self.nodes.path(node)]


def find_faults(turns: DataFrame) -> DataFrame:
    """Each turn's ``place`` in its conversation (from 1), first ``fault``, and two flags.

    Faults are ``blank`` (no visible character), ``duplicate`` (role and text
    were seen earlier) and ``truncated`` (doesn't end in . ! or ?).
    ``new_turn`` marks the first row of a turn number, ``illegal`` a role that
    may not follow the one before.  Turns sort by number, null first, then
    role and text.  Null role or text is empty; rows without conv_id are left out.
    """
    whole = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.row_number().over(whole).cast("long").alias("place"), F.left("role", F.lit(1)).alias("initial"),
                       F.lag("turn").over(whole).alias("turn_before"), F.lag(F.left("role", F.lit(1))).over(whole).alias("role_before"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    ended = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    return rows.withColumn("again", again).select(
        "conv_id", "place", "turn", "role", "text", "initial",
        F.when(F.length(F.translate("text", SPACE, "")) == 0, "blank").when(F.col("again"), "duplicate")
        .when(~ended.isin(".", "!", "?"), "truncated").alias("fault"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
        (F.col("role_before").isNotNull() & ~F.concat("role_before", "initial").isin("su", "ua", "au")).alias("illegal"))


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """The edits that make each conversation sound: conv_id, number, edit, place, role and cost.

    K keeps a turn, R gives it another ``role``, D deletes it and I inserts an
    empty one.  Blank and duplicate turns have to go.  Of equally cheap
    repairs the one whose letters sort first is taken.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.schema([("conv_id", pa.int64()), ("number", pa.int64()), ("edit", pa.string()), ("place", pa.int64()),
                           ("role", pa.string()), ("cost", pa.int32())])
        now, work, number = None, None, 0

        def rows(edits: list[tuple]) -> list[tuple]:
            nonlocal number
            number += len(edits)
            return [(now, number - len(edits) + k, *edit) for k, edit in enumerate(edits, 1)]

        def as_batch(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(x, one.type) for x, one in zip(columns, names, strict=True)], schema=names)

        for batch in batches:
            found = []
            for conv_id, place, initial, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv_id != now:
                    found += rows(work.finish()) if work else []
                    now, work, number = conv_id, Repair(), 0
                work.read(place, initial, fault)
                found += rows(work.settled())
            yield as_batch(found)
        if work:
            yield as_batch(rows(work.finish()))

    ordered = faults.select("conv_id", "place", "initial", "fault").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(repair, EDITS)


def repaired_turns(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """The sound conversations: conv_id, number (their order), role and text."""
    kept = edits.where("edit <> 'D'").withColumnRenamed("role", "new_role")
    return kept.join(faults.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def audit_conversations(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row per id in ``conv_ids``: counts of faults, the cost and letters of its edits, and what it became.

    ``turns`` holds conv_id, turn, role and text.  ``gaps`` counts missing turn
    numbers, ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text`` lines.  Ids without turns have zeros and nothing to repair.
    """
    spark = turns.sparkSession
    faults = materialize(spark, find_faults(turns), "turn-faults")
    edits = materialize(spark, cheapest_edits(faults), "turn-edits")
    counts = faults.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    letters = F.transform(F.array_sort(F.collect_list(F.struct("number", "edit"))), lambda x: x["edit"])
    audits = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_join(letters, "").alias("audit"))
    lines = repaired_turns(faults, edits).withColumn("piece", F.concat_ws(":", "role", "text"))
    found = conv_ids.select(F.col("conv_id").cast("long")).dropna().distinct()
    for part in (counts, audits, joined_digests(lines, "conv_id", "number", "\n")):
        found = found.join(part, "conv_id", "left")
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.lit(EMPTY)).alias("repaired_sha256"))

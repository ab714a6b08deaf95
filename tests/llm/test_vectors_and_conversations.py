"""Vector search, prefix tries and conversation repair against plain versions of the same work."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from volcast.llm import jobs
from volcast.llm.digests import joined_digests
from volcast.llm.prefix_trie import prefix_trie
from volcast.llm.turn_repair import Histories, Repair, audit_conversations
from volcast.llm.vector_search import top_matches

TURNS = "conv_id long, turn int, role string, text string"


@pytest.fixture(params=["table", "odd"])
def conversations(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "table" else odd_dir
    return spark.read.parquet(f"{folder}/conversations.parquet")


def in_order(conversations):
    """Turns of each conversation: by number (null first), role and text."""
    found = {}
    for row in conversations.collect():
        found.setdefault(row["conv_id"], []).append((row["turn"] is not None, row["turn"] or 0, row["role"] or "", row["text"] or ""))
    return {conv_id: sorted(turns) for conv_id, turns in found.items()}


# ---- vector search

def matches(rows, queries, k=10):
    """Brute force: every query against every other row."""
    whole = []
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((vec_id, [math.floor(1024 * x) for x in vector]))
    found = []
    for query in {vec_id for vec_id, _ in whole if vec_id in queries}:
        vector = min(x for vec_id, x in whole if vec_id == query)
        scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), vec_id) for vec_id, other in whole if vec_id != query)
        found += [(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_vector_job_matches_brute_force(spark, small_dir):
    rows = [(row["vec_id"], row["embedding"]) for row in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    found = jobs.nearest_vectors(spark, small_dir)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == matches(rows, {k for k, _ in rows if k % 100 == 0})


@pytest.mark.parametrize("block", [3, 1000])
def test_vectors_with_ties_gaps_and_odd_values(spark, block):
    random.seed(5)
    rows = [(k, [random.choice([0.0, 0.25, -0.5]) for _ in range(random.choice([3, 4]))]) for k in range(60)]
    rows += [(k, [0.25, 0.25, 0.25]) for k in range(60, 90)] + [(7, [0.25, 0.0, 0.5])] * 2
    rows += [(90, None), (91, [1.0, None]), (92, [float("nan"), 1.0]), (93, [float("inf")]), (94, []), (None, [1.0]), (95, [-0.0001])]
    vectors = spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], "vec_id long, embedding array<float>, score int")
    found = top_matches(vectors, vectors.where("vec_id % 10 = 0 or vec_id in (7, 94)"), 10, block, block)
    asked = {k for k, _ in rows if k is not None and (k % 10 == 0 or k in (7, 94))}
    assert sorted(map(tuple, found.collect())) == matches(rows, asked)


def test_no_vectors_have_no_matches(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    some = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert top_matches(none, none).count() == top_matches(some, none).count() == top_matches(some, some).count() == 0


# ---- prefix trie

def trie(sequences):
    """Brute force: the members of every prefix."""
    members = {}
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, inside in members.items():
        below = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in members if x}
        ends = ",".join(str(k) for k in sorted(inside) if len(sequences[k]) == len(node))
        found.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                      sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below),
                      sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("part_turns", [25, 500_000])
def test_trie_matches_brute_force(spark, conversations, part_turns):
    sequences = {k: [turn[2:] for turn in turns] for k, turns in in_order(conversations).items()}
    clear = [(k, place, *turn) for k, turns in sequences.items() for place, turn in enumerate(turns)]
    found = prefix_trie(spark.createDataFrame(clear, TURNS), part_turns=part_turns)
    assert sorted(map(tuple, found.collect()), key=str) == trie(sequences)


@pytest.mark.parametrize("part_turns", [20, 500_000])
def test_trie_of_copies_and_crowds(spark, part_turns):
    random.seed(3)
    sequences = {k: [(random.choice("ua"), "x" * random.randint(0, 2)) for _ in range(random.randint(0, 5))] for k in range(150)}
    sequences |= {k: [("u", "same"), ("a", "again")] for k in range(150, 200)} | {200: [("u", "same")] * 70}
    rows = [(k, place, role or None, text or None) for k, turns in sequences.items() for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "x")], TURNS).withColumn("size", F.lit(1))
    ids = spark.createDataFrame([(k,) for k in [*sequences, None]], "conv_id long")
    found = prefix_trie(turns, ids, part_turns)
    assert sorted(map(tuple, found.collect()), key=str) == trie(sequences)


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    lonely = prefix_trie(none, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(row)[:7] for row in lonely] == [(5, 0, None, 1, 0, 1, 0)]


# ---- conversation repair

def cheapest(turns):
    """Every sequence of edits within the cost of deleting all turns: the cheapest, then the first by letters."""
    found = []

    def go(place, roles, letters, cost):
        if cost > 3 * len(turns):
            return
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, letters))
        for role in "ua":
            go(place, roles + role, letters + "I", cost + 2)
        if place < len(turns):
            initial, fault = turns[place]
            go(place + 1, roles, letters + "D", cost + 3)
            if fault in (None, "truncated"):
                more = fault == "truncated"
                go(place + 1, roles + (initial or "-"), letters + "K", cost + more)
                for role in "ua":
                    go(place + 1, roles + role, letters + "R", cost + 2 + more)

    go(0, "", "", 0)
    return min(found)


@pytest.mark.parametrize("most_nodes", [3, 100_000])
def test_repairs_are_the_cheapest(most_nodes):
    random.seed(2)
    for _ in range(150):
        turns = [(random.choice(["s", "u", "u", "a", "a", "x", ""]), random.choice([None] * 5 + ["blank", "duplicate", "truncated"]))
                 for _ in range(random.randint(0, 4))]
        repair, edits = Repair(most_nodes), []
        for place, turn in enumerate(turns):
            repair.read(place, *turn)
            edits += repair.settled()
        edits += repair.finish()
        assert (sum(edit[3] for edit in edits), "".join(edit[0] for edit in edits)) == cheapest(turns)


def test_histories_compare_like_strings_even_if_hashes_collide():
    random.seed(7)
    for collide in (False, True):
        nodes = Histories()
        known = {0: ""}
        for _ in range(300):
            parent, letter = random.choice(list(known)), random.choice("DIKR")
            known[nodes.add(parent, letter)] = known[parent] + letter
        if collide:
            nodes.hash = [0] * len(nodes.hash)
        for _ in range(2000):
            a, b = random.choices(list(known), k=2)
            assert nodes.before(a, b) == (known[a] < known[b])


def test_long_conversation_keeps_few_histories():
    repair, most, handed = Repair(500), 0, 0
    for place in range(20_000):
        repair.read(place, "uas"[place % 7 % 3], (None, None, "blank", "truncated")[place % 11 % 4])
        handed += len(repair.settled())
        most = max(most, len(repair.nodes.edit))
    assert handed > 19_000 and most < 2_000


def test_audits_match_plain_python(spark, conversations):
    broken = conversations.withColumn("text", F.when(F.hash("text") % 5 == 0, F.translate("text", ".!?", "")).when(
        F.hash("text") % 5 == 1, F.lit(" \n")).otherwise(F.col("text")))
    ids = conversations.select("conv_id").union(spark.createDataFrame([(-5,), (None,)], "conv_id long"))
    found = {row["conv_id"]: row for row in audit_conversations(broken, ids).collect()}
    plain = in_order(broken)
    assert set(found) == {*plain, -5}
    assert tuple(found[-5])[1:] == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    for conv_id, turns in plain.items():
        row, marked, seen = found[conv_id], [], set()
        for _, _, role, text in turns:
            fault = "blank" if not text.strip(" \t\n\x0b\f\r") else "duplicate" if (role, text) in seen else (
                None if text.rstrip(" \t\n\x0b\f\r")[-1] in ".!?" else "truncated")
            marked.append((role[:1], fault))
            seen.add((role, text))
        numbers = [turn[1] for turn in turns if turn[0]]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [row[name] for name in ("blank", "duplicate", "truncated")] == [
            sum(fault == name for _, fault in marked) for name in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:], strict=False))
        if len(marked) < 5:
            assert (row["cost"], row["audit"]) == cheapest(marked)
        lines, place, before = [], 0, ""
        for letter in row["audit"]:
            role, text = turns[place][2:] if letter != "I" else ("", "")
            place += letter != "I"
            if letter == "D":
                continue
            if letter != "K":
                role = "assistant" if before == "u" else "user"
            before = role[:1]
            lines.append(f"{role}:{text}")
        assert row["repaired_sha256"] == sha256("\n".join(lines).encode()).hexdigest()


def test_digests_of_joined_pieces(spark):
    rows = [(k % 3, k, None if k == 4 else f"ü{k}") for k in range(20)] + [(None, 1, "x")]
    found = joined_digests(spark.createDataFrame(rows, "k long, at long, piece string"), "k", "at", ", ").collect()
    wanted = {key: ", ".join(text or "" for one, _, text in rows if one == key) for key in (0, 1, 2, None)}
    assert dict(map(tuple, found)) == {key: sha256(text.encode()).hexdigest() for key, text in wanted.items()}

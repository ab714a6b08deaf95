"""Scoring texts with a character n-gram model that is a weighted backoff automaton.

The model reads a text as its words, joined by single spaces, and one end.
States are contexts of up to five characters.  An arc reads the next character
with a weight of its own; a failure arc leads to the next shorter context at
the price of its backoff weight.  A character's probability is the sum over
both ways.  Every n-gram of the training texts has its arc, whatever its count.

The whole automaton grows with the corpus, so no task holds it.  Texts are cut
into pieces, and each piece receives the states and arcs that its own texts
pass, with the failure arcs below them already followed.  One traversal from
left to right then carries the state from character to character.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volcast.llm.text import as_bytes, frees_memory, hash_words, mix, release_memory
from volcast.session import materialize

ORDER = 6
#: An n-gram is two numbers of three characters each, the last character in the lowest bits.
BITS, HALF = 21, 3
ONE, TWO = (1 << BITS) - 1, (1 << 2 * BITS) - 1
START, END, FIRST = 1, 2, 3
#: In place of an n-gram's first number, this marks a word; its hash is the second.
WORD = -1
#: All code points and the end of a text.
SYMBOLS = 0x110001
#: What each seen n-gram's count gives up for characters not seen after its context.
DISCOUNT = 0.75
#: Up to this length, n-grams are scored as table rows; longer ones in groups that share three characters of context.
SHORT = 4
CHUNK = 1_000_000
#: So many places of the texts are read side by side.
LANES = 16384
#: Arcs of a state that are tried one by one, the likeliest first, before the right one is searched for.
TRIED = 16
PACKED = "piece long, shard int, parts array<binary>"

Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


def read_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' characters in one row, each text after five starts and before an end; their hashed words; both sizes.

    Letters A-Z count as lower case.
    """
    split = [text.lower().split() for text in texts]
    read = [b" ".join(words).decode(errors="replace") for words in split]
    sizes = np.fromiter(map(len, read), np.int64, len(read)) + ORDER
    codes = np.full(sizes.sum(), START, np.int32)
    ends = np.cumsum(sizes) - 1
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    for k in range(1, ORDER):
        inside[ends - sizes + k] = False
    codes[inside] = np.frombuffer("".join(read).encode("utf-32-le"), "<i4") + FIRST
    codes[ends] = END
    words = hash_words([word for words in split for word in words]).view(np.int64)
    return codes, words, sizes, np.fromiter(map(len, split), np.int64, len(split))


def _keys(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """One number for each pair; a factor without pattern keeps different pairs apart."""
    return head.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + tail.view(np.uint64)


def _distinct(head: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair its number among the distinct ones, and for each of these a place where it stands."""
    numbers = pa.array(_keys(head, tail)).dictionary_encode()
    places = numbers.indices.to_numpy()
    where = np.empty(len(numbers.dictionary), np.int64)
    where[places] = np.arange(len(places))
    return places, where


def _chunks(texts: list[bytes], most: int = CHUNK) -> Iterator[slice]:
    """Runs of texts of about ``most`` bytes."""
    first = size = 0
    for k, text in enumerate(texts, 1):
        size += len(text)
        if size > most or k == len(texts):
            yield slice(first, k)
            first, size = k, 0


def _in_order(keys: np.ndarray) -> np.ndarray:
    """An order in which equal keys stand together.

    Numbers are sorted far faster than places, so the places take the lowest bits of the mixed keys.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    mixed = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed & ~low) | np.arange(len(keys), dtype=np.uint64)
    mixed.sort()
    order = (mixed & low).view(np.int64)
    alike = mixed[1:] ^ mixed[:-1] <= low
    found = keys[order]
    return np.argsort(keys) if np.any(alike & (found[1:] != found[:-1])) else order


def _summed(parts: list[Counts]) -> Counts:
    """The distinct n-grams and words; sorting them takes a fraction of a hash table's memory."""
    head, tail, n = map(np.concatenate, zip(*parts, strict=True))
    if not len(n):
        return head, tail, n.astype(np.int64)
    keys = _keys(head, tail)
    order = _in_order(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    where = order[first]
    return head[where], tail[where], np.add.reduceat(n[order], first, dtype=np.int64)


def add_up(found: Iterable[Counts]) -> Counts:
    """The distinct n-grams and words among all found, with their summed counts."""
    held = [(np.empty(0, np.int64),) * 3]
    for part in found:
        held.append(part)
        if sum(len(x[0]) for x in held[1:]) >= max(CHUNK, len(held[0][0])):
            held = [_summed(held)]
    return _summed(held)


def count_parts(texts: list[bytes], learn: np.ndarray) -> Counts:
    """The distinct n-grams and words of the texts, with their counts in those to learn from."""

    def parts() -> Iterator[Counts]:
        for run in _chunks(texts):
            codes, words, sizes, many = read_texts(texts[run])
            yield _summed([(np.full(len(words), WORD), words, np.repeat(learn[run], many))])
            taught = np.repeat(learn[run], sizes)
            for first in range(ORDER - 1, len(codes), CHUNK):
                near = codes[first - ORDER + 1:first + CHUNK].astype(np.int64)
                three = near[2:] | near[1:-1] << BITS | near[:-2] << 2 * BITS
                ends = near[ORDER - 1:] != START
                yield _summed([(three[:-HALF][ends], three[HALF:][ends], taught[first:first + CHUNK][ends])])

    return add_up(parts())


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _shards(head: np.ndarray, tail: np.ndarray, shards: int) -> np.ndarray:
    """Where n-grams are scored, by the last three characters before their last; words have shards of their own."""
    word = head == WORD
    near = np.where(word, tail, (head & ONE) << 2 * BITS | tail >> BITS)
    return (mix(near.view(np.uint64)) % np.uint64(shards)).astype(np.int64) + shards * word


def _packed_rows(rows: list[tuple[int, int, list[bytes]]]) -> dict[str, pa.Array]:
    piece, shard, parts = zip(*rows, strict=True) if rows else ((), (), ())
    return {"piece": pa.array(piece, pa.int64()), "shard": pa.array(shard, pa.int32()),
            "parts": pa.array(parts, pa.list_(pa.binary()))}


def _cut_texts(docs: DataFrame, shards: int, piece_bytes: int) -> DataFrame:
    """Pieces of the documents: a row with their texts (shard -1), and one per shard with its n-grams and counts.

    A piece's number is drawn when it is made, so the rows must be stored before they are used.
    """

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, learn = as_bytes(batch["text"]), np.array(batch["learn"].to_pylist(), np.int64)
            for run in _chunks(texts, piece_bytes):
                piece, held = uuid.uuid4().int >> 65, pa.BufferOutputStream()
                part = batch.slice(run.start, run.stop - run.start)
                with pa.ipc.new_stream(held, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                rows = [(piece, -1, [held.getvalue().to_pybytes()])]
                head, tail, n = count_parts(texts[run], learn[run])
                shard = _shards(head, tail, shards)
                order = np.lexsort((tail, head, shard))
                head, tail, n, shard = head[order], tail[order], n[order], shard[order]
                found, starts = np.unique(shard, return_index=True)
                for number, first, last in zip(found.tolist(), starts, [*starts[1:], len(shard)], strict=True):
                    rows.append((piece, number, [pack(np.diff(head[first:last], prepend=0)), pack(tail[first:last]),
                                                 pack(n[first:last])]))
                yield pa.RecordBatch.from_pydict(_packed_rows(rows))

    return docs.mapInArrow(cut, PACKED)


def _unpacked(rows: pa.Table | pa.RecordBatch) -> Iterator[Counts]:
    for parts in rows["parts"]:
        steps, tail, n = (unpack(part.as_py()) for part in parts)
        yield np.cumsum(steps), tail, n


def _ending(length: int) -> list[Column]:
    """The last ``length`` characters of an n-gram."""
    return [F.col(name).bitwiseAND(F.lit((1 << BITS * max(0, kept)) - 1)).alias(name)
            for name, kept in (("head", length - HALF), ("tail", min(length, HALF)))]


def ngram_scores(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """The log10 probability of each n-gram's last character after the others.

    ``counts`` has n-grams of ``order`` characters (head, tail) with their
    counts n; those with n = 0 are scored but teach nothing.  The counts of
    shorter n-grams are stored too, as all of them are needed for the backoff
    weights.
    """
    levels = {order: counts}
    for length in range(order - 1, 0, -1):
        shorter = levels[length + 1].groupBy(*_ending(length)).agg(F.sum("n").alias("n"))
        levels[length] = materialize(counts.sparkSession, shorter, f"ngrams-{length}")
    # What precedes the last character; an n-gram of up to three has the head 0.
    context = Window.partitionBy(F.shiftright("head", BITS), F.shiftright("tail", BITS), F.col("head").bitwiseAND(ONE))
    known = None
    for length in range(1, order + 1):
        arcs = (levels[length].withColumn("total", F.sum("n").over(context))
                .withColumn("kinds", F.count(F.when(F.col("n") > 0, 1)).over(context)))
        if known is None:
            arcs = arcs.withColumn("less", F.lit(1 / SYMBOLS))
        else:
            ending = [part.alias(name) for part, name in zip(_ending(length - 1), ("head_", "tail_"), strict=True)]
            arcs = arcs.select("*", *ending).join(known, ["head_", "tail_"])
        own = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("less")
        scored = arcs.select("head", "tail", F.when(F.col("total") > 0, own / F.col("total")).otherwise(F.col("less")).alias("less"))
        known = scored.withColumnsRenamed({"head": "head_", "tail": "tail_"})
    return scored.select("head", "tail", F.log10("less").alias("value"))


def _short_scores(pieces: DataFrame, shards: int) -> DataFrame:
    """The scores of all n-grams of ``SHORT`` characters, with the shard of the longer ones that end in them."""

    def endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, tail, n = add_up((head & ONE, tail, n) for head, tail, n in _unpacked(batch))
            yield pa.RecordBatch.from_pydict({"head": head, "tail": tail, "n": n})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = _shards(batch["head"].to_numpy(), batch["tail"].to_numpy(), shards)
            yield pa.RecordBatch.from_pydict({"shard": shard.astype(np.int32)} | {x: batch[x] for x in ("head", "tail", "value")})

    found = pieces.where(F.col("shard").between(0, shards - 1)).mapInArrow(endings, "head long, tail long, n long")
    counts = materialize(pieces.sparkSession, found.groupBy("head", "tail").agg(F.sum("n").alias("n")), f"ngrams-{SHORT}")
    return ngram_scores(counts, SHORT).mapInArrow(placed, "shard int, head long, tail long, value double")


def _with_backoff(n: np.ndarray, state: np.ndarray, less: np.ndarray) -> np.ndarray:
    """The probability of each arc of the states: its own weight, and the backoff weight times what follows the failure arc."""
    total, kinds = np.bincount(state, n)[state], np.bincount(state, n > 0)[state]
    return np.where(total > 0, (np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds * less) / np.maximum(total, 1), less)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    return values[order[np.searchsorted(keys, wanted, sorter=order)]]


def _answer(asked: pa.Table, short: pa.Table) -> pa.Table:
    """Each piece's n-grams of one shard with their log10 probabilities, or its words with their counts in training."""
    head, tail, value = add_up(_unpacked(asked))
    keys = _keys(head, tail)
    if head[0] != WORD:
        n = value
        five, where = _distinct(head & TWO, tail)
        less = 10 ** _look_up(_keys(short["head"].to_numpy(), short["tail"].to_numpy()), short["value"].to_numpy(),
                              _keys(head[where] & ONE, tail[where]))
        less = _with_backoff(np.bincount(five, n), _distinct(head[where] & TWO, tail[where] >> BITS)[0], less)
        value = np.log10(_with_backoff(n, _distinct(head, tail >> BITS)[0], less[five])).astype(np.float32)
    order = np.argsort(keys)
    keys, value, rows = keys[order], value[order], []
    for piece, shard, parts, (head, tail, _) in zip(
            asked["piece"].to_pylist(), asked["shard"].to_pylist(), asked["parts"].to_pylist(), _unpacked(asked), strict=True):
        rows.append((piece, shard, [*parts[:2], pack(value[np.searchsorted(keys, _keys(head, tail))])]))
    return pa.table(_packed_rows(rows))


class Automaton:
    """The states and arcs that some texts pass; arcs of one state stand together, the likeliest first."""

    def __init__(self, head: np.ndarray, tail: np.ndarray, value: np.ndarray) -> None:
        state = _keys(head, tail >> BITS)
        order = np.lexsort((-value, state))
        self.head, self.tail, self.value = head[order], tail[order], value[order]
        self.states, self.first = np.unique(state[order], return_index=True)
        self.sign = (self.tail & ONE).astype(np.int32)
        keys = _keys(self.head, self.tail)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # After an end, the next text begins.
        ahead = [np.where(self.sign == END, START << 2 * BITS | START << BITS | START, (self.head & TWO) << BITS | self.tail >> 2 * BITS),
                 np.where(self.sign == END, START << BITS | START, self.tail & TWO)]
        self.next = self._arcs(*ahead)

    def _arcs(self, head: np.ndarray, tail: np.ndarray) -> np.ndarray:
        """The first arc of each state; of any state where there is none, as that is never entered."""
        return self.first[np.minimum(np.searchsorted(self.states, _keys(head, tail)), len(self.states) - 1)]

    def read(self, signs: np.ndarray) -> np.ndarray:
        """The weight of each character of texts that follow one another, each with its end.

        As five characters tell the state, the row is cut into equal stretches that are read side by side.
        """
        length = -(-len(signs) // LANES)
        at = np.arange(0, len(signs), length)
        before, same = np.full((ORDER, len(at)), START, np.int64), np.ones(len(at), bool)
        for back in range(1, ORDER):
            sign = signs[np.maximum(at - back, 0)]
            same &= (at >= back) & (sign != END)
            before[-back, same] = sign[same]
        arc = self._arcs(before[1] << 2 * BITS | before[2] << BITS | before[3], before[4] << BITS | before[5])
        weights = np.empty(len(signs))
        for _ in range(length):
            if at[-1] == len(signs):  # only the last stretch can be shorter
                at, arc = at[:-1], arc[:-1]
            sign = signs[at]
            others = np.flatnonzero(self.sign[arc] != sign)
            state = arc[others]
            for _ in range(TRIED):
                arc[others] = np.minimum(arc[others] + 1, len(self.sign) - 1)
                wrong = self.sign[arc[others]] != sign[others]
                others, state = others[wrong], state[wrong]
                if not len(others):
                    break
            if len(others):
                keys = _keys(self.head[state], self.tail[state] & ~ONE | sign[others])
                arc[others] = self.order[np.searchsorted(self.keys, keys)]
            weights[at] = self.value[arc]
            arc, at = self.next[arc], at + 1
        return weights


def score_texts(docs: DataFrame, training: str, block_bytes: int = 16 << 20) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text; null: empty).

    ``training`` is a condition on doc_id that picks the texts to learn from.
    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    that occur in training), train_tokens, base_score (smoothed word
    frequencies) and score (the n-gram model), both log10 probabilities.
    Repeated rows are scored, and learned from, each for itself.

    Word and n-gram counts grow with the corpus, so they are never gathered in
    one place: texts are cut into pieces of about ``block_bytes``, and each
    piece receives what the model knows of its own words and n-grams.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.expr(training), F.lit(False)).alias("learn"))
    known = docs.agg(F.sum(F.octet_length("text")), F.count(F.when(F.col("learn"), 1))).first()
    shards, ends = 1 + (known[0] or 0) // block_bytes, known[1]
    pieces = materialize(spark, _cut_texts(docs, shards, block_bytes), "text-pieces")

    def count_words(asked: pa.Table) -> pa.Table:
        n = add_up(_unpacked(asked))[2]
        return pa.table({"n": [int(n.sum())], "kinds": [int((n > 0).sum())]})

    words = pieces.where(F.col("shard") >= shards).groupBy("shard").applyInArrow(count_words, "n long, kinds long")
    seen = words.agg(F.sum("n"), F.sum("kinds")).first()
    total, kinds = (seen[0] or 0) + ends, (seen[1] or 0) + (ends > 0)
    floor = math.log10(total + 0.5 * (kinds + 1))

    def score(rows: pa.Table) -> pa.Table:
        arcs, counts = [], [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for shard, parts in zip(rows["shard"].to_pylist(), rows["parts"], strict=True):
            parts = parts.as_py()
            if shard < 0:
                part = pa.ipc.open_stream(parts[0]).read_all()
                continue
            head, tail = np.cumsum(unpack(parts[0])), unpack(parts[1])
            if shard < shards:
                arcs.append((head, tail, unpack(parts[2], np.float32)))
            else:
                counts.append((_keys(head, tail), unpack(parts[2])))
        automaton = Automaton(*map(np.concatenate, zip(*arcs, strict=True)))
        keys, seen = map(np.concatenate, zip(*counts, strict=True))
        order = np.argsort(keys)
        keys, seen = keys[order], seen[order]
        texts, found = as_bytes(part["text"].combine_chunks()), []
        for run in _chunks(texts):
            codes, words, sizes, many = read_texts(texts[run])
            n = seen[np.searchsorted(keys, _keys(np.full(len(words), WORD), words))]
            owner = np.repeat(np.arange(len(many)), many)
            weights = automaton.read(codes[codes != START])
            found.append((many + 1, np.bincount(owner, n > 0, len(many)) + (ends > 0),
                          np.bincount(owner, np.log10(n + 0.5), len(many)) + math.log10(ends + 0.5),
                          np.add.reduceat(weights, np.cumsum(sizes - ORDER + 1) - (sizes - ORDER + 1))))
        n_tokens, n_known, base, own = map(np.concatenate, zip(*found, strict=True))
        return pa.table({
            "doc_id": part["doc_id"], "held_out": pa.array([not x for x in part["learn"].to_pylist()]),
            "n_tokens": n_tokens, "n_known": n_known.astype(np.int64), "train_tokens": np.full(len(own), total, np.int64),
            "base_score": base - floor * n_tokens, "score": own})

    asked = pieces.where(F.col("shard") >= 0).groupBy("shard")
    answers = asked.cogroup(_short_scores(pieces, shards).groupBy("shard")).applyInArrow(
        lambda asked, short: release_memory(_answer(asked, short)), PACKED)
    return pieces.where(F.col("shard") < 0).unionByName(answers).groupBy("piece").applyInArrow(
        lambda rows: release_memory(score(rows)),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

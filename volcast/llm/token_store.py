"""Token ids of a corpus as Parquet files that can be read selectively.

The files hold one row per document in ascending order of ``doc_id``.  Token
ids are dictionary encoded (a vocabulary fits in one dictionary page), the
counters beside them are delta encoded, and row groups and pages are small
enough for the page index to find single documents.  A reader of metadata
never touches the ids, and a filter on ``doc_id`` reads only matching pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from volcast.llm.text import frees_memory

STORED = "doc_id long, part int, part_offset long, n_tokens long, token_ids array<int>"
#: Text bytes that one task encodes, and that it takes at a time.
PART_BYTES, SLICE_BYTES = 32 << 20, 4 << 20
WORD_END = "</w>"


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    This equals encoding the whole text for tokenizers that never join
    characters across white space, as those with a white-space pre-tokenizer.
    Plain words are encoded many at a time and told apart by their end marks.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.is_end = np.zeros(1 + max(vocabulary.values(), default=0), bool)
        self.is_end[[k for token, k in vocabulary.items() if token.endswith(WORD_END)]] = True
        # Signs that stand alone: not the apostrophe, which may belong to the letters after it, nor parts of special tokens.
        special = "'" + "".join(token.content for token in tokenizer.get_added_tokens_decoder().values())
        sign = "[" + "".join(rf"\{x}" for x in punctuation if x not in special) + "]"
        # Words that become one run of ids with one end mark.
        self.plain = rf"^(\pL+|{sign}+)$"
        # A letter before a sign.  The lower case of İ ends in a mark that is no letter.
        self.letter_sign = rf"([^\PLİ])({sign})"
        cutter = tokenizer.pre_tokenizer
        self.cuts_signs = cutter is not None and len(cutter.pre_tokenize_str("a.")) == 2
        self.words, self.ids = pa.array([], pa.string()), np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)  # word k has the ids from ends[k] to ends[k + 1]

    def _joined(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of plain words and how many each word has."""
        for first in range(0, len(words), 1000):
            run = words[first:first + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(run)], add_special_tokens=False)[0].ids, np.int32)
            ends = np.flatnonzero(self.is_end[ids]) + 1
            if len(ends) == len(run):
                yield ids, np.diff(ends, prepend=0)
            else:
                yield from self._single(run)

    def _single(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first in range(0, len(words), 1000):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words[first:first + 1000], add_special_tokens=False)]
            yield np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def _places(self, words: pa.Array) -> np.ndarray:
        """The number of each distinct word; new ones are encoded first."""
        places = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        plain = pc.match_substring_regex(words, self.plain).to_numpy(zero_copy_only=False)
        new = places < 0
        for group, encode in ((new & plain, self._joined), (new & ~plain, self._single)):
            chosen = words.filter(pa.array(group))
            places[group] = len(self.words) + np.arange(len(chosen))
            ids, sizes = map(np.concatenate, zip((self.ids, self.ends[:0]), *encode(chosen.to_pylist()), strict=True))
            self.words, self.ids = pa.concat_arrays([self.words, chosen]), ids
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        return places

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text (null: empty), then ``end_id``."""
        texts = texts.fill_null("")
        if self.cuts_signs:
            texts = pc.replace_substring_regex(texts, self.letter_sign, r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        place = self._places(words.dictionary)[words.indices.to_numpy()]
        first, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        after = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(first - after[:-1], sizes) + np.arange(after[-1])]
        cuts = after[np.append(0, np.cumsum(split.value_lengths().to_numpy()))]
        return pa.ListArray.from_arrays(pa.array(cuts + np.arange(len(cuts)), pa.int32()), pa.array(np.insert(ids, cuts[1:], end_id)))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``SLICE_BYTES`` of text."""
    place = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy()) // SLICE_BYTES
    cuts = [0, *np.flatnonzero(np.diff(place)) + 1, batch.num_rows]
    for first, last in pairwise(cuts):
        yield batch.slice(first, last - first)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 row_group_bytes: int = 32 << 20, page_rows: int = 2000) -> None:
    """Encode ``docs`` (doc_id, text) and write their token ids under ``path``.

    ``end_id`` ends every document.  A null or empty text is just that id;
    rows that share a ``doc_id`` are all kept, next to each other; other
    columns are ignored.  ``tokenizer_file`` must exist on every worker.
    """

    @frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = WordEncoder(Tokenizer.from_file(tokenizer_file)), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in _slices(whole):
                lists = encoder.encode(batch["text"], end_id)
                counts = lists.value_lengths().to_numpy().astype(np.int64)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.full(len(counts), part, np.int32)),
                     pa.array(offset + ends - counts), pa.array(counts), lists],
                    ["doc_id", "part", "part_offset", "n_tokens", "token_ids"])
                offset += int(counts.sum())

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(1 + size // PART_BYTES, "doc_id")
    (ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, STORED).write
     .option("compression", "zstd")
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#token_ids.list.element", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with ``start``: the number of ids in all documents before each one.

    The totals behind ``start`` come from the counters alone, one row per
    file part, so they are small enough to broadcast at any corpus size.
    """
    stored = spark.read.schema(STORED).parquet(path)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(_parts_before())
    bases = totals.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    return (stored.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("part_offset")).alias("start"), "n_tokens", "token_ids"))


def _parts_before():
    from pyspark.sql import Window

    return Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per stored document its position, length and the CRC-32 of its ids as unsigned 32-bit integers."""

    @frees_memory
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Finding benchmark items in a corpus, re-parameterised ones included.

Texts are reduced to templates: numbers, units and names become typed
placeholders.  Windows of a document's template are matched with those of the
benchmark by hash.  What stood in the placeholders must then fit: within one
match, equal values of the item must always have become equal values in the
document, or the likeness is chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from volcast.llm.text import as_bytes, frees_memory, hash_words, windows
from volcast.session import materialize

WIDTH = 8
ENOUGH_WORDS = 13
FILTER_BITS = 22
CACHED_WORDS = 400_000
#: Words and signs that count as units of measure.
UNITS = frozenset("""% $ € £ ¥ ° mm cm m km in ft mi g kg mg lb lbs oz t l ml s sec min h hr hrs mph kmh km/h w kw v
meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet yard yards
gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
dollar dollars cent cents euro euros percent degree degrees""".split())
NUMBER = re.compile(r"[+-]?[$€£¥]?\d[\d.,:/]*(\D{0,4})")
ENDS, CAPITAL, SLOT = np.uint64(1), np.uint64(2), np.uint64(4)
_FLAGS = np.uint64(7)
_NAME = np.uint64(xxh3_64_intdigest(b"<name>")) & ~_FLAGS
_MARKS = ".,;:!?\"'()[]{}«»“”„¿¡…-"


class Templates(dict):
    """Maps raw words to a hash of their template form, with flags in the lowest bits."""

    def __missing__(self, raw: bytes) -> int:
        word = raw.decode(errors="replace")
        bare = word.strip(_MARKS)
        number, flags = NUMBER.fullmatch(bare), int(ENDS) * word.rstrip("\"')]}»”").endswith((".", "!", "?", ":", "…"))
        if number and (not number[1] or number[1].lower() in UNITS):
            form, flags = "<number>", flags | int(SLOT)
        elif bare.lower() in UNITS:
            form, flags = "<unit>", flags | int(SLOT)
        else:
            form, flags = bare.lower(), flags | int(CAPITAL) * bare[:1].isupper()
        if len(self) > CACHED_WORDS:
            self.clear()
        self[raw] = value = xxh3_64_intdigest(form.encode()) & ~7 | flags
        return value


def held_value(raw: bytes) -> str:
    """What a placeholder stands for: a word without case and punctuation, but with a number's minus sign."""
    word = raw.decode(errors="replace").lower().strip(_MARKS[:-1])
    bare = word.strip(_MARKS)
    return f"-{bare}" if word[:1] == "-" and bare[:1].isdigit() else bare


def template_windows(text: bytes, known: Templates) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[bytes]]:
    """A text's two templates, each as hashes of its windows and which words are its placeholders, and the words.

    A capitalised word inside a sentence counts as a name.  As copies may
    change case, a second template keeps names as lower-case words.  Windows
    that are placeholders by half or more say too little: they get the hash 0
    in the first template and that of their literal words in the second.
    """
    words = text.split()
    coded = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    starts = np.append(True, (coded[:-1] & ENDS) > 0)[:len(coded)]
    names = ((coded & CAPITAL) > 0) & ~starts
    values = (coded & SLOT) > 0
    both = []
    for form, slots in ((np.where(names, _NAME, coded & ~_FLAGS), names | values), (coded & ~_FLAGS, values)):
        found = windows(form, WIDTH)
        if len(found):
            filled = np.append(0, np.cumsum(slots))
            vague = 2 * (filled[WIDTH:] - filled[:-WIDTH]) >= WIDTH
            found[vague] = 0
            if both and vague.any():
                literal, at = form.copy(), np.flatnonzero(values)
                literal[at] = hash_words([held_value(words[k]).encode() for k in at.tolist()])
                found[vague] = windows(literal, WIDTH)[vague]
        both.append((found, slots))
    return both, words


def _window_rows(table: DataFrame, key: str, allowed: np.ndarray | None = None) -> DataFrame:
    """One row per template window: the key, the window's hash and place, and its placeholders' words.

    With ``allowed``, only windows whose hash slot is marked there.
    """
    shared = table.sparkSession.sparkContext.broadcast(allowed)
    shift = np.uint64(64 - FILTER_BITS)

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, marks = Templates(), shared.value
        for batch in batches:
            out = [[], [], [], []]
            for who, text in zip(batch[key].to_pylist(), as_bytes(batch["text"]), strict=True):
                both, words = template_windows(text, known)
                for found, slots in both:
                    keep = found != 0
                    if marks is not None:
                        keep &= marks[(found >> shift).astype(np.int64)]
                    for at in np.flatnonzero(keep).tolist():
                        held = [held_value(words[at + k]) for k in np.flatnonzero(slots[at:at + WIDTH])]
                        for column, value in zip(out, (who, int(found[at]) - (1 << 63), at, held), strict=True):
                            column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.string())), strict=True)],
                [key, "window", "at", "held"])

    return table.select(F.col(key).cast("long"), "text").mapInArrow(
        rows, f"{key} long, window long, at int, held array<string>")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items, with how many words of each.

    Returns doc_id, ``words`` (the most words of one item found) and ``items``
    (item_id and words).  An item counts where at least 13 of its words lie in
    matching windows, or all windows of a shorter item; with other values, all
    windows that are not mostly numbers and units.  Items under 8 words
    can't be told from chance and never match; null texts hold nothing.
    """
    items = materialize(docs.sparkSession, _window_rows(benchmark, "item_id"), "benchmark-windows")
    marks = np.zeros(1 << FILTER_BITS, bool)  # one size for any benchmark; it only spares the join needless rows
    slot = F.shiftrightunsigned(F.col("window").bitwiseXOR(F.lit(-(1 << 63))), 64 - FILTER_BITS)
    marks[[row[0] for row in items.select(slot.cast("int")).distinct().toLocalIterator()]] = True
    worded = 2 * F.size("held") < WIDTH  # the others matched by their literal words
    sizes = items.groupBy("item_id").agg(
        F.least(F.lit(ENOUGH_WORDS), F.max("at") + WIDTH).alias("enough"),
        F.least(F.lit(ENOUGH_WORDS), F.max(F.when(worded, F.col("at"))) + WIDTH).alias("enough_worded"))
    theirs = items.select("item_id", "window", F.col("at").alias("item_at"), F.col("held").alias("item_held"))
    hits = _window_rows(docs, "doc_id", marks).join(theirs, "window")
    pairs = F.flatten(F.collect_set(F.when(worded, F.arrays_zip(F.col("item_held").alias("was"), F.col("held").alias("is")))))
    runs = (hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.collect_set("item_at").alias("places"), F.collect_set(F.when(worded, F.col("item_at"))).alias("worded"),
                 F.array_distinct(pairs).alias("pairs")))
    fitting = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["was"])))
    found = runs.where(fitting).groupBy("doc_id", "item_id").agg(
        *(F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name) for name in ("places", "worded")))

    def covered(name: str) -> Column:
        gaps = F.transform(name, lambda at, k: F.least(F.lit(WIDTH), F.coalesce(at - F.get(name, k - 1), F.lit(WIDTH))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    found = (found.withColumn("words", covered("places")).join(sizes, "item_id")
             .where((F.col("words") >= F.col("enough")) | (covered("worded") >= F.col("enough_worded"))))
    return found.groupBy("doc_id").agg(F.max("words").alias("words"),
                                       F.sort_array(F.collect_list(F.struct("item_id", "words"))).alias("items"))

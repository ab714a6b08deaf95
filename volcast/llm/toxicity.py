"""Toxicity scores from character n-grams.

A linear classifier over the presence of character n-grams.  Each n-gram's
feature is scaled by its naive Bayes log-count ratio, the log of how much more
often it occurs in toxic than in clean training texts, so that the fit starts
from evidence and n-grams without any carry no weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from volcast.llm.text import as_bytes, frees_memory, mix

SLOT_BITS = 20
ORDERS = range(3, 8)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def ngram_slots(text: bytes) -> np.ndarray:
    """Hash slots of all character n-grams of a text, repeats included.

    Upper case counts as lower case and each run of white space as one space;
    a space stands before and after the text.
    """
    clean = " " + " ".join(text.decode(errors="replace").lower().split()) + " "
    chars = np.frombuffer(clean.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    total, found = np.zeros(len(chars), np.uint64), []
    for order in range(1, ORDERS.stop):
        if len(chars) < order:
            break
        total = total[:len(chars) - order + 1] * np.uint64(0x100000001B3) + chars[order - 1:] + np.uint64(1)
        if order in ORDERS:
            found.append((mix(total) >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.empty(0, np.int32)


def distinct_slots(text: bytes, last: np.ndarray) -> np.ndarray:
    """Each slot of a text's n-grams once; ``last`` is working space with a place for every slot."""
    slots = ngram_slots(text)
    places = np.arange(len(slots), dtype=np.int32)
    last[slots] = places  # of the places that share a slot, one is left
    return slots[last[slots] == places]


def fit_toxicity(texts: list[bytes], toxic: np.ndarray, keep: float = 2.5, min_texts: int = 8,
                 penalty: float = 0.1, balance: float = 1.0, steps: int = 300) -> ToxicityModel:
    """Fit the classifier on texts marked 1 (toxic) or 0.

    Only n-grams in at least ``min_texts`` texts whose log-count ratio is
    beyond ``keep`` either way become features.  ``balance`` moves the weight
    of the rarer class from its share (0) to one half of all (1).  With one
    class only, every score is that class's share, smoothed.
    """
    toxic = np.asarray(toxic, float)
    seen, last = np.zeros((2, 1 << SLOT_BITS)), np.zeros(1 << SLOT_BITS, np.int32)
    for text, mark in zip(texts, toxic, strict=True):
        seen[int(mark), distinct_slots(text, last)] += 1
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    prior = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), prior)
    ratio = np.log((seen[1] + 0.5) / (toxic.sum() + 1)) - np.log((seen[0] + 0.5) / ((1 - toxic).sum() + 1))
    ratio[(seen.sum(0) < min_texts) | (np.abs(ratio) < keep)] = 0
    rows, columns = [], []
    for k, text in enumerate(texts):
        slots = distinct_slots(text, last)
        slots = slots[ratio[slots] != 0]
        rows.append(np.full(len(slots), k))
        columns.append(slots)
    rows, columns = np.concatenate(rows), np.concatenate(columns)
    used, columns = np.unique(columns, return_inverse=True)
    values = ratio[used]
    length = np.sqrt(np.maximum(1, np.bincount(rows, values[columns] ** 2, len(texts)))).mean()
    values = values / length
    weights, bias = np.zeros(len(used)), prior
    parts = np.where(toxic == 1, toxic.mean(), 1 - toxic.mean()) ** -balance
    parts = parts / parts.sum()
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample: few steps, no learning-rate search
        margin = bias + np.bincount(rows, (weights * values)[columns], len(texts))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * parts
        slope = np.append(np.bincount(columns, error[rows], len(used)) * values + penalty * weights / len(texts), error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    full = np.zeros(1 << SLOT_BITS, np.float32)
    full[used] = weights * values
    return ToxicityModel(full, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    The bound keeps the sample small enough to broadcast and to fit in one
    process.  ``labels`` holds doc_id and toxic; null labels and labels
    without a document are skipped.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow()
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    texts = as_bytes(sample["text"].combine_chunks())
    if not texts:
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), 0.0)
    return fit_toxicity([texts[k] for k in order], sample["toxic"].to_numpy()[order])


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that each whole text is toxic; a null text counts as empty.

    Every row and column stays; a column already named ``column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(column)

    @frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        last = np.zeros(len(weights), np.int32)
        for batch in batches:
            margins = []
            for text in as_bytes(batch["text"]):
                margins.append(bias + float(weights[distinct_slots(text, last)].sum(dtype=float)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(margins, float), -700, 700)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, column])

    schema = StructType([*kept.schema.fields, StructField(column, DoubleType())])
    return kept.mapInArrow(score, schema)

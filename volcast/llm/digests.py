"""SHA-256 sums over groups of texts of any size."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from volcast.llm.text import as_bytes

#: The digest of nothing.
EMPTY = sha256().hexdigest()


def joined_digests(pieces: DataFrame, key: str, order: str, separator: str) -> DataFrame:
    """Per ``key`` the SHA-256 of its ``piece`` texts joined in ``order``, as (``key``, sha256).

    A group's texts pass one after the other, so none has to fit in memory.
    Null pieces count as empty, rows that repeat count each.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.schema([pa.field(key, kind), pa.field("sha256", pa.string())])
        last = running = None
        for batch in batches:
            done = []
            for one, text in zip(batch[key].to_pylist(), as_bytes(batch["piece"]), strict=True):
                if running and one == last:
                    running.update(separator.encode() + text)
                    continue
                if running:
                    done.append({key: last, "sha256": running.hexdigest()})
                last, running = one, sha256(text)
            yield pa.RecordBatch.from_pylist(done, names)
        if running:
            yield pa.RecordBatch.from_pylist([{key: last, "sha256": running.hexdigest()}], names)

    named = pieces.schema[key].dataType.simpleString()
    kind = {"bigint": pa.int64(), "string": pa.string()}[named]
    ordered = pieces.select(key, order, "piece").repartition(key).sortWithinPartitions(key, order)
    return ordered.select(key, "piece").mapInArrow(digest, f"{key} {named}, sha256 string")

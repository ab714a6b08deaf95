"""Words and hashes of texts, shared by the corpus operators.

A word is a longest run of bytes other than space and the control characters
from tab to carriage return; ``bytes.split()`` cuts at exactly these.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null becomes the empty text."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring values, in order; none if there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * _ODD + hashes[k:k + count]
    return mix(total)


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """The distinct word shingles of a text as ascending 64-bit hashes.

    Letters A-Z count as lower case.  A text of fewer than ``width`` words is
    one shingle; a text without words has none.
    """
    hashes = hash_words(text.lower().split())
    if 0 < len(hashes) < width:
        return windows(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(windows(hashes, width))


def release_memory(result: pa.Table | None = None) -> pa.Table | None:
    """Give unused memory back to the system, and the given result on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
    return result


def frees_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """Give the memory that a task used back to the system when it ends.

    Spark keeps Python workers for later tasks, and what they hold on to counts
    against their executor's memory.
    """

    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run

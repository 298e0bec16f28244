"""Vectorised text work on Arrow batches: words, hashes and sums per text, straight from the UTF-8 bytes.

Every function takes ``data`` (the bytes of many texts, one after the other) and ``offsets`` (where each
text starts, and the end). ``text_udf`` turns such a function into an Arrow UDF for a text column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_WHITE = ~WHITE_SPACE
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words in text order: byte span, the text that holds each, and a 64-bit hash of its bytes."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a random draw."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of the texts in slices of about ``limit`` bytes; a null counts as an empty text."""
    column = pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def text_udf(compute: Callable[[np.ndarray, np.ndarray], pa.Array], returns: str):
    """Arrow UDF for a text column; ``compute`` gets slices of the texts and returns one value for each.

    Arrow batches are cut to ``BATCH_BYTES``, so that runs of very long texts do not fill a worker, unless the session
    has a size of its own.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))

    def apply(column: pa.Array) -> pa.Array:
        parts = [compute(*part) for part in text_slices(column)]
        pa.default_memory_pool().release_unused()  # workers live on after the job
        return pa.concat_arrays(parts) if parts else compute(np.zeros(0, np.uint8), np.zeros(1, np.int64))

    return F.arrow_udf(apply, returns)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; spans are in order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + SLICE_BYTES, "right")))
        base, begins = start[first], start[first:last] - start[first]
        length = end[first:last] - start[first:last]
        part = data[base : end[last - 1]]
        gaps = np.diff(begins, append=len(part))
        place = np.arange(len(part)) - np.repeat(begins, gaps)
        value = (part.astype(np.uint64) + np.uint64(1)) * _powers(int(gaps.max()))[place]
        value[place >= np.repeat(length, gaps)] = 0
        out[first:last] = np.add.reduceat(value, begins)
        first = last
    return mix(out ^ (end - start).astype(np.uint64) * _ODD)


_tables = {"powers": np.ones(1, np.uint64)}


def _powers(n: int) -> np.ndarray:
    """Powers of the hash base, kept from call to call."""
    if len(_tables["powers"]) < n:
        base = np.full(max(n, 2 * len(_tables["powers"])), np.uint64(0xD6E8FEB86659FD93))
        base[0] = 1
        _tables["powers"] = np.multiply.accumulate(base)
    return _tables["powers"]


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_WHITE) -> Words:
    """Runs of bytes that the table ``inside`` marks; a run never crosses from one text into the next."""
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= ~word[:-1] | ~word[1:]
    start = np.flatnonzero(word & edge[:-1])
    end = np.flatnonzero(word & edge[1:]) + 1
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1, span_hashes(data, start, end))


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked bytes per text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the index of its first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = value * np.uint64(0xD1342543DE82EF95) + words.hash[k : k + n]
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return mix(value[first]), first


def structs(**columns) -> pa.Array:
    """A struct array from NumPy columns."""
    return pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))

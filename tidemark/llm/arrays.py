"""Texts as byte arrays: splitting, hashing and counting whole Arrow batches at once with numpy.

Spark hands documents to tasks in Arrow batches.  The functions here work on the UTF-8 bytes of a
few megabytes of texts at a time at most, so a task's memory doesn't depend on how many texts it gets, and
no text is ever cut: one longer than a block makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19
#: Some measures take a row of numbers for each text, so blocks of very short texts end here.
BLOCK_TEXTS = 512
#: An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = True
    return table


#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters a-z and all characters beyond ASCII; for lower-cased text.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_powers = {b: np.ones(1, np.uint64) for b in (BASE, INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, BLOCK_BYTES + 64), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any stretch of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    terms = values.astype(np.uint64) + np.uint64(1)
    terms *= powers(BASE, len(values))
    np.cumsum(terms, out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the stretches from ``start`` up to ``end``; equal stretches have equal hashes anywhere."""
    back = powers(INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * back[start])


@dataclass
class Words:
    """The words of a block: where each starts and ends, its hash, and ``first``, the number of words before each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """For each word, the number of its text in the block."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words that lie within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        sums = prefix_sums(self.hash)
        text = self.text
        at = np.flatnonzero(text[:n] == text[size - 1 :])
        return at, span_hash(sums, at, at + size)


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, sums: np.ndarray | None = None) -> Words:
    """Split a block into words, the longest runs of bytes for which ``inside`` is true; none spans two texts."""
    inner = np.zeros(len(data) + 2, np.int8)
    inner[1:-1] = inside[data]
    step = np.diff(inner)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cuts = cuts[(inner[cuts] == 1) & (inner[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.append(start, cuts)), np.sort(np.append(end, cuts))
    return Words(start, end, span_hash(prefix_sums(data) if sums is None else sums, start, end), np.searchsorted(start, offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after the other, and where each begins; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``size`` bytes of text and few rows: the rows, their bytes and their offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        low = 0
        while low < batch.num_rows:
            high = min(max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1), low + BLOCK_TEXTS)
            yield batch.slice(low, high - low), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            low = high


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text, given how many values come before each."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[first])


def with_columns(df: DataFrame, measure: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict], schema: str, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns that ``measure`` returns for each block of texts, in place of any of the same name.

    ``schema`` lists the new columns as a DDL string; ``drop`` names columns that aren't needed after.
    """
    new = T._parse_datatype_string(schema)
    names = {f.name.lower() for f in new.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names and f.name not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, text):
            found = measure(rows, data, offsets)
            columns = [rows.column(rows.schema.get_field_index(f.name)) for f in kept] + [_array(found[f.name]) for f in new.fields]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in [*kept, *new.fields]])
        pa.default_memory_pool().release_unused()  # Spark keeps the process for later tasks

    return df.mapInArrow(run, T.StructType([*kept, *new.fields]))


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)

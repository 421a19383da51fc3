"""Arrow helpers that cut texts into words, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Byte tables applied to UTF-8 text before it is split at ASCII white space.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# As LOWER, and every ASCII character that is neither letter nor digit separates words.
ALPHANUMERIC = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)
UNCHANGED = bytes(range(256))

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes per slice, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, table: bytes = LOWER) -> tuple[np.ndarray, pa.Array]:
    """Words of all texts in order, and where each text's words start (one more entry than texts).

    Bytes are mapped through ``table`` first; null texts have no words.
    """
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    n = len(texts)
    if n == 0:
        return np.zeros(1, np.int64), pa.array([], pa.string())
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + n + 1]
    raw = b"" if data is None else memoryview(data)[ends[0] : ends[-1]].tobytes().translate(table)
    mapped = pa.StringArray.from_buffers(n, pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(raw))
    parts = pc.ascii_split_whitespace(mapped)
    flat = parts.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return before[parts.offsets.to_numpy()].astype(np.int64), flat.filter(real)


def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code of each word, and the distinct words (as an object array) the codes point to."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_numpy(zero_copy_only=False)


def hash_words(distinct: np.ndarray) -> np.ndarray:
    """Stable 64-bit hash of each distinct word."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct.astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def row_of(starts: np.ndarray) -> np.ndarray:
    """Row number of every element, for rows that start at ``starts`` (with a final end)."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def list_array(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """A list column whose row ``i`` holds ``values[starts[i]:starts[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))

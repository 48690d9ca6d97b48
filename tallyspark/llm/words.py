"""Words and word shingles of whole text columns as 64-bit hashes, computed with array operations.

A word is a run of bytes other than ASCII white space. The functions read an Arrow string
column's UTF-8 buffer directly, so a batch of documents costs a few passes over its bytes
and no Python object per word. Hashes depend only on the word, never on the batch, so they
can be compared between tasks and runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the row boundaries within them. NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or rows[-1] == rows[0]:
        return np.zeros(0, dtype=np.uint8), rows - rows[0]
    return np.frombuffer(data, dtype=np.uint8)[rows[0]:rows[-1]], rows - rows[0]


def powers(count: int, base: np.uint64) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    if count:
        steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def scales(reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for ``reach`` bytes.

    They are made where they are needed. Functions go to the tasks together with the module values
    they use, so tables kept in this module would travel with each of them.
    """
    return powers(reach + 1, _BASE), powers(reach + 1, _INVERSE)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span; spans are in order and may overlap, ends not decreasing."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    usual = scales(min(CHUNK, len(data)))
    at = 0
    while at < len(starts):
        low = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, low + CHUNK, side="right")))
        high = int(ends[until - 1])
        up, down = usual if high - low <= CHUNK else scales(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * up[:high - low], out=sums[1:])
        s, e = starts[at:until] - low, ends[at:until] - low
        hashes[at:until] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        at = until
    return mix(hashes)


def word_spans(data: np.ndarray, rows: np.ndarray,
               between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's boundaries in the list of words.

    ``between`` marks the byte values that separate words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    word = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[rows] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


def word_hashes(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the column, and each row's boundaries. ``fold_case`` lower-cases A to Z."""
    data, rows = utf8(column)
    starts, ends, bounds = word_spans(data, rows)
    return hash_spans(data, starts, ends, FOLDED_VALUES if fold_case else BYTE_VALUES), bounds


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(width):
        total = total * _BASE + hashes[place:place + count]
    return mix(total + np.uint64(width))


def slices(batch, rows: int = 500):
    """Parts of an Arrow array or batch, so that working arrays stay small."""
    for low in range(0, len(batch), rows):
        yield batch.slice(low, rows)


def shingle_sets(column: pa.Array, width: int):
    """Yield each row's sorted distinct shingle hashes.

    A row with fewer words than ``width`` has its whole word sequence as one shingle; a row
    without words has none.
    """
    for part in slices(column):
        hashes, bounds = word_hashes(part)
        runs = combine(hashes, width)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= width:
                yield distinct(runs[start:end - width + 1])
            elif end > start:
                yield combine(hashes[start:end], end - start)
            else:
                yield runs[:0]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values."""
    sums = np.r_[np.zeros(1, dtype=np.result_type(values, np.int64)), np.cumsum(values)]
    return sums[bounds[1:]] - sums[bounds[:-1]]


def distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    keep = np.ones(len(ordered), dtype=bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    return ordered[keep]


def shared_count(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values in both of two sorted distinct arrays."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def columns(*arrays, names: list[str]) -> pa.RecordBatch:
    """A record batch from numpy arrays; unsigned hashes become signed longs of the same bits."""
    held = [a.view(np.int64) if isinstance(a, np.ndarray) and a.dtype == np.uint64 else a for a in arrays]
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in held], names=names)

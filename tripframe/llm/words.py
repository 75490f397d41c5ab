"""Word and shingle hashes of Arrow text columns.

A word is a run of bytes other than blank, tab, newline, vertical tab, form
feed and carriage return.  Texts are hashed straight from their UTF-8 buffer,
a block at a time, so memory beyond the result stays the same for one very
long text as for many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_GAP = "[ \\t-\\r]+"

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII character that is neither letter nor digit.
_MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODE = _CODE.copy()
_LOWER_CODE[65:91] = _CODE[97:123]


def word_array(text: Column) -> Column:
    """The words of a text as an array column; null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Number of words of each text; null has none."""
    data, offsets = text_buffer(column)
    counts = np.zeros(len(offsets) - 1, np.int64)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        word = ~_SPACE[data[start:end]]
        counts[i] = np.count_nonzero(word[1:] & ~word[:-1]) + word[:1].sum()
    return counts


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(column: pa.Array | pa.ChunkedArray, lower: bool = True, marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more at the end).

    ``lower`` folds A-Z to a-z first; without ``marks``, ASCII punctuation
    separates words as white space does.
    """
    data, offsets = text_buffer(column)
    codes, gaps = _LOWER_CODE if lower else _CODE, _SPACE if marks else _MARKS
    hashes, starts = [], []
    lo, size = 0, _BLOCK
    up = down = np.zeros(0, np.uint64)
    while lo < len(data):
        hi = min(lo + size, len(data))
        part = data[lo:hi]
        space = gaps[part]
        if hi < len(data):
            # End the block after its last blank or text, so that no word is cut.
            blanks = np.flatnonzero(space)
            edge = int(offsets[np.searchsorted(offsets, hi, "right") - 1])
            hi = max(edge, lo + int(blanks[-1]) + 1 if len(blanks) else lo)
            if hi == lo:
                size *= 2
                continue
            part, space = part[: hi - lo], space[: hi - lo]
        n = hi - lo
        if len(up) < n:
            up, down = _powers(_BASE, n), _powers(_INVERSE, n)
        first = np.zeros(n + 1, dtype=bool)
        first[[0, n]] = True
        inside = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi, "right")] - lo
        first[inside] = True
        gap = np.concatenate(([True], space, [True]))
        begin = np.flatnonzero(~space & (gap[:-2] | first[:-1]))
        end = np.flatnonzero(~space & (gap[2:] | first[1:])) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes[part] * up[:n], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * down[begin]))
        starts.append(begin + lo)
        lo, size = hi, _BLOCK
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words, with each text's range in them.

    Returns ``(hashes, begin, end)``.  A text of fewer words, but at least one,
    has a single shingle made of all its words.
    """
    weights = _powers(_BASE, size + 1)[1:]
    count = np.diff(first)
    n = max(0, len(words) - size + 1)
    whole = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        whole += words[j : j + n] * weights[j]
    short = np.flatnonzero((count > 0) & (count < size))
    extra = np.array([(words[first[i] : first[i + 1]] * weights[: count[i]]).sum(dtype=np.uint64) + np.uint64(count[i]) for i in short], dtype=np.uint64)
    begin = first[:-1].copy()
    end = np.maximum(first[1:] - size + 1, begin)
    begin[short] = n + np.arange(len(short))
    end[short] = begin[short] + 1
    return mix(np.concatenate((whole, extra))), begin, end

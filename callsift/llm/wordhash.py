"""Vectorised 64-bit hashes of the words in Arrow batches of texts.

A word is a run of bytes other than the six ASCII white-space characters (space, tab,
line feed, vertical tab, form feed, carriage return). All words of a batch are hashed
with a few numpy passes over its bytes instead of one Python call per word.

Two different words share a hash with a probability of about 2^-64, so counts and sets
of hashes stand in for those of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[:1] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_EXACT = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_EXACT[_SPACE] = 0
ALL_BYTES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWER: list[np.ndarray] = []  # powers of the base and of its inverse, made at first use


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary (or string) column end to end, and each row's offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which words begin; a word never crosses from one row to the next."""
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = ~space[rows]
    return np.flatnonzero(begins)


def segment_hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to the next; bytes that ``table`` maps to 0 at a segment's end don't count."""
    if not _POWER:
        _POWER.extend((_powers(_CHUNK, _BASE), _powers(_CHUNK, _INVERSE)))
    out, first, edges = np.empty(len(starts), dtype=_U), 0, np.append(starts, len(data))
    while first < len(starts):
        begin = edges[first]
        last = max(first + 1, int(np.searchsorted(edges, begin + _CHUNK, side="right")) - 1)
        size = int(edges[last] - begin)
        power, inverse = _POWER if size <= _CHUNK else (_powers(size, _BASE), _powers(size, _INVERSE))
        local = starts[first:last] - begin
        sums = np.add.reduceat(table[data[begin : begin + size]] * power[:size], local)
        out[first:last] = mix(sums * inverse[local])
        first = last
    return out


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each row's words begin and end among them.

    ``lower`` hashes A-Z like a-z. Row ``i`` owns ``hashes[at[i]:at[i + 1]]``.
    """
    data, offsets = text_bytes(column)
    starts = word_starts(data, offsets)
    return segment_hashes(data, starts, _LOWER if lower else _EXACT), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a row; a shorter non-empty row is one run by itself."""
    counts = np.diff(at)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(runs)))
    total = int(ends[-1])
    row = np.repeat(np.arange(len(counts)), runs)
    begin = np.arange(total) - ends[row] + at[row]
    left = at[row + 1] - begin
    padded = np.concatenate((words, np.zeros(size, dtype=_U)))
    out = np.zeros(total, dtype=_U)
    for k in range(size):
        word = padded[begin + k]
        if total and left.min() < size:
            word = np.where(k < left, word, _U(0))
        out = (out + word) * _U(_BASE + 2 * k)
    return mix(out), ends

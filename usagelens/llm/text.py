"""Vectorised helpers over Arrow text columns, shared by the operators that run in Arrow functions.

A batch of texts is seen as one array of UTF-8 bytes and the offsets of its texts. Word breaks
are ASCII, and no ASCII byte occurs inside a longer UTF-8 character, so words are found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, and tab to carriage return.
WORD_BREAKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: The same words as a regular expression for Spark and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BREAK = np.zeros(256, bool)
_BREAK[list(WORD_BREAKS)] = True
_BLOCK = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD1342543DE82EF95 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that similar inputs give unrelated outputs."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _byte_values(fold: bool) -> np.ndarray:
    codes = np.arange(1, 257, dtype=_U)
    if fold:
        codes[65:91] = codes[97:123]
    return mix(codes * _U(_BASE))


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, _U)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers(_BASE)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def by_bytes(batches: Iterable[pa.RecordBatch], column: str = "text",
             limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``limit`` bytes.

    A longer text comes alone. Work space then follows the limit or the longest text, however
    the rows arrive.
    """
    for batch in batches:
        _, at = utf8(batch.column(column))
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(at, at[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(batch))
            yield batch.slice(first, last - first)
            first = last


class Words(NamedTuple):
    """Words of a batch of texts: byte ranges, 64-bit hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1] - 1


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> Words:
    """Find and hash the words of each text; ``fold`` reads A-Z as a-z."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, _U), np.zeros(len(offsets), np.int64))
    inside = ~_BREAK[data]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    is_first = inside.copy()
    is_first[1:] &= ~inside[:-1]
    is_first[heads] = inside[heads]
    is_last = inside
    tails = heads[heads > 0] - 1
    at_tails = inside[tails]
    is_last = inside.copy()
    is_last[:-1] &= ~inside[1:]
    is_last[tails] = at_tails
    starts, ends = np.flatnonzero(is_first), np.flatnonzero(is_last) + 1
    hashes = np.empty(len(starts), _U)
    values, k = _VALUES[fold], 0
    while k < len(starts):
        upto = int(np.searchsorted(starts, starts[k] + _BLOCK))
        low, high = starts[k], ends[upto - 1]
        up, down = _POWERS.upto(int(high - low) + 1)
        sums = np.zeros(high - low + 1, _U)
        np.cumsum(values[data[low:high]] * up[:-1], out=sums[1:])
        a, b = starts[k:upto] - low, ends[k:upto] - low
        hashes[k:upto] = mix((sums[b] - sums[a]) * down[a])
        k = upto
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive values, built from halves of doubling length."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    out, have, block, width = None, 0, hashes, 1
    while True:
        factor = _U(pow(_WINDOW_BASE, width, 1 << 64))
        if size & width:
            out = block if out is None else out[:len(block) - have] * factor + block[have:]
            have += width
        if have == size:
            return mix(out[:n])
        block = block[:-width] * factor + block[width:]
        width *= 2

"""Texts cut where no token of a subword tokenizer can cross, and equal pieces found once.

Byte-pair tokenizers are slow on long texts and repeat the same work for common words. Cutting a
text before white space that follows a visible character changes no token, as long as tokens
carry white space only at their front. The pieces of a batch are then dictionary-encoded, so the
tokenizer sees each distinct piece once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from .text import utf8


def _members(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


_LETTERS = _members(bytes([*range(65, 91), *range(97, 123)]))


class Pieces(NamedTuple):
    """Text i consists of ``distinct[code]`` for codes ``first[i]`` to ``first[i + 1] - 1``."""

    distinct: pa.Array
    codes: np.ndarray
    first: np.ndarray


def cut(column: pa.Array, before: bytes, after_letters: bytes = b"") -> Pieces:
    """Cut each text before any byte of ``before`` that follows a visible character.

    It is also cut before any byte of ``after_letters`` that follows an ASCII letter, for
    tokenizers that never join the two.

    Characters that may themselves count as white space (or as its visible stand-in) are no safe
    left neighbour: control characters, those of two bytes up to U+00A0 and those of three bytes
    that start with E1, E2 or E3. Pieces get longer there; tokens stay the same.
    """
    data, at = utf8(column)
    if not len(data):
        return Pieces(pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(len(at), np.int64))
    cuts = np.flatnonzero(_members(before)[data])
    cuts = cuts[cuts > 0]
    left = data[cuts - 1]
    safe = (left > 0x20) & (left != 0x7F)
    wide = np.flatnonzero(left >= 0x80)
    second = data[np.maximum(cuts[wide] - 2, 0)]
    third = data[np.maximum(cuts[wide] - 3, 0)]
    safe[wide] = ~((second == 0xC2) | ((second >= 0x80) & (second < 0xC0)
                                       & (third >= 0xE1) & (third <= 0xE3)))
    heads = at[:-1][at[:-1] < at[1:]]
    marks = np.zeros(len(data) + 1, bool)
    marks[cuts[safe]] = True
    marks[heads] = True
    if after_letters:
        marks[1:-1] |= _members(after_letters)[data[1:]] & _LETTERS[data[:-1]]
    bounds = np.append(np.flatnonzero(marks[:-1]), len(data))
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    coded = pieces.dictionary_encode()
    return Pieces(coded.dictionary, coded.indices.to_numpy().astype(np.int64),
                  np.searchsorted(bounds[:-1], at))


def ids_of(pieces: Pieces, own: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row and the offset of each text's first id.

    ``own`` holds the ids of each distinct piece as little-endian unsigned 32-bit numbers.
    """
    size = np.fromiter(map(len, own), np.int64, len(own)) // 4
    n = size[pieces.codes]
    ends = np.cumsum(n)
    source = np.repeat((np.cumsum(size) - size)[pieces.codes] - (ends - n), n) + np.arange(n.sum())
    return np.frombuffer(b"".join(own), "<u4")[source], np.concatenate([[0], ends])[pieces.first]


class Remembered:
    """Ids of the pieces that a task has met, forgotten all at once when they fill ``limit`` bytes.

    Keep one for each task, so that a reused Python worker doesn't carry it on.
    """

    #: Bytes that an entry takes besides its piece and its ids.
    _ENTRY = 180

    def __init__(self, limit: int = 96 << 20) -> None:
        self.limit, self.size, self.known = limit, 0, {}

    def ids(self, pieces: list[str], encode: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """The ids of each of ``pieces``; ``encode`` gives those of new ones."""
        new = [piece for piece in pieces if piece not in self.known]
        for piece, own in zip(new, encode(new), strict=True):
            self.known[piece] = own
            self.size += len(piece) + len(own) + self._ENTRY
        found = [self.known[piece] for piece in pieces]
        if self.size > self.limit:
            self.known, self.size = {}, 0
        return found

"""Byte-level BPE with a queue of merges in buckets by rank, and its inverse.

A text is split by ``SPLIT``, and each match is merged on its own: of all neighbouring tokens whose
joined bytes have a rank, the pair of the lowest rank merges first, the leftmost of equal ones.
Tokens form a linked list over the bytes. Pairs wait in one bucket per rank, and a tree of bitmaps
marks the buckets that hold some, so the next rank is found by the lowest set bit of a few words.
A pair that a merge has changed stays in its bucket and is skipped when its turn comes. The work
thus grows with the length of a match, not with its square, however long it is.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import Remembered, cut, ids_of
from .shipping import importable
from .text import WORD_BREAKS, by_bytes, utf8

#: What is merged separately: contractions, letters, digits, other marks, and white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Marks that a match never holds behind a letter.
_MARKS = b",.;:!?"
_NONE = -1
#: Bytes from which a match's list is kept in compact arrays.
_LONG = 4096


class BytePairs:
    """A vocabulary of byte strings, whose ranks are both their ids and the order of merges."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.split = regex.compile(SPLIT)
        tokens = [b""] * (max(ranks.values()) + 1)
        self.buckets = [[] for _ in tokens]
        self.marked = [0] * (len(tokens) // 256 + 1)  # a bit for each bucket that holds places
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def merged(self, match: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(match)
        if whole is not None:
            return [whole]
        rank_of, buckets, marked, n = self.ranks.get, self.buckets, self.marked, len(match)
        column = list if n < _LONG else partial(array, "q")
        after = column(range(1, n + 1))  # where the token behind the one at a place begins
        before = column(range(-1, n - 1))
        pair = column([_NONE]) * n  # the rank that a token would have with the next one
        top = 0  # a bit for each word of ``marked`` that has bits
        new = [(i, i + 2) for i in range(n - 1)] if n < _LONG else zip(range(n - 1), range(2, n + 1))
        while True:
            for i, end in new:
                rank = pair[i] = rank_of(match[i:end], _NONE)
                if rank != _NONE:
                    heappush(buckets[rank], i)
                    marked[rank >> 8] |= 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
            if not top:
                break
            word = (top & -top).bit_length() - 1
            bits = marked[word]
            rank = (word << 8) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                marked[word] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            new = ()
            if pair[i] == rank:
                gone = after[i]
                end = after[i] = after[gone]
                pair[gone] = pair[i] = _NONE
                left = before[i]
                if end < n:
                    before[end] = i
                    new = ((i, after[end]), (left, end)) if left >= 0 else ((i, after[end]),)
                elif left >= 0:
                    new = ((left, end),)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[match[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        ids = array("I")
        for match in self.split.findall(text):
            ids.extend(self.merged(match.encode()))
        return ids.tobytes()

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, in a row, and how many come before each id."""
        n = self.sizes[ids]
        ends = np.cumsum(n)
        source = np.repeat(self.begins[ids] - (ends - n), n) + np.arange(n.sum())
        return self.data[source], np.concatenate([[0], ends])


@lru_cache(maxsize=1)
def load(path: str) -> BytePairs:
    """The vocabulary of a file that has a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encoded(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """The token ids of each text: its id, ``n_tokens`` and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit numbers. Strings that other tokenizers treat
    as special are ordinary text. Every row gives one row; a null or empty text has no ids. The
    rank file is read on each worker. Letters are those that the ``regex`` package knows, which may
    include some of a newer Unicode version than another library's.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, remembered = load(ranks_path), Remembered()
        for batch in by_bytes(batches):
            pieces = cut(batch.column("text"), WORD_BREAKS, _MARKS)
            ids, first = ids_of(pieces, remembered.ids(
                pieces.distinct.to_pylist(), lambda new: map(vocabulary.encode, new)))
            raw = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch),
                [None, pa.py_buffer(4 * first), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(first)), raw.cast(pa.binary())],
                ["id", "n_tokens", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return importable(rows).mapInArrow(encode, f"id {kind}, n_tokens long, ids binary") \
        .withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that its column ``ids`` stands for, instead of it.

    ``ids`` is as ``encoded`` returns it. Bytes need not be text, since ids may cut a character.
    """
    kept = [name for name in tokens.columns if name != "ids"]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(ranks_path)
        for batch in by_bytes(batches, "ids"):
            raw, at = utf8(batch.column("ids"))
            data, places = vocabulary.decode(np.frombuffer(raw.tobytes(), "<u4"))
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(places[at // 4]), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), texts.cast(pa.binary())], [*kept, "decoded"])

    fields = ", ".join(f"`{name}` {tokens.schema[name].dataType.simpleString()}" for name in kept)
    return importable(tokens).mapInArrow(decode, f"{fields}, decoded binary")

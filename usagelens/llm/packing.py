"""Best-two-fit packing of tokenized documents into training sequences.

Documents become token ids with an end token, and only those longer than a sequence are cut. The
pieces are dealt over shards, and each shard packs its own: a sequence is filled greedily with
the longest piece that fits; then its smallest piece gives way to two unpacked pieces if these
fill the widened gap better. Only lengths matter, so a shard keeps a stack of rows per length and
the choice costs the same however many rows there are. A shard leaves at most one sequence
that lacks pieces to fill it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .pieces import Remembered, cut, ids_of
from .shipping import importable
from .staging import staged
from .text import WORD_BREAKS, by_bytes

_AT_ONCE = 50
#: Marks that the tokenizer never joins to the letters before them.
_MARKS = b",.;:!?"


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _encode(pieces: list[str], tokenizer: Tokenizer) -> Iterator[bytes]:
    """The ids of each piece, many encoded in one call."""
    groups = [pieces[i:i + _AT_ONCE] for i in range(0, len(pieces), _AT_ONCE)]
    for group, encoded in zip(groups, tokenizer.encode_batch(
            groups, is_pretokenized=True, add_special_tokens=False), strict=True):
        raw = np.array(encoded.ids, "<u4").tobytes()
        at = 0
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(group))
        for upto in (4 * np.cumsum(sizes)).tolist():
            yield raw[at:upto]
            at = upto


def token_ids(texts: pa.Array, tokenizer_path: str,
              remembered: Remembered | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a batch of texts, as the byte-level tokenizer gives them for whole texts.

    Returns all ids in a row and the offset of each text's first id. Pieces that ``remembered``
    holds are not encoded again. Special strings inside texts become their special ids, the
    tokenizer's default.
    """
    tokenizer = _tokenizer(tokenizer_path)
    pieces = cut(texts, WORD_BREAKS, _MARKS)
    return ids_of(pieces, (remembered or Remembered()).ids(
        pieces.distinct.to_pylist(), lambda new: _encode(new, tokenizer)))


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int,
                 with_ids: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's token ids and end token as pieces of at most ``length`` tokens.

    Returns the id, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers), with ``with_ids`` also
    the ``ids`` in binary, two bytes each where all of a piece fit, else four. Only a longer document has several pieces; its first takes the remainder. A null
    or empty text is one piece that holds the end token.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = Remembered()
        for batch in by_bytes(batches, limit=8 << 20):
            ids, first = token_ids(batch.column("text"), tokenizer_path, remembered)
            row, piece, start, size, crc, own = [], [], [], [], [], []
            for i in range(len(batch)):
                doc = np.append(ids[first[i]:first[i + 1]], np.uint32(end_id)).astype("<u4")
                at, upto = 0, (len(doc) - 1) % length + 1
                for k in range(-(-len(doc) // length)):
                    part = doc[at:upto]
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    size.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
                    if with_ids:
                        own.append(part.astype("<u2" if part.max() < 1 << 16 else "<u4").tobytes())
                    at, upto = upto, upto + length
            columns = [batch.column("id").take(pa.array(row, pa.int64())),
                       pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(size, pa.int64()), pa.array(crc, pa.int64())]
            if with_ids:
                columns.append(pa.array(own, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return importable(rows).mapInArrow(encode, f"id {kind}, piece int, start long, length long, "
                                   "ids_crc32 long" + ", ids binary" * with_ids)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` (1 to ``capacity``) into bins; returns each row's bin and place there."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    top = np.cumsum(left).tolist()
    there = sum(1 << size for size, count in enumerate(left) if count)
    upto = [(2 << size) - 1 for size in range(capacity + 1)]
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(size: int) -> None:
        nonlocal there
        left[size] -= 1
        if not left[size]:
            there ^= 1 << size

    number = 0
    while there:
        gap, content = capacity, []
        while gap and (size := (there & upto[gap]).bit_length() - 1) > 0:
            take(size)
            content.append(size)
            gap -= size
        if gap and there and len(content) > 1:
            smallest, best, pair = content[-1], content[-1], None
            room = gap + smallest
            high = (there & upto[room - 1]).bit_length() - 1
            while high > 0 and 2 * high > best and best < room:
                low = (there & upto[min(high, room - high)]).bit_length() - 1
                if low == high and left[high] < 2:
                    low = (there & upto[high - 1]).bit_length() - 1
                if low > 0 and high + low > best:
                    best, pair = high + low, (high, low)
                high = (there & upto[high - 1]).bit_length() - 1
            if pair:
                content.pop()
                if not left[smallest]:
                    there |= 1 << smallest
                left[smallest] += 1
                for size in pair:
                    take(size)
                    content.append(size)
        # The rows of one length are handed out from the end of its stack.
        at = 0
        for size in content:
            top[size] -= 1
            row = order[top[size]]
            bins[row], places[row] = number, at
            at += size
        number += 1
    return bins, places


def _id_lists(ids: pa.ChunkedArray, lengths: np.ndarray) -> pa.Array:
    """The binary ids of pieces as lists of numbers."""
    own = [np.frombuffer(raw, f"<u{len(raw) // n}") for raw, n in
           zip(ids.to_pylist(), lengths.tolist(), strict=True)]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate(own).astype(np.int32)))


def pack(pieces: DataFrame, capacity: int, shard_rows: int = 40_000,
         shard_ids: int = 1_000_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``capacity``.

    ``pieces`` must give the same rows each time it is read, as a written table does. Rows are
    dealt over shards of about ``shard_rows`` by their position, so equal rows spread too. Where
    they carry their ``ids``, a shard has about ``shard_ids`` of these at most, and the result has them
    as lists of numbers.
    """
    shards = -(-pieces.count() // shard_rows) or 1
    if "ids" in pieces.columns:
        total = pieces.agg(F.sum("length").alias("n")).first()["n"] or 0
        shards = max(shards, -(-total // shard_ids))
    numbered = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))

    def fill(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        bins, offsets = best_two_fit(lengths, capacity)
        if "ids" in rows.column_names:
            rows = rows.set_column(rows.column_names.index("ids"), "ids",
                                   _id_lists(rows["ids"], lengths))
        base = rows["shard"][0].as_py() << 32
        return rows.drop_columns("shard").append_column("sequence_id", pa.array(base + bins)) \
            .append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {'array<int>' if f.name == 'ids' else f.dataType.simpleString()}"
                       for f in pieces.schema)
    return importable(numbered).groupBy("shard").applyInArrow(
        fill, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                     with_ids: bool = False, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` and place every piece in a sequence of at most ``length`` tokens.

    Returns the columns of ``token_pieces`` with ``sequence_id`` (any number) and ``offset``
    (the piece's place in its sequence, without gaps from 0). Rows with equal ids are packed as
    documents of their own; an empty table gives no rows.
    """
    pieces = staged(token_pieces(docs, tokenizer_path, length, end_id, with_ids, id_col,
                                 text_col), "token-pieces")
    return pack(pieces, length).withColumnRenamed("id", id_col)

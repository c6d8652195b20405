"""Token counts of whole texts under a SentencePiece model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import cut
from .shipping import importable
from .text import by_bytes, utf8

_SPACE = "▁"


@lru_cache(maxsize=2)
def _model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The model, and whether texts may be cut before a space.

    They may if the model adds one space in front of a text, keeps all others, and has no piece
    with a space behind another character. The first two are seen from what it makes of samples.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    plain = all(_SPACE not in name.lstrip(_SPACE) for name in names)
    joined = "".join(model.encode("a  b", out_type=str))
    return model, plain and joined == f"{_SPACE}a{_SPACE * 2}b"


def count_tokens(texts: pa.Array, model_path: str) -> np.ndarray:
    """Tokens of each text, without begin, end or padding tokens; a null text has none."""
    model, cuttable = _model(model_path)

    def lengths(parts: list[str]) -> np.ndarray:
        return np.fromiter(map(len, model.encode(parts, num_threads=1)), np.int64, len(parts))

    if not cuttable:
        return lengths(texts.fill_null("").to_pylist())
    pieces = cut(texts, b" ")
    if not len(pieces.codes):
        return np.zeros(len(texts), np.int64)
    distinct = pieces.distinct.to_pylist()
    # The model puts a space in front, which is the one a later piece begins with.
    sizes = lengths([piece.removeprefix(" ") for piece in distinct])
    alone = [i for i, piece in enumerate(distinct) if piece == " "]
    sizes[alone] = len(model.encode("a ")) - len(model.encode("a"))
    found = sizes[pieces.codes]
    data, at = utf8(texts)
    heads = pieces.first[:-1][at[:-1] < at[1:]]
    spaced = heads[data[at[:-1][at[:-1] < at[1:]]] == 0x20]
    if len(spaced):  # a text's own first space comes on top of the one that the model adds
        found[spaced] = lengths([distinct[code] for code in pieces.codes[spaced]])
    sums = np.concatenate([[0], np.cumsum(found)])
    return sums[pieces.first[1:]] - sums[pieces.first[:-1]]


def token_counts(docs: DataFrame, model_path: str, context: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, UTF-8 bytes, tokens, and whether they exceed ``context``.

    Lengths alone leave the Arrow function. Batches are balanced by bytes, and texts are cut at
    boundaries that no token crosses. Every row gives one row, repeated ids included; a null or
    empty text has no bytes and no tokens. ``model_path`` is read on each worker.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            texts = batch.column("text")
            _, at = utf8(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(at)),
                 pa.array(count_tokens(texts, model_path))], ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    counted = importable(rows).mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > context).alias("over_limit"))

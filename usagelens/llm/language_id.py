"""Language identification with string kernels.

Two texts are alike by the n-grams that occur in both: the blended-spectrum presence kernel counts
the common n-grams of one to three bytes, whatever their frequency, and divides by the geometric
mean of both texts' numbers. Kernel ridge regression learns one function per language against the
rest. With the Nystrom method the functions are sums over a bounded set of landmark texts, so
training needs one small matrix, and since the kernel is a product of presence vectors, the
landmarks fold into one weight per n-gram and language. A batch of texts is then scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .shipping import importable
from .text import by_bytes, utf8

#: Texts of a language that are learned from, and landmarks among these.
TEXTS, LANDMARKS = 300, 60
#: The same for all languages together. Many languages share them evenly, which bounds the memory.
ALL_TEXTS, ALL_LANDMARKS = 12_000, 1_200
#: N-grams of the landmarks that count, the most common ones first.
GRAMS = 20_000
RIDGE = 1e-2
UNKNOWN = "und"

_SPACE = 32
_FOLD = np.arange(256, dtype=np.int32)
_FOLD[:128] = _SPACE
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_ROWS = 256


class Model(NamedTuple):
    """Languages, known n-grams (sorted codes), and a weight for each n-gram and language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def gram_codes(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the n-grams that lie inside one text: their texts and codes.

    A-Z read as a-z and other ASCII characters as spaces. No folded byte is zero, so codes of
    different lengths differ.
    """
    code, folded = np.zeros(len(data), np.int32), _FOLD[data]
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    for n in range(3):
        if len(data) <= n:
            return
        code = code[:len(data) - n] | folded[n:] << 8 * n
        inside = text[:len(code)] == text[n:]
        yield text[:len(code)][inside], code[inside]


def _present(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The distinct n-grams of each text."""
    pairs = [t.astype(np.int64) << 24 | c for t, c in gram_codes(*utf8(batch.column("text")))]
    found = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
    cuts = np.searchsorted(found, np.arange(1, len(batch)) << 24)
    return [x.astype(np.int32) & 0xFFFFFF for x in np.split(found, cuts)]


def train(labelled: DataFrame, texts: int = TEXTS, landmarks: int = LANDMARKS,
          text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from at most ``texts`` rows of each language that ``labelled`` names.

    The rows are drawn at random with a fixed seed. Their n-grams, not their texts, come to the
    driver. Every language is learned; where there are many, fewer texts of each (``ALL_TEXTS``).
    Repeated rows count as often as they are drawn, and equal scores go to the first language by
    name.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    texts = min(texts, max(ALL_TEXTS // max(len(counts), 1), 1))
    drawn = rows.sampleBy("lang", {k: min(1.0, 1.3 * texts / n) for k, n in counts.items()}, 7)

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(_present(batch), pa.list_(pa.int32()))],
                ["lang", "grams"])

    found = importable(drawn).mapInArrow(grams, "lang string, grams array<int>").toArrow()
    by_lang: dict[str, list[np.ndarray]] = {}
    for lang, own in zip(found["lang"].to_pylist(), found["grams"], strict=True):
        by_lang.setdefault(lang, []).append(own.values.to_numpy())
    return fit({k: v[:texts] for k, v in sorted(by_lang.items())}, landmarks)


def fit(texts: dict[str, list[np.ndarray]], landmarks: int = LANDMARKS) -> Model:
    """Ridge regression on the Nystrom features of texts given as sets of n-grams."""
    languages = list(texts)
    landmarks = min(landmarks, max(ALL_LANDMARKS // max(len(languages), 1), 1))
    marks = [x for own in texts.values() for x in own[:landmarks] if len(x)]
    if not marks:
        return Model([], np.zeros(0, np.int32), np.zeros((0, 0), np.float32))
    codes, times = np.unique(np.concatenate(marks), return_counts=True)
    codes = np.sort(codes[np.argsort(-times, kind="stable")[:GRAMS]])

    def unit(sets: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sets), len(codes)), np.float32)
        for row, found in zip(out, sets, strict=True):
            row[np.isin(codes, found, assume_unique=True)] = 1
        return out / np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))

    mark = unit(marks)
    values, vectors = np.linalg.eigh((mark @ mark.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    root = vectors[:, solid] / np.sqrt(values[solid])
    gram, target = 0.0, 0.0
    for k, own in enumerate(texts.values()):
        features = (unit(own) @ mark.T) @ root
        sides = np.full((len(own), len(languages)), -1.0)
        sides[:, k] = 1
        # Each language counts the same, however many texts it has.
        gram = gram + features.T @ features / len(own)
        target = target + features.T @ sides / len(own)
    solved = np.linalg.solve(gram + RIDGE * np.eye(len(gram)) / len(marks), target)
    return Model(languages, codes, (mark.T @ (root @ solved)).astype(np.float32))


def scores(texts: pa.Array, model: Model, known: np.ndarray) -> np.ndarray:
    """The value of each language's function for each text, near 1 for its language.

    ``known`` maps each code to its n-gram's place in the model, or to -1.
    """
    data, at = utf8(texts)
    out = np.zeros((len(texts), len(model.languages)), np.float32)
    for low in range(0, len(texts), _ROWS):
        high = min(low + _ROWS, len(texts))
        present = np.zeros((high - low, len(model.grams)), bool)
        for text, code in gram_codes(data[at[low]:at[high]], at[low:high + 1] - at[low]):
            place = known[code]
            found = place >= 0
            present[text[found], place[found]] = True
        size = np.sqrt(np.maximum(present.sum(1), 1))
        out[low:high] = (present.astype(np.float32) @ model.weights) / size[:, None]
    return out


def identify_languages(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the rows of ``docs``.

    Whole texts are read, and nothing but the text decides. A text that is null or has no letter
    gets ``und`` and 0, as do all if the model knows no language. Columns of these names are
    replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    kept = docs.select(names)
    if not model.languages:
        return kept.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.full(1 << 24, -1, np.int16)
        known[model.grams] = np.arange(len(model.grams))
        for batch in by_bytes(batches, text_col):
            found = scores(batch.column(text_col), model, known)
            best = found.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.languages).take(pa.array(best)),
                 pa.array(np.clip(found.max(1), 0, 1).astype(np.float64))],
                [*names, "lang_pred", "score"])

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return importable(kept).mapInArrow(predict, schema).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("score")).otherwise(0.0)})

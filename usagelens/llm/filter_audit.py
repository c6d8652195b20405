"""How text filters interact: what each removes alone, behind others, and in every order.

A document survives a set of filters if it fails none of them. Five filters have 32 sets, so one
32-bit word per document says which sets it survives: bit ``s`` stands for the set whose members
are the bits of ``s``. How often each bit is set, over the words of a part of the corpus, answers
every question about orders: a step removes the survivors of the filters before it less those of
the filters up to it. Documents are read once, however many orders are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shipping import importable
from .staging import staged
from .text import by_bytes, mix, utf8, words

#: Too few words, too many repeated words, too many capitals, symbols, and an earlier equal text.
FILTERS = "ABCDE"
_EQUAL_TEXT = FILTERS.index("E")
_SETS = np.arange(1 << len(FILTERS), dtype=np.uint32)
#: The word of a document by the set of filters that it fails.
_WORDS = np.array([np.bitwise_or.reduce(np.uint32(1) << _SETS[_SETS & failed == 0])
                   for failed in _SETS], np.uint32)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True


def positional_popcount(found: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words ``found`` have each bit set.

    Three words are added at all positions at once: the parity keeps their weight, and the majority
    carries to the next one. Only the last two words of each weight are read bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(found):
        carried = [found[:0]]
        while len(found) > 2:
            n = len(found) // 3
            a, b, c = found[:n], found[n:2 * n], found[2 * n:3 * n]
            odd = a ^ b
            carried.append(a & b | odd & c)
            found = np.concatenate([odd ^ c, found[3 * n:]])
        counts += weight * (found[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, np.int64)
        found, weight = np.concatenate(carried), 2 * weight
    return counts


def failed_filters(texts: pa.Array) -> np.ndarray:
    """The set of filters A to D that each text fails by itself, as bits."""
    data, at = utf8(texts)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[at])

    found = words(data, at)
    n_words = np.diff(found.first)
    text = np.repeat(np.arange(len(texts)), n_words)
    _, once = np.unique(found.hashes ^ mix(text.astype(np.uint64) + np.uint64(1)),
                        return_index=True)
    distinct = np.bincount(text[once], minlength=len(texts))
    failures = [n_words < 100, 100 * distinct < 80 * n_words,
                100 * per_text((data >= 65) & (data <= 90)) > 10 * per_text(data & 0xC0 != 0x80),
                per_text(_SYMBOL[data]) > 0]
    return sum(failed.astype(np.int32) << i for i, failed in enumerate(failures))


def judged(docs: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id``, ``part`` and ``failed``, the set of failed filters, for every row of ``docs``.

    A null text is empty and equals other empty texts; a null part is the empty string. The
    smallest id of equal texts passes the last filter, on each row that has it; so does a row
    without an id. Documents are read once and leave about 50 bytes each; no list of equal
    texts is built, however many there are.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            texts = batch.column("text")
            data, at = utf8(texts)
            raw = memoryview(data)
            digests = [hashlib.sha256(raw[i:k]).digest() for i, k in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array(failed_filters(texts)),
                 pa.array(digests, pa.binary())], ["id", "part", "failed", "digest"])

    kind = rows.schema["id"].dataType.simpleString()
    alone = staged(importable(rows).mapInArrow(
        judge, f"id {kind}, part string, failed int, digest binary"), "judged-texts")
    first = alone.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    later = F.col("first").isNull() & F.col("id").isNotNull()
    return alone.join(first, ["id", "digest"], "left").select(
        "id", "part", (F.col("failed") + later.cast("int") * (1 << _EQUAL_TEXT)).alias("failed"))


def survivors(found: DataFrame) -> DataFrame:
    """Per ``part`` and set of ``filters``: how many documents survive it, and how many of these
    are ``good`` and ``toxic``.

    ``found`` has a row per document: ``part``, ``failed`` and the booleans ``good`` and ``toxic``.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("part").dictionary_encode()
            order = np.argsort(coded.indices.to_numpy(), kind="stable")
            own = _WORDS[batch.column("failed").to_numpy()[order]]
            good = batch.column("good").to_numpy(zero_copy_only=False)[order]
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[order]
            ends = np.cumsum(np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary)))
            counts = [(positional_popcount(own[i:k]), positional_popcount(own[i:k][good[i:k]]),
                       positional_popcount(own[i:k][toxic[i:k]]))
                      for i, k in zip([0, *ends], ends)]
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [coded.dictionary.take(pa.array(np.repeat(np.arange(len(ends)), len(_SETS)))),
                     pa.array(np.tile(_SETS.astype(np.int32), len(ends))),
                     *(pa.array(np.concatenate(column)) for column in zip(*counts))], names)

    names = ["part", "filters", "kept", "good", "toxic"]
    counted = importable(found.select("part", "failed", "good", "toxic")).mapInArrow(
        count, "part string, filters int, kept long, good long, toxic long")
    return counted.groupBy("part", "filters").agg(*(F.sum(c).alias(c) for c in names[2:]))


def order_steps(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters in one part, from its ``survivors``."""
    counts = counts.sort_values("filters")
    kept, good, toxic = (counts[c].to_numpy() for c in ("kept", "good", "toxic"))
    everything, n = len(_SETS) - 1, len(FILTERS)
    shapley = []
    for i in range(n):
        before = [s for s in range(len(_SETS)) if not s >> i & 1]
        shapley.append(sum(
            factorial(s.bit_count()) * factorial(n - 1 - s.bit_count())
            * int(kept[s] - kept[s | 1 << i]) for s in before))
    rows = []
    for order in permutations(range(n)):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            own, after = 1 << i, before | 1 << i
            removed = kept[before] - kept[after]
            rows.append((counts["part"].iloc[0], name, step, kept[after], removed,
                         kept[0] - kept[own] - removed, kept[everything ^ own] - kept[everything],
                         good[before] - good[after], toxic[before] - toxic[after], shapley[i]))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant",
                                       "unique_fails", "good_lost", "toxic_lost", "shapley"])


def filter_audit(docs: DataFrame, labels: DataFrame, part_col: str = "lang",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What each filter removes at each step of all 120 orders, per part of ``docs``.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step and ``removed`` by
    it; ``redundant`` ones that fail its filter but went earlier; ``unique_fails``, which fail no
    other filter; ``good_lost`` and ``toxic_lost``, the removed ones that ``labels`` calls so; and
    ``shapley``, what its filter removes summed over all orders. Documents without a label count
    as neither; of several labels of an id, one that says 1 is enough. An empty table has no parts.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = judged(docs, part_col, id_col, text_col).join(marks, "id", "left") \
        .fillna(False, ["good", "toxic"])
    return importable(survivors(known)).groupBy("part").applyInPandas(
        order_steps, "part string, filter_order string, step int, kept long, removed long, "
        "redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")

"""Removal of long word passages that occur more than once in a corpus.

Every window of consecutive words that also starts somewhere else is found exactly, without
sending each window over the network. The corpus is read as a sparse de Bruijn graph:

* Each window is represented by one of its k-mers (short runs of words), the one with the smallest
  hash. These k-mers are the graph's edges; equal windows have the same one at the same place.
* Consecutive windows with the same k-mer form a path without branches and are compacted into one
  row, with a hash of all words that they cover.
* Joins on the k-mers drop those that occur once. Paths that occur again as a whole are repeated.
* Where paths branch, that is where one k-mer lies on different paths, the windows of those
  paths are looked up one by one at their source coordinates and compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .shipping import importable
from .staging import staged
from .text import _Powers, by_bytes, mix, utf8, window_hashes, words

#: Words of a k-mer; shorter ones make fewer rows but repeat by chance.
KMER = 8

_SPAN_POWERS = _Powers(0xD1342543DE82EF95 | 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the first smallest value in each run of ``width`` values."""
    low, at, have = values, np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
        have += step
    return at


def paths(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same k-mer, over the words of several texts.

    Returns each run's text, first window in that text, number of windows, k-mer and content.
    """
    kmer = min(KMER, window)
    if len(hashes) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    edges = window_hashes(hashes, kmer)
    chosen = _smallest(edges, window - kmer + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[:len(chosen)] == text[window - 1:])
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[starts[1:]] != chosen[starts[:-1]]) | (np.diff(starts) > 1)
    heads = np.flatnonzero(new)
    begin, count = starts[heads], np.diff(np.append(heads, len(starts)))
    up, down = _SPAN_POWERS.upto(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])
    end = begin + count + window - 1
    content = mix((sums[end] - sums[begin]) * down[begin] + count.astype(np.uint64))
    return text[begin], begin - first[text[begin]], count, edges[chosen[begin]], content


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """Equal texts have equal keys; 96 bits keep others apart."""
    text = F.col(text_col)
    return docs.withColumns({"_text_key1": F.xxhash64(text), "_text_key2": F.hash(text)})


def _paths_of(texts: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found = words(*utf8(batch.column("text")))
            text, start, count, kmer, content = paths(found.hashes, found.first, window)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_text_key1").take(rows), batch.column("_text_key2").take(rows),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(kmer.view(np.int64)), pa.array(content.view(np.int64))],
                ["_text_key1", "_text_key2", "start", "n", "kmer", "content"])

    return importable(texts).mapInArrow(find, "_text_key1 long, _text_key2 int, start int, n int, kmer long, content long")


def _windows_of(texts: DataFrame, window: int) -> DataFrame:
    """``(_text_key1, _text_key2, start, window, sure)`` for each window in the ``spans`` of each text."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found = words(*utf8(batch.column("text")))
            rows, starts, values, sure = [], [], [], []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                hashes = window_hashes(found.hashes[found.first[i]:found.first[i + 1]], window)
                for span in spans:
                    own = np.arange(span["start"], span["start"] + span["n"])
                    rows.append(np.full(len(own), i))
                    starts.append(own)
                    values.append(hashes[own])
                    sure.append(np.full(len(own), span["sure"]))
            if not rows:
                continue
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_text_key1").take(at), batch.column("_text_key2").take(at),
                 pa.array(np.concatenate(starts).astype(np.int32)),
                 pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(sure))],
                ["_text_key1", "_text_key2", "start", "window", "sure"])

    return importable(texts).mapInArrow(find, "_text_key1 long, _text_key2 int, start int, window long, sure boolean")


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Runs of repeated windows ``(_text_key1, _text_key2, start, n)`` for the keyed ``texts``."""
    found = _paths_of(texts, window)
    # Both sides of this join are plain tables and its result is written before it is grouped:
    # Spark splits a very frequent key only where no aggregation relies on the join's partitions.
    again = staged(found.groupBy("kmer").agg(F.count("*").alias("times")).where("times > 1")
                   .select("kmer"), "kmers")
    repeated = staged(found.join(again, "kmer"), "repeated-kmers")
    solid = staged(repeated.groupBy("_text_key1", "_text_key2", "start", "n", "kmer", "content")
                   .agg(F.count("*").alias("times")), "solid-kmers")
    place = F.xxhash64("_text_key1", "_text_key2", "start")
    contents = solid.groupBy("kmer", "content").agg(F.sum("times").alias("copies"),
                                                    F.min(place).alias("shown"))
    branching = contents.groupBy("kmer").agg(F.count("*").alias("branches"))
    known = staged(contents.join(branching, "kmer"), "contents")
    judged = staged(
        solid.join(known, ["kmer", "content"])
        .select("_text_key1", "_text_key2", "start", "n", (F.col("copies") > 1).alias("sure"),
                ((F.col("branches") > 1) & ((F.col("copies") == 1) | (place == F.col("shown"))))
                .alias("open")), "paths")
    spans = judged.where("open").groupBy("_text_key1", "_text_key2").agg(
        F.collect_list(F.struct("start", "n", "sure")).alias("spans"))
    single = staged(_windows_of(texts.join(spans, ["_text_key1", "_text_key2"]), window).distinct(), "windows")
    times = single.groupBy("window").agg(F.count("*").alias("times"), F.max("sure").alias("known"))
    twice = staged(times.where("times > 1 or known").select("window"), "repeated-windows")
    return judged.where("sure").select("_text_key1", "_text_key2", "start", "n").union(
        single.where("not sure").join(twice, "window")
        .select("_text_key1", "_text_key2", "start", F.lit(1).alias("n")))


def _without(text: bytes, starts: np.ndarray, spans: list[dict], window: int) -> tuple[bytes, int]:
    """The text without the words that the windows of ``spans`` cover, and their number."""
    steps = np.zeros(len(starts) + 1, np.int64)
    for span in spans:
        steps[span["start"]] += 1
        steps[span["start"] + span["n"] + window - 1] -= 1
    gone = np.cumsum(steps[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    bounds = np.append(starts, len(text))[edges]
    cuts = [0, *bounds.tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)), int(gone.sum())


def without_repeated_passages(docs: DataFrame, window: int = 50,
                              text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts elsewhere.

    Words are runs of anything but ASCII white space and compare unchanged. All occurrences go,
    also those within one document; windows are judged on the input, not on what is left. Returns
    the columns of ``docs`` with the shortened text, and ``n_words`` and ``n_removed`` in place of
    any columns of that name. White space around kept words stays. A row equal to another counts
    as elsewhere; null texts stay null and have no words.
    """
    kept = docs.select([c for c in docs.columns if c not in ("n_words", "n_removed")])
    keyed = _keyed(kept, text_col)
    texts = keyed.where(F.col(text_col).isNotNull()).select("_text_key1", "_text_key2",
                                                            F.col(text_col).alias("text"))
    spans = repeated_windows(texts, window).groupBy("_text_key1", "_text_key2").agg(
        F.collect_list(F.struct("start", "n")).alias("_repeated_spans"))
    joined = keyed.join(spans, ["_text_key1", "_text_key2"], "left").drop("_text_key1", "_text_key2")
    names = kept.columns
    schema = StructType([*kept.schema, StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text_col):
            column = batch.column(text_col)
            data, at = utf8(column)
            found = words(data, at)
            texts, removed = column.to_pylist(), np.zeros(len(batch), np.int64)
            for i, spans in enumerate(batch.column("_repeated_spans").to_pylist()):
                if spans:
                    own = found.starts[found.first[i]:found.first[i + 1]] - at[i]
                    left, removed[i] = _without(data[at[i]:at[i + 1]].tobytes(), own, spans, window)
                    texts[i] = left.decode()
            columns = [pa.array(texts, column.type) if name == text_col else batch.column(name)
                       for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(found.first)), pa.array(removed)],
                [*names, "n_words", "n_removed"])

    return importable(joined).mapInArrow(remove, schema)

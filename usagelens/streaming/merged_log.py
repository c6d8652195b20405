"""A change log whose batches are merged in levels, so that its replay reads few files.

Every batch has its own folder, as with ``sinks.changelog_writer``. Each time ``FAN`` batches are
complete, they are merged into one run that holds the last record of each key; ``FAN`` runs are merged
into one of the next level, and so on. A replay takes the largest finished runs and the batches
behind them: after a million batches that is at most 49 folders. Batches stay as the history, and a
merge that is missing or has failed only means that smaller runs are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import tables_io
from .sinks import BATCH, changelog_writer, reading_once, with_batch

FAN = 8
_DATE = "_date"


def _run(path: str, level: int, first: int) -> str:
    """The folder of the ``FAN ** level`` batches from ``first`` on; level 0 is a batch itself."""
    path = path.rstrip("/")
    return f"{path}/_merged/level={level}/from={first}" if level else f"{path}/{BATCH}={first}"


def runs(spark: SparkSession, path: str, first: int, stop: int) -> Iterator[tuple[int, str]]:
    """The level and folder of the largest finished runs that hold the batches before ``stop``."""
    while first < stop:
        level = 0
        while first % FAN ** (level + 1) == 0 and first + FAN ** (level + 1) <= stop:
            level += 1
        while level and not tables_io.exists(spark, f"{_run(path, level, first)}/_SUCCESS"):
            level -= 1
        if level or tables_io.exists(spark, _run(path, 0, first)):
            yield level, _run(path, level, first)
        first += FAN ** level


def _records(spark: SparkSession, path: str, schema: StructType, first: int, stop: int) -> DataFrame:
    """Records of the batches from ``first`` to before ``stop``, with the last of each key among them."""
    parts = list(runs(spark, path, first, stop))
    reader = spark.read.schema(with_batch(schema))
    own = [folder for level, folder in parts if not level]
    merged = [folder for level, folder in parts if level]
    log = spark.createDataFrame([], with_batch(schema))
    if own:
        log = reader.option("basePath", path).parquet(*own)
    if merged:
        log = log.union(spark.read.schema(with_batch(schema)).parquet(*merged))
    return log


def _latest(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], first: int,
            stop: int) -> DataFrame:
    """Per key, the record of the highest batch from ``first`` to before ``stop``, and that batch."""
    log = _records(spark, path, schema, first, stop)
    values = [name for name in log.columns if name not in keys]
    return log.groupBy(*keys).agg(*(F.max_by(name, BATCH).alias(name) for name in values)) \
        .select(*log.columns)


def merging_writer(path: str, keys: Sequence[str],
                   order: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that appends each batch's changes, one per key, and merges.

    A retried batch replaces its rows and the runs that it completes. The files of a merged run hold
    ranges of the column ``order``, if named, so that readers can skip some.
    """
    append = changelog_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        level, stop = 1, batch_id + 1
        while stop % FAN ** level == 0:
            first = stop - FAN ** level
            # The last run of the level below is ready; those before it are from earlier batches.
            merged = _latest(batch.sparkSession, path, batch.schema, keys, first, stop)
            (merged.repartitionByRange(order) if order else merged) \
                .write.mode("overwrite").parquet(_run(path, level, first))
            level += 1
    return write


def adding_writer(path: str, keys: Sequence[str], totals: Callable[[DataFrame], DataFrame],
                  time: str = "window_start",
                  value: str = "active_time") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for a stream of rows whose ``totals`` run on from batch to batch.

    The log gets the new total of every key that a batch changes, and is also what the job
    remembers: a batch looks up the totals of the days, by ``time``, that its own rows reach. So a
    batch of any size is an ordinary aggregation, and no total has to be held between batches. A
    retried batch looks only at those before it. ``value`` is the column that is summed.
    """
    append = merging_writer(path, keys, _DATE)
    date = F.unix_date(F.to_date(time)).alias(_DATE)

    def write(rows: DataFrame, batch_id: int) -> None:
        spark, added = rows.sparkSession, totals(rows).select("*", date)
        if next(runs(spark, path, 0, batch_id), None) is None:
            append(added, batch_id)
            return
        added.persist()
        try:
            dates = [row[0] for row in added.select(_DATE).distinct().collect()]
            known = _records(spark, path, added.schema, 0, batch_id).where(F.col(_DATE).isin(dates))
            append(add_up(known, added, value), batch_id)
        finally:
            added.unpersist()
    return reading_once(write)


def add_up(known: DataFrame, added: DataFrame, value: str) -> DataFrame:
    """The totals that ``added`` changes: each with the last one that is ``known`` for its other columns.

    Both are grouped at once, so that the log is shuffled once. Only its records have a batch.
    """
    new, last, more = F.col(BATCH).isNull(), F.col("_last"), F.col("_more")
    both = known.select(*added.columns, BATCH).union(added.select("*", F.lit(None).cast("bigint")))
    return both.groupBy(*(name for name in added.columns if name != value)) \
        .agg(F.max_by(value, BATCH).alias("_last"), F.sum(F.when(new, F.col(value))).alias("_more"),
             F.max(new).alias("_new")) \
        .where("_new").withColumn(value, F.coalesce(last + more, last, more)).select(*added.columns)


def replay(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current rows of the log: per key, the record of the highest batch. Null keys match."""
    stop = tables_io.last_number(spark, path, BATCH) + 1
    parts = list(runs(spark, path, 0, stop))
    if len(parts) == 1:  # a run has each key once
        return spark.read.schema(schema).parquet(parts[0][1]).select(*schema.names)
    return _latest(spark, path, schema, keys, 0, stop).select(*schema.names)

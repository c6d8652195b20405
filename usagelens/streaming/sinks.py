"""Sinks for streaming results, each safe to retry and to restart.

Folder sinks write each micro-batch under ``batch_id=<n>/`` with an overwrite, so a batch
that is retried after a failure replaces its own rows instead of adding copies:

* change log (update mode): every group a batch changed, with its new total;
* snapshots (complete mode): the whole result of every batch, stamped with the write time;
* upsert: a change log read back as one current row per key (``keyed_table`` stores such a table).

Callback sinks hand rows to user code, per row or per partition, so one connection serves many rows,
and keep what was delivered.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from .. import tables_io

BATCH = "batch_id"

# Callbacks run in Python workers, which need not have this package installed: their code
# travels with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def reading_once(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` for ``foreachBatch``, with each batch kept on disk meanwhile.

    So a writer can count a batch before it sums it up, and its input is still parsed once.
    """
    def write_kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()
    return write_kept


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer appending each batch's rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(path, batch_id))
    return write


def partitioned_writer(path: str, by: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer appending each batch's rows in folders named by ``by``.

    Rows of one folder are brought together first, so a batch of many tasks leaves few files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tables_io.write_partitions(batch, _batch_folder(path, batch_id), by, replace="static")
    return write


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer storing each batch's whole result, stamped with the time."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("written_at", F.current_timestamp())
         .write.mode("overwrite").parquet(_batch_folder(path, batch_id)))
    return write


def with_batch(schema: StructType) -> StructType:
    """``schema`` with the id of the batch that wrote a row."""
    return StructType(list(schema.fields) + [StructField(BATCH, LongType())])


def read_changelog(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every record of a change log with its ``batch_id``."""
    return spark.read.schema(with_batch(schema)).parquet(path)


def replay_changelog(spark: SparkSession, path: str, schema: StructType,
                     keys: Sequence[str]) -> DataFrame:
    """The current rows of a change log: per key, the record of the highest batch id.

    ``max_by`` is an ordinary hash aggregate, so a key's history is reduced map-side and never
    gathered in one place. Null keys match each other.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    log = read_changelog(spark, path, schema)
    return (log.groupBy(*keys).agg(*[F.max_by(v, BATCH).alias(v) for v in values])
            .select(*[f.name for f in schema.fields]))


def read_snapshot(spark: SparkSession, path: str, schema: StructType,
                  batch_id: int | None = None) -> DataFrame:
    """One stored snapshot: the given batch, or the highest batch id (the current one)."""
    full = StructType(list(schema.fields) + [StructField("written_at", TimestampType())])
    log = spark.read.schema(with_batch(full)).parquet(path)
    if batch_id is None:
        batch_id = log.agg(F.max(BATCH)).first()[0]
    return log.where(F.col(BATCH) == batch_id)


class RowCallback:
    """User code called once per row, with hooks around each partition of each batch.

    Subclass and override ``open`` (return False to skip the partition), ``process``, which gets a
    row as a dict, and ``close``, which is called even when processing fails, with the error.
    """

    def open(self, partition_id: int, batch_id: int) -> bool:
        return True

    def process(self, row: dict) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass


def row_callback(callback: RowCallback, delivered: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that hands every row of a batch to ``callback``.

    See ``partition_callback`` for ``delivered``.
    """
    def connect(batch_id: int, partition_id: int) -> RowCallback | None:
        return callback if callback.open(partition_id, batch_id) else None

    def send(conn: RowCallback | None, rows: list[dict]) -> bool:
        for row in rows if conn else ():
            conn.process(row)
        return conn is not None

    def close(conn: RowCallback | None) -> None:
        if conn:
            conn.close(sys.exc_info()[1])

    return partition_callback(connect, send, close, delivered)


def partition_callback(connect: Callable[[int, int], object],
                       send: Callable[[object, list[dict]], bool | None],
                       close: Callable[[object], None],
                       delivered: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that opens one connection per partition of each batch.

    ``connect(batch_id, partition_id)`` opens it, ``send(conn, rows)`` gets the partition's rows, some at a
    time, and ``close(conn)`` always runs, also on error. Rows count as delivered once ``send`` returns,
    unless it returns False. Spark writes those under ``delivered`` by batch id. A task or
    batch that is run again calls ``send`` again, but its rows are in that table once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        def deliver(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            conn = connect(batch_id, TaskContext.get().partitionId())
            try:
                for rows in batches:
                    if send(conn, rows.to_pylist()) is not False:
                        yield rows
            finally:
                close(conn)
        batch.mapInArrow(deliver, batch.schema).write.mode("overwrite") \
            .parquet(_batch_folder(delivered, batch_id))
    return write


def print_writer(path: str, printed: Callable[[str], None] = print
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that prints every row of a batch and records the rows.

    The tasks print their own partitions, so a batch of any size never goes through the driver;
    on a cluster the rows are in the executors' output. What was printed is stored under
    ``path`` by batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder, names = _batch_folder(path, batch_id), batch.columns

        def show(rows: Iterable[Row]) -> None:
            printed(f"-- batch {batch_id}: {' | '.join(names)}")
            for row in rows:
                printed(" | ".join(str(value) for value in row))

        batch.write.mode("overwrite").parquet(folder)
        batch.sparkSession.read.schema(batch.schema).parquet(folder).foreachPartition(show)
    return write

"""Rows written once into each sliding window of their arrival, as the windows close.

A window closes when a row with a later time has come; a row that comes later still goes into its
closed windows at once. Between batches only the rows that an open window can need are kept, and the
time up to which windows are written. Both are stored in two places that batches use in turn, so a
retried batch finds what the one before it left, and old rows take up no space.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import tables_io
from ..operators.windows import assign_windows, seconds

_CLOCK = "batch_id bigint, written_upto timestamp"


class ArrivalWindows:
    """Windows of ``duration`` every ``slide`` over ``timestamp``, for rows with ``columns``.

    ``out`` gets a folder per batch, partitioned by ``by``; ``state`` is a folder beside the checkpoint.
    """

    def __init__(self, out: str, state: str, schema: StructType, by: Sequence[str],
                 duration: str = "60 minutes", slide: str = "1 minute") -> None:
        self.out, self.state, self.schema, self.by = out.rstrip("/"), state, schema, by
        self.duration, self.slide = duration, slide

    def _clock(self, spark: SparkSession, batch_id: int) -> datetime | None:
        """The end of the last window written up to this batch, a drain behind it included."""
        times = []
        for kind in ("closed", "drained"):
            path = f"{self.state}/{kind}/place={batch_id % 2}"
            if tables_io.exists(spark, f"{path}/_SUCCESS"):
                row = spark.read.schema(_CLOCK).parquet(path).first()
                if row["batch_id"] == batch_id and row["written_upto"] is not None:
                    times.append(row["written_upto"])
        return max(times, default=None)

    def _set_clock(self, spark: SparkSession, kind: str, batch_id: int, time: datetime | None) -> None:
        spark.createDataFrame([(batch_id, time)], _CLOCK).coalesce(1).write.mode("overwrite") \
            .parquet(f"{self.state}/{kind}/place={batch_id % 2}")

    def _open(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that windows not yet written after this batch can hold."""
        path = f"{self.state}/open/place={batch_id % 2}"
        if batch_id < 0 or not tables_io.exists(spark, path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(path)

    def _write(self, rows: DataFrame, folder: int, upto: datetime | None) -> None:
        """Write each row once per window that ends after the row's ``_after`` and up to ``upto``.

        A null ``_after`` and no ``upto`` are no bounds.
        """
        def windows(together: DataFrame) -> DataFrame:
            placed = assign_windows(together, self.duration, self.slide, "timestamp").where(
                "_after is null or window_end > _after")
            if upto is not None:
                placed = placed.where(F.col("window_end") <= F.lit(upto))
            return placed.drop("timestamp", "_after")

        tables_io.write_partitions(rows, f"{self.out}/batch_id={folder}", self.by, replace="static",
                                   copies_of=windows)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the windows that this batch closes. Fits ``foreachBatch``; retries change nothing."""
        spark = rows.sparkSession
        new_rows = f"{self.state}/new/place={batch_id % 2}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(new_rows)
        new, waiting = spark.read.schema(self.schema).parquet(new_rows), self._open(spark, batch_id - 1)
        before = self._clock(spark, batch_id - 1)
        times = [time for time in (before, new.agg(F.max("timestamp")).first()[0]) if time]
        now = max(times, default=None)
        kept = new.union(waiting)
        if now is not None:
            closed = new.withColumn("_after", F.lit(None).cast("timestamp"))
            if before is not None:
                closed = closed.union(waiting.withColumn("_after", F.lit(before)))
            self._write(closed, batch_id, now)
            kept = kept.where(F.col("timestamp") > F.lit(now - timedelta(
                seconds=seconds(self.duration))))
        kept.write.mode("overwrite").parquet(f"{self.state}/open/place={batch_id % 2}")
        self._set_clock(spark, "closed", batch_id, now)

    def drain(self, spark: SparkSession) -> None:
        """Write the windows that are still open, which then count as closed.

        They go to a folder of their own, numbered below zero by the last batch.
        """
        places = [f"{self.state}/closed/place={place}" for place in (0, 1)]
        clocks = [spark.read.schema(_CLOCK).parquet(path).first() for path in places
                  if tables_io.exists(spark, f"{path}/_SUCCESS")]
        last = max((clock["batch_id"] for clock in clocks), default=-1)
        upto = self._clock(spark, last)
        if upto is None:
            return
        still_open = self._open(spark, last)
        latest = assign_windows(still_open.agg(F.max("timestamp").alias("latest")), self.duration, self.slide,
                                "latest").agg(F.max("window_end")).first()[0]
        if latest is not None and latest > upto:
            self._write(still_open.withColumn("_after", F.lit(upto)), -last - 1, None)
            self._set_clock(spark, "drained", last, latest)

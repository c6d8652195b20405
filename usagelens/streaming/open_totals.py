"""Running totals of windows that can still change, kept in a table between batches.

Only totals that a later row can reach are kept: a window is dropped once it ended ``delay`` before the
latest time seen. They are stored in two places that batches use in turn, so a retried batch finds what
the one before it left, and old totals take up no space. A batch of any size is an ordinary
aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables_io
from ..operators.windows import seconds
from .sinks import reading_once

_CLOCK = "batch_id bigint, closed_upto bigint"


@dataclass(frozen=True)
class OpenTotals:
    """``totals`` turns rows with the time ``time`` into sums per ``keys`` and window.

    ``state`` is a folder beside the checkpoint.
    """

    state: str
    totals: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    delay: str
    time: str = "endtime"

    def _place(self, kind: str, batch_id: int) -> str:
        return f"{self.state.rstrip('/')}/{kind}/place={batch_id % 2}"

    def _closed_upto(self, spark: SparkSession, batch_id: int) -> int | None:
        path = self._place("clock", batch_id)
        if batch_id < 0 or not tables_io.exists(spark, f"{path}/_SUCCESS"):
            return None
        return spark.read.schema(_CLOCK).parquet(path).first()["closed_upto"]

    def changed(self, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` writer that gives ``write`` the new total of each window a batch changes."""
        return reading_once(lambda rows, batch_id: self._step(
            rows, batch_id, lambda totals, now: write(totals.where("_new").drop("_new"), batch_id)))

    def closed(self, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` writer that gives ``write`` each total once, when its window is dropped."""
        return reading_once(lambda rows, batch_id: self._step(
            rows, batch_id, lambda totals, now: write(
                totals.where(F.unix_micros("window_end") <= F.lit(now)).drop("_new"), batch_id)))

    def _step(self, rows: DataFrame, batch_id: int,
              emit: Callable[[DataFrame, int | None], None]) -> None:
        spark, end = rows.sparkSession, F.unix_micros("window_end")
        before = self._closed_upto(spark, batch_id - 1)
        latest = rows.where(F.size("data") > 0).agg(F.max(F.unix_micros(self.time))).first()[0]
        times = [before, None if latest is None else latest - seconds(self.delay) * 1_000_000]
        now = max((time for time in times if time is not None), default=None)
        totals = self.totals(rows).withColumn("_new", F.lit(True))
        if before is not None:
            totals = totals.where(end > F.lit(before))
            known = spark.read.schema(totals.schema).parquet(self._place("open", batch_id - 1))
            sums = [name for name in totals.columns if name not in (*self.keys, "window_end", "_new")]
            totals = totals.union(known.withColumn("_new", F.lit(False))) \
                .groupBy(*self.keys, "window_end") \
                .agg(*(F.sum(name).alias(name) for name in sums), F.max("_new").alias("_new")) \
                .select(*totals.columns)
        totals.where(end > F.lit(now)).write.mode("overwrite").parquet(self._place("open", batch_id))
        emit(totals, now)
        spark.createDataFrame([(batch_id, now)], _CLOCK).coalesce(1).write.mode("overwrite") \
            .parquet(self._place("clock", batch_id))

"""Alerts for totals that pass a limit, raised once while lines stream in.

Each user and day label has a running total, kept in a table between batches. The table has two places
that batches use in turn, so a retried batch finds what the one before it left. A total is dropped once
its user has sent nothing for that day label for a long time. A batch of any size is an ordinary
running sum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALERTS = ("user_id string, day string, file_name string, line_no int, arrival_time timestamp, "
          "active_time bigint")
_KEYS = ("user_id", "day")
_TOTALS = (f"user_id string, day string, total bigint, alerted boolean, latest timestamp, "
           f"alert struct<arrival_time: timestamp, file_name: string, line_no: int, active_time: bigint>")


def first_beyond(write: Callable[[DataFrame, int], None], state: str, limit: int,
                 keep_days: int = 60) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that gives ``write``, per user and day label, the first line after
    which the running time exceeds ``limit``.

    The stream has parsed lines, whose files come in the order of arrival. Lines count in the order of
    arrival, file name and line number. After ``keep_days`` without a line of a user and day label, their
    total starts anew. ``state`` is a folder beside the checkpoint.
    """
    def place(batch_id: int) -> str:
        return f"{state.rstrip('/')}/place={batch_id % 2}"

    def step(reports: DataFrame, batch_id: int) -> None:
        spark = reports.sparkSession
        rows = _times(reports)
        if batch_id > 0:
            known = spark.read.schema(_TOTALS).parquet(place(batch_id - 1))
            latest = known.agg(F.max("latest")).first()[0]
            if latest is not None:
                recent = known.where(F.col("latest") > F.lit(latest) - F.expr(f"interval {keep_days} days"))
                rows = rows.unionByName(recent.select(*_KEYS, F.col("total").alias("t"), "alerted", "latest"),
                                        allowMissingColumns=True)
        _running(rows, limit).write.mode("overwrite").parquet(place(batch_id))
        alerts = spark.read.schema(_TOTALS).parquet(place(batch_id)).where("alert is not null")
        write(alerts.select(*_KEYS, "alert.file_name", "alert.line_no", "alert.arrival_time",
                            "alert.active_time"), batch_id)
    return step


def _times(reports: DataFrame) -> DataFrame:
    """Each line's user, day label, place in the order of lines and time over all apps."""
    times = F.transform(F.coalesce("apps", F.array()),
                        lambda e: F.coalesce(e["active_time"], F.lit(0)))
    total = F.aggregate(times, F.lit(0).cast("bigint"), lambda done, t: done + t)
    return reports.where("user_id is not null").select(
        *_KEYS, "arrival_time", "file_name", "line_no", total.alias("t"), F.lit(False).alias("alerted"),
        F.col("arrival_time").alias("latest"))


def _running(rows: DataFrame, limit: int) -> DataFrame:
    """The new total of each user and day label, and the alert if a line of ``rows`` raises it.

    A total from before has no line and so comes first.
    """
    so_far = Window.partitionBy(*_KEYS).orderBy("arrival_time", "file_name", "line_no", "t") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.select("*", F.sum("t").over(so_far).alias("active_time"),
                       F.max("alerted").over(so_far).alias("_before"))
    beyond = (F.col("active_time") > limit) & ~F.col("_before") & F.col("file_name").isNotNull()
    alert = F.min(F.when(beyond, F.struct("arrival_time", "file_name", "line_no", "active_time")))
    return sums.groupBy(*_KEYS).agg(
        F.sum("t").alias("total"), (F.max("alerted") | alert.isNotNull()).alias("alerted"),
        F.max("latest").alias("latest"), alert.alias("alert"))

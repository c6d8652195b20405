"""Unbroken periods of reporting: time spans of one key joined where they overlap or touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPAN = ("period_start", "period_end", "reports")


def _joined(spans: DataFrame, keys: list[str]) -> DataFrame:
    """The different spans of each key as periods; ``reports`` adds up."""
    order = Window.partitionBy(*keys).orderBy("period_start", "period_end")
    reached = F.max("period_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("period_start") > reached, F.lit(False)).cast("int")
    number = F.sum("_gap").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spans.withColumn("_gap", gap).withColumn("_number", number)
            .groupBy(*keys, "_number")
            .agg(F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
                 F.sum("reports").alias("reports"))
            .drop("_number"))


def reported_periods(reports: DataFrame) -> DataFrame:
    """``user_id, period_start, period_end, reports``: when each user's device sent reports.

    A report covers the time from ``begintime`` to ``endtime``, both included. Reports without a
    user or a time, or that end before they begin, are left out. What lies between two periods of
    a user is covered by no report.

    Equal spans are counted first, then the spans that begin in one hour are joined, and last the
    periods of all hours. So the reports of a very active user are spread over tasks, and the step
    that sees a whole user gets only the periods of each hour.
    """
    spans = (reports.where("userId is not null and begintime <= endtime")
             .groupBy(F.col("userId").alias("user_id"), F.col("begintime").alias("period_start"),
                      F.col("endtime").alias("period_end"))
             .agg(F.count("*").alias("reports"))
             .withColumn("hour", F.date_trunc("hour", "period_start")))
    by_hour = _joined(spans, ["user_id", "hour"]).drop("hour")
    return _joined(by_hour, ["user_id"]).select("user_id", *SPAN)

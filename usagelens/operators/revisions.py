"""What daily totals were known on each date, kept as changes.

Each batch of reports stores only what it adds to the totals, by the date of arrival. Sums of these
changes up to a date give its whole snapshot, and a running sum shows when a total changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGES = "as_of date, day string, package string, active_time bigint"


def daily_total_changes(reports: DataFrame) -> DataFrame:
    """Per date of arrival, day label and package: the active time that came in."""
    return reports.select(F.to_date("arrived").alias("as_of"), "day", F.inline("data")) \
        .groupBy("as_of", "day", "package").agg(F.sum("activetime").alias("active_time"))


def snapshot(changes: DataFrame, as_of: date) -> DataFrame:
    """The daily totals per app as they were known at the end of ``as_of``."""
    return changes.where(F.col("as_of") <= F.lit(as_of)).groupBy("day", "package").agg(
        F.sum("active_time").alias("active_time"))


def revisions(changes: DataFrame) -> DataFrame:
    """Each total that differs from the one a date earlier, with that one as ``previous_time``.

    A total that is new counts as a change, also if it is null. A day and package have at most one row
    per date, however many reports they have.
    """
    dates = changes.groupBy("as_of", "day", "package").agg(F.sum("active_time").alias("added"))
    order = Window.partitionBy("day", "package").orderBy("as_of")
    totals = dates.withColumn("active_time", F.sum("added").over(order))
    known = totals.withColumns({"previous_time": F.lag("active_time").over(order),
                                "first": F.row_number().over(order) == 1})
    return known.where(F.col("first") | ~F.col("active_time").eqNullSafe(F.col("previous_time"))) \
        .select("as_of", "day", "package", "active_time", "previous_time")

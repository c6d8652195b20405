"""Reports that reached only one of two streams that should both carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_way_records(left: DataFrame, right: DataFrame, names: tuple[str, str] = ("log", "topic"),
                    within: str = "24 hours", late: str = "2 hours") -> DataFrame:
    """The records of either stream without an equal ``value`` in the other one.

    Both have ``value``, ``arrival_time`` and the same further columns. Two records match if they
    arrived at most ``within`` apart, however often each has matched before. ``source`` names the side
    that has the record. It is listed once the latest arrivals of both sides, less ``late``, have
    passed the last moment for a match, and leaves the state then. Records may come out of order
    by ``late``; run the stream in append mode.
    """
    columns = [name for name in left.columns if name not in ("value", "arrival_time")]

    def side(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.where("value is not null and arrival_time is not null")
        return rows.withWatermark("arrival_time", late).select(
            F.col("value").alias(f"{name}_value"), F.col("arrival_time").alias(f"{name}_time"),
            F.struct(*columns).alias(name))

    joined = side(left, "l").join(side(right, "r"), F.expr(
        f"l_value = r_value and l_time between r_time - interval {within} "
        f"and r_time + interval {within}"), "full_outer")
    return joined.where("l is null or r is null").select(
        F.when(F.col("r").isNull(), names[0]).otherwise(names[1]).alias("source"),
        *(F.coalesce(f"l.{name}", f"r.{name}").alias(name) for name in columns),
        F.coalesce("l_time", "r_time").alias("arrival_time"),
        F.coalesce("l_value", "r_value").alias("value"))

"""Stored per-user daily totals: compacting their change log and merging new totals in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("user_id", "day", "package")


def compact_changelog(log: DataFrame) -> DataFrame:
    """The current row per user, day label and app from a log of running totals.

    The kept row has the highest ``batch_id``, then the latest ``written_at`` (a retried
    batch), then the larger total, a null total losing. A ``max`` over structs orders exactly
    so and combines map-side, so a key's history is never gathered in one place.
    """
    latest = F.max(F.struct("batch_id", "written_at", "active_time"))
    return (log.groupBy(*KEYS).agg(latest.alias("m"))
            .select(*KEYS, "m.active_time", "m.batch_id", "m.written_at"))


def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: per key, the new total where there is one (even null), else the stored one.

    Both sides are tagged and unioned, and one aggregation keeps the higher tag per key, so
    the merge needs no join and null keys match each other.
    """
    tagged = (stored.select(*KEYS, "active_time", F.lit(0).alias("tag"))
              .unionByName(new.select(*KEYS, "active_time", F.lit(1).alias("tag"))))
    return (tagged.groupBy(*KEYS).agg(F.max_by("active_time", "tag").alias("active_time"),
                                        F.max("tag").alias("tag"))
            .select(*KEYS, "active_time",
                    F.when(F.col("tag") == 1, "new").otherwise("stored").alias("origin")))


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """The keys on which stored and recomputed totals disagree.

    ``finding`` is ``missing`` (not stored), ``extra`` (only stored) or ``different``. Both sides
    are tagged and meet in one aggregation, so null keys match each other.
    """
    def side(df: DataFrame, tag: int) -> DataFrame:
        return df.select(*KEYS, "active_time", F.lit(tag).alias("tag"))

    def of(tag: int):
        return F.max(F.when(F.col("tag") == tag, F.col("active_time")))

    both = side(stored, 0).unionByName(side(recomputed, 1)).groupBy(*KEYS).agg(
        of(0).alias("stored_time"), of(1).alias("recomputed_time"),
        F.min("tag").alias("low"), F.max("tag").alias("high"))
    finding = (F.when(F.col("low") == 1, "missing").when(F.col("high") == 0, "extra")
               .when(~F.col("stored_time").eqNullSafe(F.col("recomputed_time")), "different"))
    return both.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        *KEYS, "finding", "stored_time", "recomputed_time",
        (F.col("recomputed_time") - F.col("stored_time")).alias("difference"))

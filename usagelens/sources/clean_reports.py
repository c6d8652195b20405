"""The stored table of clean reports: loaded once from both sources, read by all later jobs.

A store is a folder that the caller names. ``reports`` holds the valid reports by day label and
``quarantine`` the invalid records with their reasons. Reports of one user lie together in each
file, whose parts carry filters on the user, so looking up one user reads little of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from .. import tables_io
from ..operators import decoding, topic

_IDS = ("source", "file_name", "line_no", "topic", "partition", "offset", "arrival_time")


def load_clean_reports(lines: DataFrame, records: DataFrame, store: str,
                       row_group_bytes: int = 16 << 20) -> None:
    """Check all log lines and topic records and store them under ``store``.

    A redelivered topic record counts once. A rerun replaces the rows of the one before.
    """
    store, spark = store.rstrip("/"), lines.sparkSession
    decoding.checked_sources(lines, topic.dedup_redelivered(records)).write.mode("overwrite") \
        .parquet(f"{store}/checked")
    checked = spark.read.parquet(f"{store}/checked")
    checked.where("reason is not null").select(*_IDS, "reason") \
        .write.mode("overwrite").parquet(f"{store}/quarantine")
    tables_io.write_partitions(
        decoding.valid_reports(checked, _IDS).select(*S.CLEAN_REPORTS.names), f"{store}/reports",
        ["day"], replace="static", find_by="user_id", row_group_bytes=row_group_bytes)


def clean_reports(spark: SparkSession, store: str) -> DataFrame:
    """All valid reports in the store."""
    return tables_io.read_partitions(spark, f"{store.rstrip('/')}/reports", S.CLEAN_REPORTS)


def reports_of_user(spark: SparkSession, store: str, user_id: str) -> DataFrame:
    """Everything that one user sent, by the exact id; no rows for an unknown one."""
    return clean_reports(spark, store).where(F.col("user_id") == user_id)

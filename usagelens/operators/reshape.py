"""Reshaping reports: usage rows, pairs, sparse wide rows, fixed package columns and cells.

All but ``brought_together`` are row-local: no shuffle, whole-stage code generation, and the parquet
scan reads only the columns (and nested fields) they use.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import json_key

#: The columns of a report that its usage rows need.
USAGE_FIELDS = ("userId", "day", "endtime", "data")

#: Usage rows that one task sums up. Their totals in a few windows each take some hundred MB.
ROWS_PER_TASK = 500_000


def explode_apps(reports: DataFrame) -> DataFrame:
    """One row per entry of ``data``, with the report's fields and the entry's 0-based ``pos``.

    A null or empty list gives no rows; the entry is kept whole as ``app``.
    """
    return reports.select(
        F.col("userId").alias("user_id"), "day",
        F.col("begintime").alias("begin_time"), F.col("endtime").alias("end_time"),
        "source_file", F.col("arrived").alias("arrival_time"),
        F.posexplode("data").alias("pos", "app"),
    )


def flatten_usage(reports: DataFrame) -> DataFrame:
    """Flat usage rows ``user_id, day, end_time, package, active_time``.

    One row per entry of ``data``; nulls stay null and nothing is trimmed or rescaled.
    """
    return reports.select(
        F.col("userId").alias("user_id"), "day", F.col("endtime").alias("end_time"),
        F.inline("data"),
    ).select("user_id", "day", "end_time", "package",
             F.col("activetime").alias("active_time"))


def brought_together(reports: DataFrame, *columns: str) -> DataFrame:
    """``reports`` with those that agree in ``columns`` in one partition.

    A report is much smaller than its usage rows in all their windows. Totals whose keys include
    ``columns`` then need no other shuffle. The list entries are counted first, since the size of the
    reports says little about the rows that follow; a stream can only count in its batches.
    """
    rows = 0
    if not reports.isStreaming:
        entries = F.size("data.package" if "data" in reports.columns else "apps.package")
        rows = reports.agg(F.sum(F.greatest(entries, F.lit(0)))).first()[0] or 0
    return reports.repartition(partitions_for(reports.sparkSession, rows), *columns)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """As many partitions as the session shuffles to; more where tasks would hold too many usage rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


def usage_from_parsed(parsed: DataFrame, *extra: str) -> DataFrame:
    """Usage rows from parsed reports (``user_id, day, end_time, apps``)."""
    return parsed.select(*extra, "user_id", "day", "end_time", F.inline("apps"))


def pairs_of(entries: Column) -> Column:
    """``(package, active_time)`` pairs of a ``data`` list, in list order."""
    return F.transform(entries, lambda e: F.struct(
        e["package"].alias("package"), e["activetime"].alias("active_time")))


def report_app_pairs(reports: DataFrame) -> DataFrame:
    """Each report reduced to its user, end time and list of (package, active time) pairs."""
    return reports.select(F.col("userId").alias("user_id"),
                          F.col("endtime").alias("end_time"),
                          pairs_of(F.col("data")).alias("pairs"))


def last_entry_per_package(entries: Column, package: str = "package") -> Column:
    """Entries with a non-null package that no later entry repeats, in list order.

    This is the "last entry wins" rule for a package listed twice, written with array
    functions so it stays in generated code.
    """
    return F.filter(entries, lambda e, i: e[package].isNotNull() & ~F.exists(
        F.slice(entries, i + 2, F.size(entries) - i - 1),
        lambda later: later[package].eqNullSafe(e[package])))


def app_map(entries: Column, package: str = "package", active: str = "activetime") -> Column:
    """A ``MAP<STRING, BIGINT>`` from package to active time; the last entry wins.

    Entries with a null package are left out, null times stay null values, and a null or
    empty list gives an empty map.
    """
    kept = last_entry_per_package(entries, package)
    pairs = F.transform(kept, lambda e: F.struct(e[package].alias("key"),
                                                  e[active].cast("bigint").alias("value")))
    empty = F.create_map().cast("map<string,bigint>")
    return F.coalesce(F.map_from_entries(pairs), empty)


def report_wide_row(reports: DataFrame) -> DataFrame:
    """Each report as one sparse row: ``apps`` maps package to active time.

    The user stays outside the map, so a package named ``userId`` cannot clash with it.
    """
    return reports.select(F.col("userId").alias("user_id"), "day",
                          F.col("endtime").alias("end_time"), "source_file",
                          app_map(F.col("data")).alias("apps"))


def report_package_columns(reports: DataFrame, packages: Sequence[str],
                           names: Sequence[str] | None = None) -> DataFrame:
    """Each report with one column per package of a caller's list.

    A column holds the active time of that package's last entry, or null when absent. The map is
    built once per report: behind a generator it is not merged into the columns that read it.
    """
    names = list(names) if names else [p.rsplit(".", 1)[-1] for p in packages]
    rows = reports.select(F.col("userId").alias("user_id"), "day",
                          F.col("endtime").alias("end_time"),
                          F.explode(F.array(app_map(F.col("data")))).alias("_apps"))
    return rows.select("user_id", "day", "end_time", *[
        F.try_element_at("_apps", F.lit(p)).alias(n) for p, n in zip(packages, names)])


def to_cells(totals: DataFrame, keys: Sequence[str] = ("user_id", "day", "package"),
             qualifiers: dict[str, str] | None = None, family: str = "info") -> DataFrame:
    """Wide-column store cells ``row_key, family, qualifier, value`` from a table of totals.

    Each named column becomes one cell with its value as text; a null value gives no cell.
    The row key is the JSON array of the key columns.
    """
    qualifiers = qualifiers or {"user_id": "userId", "day": "day", "package": "packagename",
                                "active_time": "activetime"}
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"),
                               F.col(c).cast("string").alias("value"))
                      for c, q in qualifiers.items()])
    return (totals.select(json_key(*keys).alias("row_key"), F.inline(cells))
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))

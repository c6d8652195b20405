"""Report lines and topic records to typed reports, with validation and quarantine.

Lines carry their file and line number (``file_name, line_no, modified, line``); topic records
carry ``topic, partition, offset``. Parsing is row-local and stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import decode as D
from ..functions.keys import json_key
from .reshape import last_entry_per_package

REPORT_FIELDS = ("user_id", "day", "begin_time", "end_time", "apps", "corrupt_record")


def with_report(df: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, the text, its wire parse ``_wire`` and the typed ``report`` struct."""
    wired = df.select(*keep, F.col(text).alias("_text"), _once(D.parse_wire(F.col(text)), "_wire"))
    return wired.select(*keep, "_text", "_wire",
                        _once(D.typed_report(F.col("_wire"), F.col("_text")), "report"))


def _once(value: Column, name: str) -> Column:
    """``value`` as a column that is computed once per row.

    Filters and projections over a plain column are merged with the expression behind it, and a
    parse would run again for each field that they use. They stay above a generator.
    """
    return F.explode(F.array(value)).alias(name)


def parse_reports_lenient(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no")
                          ) -> DataFrame:
    """One typed report per line; bad input gives nulls and keeps the line as corrupt record."""
    return with_report(lines, "line", keep).select(*keep, "report.*")


def read_reports(lines: DataFrame) -> DataFrame:
    """Typed reports of log lines with their file, line and arrival (file modification) time."""
    return parse_reports_lenient(
        lines.withColumnRenamed("modified", "arrival_time"),
        keep=("file_name", "line_no", "arrival_time"))


def lines_of_day_files(lines: DataFrame, day: str) -> DataFrame:
    """Lines of the files whose name starts with the date ``day`` (``yyyy-MM-dd``).

    The name carries the device's local creation time; the ``day`` inside the lines is not
    looked at. The prefix test is pushed into the parquet scan.
    """
    return lines.where(F.col("file_name").startswith(day[:10]))


def validated(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Typed reports with ``reason``: why the line is invalid, null when it is valid."""
    parsed = with_report(lines, "line", keep)
    reason = D.quarantine_reason(F.col("_wire"), F.col("report"), F.col("_text"))
    return parsed.select(*keep, F.col("_text").alias("line"), "report.*",
                         reason.alias("reason"))


def bad_lines(checked: DataFrame) -> DataFrame:
    """The invalid lines among ``validated`` ones: ``file_name, line_no, reason, line``."""
    return (checked.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def valid_reports(checked: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """The valid ones among ``validated`` lines; a missing ``data`` reads as an empty list."""
    empty = F.array().cast("array<struct<package:string,active_time:bigint>>")
    return (checked.where(F.col("reason").isNull())
            .withColumn("apps", F.coalesce("apps", empty))
            .select(*keep, *REPORT_FIELDS))


def parse_reports_strict(lines: DataFrame) -> DataFrame:
    """Typed reports, failing the job on the first invalid line, which the error names.

    A missing or null ``data`` reads as an empty list and is valid.
    """
    checked = validated(lines)
    message = F.concat(F.lit("invalid report line "), F.col("file_name"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"),
                       F.lit(")"))
    empty = F.array().cast("array<struct<package:string,active_time:bigint>>")
    return (checked.where(F.assert_true(F.col("reason").isNull(), message).isNull())
            .withColumn("apps", F.coalesce("apps", empty))
            .select("file_name", "line_no", *REPORT_FIELDS))


def epoch_times(lines: DataFrame) -> DataFrame:
    """``begintime`` and ``endtime`` of each line as timestamps (epoch seconds or millis)."""
    return parse_reports_lenient(lines).select("file_name", "line_no", "begin_time", "end_time")


def log_file_quality(lines: DataFrame) -> DataFrame:
    """Per log file: lines, quarantined lines, valid reports and usage rows of valid lines."""
    checked = validated(lines, keep=("file_name", "line_no", "modified"))
    bad = F.col("reason").isNotNull()
    entries = F.when(bad | F.col("apps").isNull(), F.lit(0)).otherwise(F.size("apps"))
    return (checked.groupBy("file_name")
            .agg(F.max("modified").alias("modified"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(bad, 1)).alias("quarantined"),
                 F.sum(entries).cast("bigint").alias("usage_rows"))
            .select("file_name", "modified", "lines", "quarantined",
                    (F.col("lines") - F.col("quarantined")).alias("valid_reports"),
                    "usage_rows"))


def backfill_rows(lines: DataFrame) -> DataFrame:
    """Flat usage rows of every line, with position: the rows a backfill writes."""
    reports = read_reports(lines)
    return reports.select("file_name", "line_no", F.posexplode("apps").alias("pos", "app"),
                          "arrival_time", "user_id", "day", "end_time").select(
        "file_name", "line_no", "pos", "arrival_time", "user_id", "day", "end_time",
        F.col("app.package").alias("package"), F.col("app.active_time").alias("active_time"))


# --- topic records ------------------------------------------------------------------------

def payload_text(records: DataFrame) -> DataFrame:
    """Each record's value as text, with the topic, partition and offset that identify it."""
    return records.select("topic", "partition", "offset",
                          D.payload_text(F.col("value")).alias("value"))


def decode_envelope(records: DataFrame) -> DataFrame:
    """Record metadata beside the parsed, typed report; a null value gives a null report."""
    meta = ["key", "topic", "partition", "offset", "timestamp", "timestampType"]
    text = D.payload_text(F.col("value"))
    wired = records.select(*meta, text.alias("_text"), _once(D.parse_wire(text), "_wire"))
    report = F.when(F.col("_text").isNotNull(), D.typed_report(F.col("_wire"), F.col("_text")))
    return wired.select(*meta, report.alias("report"))


def topic_reports(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset",
                                                             "timestamp")) -> DataFrame:
    """Parsed reports of records with a value, flattened beside ``keep``."""
    return with_report(records.where(F.col("value").isNotNull())
                       .withColumn("_value_text", D.payload_text(F.col("value"))),
                       "_value_text", keep).select(*keep, "report.*")


def valid_topic_reports(records: DataFrame,
                        keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")
                        ) -> DataFrame:
    """Records with a valid report, plus ``reason`` for the rest (``null_value`` included)."""
    text = D.payload_text(F.col("value"))
    parsed = with_report(records.withColumn("_value_text", text), "_value_text", keep)
    reason = F.when(F.col("_text").isNull(), "null_value").otherwise(
        D.quarantine_reason(F.col("_wire"), F.col("report"), F.col("_text")))
    return parsed.select(*keep, "report.*", reason.alias("reason"))


def report_cells(records: DataFrame) -> DataFrame:
    """Each valid record as cells of a wide-column store: its user, and one per app.

    Cells are ``row_key, family, qualifier, value``. The key is the record's time in milliseconds
    with its topic, partition and offset, so a record always gives the same cells. Where a
    qualifier repeats in a report, the last cell stays.
    """
    valid = valid_topic_reports(records).where(F.col("reason").isNull())
    user = F.struct(F.lit("userId").alias("package"), F.col("user_id").alias("value"))
    apps = F.transform(F.coalesce("apps", F.array()), lambda e: F.struct(
        e["package"].alias("package"), e["active_time"].cast("string").alias("value")))
    # The topic is text in the key's JSON array, partition and offset are numbers.
    key = F.concat(F.unix_millis("timestamp").cast("string"), F.lit("_"),
                   F.regexp_replace(json_key("topic"), r"\]$", ","),
                   F.concat_ws(",", "partition", "offset"), F.lit("]"))
    cells = valid.select(key.alias("row_key"), F.concat(F.array(user), apps).alias("cells"))
    return cells.select("row_key", F.explode(last_entry_per_package(F.col("cells"))).alias("c")) \
        .select("row_key", F.lit("info").alias("family"), F.col("c.package").alias("qualifier"),
                F.col("c.value").alias("value"))


def checked_sources(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Log lines and topic records as typed reports in one table, with the ``reason`` for which a
    record is invalid; the columns that identify records of the other source are null."""
    from_log = validated(lines, ("file_name", "line_no", "modified")).select(
        F.lit("log").alias("source"), "file_name", "line_no",
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.col("modified").alias("arrival_time"),
        *REPORT_FIELDS, "reason")
    from_topic = valid_topic_reports(records).select(
        F.lit("topic").alias("source"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"), "topic", "partition", "offset",
        F.col("timestamp").alias("arrival_time"), *REPORT_FIELDS, "reason")
    return from_log.unionByName(from_topic)

"""Ready-made queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``usage_reports``, ``log_lines``, ``topic_messages``, ``daily_usage_store``) and returns a
DataFrame. They are thin compositions of the operators; jobs that stream write their output
and checkpoints under the session's shared folder (``spark.checkpoint.dir``) and return the
result read back from it.
"""

from __future__ import annotations

import logging
import sys
from datetime import datetime, timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from .. import tables_io
from ..functions import keys
from ..operators import (analytics, churn, decoding, periods, reshape, revisions, segments,
                         topic, totals_store, usage, windows)
from ..session import run_folder
from ..sources import clean_reports as reports_store
from ..sources import topic as topic_source
from ..sources.tables import read_table, spread, stream_table
from ..streaming import aggregates, alerts, merged_log, progress, runner, sinks
from ..streaming.keyed_table import KeyedTable
from ..streaming.open_totals import OpenTotals
from . import jobs


# Callbacks run in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "usage_reports"), spark)


def _usage(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.flatten_usage(_reports(spark, folder))


def _usage_by(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Usage rows in partitions by report ``columns``, for totals per user."""
    return reshape.flatten_usage(reshape.brought_together(_reports(spark, folder), *columns))


# --- totals -------------------------------------------------------------------------------

def app_usage_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Active time per app across all users, 5-minute windows sliding by 1 minute."""
    return usage.app_usage_sliding(_usage(spark, folder))


def user_app_usage_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Active time per user, day label and app, 2-minute windows sliding by 1 minute."""
    return usage.user_app_usage_sliding(_usage_by(spark, folder, "userId", "day"))


def day_app_usage_trailing_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Active time per day label and app, 60-minute windows sliding by 1 minute."""
    return usage.day_app_usage_trailing_hour(_usage(spark, folder))


def user_app_usage_trailing_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Active time per user, day label and app, 60-minute windows sliding by 2 minutes."""
    return usage.user_app_usage_trailing_hour(_usage_by(spark, folder, "userId", "day"))


def app_users_trailing_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users of each app, 60-minute windows sliding by 1 minute."""
    return windows.distinct_per_window(_usage(spark, folder), "user_id", ["package"],
                                       "60 minutes", "1 minute")


def app_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Active time per day label and app."""
    return usage.app_usage_daily(_usage(spark, folder))


def app_usage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Active time per app in each UTC clock hour of end time."""
    return usage.app_usage_hourly(_usage(spark, folder))


def user_app_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Active time per user, day label and app."""
    return usage.user_app_usage_daily(_usage(spark, folder))


def user_app_usage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Active time per user, day label and app in each UTC clock hour of end time."""
    return usage.user_app_usage_hourly(_usage_by(spark, folder, "userId", "day"))


def windowed_usage_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, 10-minute windows sliding by 5 minutes."""
    return usage.windowed_usage_custom(_usage(spark, folder), ["user_id"],
                                       "10 minutes", "5 minutes")


def app_usage_minute_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and active time per app in each one-minute pane of end time."""
    return windows.usage_panes(_usage(spark, folder), ["package"], "1 minute")


# --- reshaping ----------------------------------------------------------------------------

def explode_apps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per app entry, with the report's fields and the entry's position."""
    return reshape.explode_apps(_reports(spark, folder))


def flatten_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Flat usage rows: user, day label, end time, package, active time."""
    return _usage(spark, folder)


def report_app_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each report as its user, end time and list of (package, active time) pairs."""
    return reshape.report_app_pairs(_reports(spark, folder))


def report_wide_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each report as one sparse row mapping package to active time."""
    return reshape.report_wide_row(_reports(spark, folder))


def report_package_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each report with columns app0, app1 and app9 for com.app0, com.app1, com.app9."""
    return reshape.report_package_columns(
        _reports(spark, folder), ["com.app0", "com.app1", "com.app9"])


def assign_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each usage row once per 5-minute window, sliding by 1 minute, holding its end time."""
    return windows.assign_windows(_usage(spark, folder), "5 minutes", "1 minute")


def recent_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each report once per hour window, sliding by a minute, of its arrival time."""
    return windows.recent_reports(_reports(spark, folder))


# --- analytics ----------------------------------------------------------------------------

def top_apps_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten apps with the most active time on each day label."""
    return analytics.top_apps_per_day(usage.app_usage_daily(_usage(spark, folder)), 10)


def user_top_app_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most-used app on each day label."""
    return analytics.user_top_app_per_day(usage.user_app_usage_daily(_usage(spark, folder)))


def app_share_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each app's share of all active time on its day label."""
    return analytics.app_share_of_day(usage.app_usage_daily(_usage(spark, folder)))


def distinct_users_per_app_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per day label and app."""
    return analytics.distinct_users_per_app_daily(_usage(spark, folder))


def approx_distinct_users_per_app_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per day label and app from a HyperLogLog++ sketch."""
    return analytics.approx_distinct_users_per_app_daily(_usage(spark, folder))


def active_time_quantiles_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of entry active time per app."""
    return analytics.active_time_quantiles_per_app(_usage(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, reports and usage rows per day label."""
    return analytics.daily_active_users(_reports(spark, folder))


def app_usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Active time per day label and app, with day subtotals and a grand total."""
    return analytics.app_usage_rollup(_usage(spark, folder))


def app_usage_hour_over_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each app's hourly active time beside the previous hour's and the change."""
    return analytics.app_usage_hour_over_hour(usage.app_usage_hourly(_usage(spark, folder)))


def user_running_daily_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per report, its user's running active time for the day label up to its end time."""
    return analytics.user_running_daily_total(_reports(spark, folder))


def app_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How many reports list each pair of apps together."""
    return analytics.app_cooccurrence(_reports(spark, folder))


def first_seen_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: first and last day label used and the number of days."""
    return analytics.first_seen_apps(_usage(spark, folder))


def app_usage_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each user's use of each app, split by 30 minutes of silence."""
    return analytics.app_usage_session_windows(_usage_by(spark, folder, "userId"))


# --- keys and cells -----------------------------------------------------------------------

def row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user 2-minute sliding totals with a stable ``<epoch ms>_<JSON keys>`` record key."""
    totals = usage.user_app_usage_sliding(_usage_by(spark, folder, "userId", "day"))
    return totals.select(keys.row_key("window_start", "user_id", "day", "package")
                         .alias("row_key"), "window_start", "user_id", "day", "package",
                         "active_time")


def to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user daily app totals as wide-column store cells."""
    return reshape.to_cells(usage.user_app_usage_daily(_usage(spark, folder)))


# --- log lines ----------------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "log_lines"), spark)


def parse_reports_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Each log line parsed into a typed report; bad lines kept as corrupt records."""
    return decoding.parse_reports_lenient(_lines(spark, folder))


def parse_reports_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines parsed into typed reports; the job fails on the first invalid line."""
    return decoding.parse_reports_strict(_lines(spark, folder))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Begin and end times of each log line as timestamps (epoch seconds or millis)."""
    return decoding.epoch_times(_lines(spark, folder))


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line as a typed report with its file, line number and arrival time."""
    return decoding.read_reports(_lines(spark, folder))


def read_day_files(spark: SparkSession, folder: str, day: str = "2025-03-10") -> DataFrame:
    """Typed reports of the log files whose name starts with ``day``."""
    lines = read_table(spark, folder, "log_lines")
    return decoding.read_reports(decoding.lines_of_day_files(lines, day))


def read_log_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reports of every file in the log directory, whatever its name."""
    return decoding.read_reports(_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines, written to their own table beside one of the valid reports, and read back.

    The lines are parsed once; both tables are written from the checked reports.
    """
    root = run_folder(spark, "checked-lines")
    decoding.validated(_lines(spark, folder)).write.parquet(f"{root}/all")
    checked = spark.read.parquet(f"{root}/all")
    decoding.valid_reports(checked).write.parquet(f"{root}/valid")
    decoding.bad_lines(checked).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def log_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, quarantined lines, valid reports and usage rows."""
    return decoding.log_file_quality(_lines(spark, folder))


def _by_day(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows as a table partitioned by day label, and read it back."""
    path = run_folder(spark, name)
    tables_io.write_partitions(rows, path, ["day"])
    return tables_io.read_partitions(spark, path, rows.schema).select(*rows.columns)


def report_log_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """All log lines as flat usage rows, written partitioned by day label and read back."""
    rows = decoding.backfill_rows(_lines(spark, folder))
    return _by_day(spark, rows, "backfill")


# --- topic records ------------------------------------------------------------------------

def _records(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "topic_messages"), spark)


def payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record's value as text."""
    return decoding.payload_text(_records(spark, folder))


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record's metadata beside its parsed report."""
    return decoding.decode_envelope(_records(spark, folder))


def dedup_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records without redelivered copies: the first delivery of each value."""
    return topic.dedup_redelivered(_records(spark, folder))


def dedup_user_daily_usage_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user daily app totals from the topic, each redelivered report counted once."""
    first = topic.dedup_redelivered(_records(spark, folder))
    reports = decoding.topic_reports(first, keep=())
    return usage.user_app_usage_daily(reshape.usage_from_parsed(reports))


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: counts, offset range and gaps, nulls, backward time steps."""
    return topic.partition_offsets(_records(spark, folder))


# --- stored totals ------------------------------------------------------------------------

def compact_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The current total per user, day label and app from the stored change log."""
    return totals_store.compact_changelog(read_table(spark, folder, "daily_usage_store"))


def merge_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals with new ones upserted, published as a new table version and read back."""
    stored = totals_store.compact_changelog(read_table(spark, folder, "daily_usage_store"))
    new = usage.user_app_usage_daily(_usage(spark, folder))
    root = run_folder(spark, "daily_totals")
    tables_io.write_version(totals_store.merge_totals(stored, new), root)
    return tables_io.read_current(spark, root)


# --- report health ------------------------------------------------------------------------


# --- streaming ----------------------------------------------------------------------------
#
# Each streaming query runs its job over the whole input with an available-now trigger,
# under a fresh folder in the shared folder (output and checkpoint side by side), and
# returns the output read back: the current rows of a change log, the latest snapshot, the
# archive or what the callbacks stored.

def _stream_reports(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "usage_reports")


def _stream_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.flatten_usage(_stream_reports(spark, folder))


def _stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "log_lines")


def _stream_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return topic_source.records_from_table(spark, folder, ["behavior"], stream=True)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _replay(spark: SparkSession, path: str, schema, keys: list[str]) -> DataFrame:
    """Current rows of a change log; empty when the job wrote no batch."""
    return merged_log.replay(spark, path, schema, keys)


def _snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The latest snapshot; empty when the job wrote no batch."""
    if not tables_io.exists(spark, path):
        return _empty(spark, schema)
    return sinks.read_snapshot(spark, path, schema).select(*schema.names)


def _changelog(spark: SparkSession, totals: DataFrame, name: str, keys: list[str],
               mode: str = "update") -> DataFrame:
    root = run_folder(spark, name)
    out = f"{root}/changelog"
    runner.run_until_drained(totals, name, f"{root}/checkpoint", output_mode=mode,
                             write_batch=merged_log.merging_writer(out, keys))
    return _replay(spark, out, totals.schema, keys)


def _running_totals(spark: SparkSession, reports: DataFrame, totals, name: str,
                    keys: list[str]) -> DataFrame:
    """Totals that run on over the batches of a stream, kept in a change log and read back."""
    root = run_folder(spark, name)
    out = f"{root}/changelog"
    runner.run_until_drained(reports, name, f"{root}/checkpoint", output_mode="append",
                             write_batch=merged_log.adding_writer(out, keys, totals))
    return _replay(spark, out, totals(reports).schema, keys)


def _snapshots(spark: SparkSession, totals: DataFrame, name: str) -> DataFrame:
    root = run_folder(spark, name)
    out = f"{root}/snapshots"
    runner.run_until_drained(totals, name, f"{root}/checkpoint", output_mode="complete",
                             write_batch=sinks.snapshot_writer(out))
    return _snapshot(spark, out, totals.schema)


def _file_sink(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    root = run_folder(spark, name)
    out = f"{root}/table"
    runner.run_until_drained(rows, name, f"{root}/checkpoint", output_mode="append",
                             sink_format="parquet", path=out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


SLIDING_KEYS = ["window_start", "user_id", "day", "package"]


def stream_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per app, the whole table re-emitted on every batch."""
    return _snapshots(spark, usage.app_usage_daily(_stream_usage(spark, folder)),
                      "stream_complete")


def stream_update(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user daily app totals; each batch emits only the groups it changed."""
    return _changelog(spark, usage.user_app_usage_daily(_stream_usage(spark, folder)),
                      "stream_update", ["user_id", "day", "package"])


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly app totals with no watermark: late reports still revise their hour."""
    reports = stream_table(spark, folder, "usage_reports", max_files_per_trigger=1)
    root = run_folder(spark, "stream_late_data")
    table = aggregates.WholeTable(f"{root}/checkpoint/totals", S.APP_WINDOW_TOTALS, ("active_time",))
    runner.run_until_drained(
        reshape.flatten_usage(reports).select("end_time", "package", "active_time"), "stream_late_data",
        f"{root}/checkpoint", output_mode="append",
        write_batch=lambda batch, n: table.add(usage.app_usage_hourly(batch), n))
    return table.read(spark)


def watermarked_usage(spark: SparkSession, folder: str) -> DataFrame:
    """2-minute sliding per-user app totals with a 10-minute watermark, closed windows only.

    A report that ends after it arrived comes from a wrong clock. It would move the watermark
    ahead and make all reports after it late, so such reports are left out, within the
    watermark's delay.
    """
    ahead = F.unix_micros("endtime") - F.unix_micros("arrived") > 600_000_000
    reports = _stream_reports(spark, folder).where(~F.coalesce(ahead, F.lit(False)))
    root = run_folder(spark, "watermarked_usage")
    totals = OpenTotals(f"{root}/checkpoint/windows", usage.user_sliding_of_reports, SLIDING_KEYS, "10 minutes")
    runner.run_until_drained(reports.select(*reshape.USAGE_FIELDS), "watermarked_usage", f"{root}/checkpoint",
                             output_mode="append",
                             write_batch=totals.closed(sinks.changelog_writer(f"{root}/table")))
    return _logged(spark, f"{root}/table", usage.user_sliding_of_reports(reports).schema)


def continuous_job_runner(spark: SparkSession, folder: str) -> DataFrame:
    """One named job over two sources: reports from the log files and from the topic,
    totalled per user, day label and app, written as a change log."""
    from_files = decoding.parse_reports_lenient(_stream_lines(spark, folder), keep=())
    from_topic = decoding.topic_reports(
        topic_source.records_from_table(spark, folder, stream=True), keep=())
    reports = from_files.unionByName(from_topic)
    totals = usage.user_app_usage_daily(reshape.usage_from_parsed(reports))
    return _changelog(spark, totals, "continuous_job_runner", ["user_id", "day", "package"])


def sink_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user 2-minute sliding totals streamed into a change log, read back as current rows."""
    return _running_totals(spark, _stream_reports(spark, folder).select(*reshape.USAGE_FIELDS),
                           usage.user_sliding_of_reports, "sink_changelog", SLIDING_KEYS)


def sink_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and app trailing-hour totals, the whole result stored as a snapshot per batch.

    The job keeps minute panes between batches and each batch expands them into windows.
    """
    rows = _stream_usage(spark, folder)
    root = run_folder(spark, "sink_snapshots")
    out = f"{root}/snapshots"
    write = aggregates.sliding_snapshot_writer(sinks.snapshot_writer(out), f"{root}/checkpoint/panes",
                                               ["day", "package"], "60 minutes", "1 minute")
    runner.run_until_drained(rows, "sink_snapshots", f"{root}/checkpoint", output_mode="append",
                             write_batch=write)
    return _snapshot(spark, out, usage.day_app_usage_trailing_hour(rows).schema)


def sink_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Per-app 5-minute sliding totals streamed into a table with one current row per key."""
    rows = _stream_usage(spark, folder).select("end_time", "package", "active_time")
    root = run_folder(spark, "sink_upsert")
    table = KeyedTable(f"{root}/table", usage.app_usage_sliding(rows).schema, ("window_start", "package"))
    runner.run_until_drained(rows, "sink_upsert", f"{root}/checkpoint", output_mode="append",
                             write_batch=sinks.reading_once(
                                 lambda batch, n: table.add(usage.app_usage_sliding(batch), n)))
    return table.read(spark)


def sink_console(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records printed batch by batch as text; returns the rows that were printed."""
    records = topic_source.records_from_table(spark, folder, stream=True)
    root = run_folder(spark, "sink_console")
    text = decoding.payload_text(records)
    jobs.console(text, f"{root}/printed", f"{root}/checkpoint", "sink_console")
    return _logged(spark, f"{root}/printed", text.schema)


def _logged(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows that a job has stored by batch; empty when it wrote no batch."""
    if not tables_io.exists(spark, path):
        return _empty(spark, schema)
    return sinks.read_changelog(spark, path, schema).select(*schema.names)


class RowSizes(sinks.RowCallback):
    """Adds up the active time of a partition's rows and logs it when the partition ends."""

    def open(self, partition_id: int, batch_id: int) -> bool:
        self.name, self.total = f"batch {batch_id}, partition {partition_id}", 0
        return True

    def process(self, row: dict) -> None:
        self.total += row["active_time"] or 0

    def close(self, error: BaseException | None) -> None:
        logging.getLogger(__name__).info("%s: %d seconds, error %s", self.name, self.total, error)


def sink_row_callback(spark: SparkSession, folder: str,
                      callback: sinks.RowCallback | None = None) -> DataFrame:
    """Each usage row handed to ``callback``; returns the rows that it took."""
    rows = _stream_usage(spark, folder)
    root = run_folder(spark, "sink_row_callback")
    runner.run_until_drained(rows, "sink_row_callback", f"{root}/checkpoint", output_mode="append",
                             write_batch=sinks.row_callback(callback or RowSizes(), f"{root}/delivered"))
    return _logged(spark, f"{root}/delivered", rows.schema)


def sink_partition_callback(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's wide row handed to one logger per partition; returns the rows that it took."""
    rows = reshape.report_wide_row(_stream_reports(spark, folder))
    root = run_folder(spark, "sink_partition_callback")
    writer = sinks.partition_callback(
        lambda batch_id, partition_id: logging.getLogger(f"reports.{batch_id}.{partition_id}"),
        lambda log, reports: log.info("%d reports", len(reports)), lambda log: None,
        f"{root}/delivered")
    runner.run_until_drained(rows, "sink_partition_callback", f"{root}/checkpoint",
                             output_mode="append", write_batch=writer)
    return _logged(spark, f"{root}/delivered", rows.schema)


def sink_report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per report appended to an archive partitioned by day label."""
    reports = _stream_reports(spark, folder)
    rows = reports.select(F.col("userId").alias("user_id"), "day",
                          F.col("endtime").alias("end_time"),
                          F.col("arrived").alias("arrival_time"), "source_file",
                          reshape.app_map(F.col("data")).alias("apps"))
    root = run_folder(spark, "sink_report_archive")
    runner.run_until_drained(rows, "sink_report_archive", f"{root}/checkpoint", output_mode="append",
                             write_batch=sinks.partitioned_writer(f"{root}/archive", ["day"]))
    return _logged(spark, f"{root}/archive", rows.schema)


def hourly_report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports of topic ``behavior`` archived once per hour window of arrival."""
    root = run_folder(spark, "hourly_report_archive")
    jobs.hourly_report_archive(_stream_behavior(spark, folder), f"{root}/archive",
                               f"{root}/quarantine", f"{root}/checkpoint")
    cols = ["window_start", "window_end", "topic", "partition", "offset", "user_id", "day",
            "end_time", "apps"]
    schema = ("window_start timestamp, window_end timestamp, topic string, partition int, "
              "offset bigint, user_id string, day string, end_time timestamp, "
              "apps map<string,bigint>")
    if not tables_io.exists(spark, f"{root}/archive"):
        return _empty(spark, schema).select(*cols)
    return spark.read.schema(schema).parquet(f"{root}/archive").select(*cols)


def user_daily_usage_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Log files streamed into per-user 2-minute sliding totals, via a change log."""
    root = run_folder(spark, "user_daily_usage_updates")
    lines = _stream_lines(spark, folder)
    jobs.user_daily_usage_updates(lines, f"{root}/changelog", f"{root}/checkpoint")
    schema = usage.user_app_usage_sliding(
        reshape.usage_from_parsed(decoding.parse_reports_lenient(lines))).schema
    return _replay(spark, f"{root}/changelog", schema, SLIDING_KEYS)


def app_usage_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Log files streamed into per-app 5-minute sliding totals, one current row per key."""
    root = run_folder(spark, "app_usage_monitor")
    jobs.app_usage_monitor(_stream_lines(spark, folder), f"{root}/table", f"{root}/checkpoint")
    return jobs.monitored_usage(f"{root}/table").read(spark)


def day_usage_snapshots(spark: SparkSession, folder: str, day: str = "2025-03-10") -> DataFrame:
    """One day's log files streamed into trailing-hour totals, stored as snapshots."""
    root = run_folder(spark, "day_usage_snapshots")
    lines = _stream_lines(spark, folder)
    jobs.day_usage_snapshots(lines, day, f"{root}/snapshots", f"{root}/checkpoint")
    schema = usage.day_app_usage_trailing_hour(
        reshape.usage_from_parsed(decoding.parse_reports_lenient(lines))).schema
    return _snapshot(spark, f"{root}/snapshots", schema)


def user_trailing_hour_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Topic ``behavior`` streamed into per-user trailing-hour totals, via a change log."""
    root = run_folder(spark, "user_trailing_hour_updates")
    records = _stream_behavior(spark, folder)
    jobs.user_trailing_hour_updates(records, f"{root}/changelog", f"{root}/checkpoint")
    schema = usage.user_app_usage_trailing_hour(reshape.usage_from_parsed(
        decoding.topic_reports(records, keep=()))).schema
    return _replay(spark, f"{root}/changelog", schema, SLIDING_KEYS)


def topic_payload_echo(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of topic ``behavior`` printed as text per batch; returns what was printed."""
    root = run_folder(spark, "topic_payload_echo")
    records = _stream_behavior(spark, folder)
    jobs.topic_payload_echo(records, f"{root}/printed", f"{root}/checkpoint")
    return _logged(spark, f"{root}/printed", decoding.payload_text(records).schema)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Records of topic ``behavior`` from the earliest offsets, delivered through a checkpointed
    stream into a table."""
    return _file_sink(spark, _stream_behavior(spark, folder), "read_topic")


def read_topic_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Records of ``behavior`` and ``behavior-replay`` appended after the job starts, as text.

    The job starts at the end of each partition, so over an unchanging topic it delivers
    nothing. Where it started is stored beside its checkpoint, for restarts.
    """
    topics = ["behavior", "behavior-replay"]
    ends = topic_source.starting_offsets(topic_source.records_from_table(spark, folder, topics),
                                         run_folder(spark, "latest-offsets"))
    live = topic_source.records_from_table(spark, folder, topics, stream=True)
    return _file_sink(spark, topic_source.as_text(topic_source.after_offsets(live, ends)),
                      "read_topic_latest")


def user_app_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Users in four segments by how their active time splits over the top 20 apps."""
    return segments.user_app_profile_clusters(_usage(spark, folder), k=4)


def app_retention_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and day label: users, users back the next day label, and the rate."""
    return analytics.app_retention_next_day(_usage(spark, folder))


def app_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: the UTC hour of day with the most active time."""
    return analytics.app_peak_hour(_usage(spark, folder))


def app_new_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and day label: its users and how many of them used it for the first time."""
    return analytics.app_new_users_daily(_usage_by(spark, folder, "userId"))


def last_hour_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The reports of the last hour before the first whole minute after all arrivals."""
    reports = _reports(spark, folder)
    last = reports.agg(F.date_trunc("minute", F.max("arrived")).alias("m")).first()["m"]
    moment = (last or datetime(1970, 1, 1)) + timedelta(minutes=1)
    return windows.reports_of_last(reports, moment)


def long_running_user_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user 2-minute totals from a job with bounded state, without misdated reports."""
    root = run_folder(spark, "long_running_user_usage")
    reports = _stream_reports(spark, folder)
    jobs.long_running_user_usage(reports, f"{root}/changelog", f"{root}/aside",
                                 f"{root}/checkpoint")
    schema = usage.user_app_usage_sliding(reshape.flatten_usage(reports)).schema
    return _replay(spark, f"{root}/changelog", schema, SLIDING_KEYS)


def report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports of topic ``behavior`` streamed into cells for their user and apps."""
    root = run_folder(spark, "report_cells")
    records = _stream_behavior(spark, folder)
    jobs.report_cells(records, f"{root}/cells", f"{root}/checkpoint")
    return _logged(spark, f"{root}/cells", decoding.report_cells(records).schema)


def _clean_store(spark: SparkSession, folder: str) -> str:
    store = run_folder(spark, "clean_report_load")
    reports_store.load_clean_reports(_lines(spark, folder), _records(spark, folder), store)
    return store


def clean_report_load(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines and topic messages loaded into one table of valid reports by day; invalid ones
    go to a quarantine table with their reason."""
    return reports_store.clean_reports(spark, _clean_store(spark, folder))


def user_report_lookup(spark: SparkSession, folder: str, user_id: str = "14") -> DataFrame:
    """Everything that one user sent, found in the stored clean reports."""
    return reports_store.reports_of_user(spark, _clean_store(spark, folder), user_id)


def reconcile_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Users, days and apps on which stored totals differ from those of the reports."""
    stored = totals_store.compact_changelog(read_table(spark, folder, "daily_usage_store"))
    return totals_store.reconcile(stored, usage.user_app_usage_daily(_usage(spark, folder)))


def heavy_use_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose running time of a day label passed four hours, at the line where it did."""
    root = run_folder(spark, "heavy_use_alerts")
    jobs.heavy_use_alerts(_stream_lines(spark, folder), f"{root}/alerts", f"{root}/checkpoint")
    return _logged(spark, f"{root}/alerts", _empty(spark, alerts.ALERTS).schema)


def app_recommendations(spark: SparkSession, folder: str, day: str = "2025-03-24") -> DataFrame:
    """Ten apps for each user that they did not use before ``day``, best first."""
    return analytics.app_recommendations(_usage(spark, folder), day)


def daily_total_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of the daily totals per app from one date of arrival to the next."""
    root = run_folder(spark, "daily_total_revisions")
    jobs.daily_total_changes(_stream_reports(spark, folder), f"{root}/changes", f"{root}/checkpoint")
    return revisions.revisions(_logged(spark, f"{root}/changes",
                                       _empty(spark, revisions.CHANGES).schema))


def job_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Batches and records read by two jobs, from the table that records them while they run."""
    root = run_folder(spark, "job_progress")
    with progress.recorded(spark, f"{root}/progress"):
        jobs.hourly_report_archive(_stream_behavior(spark, folder), f"{root}/archive",
                                   f"{root}/quarantine", f"{root}/archive-checkpoint")
        jobs.user_daily_usage_updates(_stream_lines(spark, folder), f"{root}/updates",
                                      f"{root}/updates-checkpoint")
    names = spark.createDataFrame([("hourly_report_archive",), ("user_daily_usage_updates",)], "job string")
    found = progress.read_progress(spark, f"{root}/progress").groupBy("job").agg(
        F.count_if(F.col("input_rows") > 0).alias("batches"), F.sum("input_rows").alias("input_rows"))
    return names.join(found, "job", "left").fillna(0)


def app_churn_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and week: users of the week before, those who did not come back, and the rate."""
    return analytics.app_churn_weekly(_usage(spark, folder))


def user_weekly_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and week: active time, days, most used app and the week before."""
    return analytics.user_weekly_digest(_usage(spark, folder))


def user_reported_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The unbroken periods that each user's reports cover; between them the device sent nothing."""
    return periods.reported_periods(_reports(spark, folder))


def user_churn_risk(spark: SparkSession, folder: str, cutoff: str = "2025-03-24") -> DataFrame:
    """How likely each user is to send nothing in the week from ``cutoff`` on."""
    return churn.churn_risk(_usage(spark, folder), cutoff)

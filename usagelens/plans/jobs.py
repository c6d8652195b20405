"""The continuous jobs: sources, transforms and sinks put together.

Each job takes its (streaming) input, an output folder and a checkpoint folder, runs until
the available input is drained (or, given a processing-time trigger, until stopped) and
returns the streaming query. ``read_*`` functions read a job's output back as a table.

| Job | Input | Totals | Mode | Output |
| --- | --- | --- | --- | --- |
| ``hourly_report_archive`` | topic ``behavior`` | none: each report in the 60 hour windows of its arrival | append | archive by day, quarantine |
| ``user_daily_usage_updates`` | log files | per user, day, app; 2 min / 1 min | update | change log |
| ``app_usage_monitor`` | log files | per app; 5 min / 1 min | update | upserted table |
| ``day_usage_snapshots`` | one day's log files | per day, app; 60 min / 1 min | complete | snapshots |
| ``user_trailing_hour_updates`` | topic ``behavior`` | per user, day, app; 60 min / 2 min | update | change log |
| ``long_running_user_usage`` | reports | per user, day, app; 2 min / 1 min, bounded state | update | change log, reports set aside |
| ``heavy_use_alerts`` | log files | running time per user and day | append | alerts by batch |
| ``report_cells`` | topic ``behavior`` | none | append | cells by batch |
| ``follow_logs`` | log files that still grow | none | append | lines by batch |
| ``topic_payload_echo`` | topic ``behavior`` | none | append | console |
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schema as S
from ..functions import decode as D
from ..operators import decoding, reshape, revisions, usage
from ..streaming import aggregates, alerts, merged_log, runner, sinks
from ..streaming.arrival_windows import ArrivalWindows
from ..streaming.keyed_table import KeyedTable
from ..streaming.open_totals import OpenTotals
from ..streaming.progress import counted

Trigger = str | None
WINDOW_KEYS = ("window_start", "user_id", "day", "package")


def _run(df: DataFrame, name: str, checkpoint: str, trigger: Trigger, **kwargs):
    if trigger:
        return runner.start(df, name, checkpoint, trigger=trigger, **kwargs)
    return runner.run_until_drained(df, name, checkpoint, **kwargs)


def hourly_report_archive(records: DataFrame, out: str, quarantine: str, checkpoint: str,
                          trigger: Trigger = None) -> StreamingQuery:
    """Archive every valid report of the topic as a wide per-app row, once per hour window
    (sliding by a minute) of its record time; invalid and null-value records go to the
    quarantine with topic, partition, offset and reason.

    A window is written once it has closed (see ``ArrivalWindows``). A run that drains its input
    also writes the windows that are still open; what arrives later goes into them at once. Each
    batch writes under its batch id, partitioned by day label, so a retried batch replaces its rows.
    """
    archive = ArrivalWindows(out, f"{checkpoint}/windows", S.ARCHIVED_REPORTS, ["day"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.where(F.col("reason").isNotNull())
             .select("topic", "partition", "offset", "reason")
             .write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}"))
            archive.write(batch.where(F.col("reason").isNull()).withColumn(
                "apps", reshape.app_map(F.col("apps"), "package", "active_time")), batch_id)
        finally:
            batch.unpersist()

    query = _run(decoding.valid_topic_reports(counted(records)), "hourly_report_archive", checkpoint, trigger,
                 output_mode="append", write_batch=write)
    if not trigger:
        archive.drain(records.sparkSession)
    return query


def user_daily_usage_updates(lines: DataFrame, out: str, checkpoint: str,
                             trigger: Trigger = None,
                             watermark: str | None = None) -> StreamingQuery:
    """Log lines -> per user, day and app 2-minute sliding totals -> change log (changed totals).

    The log itself carries the totals from batch to batch. With a ``watermark`` (such as
    ``"48 hours"``) the stream's state does, which drops the state of windows that ended that long
    before the latest end time seen. One report dated far ahead would close all windows, so set such
    reports aside first; ``long_running_user_usage`` does both.
    """
    parsed = decoding.parse_reports_lenient(counted(lines), keep=())
    if not watermark:
        return _run(parsed.select("user_id", "day", "end_time", "apps"), "user_daily_usage_updates",
                    checkpoint, trigger, output_mode="append", write_batch=merged_log.adding_writer(
                        out, WINDOW_KEYS, usage.user_sliding_of_parsed))
    totals = usage.user_app_usage_sliding(
        aggregates.with_watermark(reshape.usage_from_parsed(parsed), watermark))
    return _run(totals, "user_daily_usage_updates", checkpoint, trigger, output_mode="update",
                write_batch=merged_log.merging_writer(out, WINDOW_KEYS))


def app_usage_monitor(lines: DataFrame, out: str, checkpoint: str,
                      trigger: Trigger = None) -> StreamingQuery:
    """Log lines -> per app 5-minute sliding totals, the changed ones of each batch -> upserted table.

    After each batch the table holds the complete result, one row per window and app; a batch
    rewrites only the parts of it that hold changed totals. Read it with ``monitored_usage``.
    """
    rows = reshape.usage_from_parsed(decoding.parse_reports_lenient(counted(lines), keep=()))
    table = monitored_usage(out)
    return _run(rows.select("end_time", "package", "active_time"), "app_usage_monitor", checkpoint, trigger,
                output_mode="append", write_batch=sinks.reading_once(
                    lambda batch, n: table.add(usage.app_usage_sliding(batch), n)))


def monitored_usage(out: str) -> KeyedTable:
    """The table that ``app_usage_monitor`` keeps under ``out``."""
    return KeyedTable(out, S.APP_WINDOW_TOTALS, ("window_start", "package"))


def day_usage_snapshots(lines: DataFrame, day: str, out: str, checkpoint: str,
                        trigger: Trigger = None) -> StreamingQuery:
    """One day's log files -> per day and app trailing-hour totals -> a snapshot per batch.

    The job keeps minute panes between batches; each batch expands them into the hour windows
    and stores the whole result as a snapshot.
    """
    parsed = decoding.parse_reports_lenient(decoding.lines_of_day_files(lines, day))
    write = aggregates.sliding_snapshot_writer(sinks.snapshot_writer(out), f"{checkpoint}/panes",
                                               ["day", "package"], "60 minutes", "1 minute")
    return _run(reshape.usage_from_parsed(parsed), "day_usage_snapshots", checkpoint, trigger,
                output_mode="append", write_batch=write)


def user_trailing_hour_updates(records: DataFrame, out: str, checkpoint: str,
                               trigger: Trigger = None,
                             watermark: str | None = None) -> StreamingQuery:
    """Topic records -> per user, day and app trailing-hour totals every 2 minutes ->
    change log (changed totals).

    The log itself carries the totals from batch to batch. With a ``watermark`` (see
    ``user_daily_usage_updates``) the stream's state does, and late reports are dropped.
    """
    reports = decoding.topic_reports(records, keep=())
    if not watermark:
        return _run(reports.select("user_id", "day", "end_time", "apps"), "user_trailing_hour_updates",
                    checkpoint, trigger, output_mode="append", write_batch=merged_log.adding_writer(
                        out, WINDOW_KEYS, usage.user_trailing_hour_of_parsed))
    totals = usage.user_app_usage_trailing_hour(
        aggregates.with_watermark(reshape.usage_from_parsed(reports), watermark))
    return _run(totals, "user_trailing_hour_updates", checkpoint, trigger,
                output_mode="update", write_batch=merged_log.merging_writer(out, WINDOW_KEYS))


def topic_payload_echo(records: DataFrame, printed: str, checkpoint: str,
                       trigger: Trigger = None) -> StreamingQuery:
    """Print each batch of topic records as their text values, and record them under ``printed``."""
    text = records.select("topic", "partition", "offset",
                          D.payload_text(F.col("value")).alias("value"))
    return console(text, printed, checkpoint, "topic_payload_echo", trigger=trigger)


def console(df: DataFrame, printed: str, checkpoint: str, name: str, mode: str = "append",
            trigger: Trigger = None) -> StreamingQuery:
    """Print every row of each batch of a stream, and record the rows under ``printed``."""
    return _run(df, name, checkpoint, trigger, output_mode=mode,
                write_batch=sinks.print_writer(printed))


def long_running_user_usage(reports: DataFrame, out: str, aside: str, checkpoint: str,
                            hours: int = 24, trigger: Trigger = None) -> StreamingQuery:
    """Per user, day and app 2-minute totals that can run for months -> change log (update).

    Reports that end more than ``hours`` before or after their arrival are written to ``aside``
    and counted nowhere. The others arrive in order, so an end time can lie at most twice that
    behind the latest one seen: state is dropped then, and no counted report comes too late.
    """
    away = F.abs(F.unix_micros("endtime") - F.unix_micros("arrived"))
    far = F.coalesce(away > hours * 3_600_000_000, F.lit(False))
    totals = OpenTotals(f"{checkpoint}/windows", usage.user_sliding_of_reports, WINDOW_KEYS, f"{2 * hours} hours")
    _run(reports.where(far), "reports_set_aside", f"{checkpoint}/aside", trigger,
         output_mode="append", write_batch=sinks.changelog_writer(aside))
    return _run(reports.where(~far).select(*reshape.USAGE_FIELDS), "long_running_user_usage",
                f"{checkpoint}/totals", trigger, output_mode="append",
                write_batch=totals.changed(merged_log.merging_writer(out, WINDOW_KEYS)))


def report_cells(records: DataFrame, out: str, checkpoint: str,
                 trigger: Trigger = None) -> StreamingQuery:
    """Topic records -> cells of a wide-column store, one for the user and one per app."""
    return _run(decoding.report_cells(records), "report_cells", checkpoint, trigger,
                output_mode="append", write_batch=sinks.changelog_writer(out))


def follow_logs(lines: DataFrame, out: str, checkpoint: str, trigger: Trigger = None) -> StreamingQuery:
    """Lines appended to log files -> table of lines by batch; ``lines`` is ``follow_log_files``."""
    return _run(lines, "follow_logs", checkpoint, trigger, output_mode="append",
                write_batch=sinks.changelog_writer(out))


def heavy_use_alerts(lines: DataFrame, out: str, checkpoint: str, limit: int = 14_400,
                     trigger: Trigger = None) -> StreamingQuery:
    """Log lines -> one alert per user and day label whose running time passes ``limit``."""
    write = alerts.first_beyond(sinks.changelog_writer(out), f"{checkpoint}/totals", limit)
    return _run(decoding.read_reports(lines), "heavy_use_alerts", checkpoint, trigger,
                output_mode="append", write_batch=write)


def daily_total_changes(reports: DataFrame, out: str, checkpoint: str,
                        trigger: Trigger = None) -> StreamingQuery:
    """Reports -> what each batch adds to the daily totals per app, by date of arrival.

    The job keeps no state; a batch without reports stores nothing. Read the table with
    ``operators.revisions``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.changelog_writer(out)(revisions.daily_total_changes(batch).coalesce(1), batch_id)
    return _run(reports, "daily_total_changes", checkpoint, trigger, output_mode="append",
                write_batch=write)

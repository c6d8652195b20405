"""Past states of the daily totals, recorded progress of jobs, and reports sent one way."""

import os
import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from usagelens.operators import revisions, usage
from usagelens.operators.reshape import flatten_usage
from usagelens.plans import expected_sql as X
from usagelens.plans import queries as Q
from usagelens.sources.tables import MAX_FILES_CONF, read_table
from usagelens.streaming import runner, sinks
from usagelens.streaming.one_way import one_way_records

from .conftest import assert_same


def test_revisions_match_sql_and_give_each_snapshot(spark, tables, scratch):
    assert assert_same(Q.daily_total_revisions(spark, tables), X.DAILY_TOTAL_REVISIONS_SQL, tables,
                       scratch) > 0
    reports = read_table(spark, tables, "usage_reports")
    for as_of in (date(2025, 3, 12), date(2026, 1, 1)):
        want = usage.app_usage_daily(flatten_usage(reports.where(F.to_date("arrived") <= F.lit(as_of))))
        got = revisions.snapshot(revisions.daily_total_changes(reports), as_of)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_progress_counts_each_record_once(spark, tables):
    got = {r.job: (r.batches, r.input_rows) for r in Q.job_progress(spark, tables).collect()}
    messages = read_table(spark, tables, "topic_messages").where("topic = 'behavior'").count()
    assert got == {"hourly_report_archive": (1, messages),
                   "user_daily_usage_updates": (1, read_table(spark, tables, "log_lines").count())}


def test_one_way_records_across_batches_and_restarts(spark, scratch):
    root, start = f"{scratch}/one-way-{uuid.uuid4().hex}", datetime(2025, 3, 3)
    # (side, id, hours, value): made up for the test; ids on a side are in order of arrival.
    sent = [("l", 1, 0, "a"), ("r", 1, 24, "a"), ("l", 2, 1, "b"), ("l", 3, 2, "c"), ("l", 4, 2, "c"),
            ("r", 2, 25, "c"), ("r", 3, 27, "b"), ("l", 5, 30, None), ("r", 4, 40, "d"),
            ("l", 6, 39, "d"), ("l", 7, 60, "e"), ("r", 5, 61, "f"), ("l", 8, 200, "x"), ("r", 6, 200, "y")]
    found = []
    for hours in (26, 50, 100, 300):
        for side in "lr":
            os.makedirs(f"{root}/{side}", exist_ok=True)
            done = hours - {26: 26, 50: 24, 100: 50, 300: 200}[hours]
            rows = [(i, start + timedelta(hours=h), v) for s, i, h, v in sent if s == side and done <= h < hours]
            spark.createDataFrame(rows, "id int, arrival_time timestamp, value string").coalesce(1) \
                .write.mode("append").parquet(f"{root}/{side}")
        left, right = (spark.readStream.schema("id int, arrival_time timestamp, value string")
                       .parquet(f"{root}/{side}") for side in "lr")
        rows = one_way_records(left, right)
        runner.run_until_drained(rows, "one_way", f"{root}/checkpoint", output_mode="append",
                                 write_batch=sinks.changelog_writer(f"{root}/out"))
        found.append(sorted((r.source, r.id) for r in
                            sinks.read_changelog(spark, f"{root}/out", rows.schema).collect()))
    assert found[-1] == [("log", 2), ("log", 7), ("topic", 3), ("topic", 5)]
    assert found[0] == [] and ("log", 2) in found[2] and len(found[2]) < 4

"""Streaming jobs: final results equal the batch statement, across batches and restarts."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from usagelens.operators import reshape, usage
from usagelens.plans import expected_sql as X
from usagelens.plans import jobs
from usagelens.plans import queries as Q
from usagelens.sources import topic
from usagelens.sources.tables import MAX_FILES_CONF, stream_table
from usagelens.streaming import runner, sinks

from .conftest import assert_same, data_root

MAPS = "* REPLACE (list_sort(map_entries(apps)) AS apps)"

CASES = [
    ("stream_complete", Q.stream_complete, X.APP_USAGE_DAILY_SQL, "*"),
    ("stream_update", Q.stream_update, X.USER_APP_USAGE_DAILY_SQL, "*"),
    ("stream_late_data", Q.stream_late_data, X.APP_USAGE_HOURLY_SQL, "*"),
    ("sink_changelog", Q.sink_changelog, X.USER_APP_USAGE_SLIDING_SQL, "*"),
    ("sink_snapshots", Q.sink_snapshots, X.DAY_APP_USAGE_TRAILING_HOUR_SQL, "*"),
    ("sink_upsert", Q.sink_upsert, X.APP_USAGE_SLIDING_SQL, "*"),
    ("sink_row_callback", Q.sink_row_callback, X.FLATTEN_USAGE_SQL, "*"),
    ("sink_partition_callback", Q.sink_partition_callback, X.SINK_PARTITION_CALLBACK_SQL,
     MAPS),
    ("sink_report_archive", Q.sink_report_archive, X.SINK_REPORT_ARCHIVE_SQL, MAPS),
    ("hourly_report_archive", Q.hourly_report_archive, X.HOURLY_REPORT_ARCHIVE_SQL, MAPS),
    ("user_daily_usage_updates", Q.user_daily_usage_updates, X.USER_DAILY_USAGE_UPDATES_SQL,
     "*"),
    ("app_usage_monitor", Q.app_usage_monitor, X.APP_USAGE_MONITOR_SQL, "*"),
    ("day_usage_snapshots", Q.day_usage_snapshots, X.DAY_USAGE_SNAPSHOTS_SQL, "*"),
    ("user_trailing_hour_updates", Q.user_trailing_hour_updates,
     X.USER_TRAILING_HOUR_UPDATES_SQL, "*"),
    ("topic_payload_echo", Q.topic_payload_echo, X.TOPIC_PAYLOAD_ECHO_SQL, "*"),
    ("sink_console", Q.sink_console, X.PAYLOAD_TEXT_SQL, "*"),
    ("read_topic", Q.read_topic, X.READ_TOPIC_SQL, "*"),
    ("read_topic_latest", Q.read_topic_latest, X.READ_TOPIC_LATEST_SQL, "*"),
    ("heavy_use_alerts", Q.heavy_use_alerts, X.HEAVY_USE_ALERTS_SQL, "*"),
    ("long_running_user_usage", Q.long_running_user_usage, X.LONG_RUNNING_USER_USAGE_SQL, "*"),
    ("continuous_job_runner", Q.continuous_job_runner, X.CONTINUOUS_JOB_RUNNER_SQL, "*"),
]

TABLES = ("usage_reports", "log_lines", "topic_messages")


def split_tables(source: str, target: str, parts: int) -> str:
    """The stream tables of ``source`` rewritten as folders of ``parts`` files each, ordered by
    arrival, so a stream reading one file per batch sees several batches."""
    order = {"usage_reports": "arrived", "log_lines": "modified", "topic_messages": "timestamp"}
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet").sort_by(order[name])
        folder = f"{target}/{name}.parquet"
        os.makedirs(folder)
        step = -(-table.num_rows // parts)
        for i in range(parts):
            path = f"{folder}/part-{i:03d}.parquet"
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    os.symlink(f"{source}/daily_usage_store.parquet", f"{target}/daily_usage_store.parquet")
    return target


@pytest.fixture(scope="module")
def split(scratch):
    return split_tables(os.path.join(data_root(), "sf0.001"), f"{scratch}/split-{uuid.uuid4().hex}",
                        4)


@pytest.mark.parametrize("name,query,sql,projection", CASES, ids=[c[0] for c in CASES])
def test_final_result_matches_sql(spark, tables, scratch, name, query, sql, projection):
    assert assert_same(query(spark, tables), sql, tables, scratch, projection) >= 0


@pytest.mark.parametrize("name,query,sql,projection", CASES[:6] + CASES[10:14] + CASES[-3:],
                         ids=[c[0] for c in CASES[:6] + CASES[10:14] + CASES[-3:]])
def test_many_batches_give_the_same_result(spark, split, scratch, name, query, sql,
                                           projection):
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        got = query(spark, split)
        assert assert_same(got, sql, split, scratch, projection) > 0
    finally:
        spark.conf.unset(MAX_FILES_CONF)


def test_restart_resumes_without_loss_or_double_count(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    folder = f"{scratch}/restart-{uuid.uuid4().hex}"
    table = pq.read_table(f"{source}/usage_reports.parquet")
    os.makedirs(f"{folder}/usage_reports.parquet")
    half = table.num_rows // 2

    def add(i, part):
        path = f"{folder}/usage_reports.parquet/part-{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    out, checkpoint = f"{folder}/changes", f"{folder}/checkpoint"

    def run():
        totals = usage.user_app_usage_sliding(
            reshape.flatten_usage(stream_table(spark, folder, "usage_reports")))
        runner.run_until_drained(totals, "restart_test", checkpoint,
                                 write_batch=sinks.changelog_writer(out))
        return totals.schema

    add(0, table.slice(0, half))
    run()
    add(1, table.slice(half))
    schema = run()
    got = sinks.replay_changelog(spark, out, schema,
                                 ["window_start", "user_id", "day", "package"])
    con_folder = f"{folder}/flat"
    os.makedirs(con_folder)
    pq.write_table(table, f"{con_folder}/usage_reports.parquet")
    for name in ("log_lines", "topic_messages", "daily_usage_store"):
        os.symlink(f"{source}/{name}.parquet", f"{con_folder}/{name}.parquet")
    assert_same(got, X.USER_APP_USAGE_SLIDING_SQL, con_folder, scratch)


def test_retried_batch_replaces_its_rows(spark, scratch):
    out = f"{scratch}/retry-{uuid.uuid4().hex}"
    df = spark.createDataFrame([("k", 1)], "key string, active_time bigint")
    write = sinks.changelog_writer(out)
    write(df, 0)
    write(df, 0)
    write(df.selectExpr("key", "active_time + 1 AS active_time"), 1)
    assert sinks.read_changelog(spark, out, df.schema).count() == 2
    assert [tuple(r) for r in sinks.replay_changelog(spark, out, df.schema, ["key"]).collect()] \
        == [("k", 2)]


def test_parse_strict_fails_naming_a_line(spark, tables):
    with pytest.raises(Exception, match="invalid report line"):
        Q.parse_reports_strict(spark, tables).collect()


def test_watermark_drops_late_reports(spark, scratch):
    from datetime import datetime

    folder = f"{scratch}/late-{uuid.uuid4().hex}"
    os.makedirs(f"{folder}/usage_reports.parquet")
    import pyarrow as pa
    times = [datetime(2024, 1, 1, 0, 0, 30), datetime(2024, 1, 1, 1, 0, 5),
             datetime(2024, 1, 1, 1, 0, 6), datetime(2024, 1, 1, 0, 0, 40)]
    for i, t in enumerate(times):
        part = pa.table({
            "userId": ["u"], "day": ["2024-01-01"], "begintime": [t], "endtime": [t],
            "data": [[{"activetime": 10 + i, "package": "p"}]], "source_file": ["f"],
            "arrived": [t]})
        path = f"{folder}/usage_reports.parquet/part-{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        got = {(r.window_start.isoformat(), r.active_time)
               for r in Q.watermarked_usage(spark, folder).collect()}
    finally:
        spark.conf.unset(MAX_FILES_CONF)
    # Rows are dropped as late against the watermark of the previous batch: the last report
    # comes two batches after the one that moved the watermark to 00:50:05, so it is dropped.
    # The windows of 01:00 never close, so append mode never emits them.
    assert got == {("2023-12-31T23:59:00", 10), ("2024-01-01T00:00:00", 10)}


def test_a_report_dated_ahead_does_not_drop_later_ones(spark, scratch):
    from datetime import datetime, timedelta

    import pyarrow as pa
    base = datetime(2024, 1, 1)
    # (arrival, end time): the first report is dated three weeks ahead of its arrival.
    times = [(base, base + timedelta(days=21))] + [
        (base + timedelta(minutes=30 * i), base + timedelta(minutes=30 * i)) for i in range(1, 6)]
    folder = f"{scratch}/ahead-{uuid.uuid4().hex}"
    os.makedirs(f"{folder}/usage_reports.parquet")
    for i, (arrived, end) in enumerate(times):
        part = pa.table({
            "userId": ["u"], "day": ["2024-01-01"], "begintime": [end], "endtime": [end],
            "data": [[{"activetime": 1, "package": "p"}]], "source_file": ["f"],
            "arrived": [arrived]})
        path = f"{folder}/usage_reports.parquet/part-{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        assert Q.watermarked_usage(spark, folder).count() == 8
        assert Q.long_running_user_usage(spark, folder).count() == 10
    finally:
        spark.conf.unset(MAX_FILES_CONF)


def test_archive_writes_windows_when_they_close(spark, split, scratch):
    root = f"{scratch}/archive-{uuid.uuid4().hex}"
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        records = topic.records_from_table(spark, split, ["behavior"], stream=True)
        jobs.hourly_report_archive(records, f"{root}/out", f"{root}/bad", f"{root}/checkpoint")
    finally:
        spark.conf.unset(MAX_FILES_CONF)
    rows = spark.read.parquet(f"{root}/out")
    archived = rows.select("topic", "partition", "offset").distinct()
    seen, latest = {}, None
    for batch, name in enumerate(sorted(os.listdir(f"{split}/topic_messages.parquet"))):
        part = spark.read.parquet(f"{split}/topic_messages.parquet/{name}")
        newest = part.join(archived, ["topic", "partition", "offset"]).agg(F.max("timestamp")).first()[0]
        seen[batch] = latest = max(filter(None, (latest, newest)))
    ends = rows.groupBy("batch_id").agg(F.max("window_end").alias("high"),
                                        F.min("window_end").alias("low")).collect()
    assert len(ends) == len(seen) + 1 > 3
    assert all(r.high <= seen[r.batch_id] for r in ends if r.batch_id >= 0)
    assert all(r.low > latest for r in ends if r.batch_id < 0)
    assert rows.count() == rows.select("window_start", "topic", "partition", "offset") \
        .distinct().count() == 60 * archived.count()


def test_archive_holds_each_window_once_after_drained_and_timed_runs(spark, scratch):
    from datetime import datetime, timedelta
    folder = f"{scratch}/drained-{uuid.uuid4().hex}"
    report = '{"userId":"u","day":"d","begintime":1,"endtime":2,"data":[]}'  # made up for the test
    start, sent = datetime(2025, 3, 3, 12, 0, 30), 0

    def send(*minutes):
        nonlocal sent
        rows = [(bytearray(report.encode()), "behavior", 0, sent + i, start + timedelta(minutes=m))
                for i, m in enumerate(minutes)]
        sent += len(rows)
        spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, "
                              "timestamp timestamp").selectExpr(
            "cast(null as binary) key", "*", "0 timestampType").coalesce(1).write.mode("append") \
            .parquet(f"{folder}/topic_messages.parquet")

    def run(trigger=None):
        query = jobs.hourly_report_archive(
            topic.records_from_table(spark, folder, ["behavior"], stream=True), f"{folder}/out",
            f"{folder}/bad", f"{folder}/checkpoint", trigger)
        if trigger:
            query.processAllAvailable()
            query.stop()
        return spark.read.parquet(f"{folder}/out").groupBy("offset").agg(
            F.count("*").alias("n"), F.countDistinct("window_start").alias("windows"))

    send(0, 5)
    for _ in range(2):
        assert [(r.n, r.windows) for r in run().collect()] == [(60, 60)] * 2
    send(20, 3)  # inside windows that the drained run has written
    assert all(r.n == r.windows for r in run("0 seconds").collect())
    send(300)
    counts = {r.offset: (r.n, r.windows) for r in run("0 seconds").collect()}
    assert [counts[i] for i in range(4)] == [(60, 60)] * 4
    assert sorted((r.offset, r.n, r.windows) for r in run().collect()) == [(i, 60, 60) for i in range(5)]


def test_archive_by_day_has_few_files(spark, scratch):
    path = f"{scratch}/days-{uuid.uuid4().hex}"
    rows = spark.range(2000).selectExpr("concat('d', id % 5) day", "id").repartition(40)
    for batch in (0, 1, 1):
        sinks.partitioned_writer(path, ["day"])(rows, batch)
    files = [name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    assert len(files) <= 12 and sinks.read_changelog(spark, path, rows.schema).count() == 4000


def test_job_on_a_processing_time_trigger_runs_until_stopped(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    out = f"{scratch}/timed-{uuid.uuid4().hex}"
    totals = usage.user_app_usage_daily(
        reshape.flatten_usage(stream_table(spark, folder, "usage_reports")))
    query = runner.start(totals, "timed_job", f"{out}-checkpoint", trigger="1 second",
                         write_batch=sinks.changelog_writer(out))
    try:
        query.processAllAvailable()
        assert query.isActive and query.name == "timed_job"
    finally:
        query.stop()
    got = sinks.replay_changelog(spark, out, totals.schema, ["user_id", "day", "package"])
    assert_same(got, X.USER_APP_USAGE_DAILY_SQL, folder, scratch)
    # A restart on the same checkpoint finds nothing new and writes nothing more.
    before = sinks.read_changelog(spark, out, totals.schema).count()
    runner.run_until_drained(totals, "timed_job", f"{out}-checkpoint",
                             write_batch=sinks.changelog_writer(out))
    assert sinks.read_changelog(spark, out, totals.schema).count() == before


def test_archive_quarantines_every_message_it_leaves_out(spark, scratch):
    from usagelens.plans import jobs
    from usagelens.sources import topic

    folder = os.path.join(data_root(), "odd")
    root = f"{scratch}/archive-{uuid.uuid4().hex}"
    records = topic.records_from_table(spark, folder, ["behavior"], stream=True)
    jobs.hourly_report_archive(records, f"{root}/archive", f"{root}/quarantine",
                               f"{root}/checkpoint")
    quarantined = spark.read.parquet(f"{root}/quarantine")
    archived = spark.read.parquet(f"{root}/archive").select("topic", "partition", "offset")
    total = topic.records_from_table(spark, folder, ["behavior"]).count()
    kept = archived.distinct().count()
    assert quarantined.count() + kept == total
    assert archived.count() == 60 * kept
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "blank", "malformed", "empty", "missing_field", "bad_entry"}
    assert "null_value" in reasons
    assert quarantined.join(archived, ["topic", "partition", "offset"]).count() == 0

"""Worked examples with known answers: a sample log and a stream with one late report."""

import json
import os
import uuid
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from usagelens.operators import decoding, reshape
from usagelens.operators import usage as U
from usagelens.sources.tables import stream_table
from usagelens.streaming import runner, sinks

# Made-up reports: (userId as a JSON number, day, [(package, activetime)]). Every report ends at
# 2024-05-06 07:08:30 UTC, given in epoch milliseconds.
SAMPLE = [
    (11, "2024-05-06", [("maps", 40), ("chat", 5)]),
    (11, "2024-05-06", [("maps", 2)]),
    (12, "2024-05-06", [("chat", 30), ("chat", 1)]),
    (12, "2024-05-07", [("maps", 9)]),
    (13, "2024-05-07", []),
]


@pytest.fixture(scope="module")
def sample_usage(spark):
    lines = [("sample.log", i + 1, None, json.dumps({
        "userId": u, "day": d, "begintime": 1714979000000, "endtime": 1714979310000,
        "data": [{"package": p, "activetime": t} for p, t in apps]}))
        for i, (u, d, apps) in enumerate(SAMPLE)]
    df = spark.createDataFrame(lines, "file_name string, line_no int, modified timestamp, "
                                      "line string")
    return reshape.usage_from_parsed(decoding.parse_reports_lenient(df)).cache()


def test_sample_daily_totals(sample_usage):
    got = {(r.day, r.package): r.active_time for r in U.app_usage_daily(sample_usage).collect()}
    assert got == {("2024-05-06", "maps"): 42, ("2024-05-06", "chat"): 36,
                   ("2024-05-07", "maps"): 9}
    user = {(r.user_id, r.day, r.package): r.active_time
            for r in U.user_app_usage_daily(sample_usage).collect()}
    assert user == {("11", "2024-05-06", "maps"): 42, ("11", "2024-05-06", "chat"): 5,
                    ("12", "2024-05-06", "chat"): 31, ("12", "2024-05-07", "maps"): 9}


def test_sample_sliding_windows(sample_usage):
    found = U.app_usage_sliding(sample_usage).collect()
    assert {r.window_start for r in found} == {datetime(2024, 5, 6, 7, m) for m in range(4, 9)}
    assert {(r.package, r.active_time) for r in found} == {("maps", 51), ("chat", 36)}
    # Windows that hold one end time, times the groups: apps, or users, days and apps.
    counts = [f(sample_usage).count() for f in (
        U.app_usage_sliding, U.user_app_usage_sliding, U.day_app_usage_trailing_hour,
        U.user_app_usage_trailing_hour)]
    assert counts == [5 * 2, 2 * 4, 60 * 3, 30 * 4]


# One user, day and package; one report per file; the last report comes late.
LATE = [(datetime(2024, 1, 1, 0, 0, 30), 10), (datetime(2024, 1, 1, 0, 1, 10), 5),
        (datetime(2024, 1, 1, 1, 0, 0), 1), (datetime(2024, 1, 1, 1, 0, 5), 1),
        (datetime(2024, 1, 1, 0, 0, 40), 7)]


@pytest.fixture(scope="module")
def late_folder(scratch):
    folder = f"{scratch}/late-{uuid.uuid4().hex}"
    os.makedirs(f"{folder}/usage_reports.parquet")
    for i, (t, v) in enumerate(LATE):
        part = pa.table({"userId": ["u"], "day": ["2024-01-01"], "begintime": [t],
                         "endtime": [t], "data": [[{"activetime": v, "package": "p"}]],
                         "source_file": [f"f{i}"], "arrived": [t]})
        path = f"{folder}/usage_reports.parquet/part-{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _per_batch(spark, folder, scratch, mode, watermark):
    rows = reshape.flatten_usage(stream_table(spark, folder, "usage_reports",
                                              max_files_per_trigger=1))
    if watermark:
        rows = rows.withWatermark("end_time", watermark)
    totals = U.user_app_usage_sliding(rows)
    out = f"{scratch}/batches-{uuid.uuid4().hex}"
    runner.run_until_drained(totals, f"late_{uuid.uuid4().hex[:6]}", f"{out}-checkpoint",
                             output_mode=mode, write_batch=sinks.changelog_writer(out))
    log = sinks.read_changelog(spark, out, totals.schema)
    got = {}
    for r in log.select("batch_id", F.date_format("window_start", "HH:mm").alias("w"),
                        "active_time").collect():
        got.setdefault(r.batch_id, set()).add((r.w, r.active_time))
    return got


def test_update_mode_without_watermark(spark, late_folder, scratch):
    got = _per_batch(spark, late_folder, scratch, "update", None)
    assert got[0] == {("23:59", 10), ("00:00", 10)}
    assert got[1] == {("00:00", 15), ("00:01", 5)}
    assert got[2] == {("00:59", 1), ("01:00", 1)}
    assert got[3] == {("00:59", 2), ("01:00", 2)}
    assert got[4] == {("23:59", 17), ("00:00", 22)}


def test_update_mode_with_watermark_drops_the_late_report(spark, late_folder, scratch):
    got = _per_batch(spark, late_folder, scratch, "update", "10 minutes")
    assert got[3] == {("00:59", 2), ("01:00", 2)}
    assert not got.get(4)


def test_append_mode_emits_closed_windows_once(spark, late_folder, scratch):
    got = _per_batch(spark, late_folder, scratch, "append", "10 minutes")
    assert [got.get(b, set()) for b in range(3)] == [set(), set(), set()]
    assert got[3] == {("23:59", 10), ("00:00", 15), ("00:01", 5)}
    assert not got.get(4)


def test_complete_mode_emits_every_group(spark, late_folder, scratch):
    got = _per_batch(spark, late_folder, scratch, "complete", None)
    assert [len(got[b]) for b in range(5)] == [2, 3, 5, 5, 5]
    assert got[4] == {("23:59", 17), ("00:00", 22), ("00:01", 5), ("00:59", 2), ("01:00", 2)}

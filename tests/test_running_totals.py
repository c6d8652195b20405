"""Totals that run on over batches without keyed state: change log and open windows."""

import re
from datetime import datetime, timedelta

from usagelens.operators import usage
from usagelens.streaming import merged_log, sinks
from usagelens.streaming.open_totals import OpenTotals

START = datetime(2025, 3, 3)
KEYS = ("window_start", "user_id", "day", "package")
REPORTS = "userId string, day string, endtime timestamp, data array<struct<activetime:bigint,package:string>>"


def _batches(spark):
    """Made-up reports in three batches: (user, minutes after the start, active time)."""
    sent = [[("u", 0, 1), (None, 0, 2), ("u", 3000, None)], [("u", 0, 10), ("v", 1, 5)],
            [("u", 3000, 7), (None, 0, 3)]]
    return [spark.createDataFrame([(u, "d", START + timedelta(minutes=m), [(t, "p")]) for u, m, t in rows],
                                  REPORTS) for rows in sent]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_change_log_carries_totals_across_batches_and_retries(spark, tmp_path):
    path, batches = str(tmp_path / "log"), _batches(spark)
    write = merged_log.adding_writer(path, KEYS, usage.user_sliding_of_reports)
    for n in (0, 1, 1, 2, 2):
        write(batches[n], n)
    want = usage.user_sliding_of_reports(batches[0].union(batches[1]).union(batches[2]))
    assert _rows(merged_log.replay(spark, path, want.schema, KEYS)) == _rows(want)
    # The second batch changed two windows each of two users, and nothing else.
    assert sinks.read_changelog(spark, path, want.schema).where("batch_id = 1").count() == 4


def test_a_batch_reads_only_the_days_that_it_reaches(spark, tmp_path, monkeypatch):
    plans, add_up = [], merged_log.add_up

    def watched(known, added, value):
        plans.append(known._jdf.queryExecution().executedPlan().toString())
        return add_up(known, added, value)

    monkeypatch.setattr(merged_log, "add_up", watched)
    write = merged_log.adding_writer(str(tmp_path / "log"), KEYS, usage.user_sliding_of_reports)
    for n, batch in enumerate(_batches(spark)):
        write(batch, n)
    assert len(plans) == 2
    for plan in plans:  # and shuffles them only once, together with the new totals
        assert re.search(r"PushedFilters: \[\w+\(_date", plan) and "Exchange" not in plan


def test_windows_out_of_reach_leave_the_open_totals(spark, tmp_path):
    batches = _batches(spark)
    totals = OpenTotals(str(tmp_path / "state"), usage.user_sliding_of_reports, KEYS, "1 day")
    out = str(tmp_path / "out")
    write = totals.changed(sinks.changelog_writer(out))
    for n in (1, 0, 0, 2):  # the last but one reaches two days ahead
        write(batches[n], {1: 0, 0: 1, 2: 2}[n])
    schema = usage.user_sliding_of_reports(batches[0]).schema
    kept = spark.read.parquet(str(tmp_path / "state/open/place=0"))
    assert {r.window_start for r in kept.collect()} == {START + timedelta(minutes=m) for m in (2999, 3000)}
    got = {(r.user_id, r.window_start): r.active_time
           for r in sinks.replay_changelog(spark, out, schema, KEYS).collect()}
    assert got["u", START] == 11 and got[None, START] == 2 and got["u", START + timedelta(minutes=3000)] == 7

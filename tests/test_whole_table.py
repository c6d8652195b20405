"""Totals that batches add to, and rows that are shuffled before they are copied."""

import uuid
from datetime import datetime, timedelta

from usagelens.operators import usage, windows
from usagelens.streaming import aggregates
from usagelens.streaming.aggregates import WholeTable


def test_a_retried_batch_is_added_once(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "package string, active_time bigint")
    first = rows(("a", 1), (None, None))
    table = WholeTable(f"{scratch}/whole-{uuid.uuid4().hex}", first.schema, ("active_time",))
    assert table.read(spark).count() == 0
    table.add(first, 0)
    for _ in range(2):
        table.add(rows(("a", 2), (None, 5)), 1)
    assert {tuple(r) for r in table.read(spark).collect()} == {("a", 3), (None, 5)}


def test_a_batch_does_not_rewrite_all_totals_before_it(spark, scratch):
    rows = lambda key: spark.createDataFrame([(key, 1)], "package string, active_time bigint")
    state = f"{scratch}/whole-{uuid.uuid4().hex}"
    table = WholeTable(state, rows("a").schema, ("active_time",))
    for batch_id in range(10):
        table.add(rows(f"app {batch_id}"), batch_id)
    assert spark.read.parquet(state).where("batch_id = 9").count() == 1
    assert table.read(spark).count() == 10


def test_totals_are_right_after_every_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(aggregates, "FAN", 2)  # so that nine batches are merged in several levels
    schema = "package string, active_time bigint"
    state = f"{scratch}/whole-{uuid.uuid4().hex}"
    table = WholeTable(state, spark.createDataFrame([], schema).schema, ("active_time",))
    batches = [[("a", 1), (None, None)], [], [("a", None), ("b", None)], [(None, 3)], [("a", 4), ("b", None)],
               [("c", 2)], [], [("a", 1), (None, 1)], []]
    expected = {}
    for batch_id, batch in enumerate(batches):
        before = table.read(spark)
        want_before = set(expected.items())
        for package, active_time in batch:
            values = [v for v in (expected.get(package), active_time) if v is not None]
            expected[package] = sum(values) if values else None
        for _ in range(2):  # the second time as after a failure
            totals = table.add(spark.createDataFrame(batch, schema), batch_id)
        assert sorted(map(str, map(tuple, totals.collect()))) == sorted(map(str, expected.items()))
        assert sorted(map(str, map(tuple, table.read(spark).collect()))) == sorted(map(str, expected.items()))
        if batch_id:
            assert {tuple(row) for row in before.collect()} == want_before


def test_app_totals_shuffle_rows_once_and_equal_those_of_windows(spark):
    start = datetime(2025, 3, 3, 9, 57)
    rows = spark.createDataFrame(
        [(start + timedelta(seconds=37 * i), ("a", "b", None)[i % 3], i or None) for i in range(40)],
        "end_time timestamp, package string, active_time bigint")
    totals = usage.app_usage_sliding(rows)
    plain = windows.windowed_usage(rows, ["package"], "5 minutes", "1 minute", strategy="direct")
    assert sorted(map(str, totals.collect())) == sorted(map(str, plain.collect()))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "_hour" in next(line for line in plan.splitlines() if "Exchange" in line)


def test_reports_are_dealt_before_they_are_copied(spark):
    reports = spark.createDataFrame(
        [("u", "d", datetime(2025, 3, 3), datetime(2025, 3, 3, 0, 0, 30), "f", [])],
        "userId string, day string, endtime timestamp, arrived timestamp, source_file string, "
        "data array<struct<activetime: bigint, package: string>>").coalesce(1)
    copies = windows.recent_reports(reports)
    assert copies.count() == 60
    plan = copies._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.index("Generate") < plan.index("Exchange")

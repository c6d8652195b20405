"""Totals over sliding, hourly and daily windows match their SQL statement."""

import pytest
from pyspark.sql import functions as F

from usagelens.operators import reshape, usage, windows
from usagelens.plans import expected_sql as X
from usagelens.sources.tables import read_table

from .conftest import assert_same

CASES = [
    ("flatten", lambda u: u, X.FLATTEN_USAGE_SQL),
    ("a1", usage.app_usage_sliding, X.APP_USAGE_SLIDING_SQL),
    ("a2", usage.user_app_usage_sliding, X.USER_APP_USAGE_SLIDING_SQL),
    ("a3", usage.day_app_usage_trailing_hour, X.DAY_APP_USAGE_TRAILING_HOUR_SQL),
    ("a4", usage.user_app_usage_trailing_hour, X.USER_APP_USAGE_TRAILING_HOUR_SQL),
    ("daily", usage.app_usage_daily, X.APP_USAGE_DAILY_SQL),
    ("hourly", usage.app_usage_hourly, X.APP_USAGE_HOURLY_SQL),
    ("user_daily", usage.user_app_usage_daily, X.USER_APP_USAGE_DAILY_SQL),
    ("user_hourly", usage.user_app_usage_hourly, X.USER_APP_USAGE_HOURLY_SQL),
    ("custom", lambda u: usage.windowed_usage_custom(u, ["user_id"], "10 minutes",
                                                     "5 minutes"),
     X.WINDOWED_USAGE_CUSTOM_SQL),
    ("panes", lambda u: windows.usage_panes(u, ["package"], 60), X.APP_USAGE_MINUTE_PANES_SQL),
    ("assign", lambda u: windows.assign_windows(u, "5 minutes", "1 minute"),
     X.ASSIGN_WINDOWS_SQL),
    ("users", lambda u: windows.distinct_per_window(u, "user_id", ["package"], "60 minutes", "1 minute"),
     X.APP_USERS_TRAILING_HOUR_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, scratch, name, build, sql):
    u = reshape.flatten_usage(read_table(spark, tables, "usage_reports"))
    assert assert_same(build(u), sql, tables, scratch) > 0


@pytest.mark.parametrize("strategy", ["direct", "panes", "prefix"])
def test_strategies_agree_with_sql(spark, tables, scratch, strategy):
    u = reshape.flatten_usage(read_table(spark, tables, "usage_reports"))
    got = windows.windowed_usage(u, ["day", "package"], "60 minutes", "1 minute",
                                 strategy=strategy)
    assert_same(got, X.DAY_APP_USAGE_TRAILING_HOUR_SQL, tables, scratch)
    got = windows.windowed_usage(u, ["user_id"], "10 minutes", "5 minutes", strategy=strategy)
    assert_same(got, X.WINDOWED_USAGE_CUSTOM_SQL, tables, scratch)


@pytest.mark.parametrize("d,s", [(600, 240), (3600, 600), (60, 60), (420, 180)])
def test_strategies_agree_for_uneven_lengths(spark, d, s):
    """Durations that are not a multiple of the slide use panes of gcd(duration, slide)."""
    from datetime import datetime, timedelta
    base = datetime(2025, 3, 3, 0, 0, 0)
    rows = [(u, base + timedelta(seconds=t), v) for u, t, v in [
        ("a", 0, 1), ("a", 59, 2), ("a", 60, None), ("a", 119, 4), ("a", 3599, 5),
        ("b", 7, None), ("b", 7 + 600, 3), (None, 1234, 6), ("a", 86400 * 3 + 17, 7)]]
    df = spark.createDataFrame(rows, "user_id string, end_time timestamp, active_time bigint")
    results = [sorted(map(tuple, windows.windowed_usage(df, ["user_id"], d, s,
                                                        strategy=st).collect()),
                      key=lambda r: (r[0], r[2] or ""))
               for st in ("direct", "panes", "prefix")]
    assert results[0] == results[1] == results[2]
    assert results[0]


@pytest.mark.parametrize("d,s", [(600, 240), (3600, 600), (60, 60), (420, 180)])
def test_distinct_users_for_uneven_lengths(spark, tables, d, s):
    from pyspark.sql import functions as F
    u = reshape.flatten_usage(read_table(spark, tables, "usage_reports"))
    got = windows.distinct_per_window(u, "user_id", ["day"], d, s)
    plain = u.where("end_time is not null").groupBy(windows.window_of("end_time", d, s).alias("w"), "day") \
        .agg(F.count_distinct("user_id").alias("users")).select("w.start", "w.end", "day", "users")
    assert got.exceptAll(plain).isEmpty() and plain.exceptAll(got).isEmpty()


def test_sum_over_windows_is_input_times_windows_per_row(spark, tables):
    from pyspark.sql import functions as F
    u = reshape.flatten_usage(read_table(spark, tables, "usage_reports"))
    base = u.where(F.col("end_time").isNotNull()).agg(F.sum("active_time")).first()[0]
    for d, s in [(600, 300), (3600, 120), (300, 60)]:
        got = windows.windowed_usage(u, ["user_id"], d, s).agg(F.sum("active_time")).first()[0]
        assert got == base * d // s


def test_more_rows_are_summed_in_more_tasks(spark, tables, monkeypatch):
    """Totals of users' reports take no more memory in a task when there are more reports."""
    reports = read_table(spark, tables, "usage_reports")
    before, rows = usage.user_sliding_of_reports(reports), reshape.flatten_usage(reports).count()
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", rows // 20)
    after = usage.user_sliding_of_reports(reports)
    assert after.rdd.getNumPartitions() in (20, 21)
    assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()


def test_more_rows_of_an_app_are_summed_in_more_tasks(spark, monkeypatch):
    rows = spark.range(1000).select(F.timestamp_seconds(F.col("id") * 600).alias("end_time"),
                                    F.when(F.col("id") >= 0, "a").alias("package"), F.lit(1).cast("long").alias("active_time"))
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 50)
    totals = usage.app_usage_sliding(rows)
    assert totals.rdd.getNumPartitions() == 20
    assert totals.agg(F.count("*"), F.sum("active_time")).first() == (5000, 5000)

"""Rankings, shares, distinct counts, roll-ups, running totals, pairs and sessions."""

import math

import pytest
from pyspark.sql import functions as F

from usagelens.operators import analytics as A
from usagelens.operators import reshape, usage
from usagelens.plans import expected_sql as X
from usagelens.schema import PARSED_REPORTS
from usagelens.sources.tables import read_table

from .conftest import assert_same, duck


def _u(spark, folder):
    return reshape.flatten_usage(read_table(spark, folder, "usage_reports"))


def _r(spark, folder):
    return read_table(spark, folder, "usage_reports")


CASES = [
    ("top_apps", lambda s, f: A.top_apps_per_day(usage.app_usage_daily(_u(s, f))),
     X.TOP_APPS_PER_DAY_SQL),
    ("user_top", lambda s, f: A.user_top_app_per_day(usage.user_app_usage_daily(_u(s, f))),
     X.USER_TOP_APP_PER_DAY_SQL),
    ("share", lambda s, f: A.app_share_of_day(usage.app_usage_daily(_u(s, f))),
     X.APP_SHARE_OF_DAY_SQL),
    ("distinct", lambda s, f: A.distinct_users_per_app_daily(_u(s, f)),
     X.DISTINCT_USERS_PER_APP_DAILY_SQL),
    ("dau", lambda s, f: A.daily_active_users(_r(s, f)), X.DAILY_ACTIVE_USERS_SQL),
    ("rollup", lambda s, f: A.app_usage_rollup(_u(s, f)), X.APP_USAGE_ROLLUP_SQL),
    ("hour_over_hour", lambda s, f: A.app_usage_hour_over_hour(usage.app_usage_hourly(_u(s, f))),
     X.APP_USAGE_HOUR_OVER_HOUR_SQL),
    ("running", lambda s, f: A.user_running_daily_total(_r(s, f)),
     X.USER_RUNNING_DAILY_TOTAL_SQL),
    ("cooccurrence", lambda s, f: A.app_cooccurrence(_r(s, f)), X.APP_COOCCURRENCE_SQL),
    ("first_seen", lambda s, f: A.first_seen_apps(_u(s, f)), X.FIRST_SEEN_APPS_SQL),
    ("sessions", lambda s, f: A.app_usage_session_windows(_u(s, f)),
     X.APP_USAGE_SESSION_WINDOWS_SQL),
    ("churn", lambda s, f: A.app_churn_weekly(_u(s, f)), X.APP_CHURN_WEEKLY_SQL),
    ("digest", lambda s, f: A.user_weekly_digest(_u(s, f)), X.USER_WEEKLY_DIGEST_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, scratch, name, build, sql):
    assert assert_same(build(spark, tables), sql, tables, scratch) > 0


def test_approx_distinct_within_bounds(spark, tables):
    got = {(r.day, r.package): r.users for r in
           A.approx_distinct_users_per_app_daily(_u(spark, tables)).collect()}
    exact = {(d, p): n for d, p, n in
             duck(tables).execute(X.DISTINCT_USERS_PER_APP_DAILY_SQL).fetchall()}
    assert got.keys() == exact.keys()
    rel = []
    for k, e in exact.items():
        assert abs(got[k] - e) <= max(2, 0.2 * e), (k, got[k], e)
        if e >= 100:
            rel.append(abs(got[k] - e) / e)
    assert not rel or sum(rel) / len(rel) <= 0.05


def test_quantiles_within_rank_error(spark, tables):
    got = A.active_time_quantiles_per_app(_u(spark, tables)).collect()
    con = duck(tables)
    values = {}
    for p, v in con.execute(X.USAGE_ROWS_CTE + """
            SELECT package, list(active_time ORDER BY active_time) FROM usage
            WHERE package IS NOT NULL AND active_time IS NOT NULL GROUP BY package""").fetchall():
        values[p] = v
    assert {r.package for r in got} == values.keys()
    for r in got:
        v = values[r.package]
        n = len(v)
        assert r.entries == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = v.index(est) + 1
            hi = n - v[::-1].index(est)
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack, (r.package, q, est)


def test_cooccurrence_counts_a_repeated_package_once(spark):
    rows = [("1", "d", None, None, [(1, "b"), (2, "a"), (3, "b"), (4, None)], "f", None)]
    df = spark.createDataFrame(rows, PARSED_REPORTS)
    got = [tuple(r) for r in A.app_cooccurrence(df).collect()]
    assert got == [("a", "b", 1)]


def test_running_total_ties_share_a_value(spark):
    from datetime import datetime
    t0, t1 = datetime(2025, 3, 3, 1), datetime(2025, 3, 3, 2)
    rows = [("u", "d", None, t0, [(5, "a")], "f1", t0), ("u", "d", None, t0, [(7, "b")], "f2", t0),
            ("u", "d", None, t1, [(None, "a")], "f3", t1),
            ("u", "d", None, t1, [(1, "a")], "f4", t1)]
    df = spark.createDataFrame(rows, PARSED_REPORTS)
    got = sorted((r.source_file, r.report_time, r.running_time)
                 for r in A.user_running_daily_total(df).collect())
    assert got == [("f1", 5, 12), ("f2", 7, 12), ("f3", None, 13), ("f4", 1, 13)]


def test_top_app_ties_go_to_smaller_name(spark):
    df = spark.createDataFrame([("u", "d", "b", 5), ("u", "d", "a", 5), ("u", "d", "c", None)],
                               "user_id string, day string, package string, active_time bigint")
    assert [tuple(r) for r in A.user_top_app_per_day(df).collect()] == [("u", "d", "a", 5)]


@pytest.mark.parametrize("name,query,sql", [
    ("retention", "app_retention_next_day", X.APP_RETENTION_NEXT_DAY_SQL),
    ("peak_hour", "app_peak_hour", X.APP_PEAK_HOUR_SQL),
    ("new_users", "app_new_users_daily", X.APP_NEW_USERS_DAILY_SQL)],
    ids=["retention", "peak_hour", "new_users"])
def test_added_queries_match_sql(spark, tables, scratch, name, query, sql):
    from usagelens.plans import queries as Q
    assert assert_same(getattr(Q, query)(spark, tables), sql, tables, scratch) > 0


def test_retention_counts_users_back_the_next_day(spark):
    df = spark.createDataFrame(
        [("u1", "2025-03-10", "a"), ("u1", "2025-03-11", "a"), ("u2", "2025-03-10", "a"),
         ("u2", "2025-03-12", "a"), ("u3", "odd-label", "a"), ("u1", "2025-03-10", "a")],
        "user_id string, day string, package string").withColumn("end_time", F.lit(None)
                                                                  .cast("timestamp"))
    got = {(r.day, r.users, r.retained) for r in A.app_retention_next_day(df).collect()}
    assert got == {("2025-03-10", 2, 1), ("2025-03-11", 1, 0), ("2025-03-12", 1, 0),
                   ("odd-label", 1, None)}


def test_sessions_equal_those_found_row_by_row(spark):
    import random
    from datetime import datetime, timedelta

    rng = random.Random(11)
    base = datetime(2025, 3, 3)
    # Made-up rows: times on and around 30-minute bucket edges and exact 30-minute gaps.
    offsets = [0, 1, 1799, 1800, 1801, 3599, 3600, 5400, 7199, 9000, 10799, 10800]
    rows = []
    for user in ("a", "b", None):
        t = 0
        for _ in range(60):
            t += rng.choice(offsets)
            rows.append((user, rng.choice(["p", "q"]), base + timedelta(seconds=t,
                         microseconds=rng.choice([0, 0, 1, 999_999])),
                         rng.choice([None, 1, 5, 30])))
    df = spark.createDataFrame(rows, "user_id string, package string, end_time timestamp, "
                                     "active_time bigint")
    expected, gap = [], timedelta(minutes=30)
    for key in {(r[0], r[1]) for r in rows}:
        for t, v in sorted((r[2:] for r in rows if r[:2] == key), key=lambda x: x[0]):
            # A silence of exactly 30 minutes ends a session.
            if expected and expected[-1][:2] == list(key) and t < expected[-1][3]:
                expected[-1][3] = t + gap
            else:
                expected.append([*key, t, t + gap, 0, None])
            expected[-1][4] += 1
            if v is not None:
                expected[-1][5] = (expected[-1][5] or 0) + v
    got = A.app_usage_session_windows(df)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected), key=str)
    two = df.limit(0).union(spark.createDataFrame(
        [("u", "p", base, 1), ("u", "p", base + gap, 2)], df.schema))
    assert A.app_usage_session_windows(two).count() == 2


@pytest.mark.parametrize("chunk", [1, 60, 10 ** 9])
def test_running_totals_do_not_depend_on_the_chunk(spark, tables, scratch, chunk):
    got = A.user_running_daily_total(_r(spark, tables), chunk_seconds=chunk)
    assert_same(got, X.USER_RUNNING_DAILY_TOTAL_SQL, tables, scratch)

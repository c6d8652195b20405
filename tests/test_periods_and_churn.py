"""Reported periods against SQL and a direct merge; churn risks against what users did next."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from usagelens.operators.churn import churn_risk
from usagelens.operators.periods import reported_periods
from usagelens.plans import expected_sql as X
from usagelens.plans import queries as Q

from .conftest import assert_same, data_root

REPORTS = "userId string, begintime timestamp, endtime timestamp, reports int"


def test_periods_equal_the_sql(spark, tables, scratch):
    assert assert_same(Q.user_reported_periods(spark, tables), X.USER_REPORTED_PERIODS_SQL, tables,
                       scratch)


def test_periods_across_hours(spark):
    """Invented reports: long ones that hold others, ones that touch, repeated and unusable ones."""
    rng, start = random.Random(4), datetime(2025, 3, 1)
    spans = {}
    for user in ("a", " a", "b"):
        for _ in range(300):
            first = rng.randrange(40_000)
            spans.setdefault(user, []).append((first, first + rng.choice([0, 1, 5, 60, 60, 4000])))
        spans[user] += spans[user][:20]
    rows = [(u, start + timedelta(minutes=a), start + timedelta(minutes=b), 7)
            for u, own in spans.items() for a, b in own]
    odd = [(None, start, start, 7), ("b", None, start, 7), ("b", start, None, 7),
           ("c", start + timedelta(1), start, 7)]
    expected = []
    for user, own in spans.items():
        merged = []
        for a, b in sorted(own):
            if merged and a <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(b, merged[-1][1]), merged[-1][2] + 1)
            else:
                merged.append((a, b, 1))
        expected += [(user, start + timedelta(minutes=a), start + timedelta(minutes=b), n)
                     for a, b, n in merged]
    reports = spark.createDataFrame(rows + odd, REPORTS)
    assert sorted(map(tuple, reported_periods(reports).collect())) == sorted(expected)
    assert reported_periods(reports.limit(0)).count() == 0


def ranked(pairs):
    """Of all pairs of a user who left and one who stayed, the share with the larger risk first."""
    left = [risk for risk, gone in pairs if gone]
    stayed = [risk for risk, gone in pairs if not gone]
    return sum((a > b) + (a == b) / 2 for a in left for b in stayed) / (len(left) * len(stayed))


def test_risks_rank_those_who_left_first(spark):
    usage = Q.flatten_usage(spark, f"{data_root()}/sf0.01").where("user_id is not null and day is not null")
    cutoff = "2025-03-24"
    seen = {r.user_id: r for r in usage.groupBy("user_id").agg(
        F.count_distinct(F.when(F.col("day") < cutoff, F.col("day"))).alias("days"),
        (F.max("day") < cutoff).alias("gone")).where("days > 0").collect()}
    risks = {r.user_id: r.risk for r in churn_risk(usage, cutoff).collect()}
    assert risks.keys() == seen.keys() and all(0 <= x <= 1 for x in risks.values())
    assert {r.risk for r in churn_risk(usage.where(F.col("day") < cutoff), cutoff).collect()} \
        == set(risks.values())
    by_days = ranked([(-r.days, r.gone) for r in seen.values()])
    assert ranked([(risks[u], r.gone) for u, r in seen.items()]) >= by_days - 0.02


def test_risks_are_chances(spark):
    """Made-up users with chances of their own: predicted and true numbers of silent weeks agree."""
    rng = random.Random(6)
    rows, silent = [], 0
    for user in range(3000):
        chance = rng.betavariate(0.8, 2.0)
        active = [day for day in range(27) if rng.random() < chance]
        rows += [(str(user), f"2025-03-{day + 1:02}") for day in active]
        silent += bool(active and active[0] < 20 and active[-1] < 20)
    usage = spark.createDataFrame(rows, "user_id string, day string")
    predicted = churn_risk(usage, "2025-03-21").agg(F.sum("risk")).first()[0]
    assert abs(predicted - silent) < 0.2 * silent


def test_risks_of_few_rows(spark):
    def risks(*rows):
        usage = spark.createDataFrame(rows, "user_id string, day string")
        return {r.user_id: r.risk for r in churn_risk(usage, "2025-03-24").collect()}

    assert risks((None, "2025-03-01"), ("a", None), ("a", "2025-03-24")) == {}
    one = risks(("a", "2025-03-01"))
    assert one.keys() == {"a"} and 0 < one["a"] < 1

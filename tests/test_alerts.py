"""Alerts from keyed state: once per user and day label, across restarts, and forgotten in time."""

import os
import uuid

from usagelens.plans import jobs
from usagelens.schema import LOG_LINES
from usagelens.streaming import sinks
from usagelens.streaming.alerts import ALERTS


def test_totals_outlive_restarts_and_are_dropped_after_two_months(spark, scratch):
    root = f"{scratch}/alerts-{uuid.uuid4().hex}"
    os.makedirs(f"{root}/lines")

    def run(number, rows):
        """Add one file of lines ``(date, user, seconds)`` and drain the job."""
        spark.createDataFrame(
            [(f"{date}.log", i + 1, f'{{"userId":"{user}","day":"d","data":[{{"package":"a",'
              f'"activetime":{seconds}}}]}}', date) for i, (date, user, seconds) in enumerate(rows)],
            "file_name string, line_no int, line string, date string") \
            .selectExpr("file_name", "line_no", "cast(date as timestamp) as modified", "line") \
            .coalesce(1).write.mode("append").parquet(f"{root}/lines")
        jobs.heavy_use_alerts(spark.readStream.schema(LOG_LINES).parquet(f"{root}/lines"),
                              f"{root}/alerts", f"{root}/checkpoint", limit=100)
        found = sinks.read_changelog(spark, f"{root}/alerts", spark.createDataFrame([], ALERTS).schema)
        return sorted((r.user_id, r.file_name, r.line_no, r.active_time) for r in found.collect())

    assert run(0, [("2025-03-01", "u", 60), ("2025-03-01", "v", 100)]) == []
    first = [("u", "2025-03-02.log", 2, 110), ("v", "2025-03-02.log", 4, 101)]
    assert run(1, [("2025-03-02", "u", 0), ("2025-03-02", "u", 50), ("2025-03-02", "u", 50),
                   ("2025-03-02", "v", 1)]) == first
    assert run(2, [("2025-03-03", "u", 500), ("2025-03-03", "w", 90)]) == first
    # A line long after moves the clock past every total's time.
    assert run(3, [("2025-08-01", "x", 1)]) == first
    assert run(4, [("2025-08-02", "w", 90), ("2025-08-02", "u", 101)]) == [
        first[0], ("u", "2025-08-02.log", 2, 101), first[1]]

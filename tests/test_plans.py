"""Physical plans stay on the JVM, shuffle once per aggregate and push work into the scan."""

import os

import pytest

from usagelens.__main__ import available

from .conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")
# Queries that run a stream, or fit a model, before returning their result.
NOT_PLAIN = {"heavy_use_alerts", "stream_complete", "stream_update", "stream_late_data", "watermarked_usage",
             "continuous_job_runner", "sink_changelog", "sink_snapshots", "sink_upsert",
             "sink_console", "sink_row_callback", "sink_partition_callback",
             "sink_report_archive", "hourly_report_archive", "user_daily_usage_updates",
             "app_usage_monitor", "day_usage_snapshots", "user_trailing_hour_updates",
             "topic_payload_echo", "read_topic", "read_topic_latest", "user_app_profile_clusters",
             "long_running_user_usage", "report_cells", "clean_report_load",
             "quarantine_bad_lines", "report_log_backfill", "merge_daily_totals"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(available()) - NOT_PLAIN))
def test_no_python_in_the_plan(spark, name):
    plan = _plan(available()[name](spark, os.path.join(data_root(), "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_one_shuffle_between_usage_rows_and_daily_totals(spark):
    plan = _plan(available()["app_usage_daily"](spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("hashpartitioning") == 1
    assert "partial_sum" in plan


def test_rank_limit_runs_before_the_shuffle(spark):
    plan = _plan(available()["top_apps_per_day"](spark, os.path.join(data_root(), "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_day_filter_and_columns_reach_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(available()["read_day_files"](spark, folder))
    assert "StringStartsWith(file_name,2025-03-10)" in plan
    plan = _plan(available()["app_usage_sliding"](spark, folder))
    assert "ReadSchema: struct<endtime:timestamp,data:array<struct<activetime:bigint," \
           "package:string>>>" in plan


@pytest.mark.parametrize("name", ["user_app_usage_sliding", "row_keys", "user_app_usage_trailing_hour",
                                  "user_app_usage_hourly", "app_usage_session_windows"])
def test_totals_per_user_shuffle_reports_and_not_their_windows(spark, name):
    plan = _plan(available()[name](spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("Exchange") == 1 and "hashpartitioning(userId" in plan

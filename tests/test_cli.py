"""The command-line runner lists the queries and writes a query's result."""

import os
import uuid

from usagelens.__main__ import available, main

from .conftest import data_root


def test_every_query_is_listed(capsys):
    assert main(["--list"]) == 0
    names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert names == sorted(available())
    assert {"app_usage_sliding", "parse_reports_strict", "sink_changelog"} <= set(names)


def test_runs_a_query_into_a_folder(spark, scratch):
    out = f"{scratch}/cli-{uuid.uuid4().hex}"
    assert main(["app_usage_daily", os.path.join(data_root(), "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["day", "package", "active_time"]
    assert spark.read.parquet(out).count() > 0

"""Audits of totals, the last hour of reports, and loads from both sources."""

import pytest

from usagelens.operators import decoding
from usagelens.plans import queries as Q

MAPS = "* REPLACE (list_sort(map_entries(apps)) AS apps)"


def test_clean_load_holds_each_valid_record_once(spark, tables):
    got = Q.clean_report_load(spark, tables)
    lines = Q.parse_reports_lenient(spark, tables).count() - Q.quarantine_bad_lines(
        spark, tables).count()
    assert got.where("source = 'log'").count() == lines
    records = decoding.valid_topic_reports(Q.dedup_redelivered_messages(spark, tables))
    assert got.where("source = 'topic'").count() == records.where("reason is null").count()
    assert got.where("apps is null or user_id is null").count() == 0


def test_cells_of_a_record(spark):
    report = ('{"userId":"7","day":"2025-03-03","begintime":1,"endtime":2,"data":['
              '{"package":"a","activetime":3},{"package":"userId","activetime":4},'
              '{"package":"a","activetime":5}]}')
    records = spark.createDataFrame([(bytearray(report, "utf8"), "behavior", 3, 17, 1741000020)],
                                    "value binary, topic string, partition int, offset long, t long")
    cells = decoding.report_cells(records.selectExpr("*", "timestamp_seconds(t) AS timestamp"))
    assert sorted(map(tuple, cells.collect())) == [
        ('1741000020000_["behavior",3,17]', "info", "a", "5"),
        ('1741000020000_["behavior",3,17]', "info", "userId", "4")]

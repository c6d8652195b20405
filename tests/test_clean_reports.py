"""Stored clean reports: reruns, and lookups that read little of the table."""

import uuid

from pyspark.sql import functions as F

from usagelens.schema import TOPIC_RECORDS
from usagelens.sources import clean_reports as C
from usagelens.sources.tables import read_table


def test_lookups_together_give_the_table(spark, tables, scratch):
    store = f"{scratch}/clean-{uuid.uuid4().hex}"
    for _ in range(2):  # a rerun replaces the rows
        C.load_clean_reports(read_table(spark, tables, "log_lines"),
                             read_table(spark, tables, "topic_messages"), store)
    everything = C.clean_reports(spark, store)
    users = {r.user_id: r["count"] for r in everything.groupBy("user_id").count().collect()}
    for user in sorted(users)[::max(1, len(users) // 8)] + ["nobody", " 14"]:
        assert C.reports_of_user(spark, store, user).count() == users.get(user, 0)


def test_a_lookup_reads_a_small_part_of_the_table(spark, scratch):
    store = f"{scratch}/clean-{uuid.uuid4().hex}"
    line = F.format_string('{"userId":"%d","day":"2025-03-0%d","begintime":1,"endtime":2,"data":[]}',
                           F.col("id") % 1000, F.col("id") % 3 + 1)  # made up for the test
    lines = spark.range(60_000).select(
        F.lit("a.log").alias("file_name"), F.col("id").cast("int").alias("line_no"),
        F.timestamp_seconds("id").alias("modified"), line.alias("line"))
    C.load_clean_reports(lines, spark.createDataFrame([], TOPIC_RECORDS), store, row_group_bytes=8192)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the scan's figures in the plan
    try:
        for user, rows in (("14", 60), ("999", 60), ("1000", 0), ("5000", 0)):
            found = C.reports_of_user(spark, store, user)
            assert len(found.collect()) == rows
            scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert scan.metrics().apply("numOutputRows").value() < 60_000 / 20
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

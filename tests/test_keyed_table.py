"""The table with one current row per key: content, files touched, retries and failed batches."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from usagelens.streaming.keyed_table import KeyedTable

SCHEMA = StructType().add("k", "string").add("n", "integer").add("v", "long").add("note", "string")


def rows(spark, values):
    return spark.createDataFrame(values, SCHEMA)


def stored(table, spark):
    return sorted(map(tuple, table.read(spark).collect()), key=str)


def files(table):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(f"{table.root}/rows") for name in names
            if name.endswith(".parquet")}


@pytest.fixture()
def table(scratch):
    return KeyedTable(f"{scratch}/keyed-{uuid.uuid4().hex}", SCHEMA, ("k", "n"), buckets=8)


def test_each_batch_replaces_the_rows_of_its_keys(spark, table):
    assert stored(table, spark) == []
    expected = {}
    for batch in range(6):
        new = {(k, n): (k, n, batch * n, None if n == 2 else "x")
               for k in ("a", "", None, f"b{batch}") for n in range(batch % 3 + 1)}
        table.upsert(rows(spark, list(new.values())), batch)
        expected |= new
        assert stored(table, spark) == sorted(expected.values(), key=str)


def test_a_batch_rewrites_only_its_buckets_and_a_retry_nothing(spark, table):
    table.upsert(rows(spark, [(f"k{i}", i, i, "") for i in range(200)]), 0)
    before = files(table)
    assert len(before) == 8
    table.upsert(rows(spark, [("k7", 7, -1, "")]), 1)
    after = files(table)
    assert before.items() <= after.items() and len(after) == 9
    table.upsert(rows(spark, [("k7", 7, -1, "")]), 1)
    table.upsert(rows(spark, []), 2)
    assert files(table) == after
    for batch in range(3, 9):  # no bucket keeps more than its last two versions
        table.upsert(rows(spark, [(f"k{i}", i, batch, "") for i in range(200)]), batch)
    assert len(files(table)) == 16
    assert {row[2] for row in stored(table, spark)} == {8}


def test_a_failed_batch_leaves_no_trace(spark, table):
    table.upsert(rows(spark, [(f"k{i}", i, i, "") for i in range(50)]), 0)
    before = stored(table, spark)
    broken = rows(spark, [(f"k{i}", i, -i, "") for i in range(50)]).withColumn(
        "v", F.when(F.col("n") == 31, F.raise_error(F.lit("made up for the test")).cast("bigint"))
        .otherwise(F.col("v")))
    with pytest.raises(Exception, match="made up for the test"):
        table.upsert(broken, 1)
    assert stored(table, spark) == before
    table.upsert(rows(spark, [("k1", 1, 100, "")]), 1)
    assert [row for row in stored(table, spark) if row[0] == "k1"] == [("k1", 1, 100, "")]


def test_table_adds_up_batches_in_buckets_of_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("usagelens.streaming.keyed_table._ROWS_PER_TASK", 5)
    rows = spark.range(300).select(F.timestamp_seconds("id").alias("window_start"),
                                   F.timestamp_seconds(F.col("id") + 60).alias("window_end"),
                                   F.when(F.col("id") > 9, "p").alias("package"), F.lit(2).cast("long").alias("active_time"))
    table = KeyedTable(str(tmp_path / "table"), rows.schema, ("window_start", "package"), buckets=4)
    for n in (0, 1, 1):
        table.add(rows, n)
    got, want = table.read(spark), rows.withColumn("active_time", F.lit(4).cast("long"))
    assert got.count() == 300 and got.exceptAll(want).isEmpty()

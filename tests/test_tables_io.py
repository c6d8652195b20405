"""Reruns replace what they wrote; readers see a whole table version or none."""

import os
import uuid

import pytest

from usagelens import tables_io


def test_rerun_replaces_its_partitions_only(spark, scratch):
    path = f"{scratch}/parts-{uuid.uuid4().hex}"
    schema = "k string, day string"
    first = spark.createDataFrame([("a", "2025-03-10"), ("b", None), ("c", "2025-03-11")], schema)
    tables_io.write_partitions(first, path, ["day"])
    tables_io.write_partitions(first, path, ["day"])
    again = spark.createDataFrame([("z", "2025-03-10")], schema)
    tables_io.write_partitions(again, path, ["day"])
    got = sorted(map(tuple, tables_io.read_partitions(spark, path, first.schema).collect()),
                 key=str)
    assert got == sorted([("z", "2025-03-10"), ("b", None), ("c", "2025-03-11")], key=str)


def test_readers_take_the_newest_finished_version(spark, scratch):
    root = f"{scratch}/versions-{uuid.uuid4().hex}"
    with pytest.raises(FileNotFoundError):
        tables_io.read_current(spark, root)
    tables_io.write_version(spark.createDataFrame([(1,)], "x int"), root)
    tables_io.write_version(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert sorted(r.x for r in tables_io.read_current(spark, root).collect()) == [2, 3]
    # A version whose job has not finished (no success marker) is not visible.
    os.makedirs(f"{root}/v=2")
    assert tables_io.versions(spark, root)[-1] == (2, False)
    assert sorted(r.x for r in tables_io.read_current(spark, root).collect()) == [2, 3]

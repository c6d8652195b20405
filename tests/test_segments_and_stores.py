"""User segments recover known groups; callbacks get each row and clean up after errors."""

import os
import sys
import uuid

import pytest
from pyspark import cloudpickle

from usagelens import tables_io
from usagelens.operators import segments
from usagelens.streaming import sinks

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_segments_recover_separated_profiles(spark):
    # Made-up users in three groups: mostly chat, mostly video, or an even split of the two
    # with maps; each group's members differ a little in their times.
    rows = []
    for i in range(30):
        u, wiggle = f"u{i}", i % 5
        if i < 10:
            rows += [(u, "chat", 900 + wiggle), (u, "video", 50)]
        elif i < 20:
            rows += [(u, "video", 800 + wiggle), (u, "chat", 40)]
        else:
            rows += [(u, "chat", 300 + wiggle), (u, "video", 300), (u, "maps", 300)]
    rows += [(None, "chat", 5), ("u99", None, None)]
    df = spark.createDataFrame(rows, "user_id string, package string, active_time bigint")
    got = {r.user_id: r for r in segments.user_app_profile_clusters(df, k=3)
           .collect()}
    assert set(got) == {"u99", *(f"u{i}" for i in range(30))} and got["u99"].active_time == 0
    groups = [{got[f"u{i}"].segment for i in range(a, a + 10)} for a in (0, 10, 20)]
    assert all(len(g) == 1 for g in groups)
    assert len(set.union(*groups)) == 3
    assert got["u0"].active_time == 950 and 0 < got["u0"].top_share <= 1


def note(folder, text):
    """Leave a mark that the test can see from outside the worker."""
    with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
        out.write(text)


def notes(folder):
    return sorted(open(f"{folder}/{name}").read() for name in os.listdir(folder))


class Noting(sinks.RowCallback):
    def __init__(self, folder, fail_at=None):
        self.folder, self.fail_at = folder, fail_at

    def open(self, partition_id, batch_id):
        note(self.folder, "open")
        return partition_id != 1

    def process(self, row):
        if row["id"] == self.fail_at:
            raise ValueError("made up for the test")

    def close(self, error):
        note(self.folder, f"close {type(error).__name__}")


@pytest.mark.parametrize("kind", ["partition", "row"])
def test_a_retried_batch_is_stored_once(spark, scratch, kind):
    path = f"{scratch}/delivered-{uuid.uuid4().hex}"
    write = (sinks.partition_callback(lambda b, p: [], lambda conn, rows: conn.extend(rows),
                                      lambda conn: None, path)
             if kind == "partition" else sinks.row_callback(Taking(), path))
    for partitions in (4, 2, 7):
        write(spark.range(100).repartition(partitions), 3)
    write(spark.range(5), 4)
    got = sinks.read_changelog(spark, path, spark.range(0).schema)
    assert sorted(r.id for r in got.where("batch_id = 3").collect()) == list(range(100))
    assert got.where("batch_id = 4").count() == 5


class Taking(sinks.RowCallback):
    def process(self, row):
        assert row.keys() == {"id"}


def test_connections_close_also_on_errors_and_may_skip(spark, scratch):
    folder, path = f"{scratch}/notes-{uuid.uuid4().hex}", f"{scratch}/taken-{uuid.uuid4().hex}"
    os.makedirs(folder)
    rows = spark.range(0, 30, 1, 3)
    sinks.row_callback(Noting(folder), path)(rows, 0)
    assert notes(folder) == ["close NoneType"] * 2 + ["open"] * 3
    assert sinks.read_changelog(spark, path, rows.schema).count() == 20  # one partition was skipped
    with pytest.raises(Exception, match="made up for the test"):
        sinks.row_callback(Noting(folder, fail_at=25), path)(rows, 1)
    assert "close ValueError" in notes(folder)


def test_every_row_of_a_batch_is_printed(spark, scratch):
    path, printed = f"{scratch}/printed-{uuid.uuid4().hex}", f"{scratch}/out-{uuid.uuid4().hex}"

    def to_file(text):
        with open(printed, "a") as out:
            out.write(text + "\n")

    sinks.print_writer(path, to_file)(spark.range(50).coalesce(1), 0)
    with open(printed) as lines:
        assert sorted(lines)[1:] == sorted(f"{i}\n" for i in range(50))
    assert spark.read.parquet(path).count() == 50


def test_an_empty_label_survives_a_partitioned_write(spark, scratch):
    path = f"{scratch}/days-{uuid.uuid4().hex}"
    rows = spark.createDataFrame([("", 1), (None, 2), ("2025-03-03", 3)] * 50, "day string, n int")
    tables_io.write_partitions(rows.repartition(30), path, ["day"])
    got = tables_io.read_partitions(spark, path, rows.schema)
    assert {tuple(r) for r in got.collect()} == {("", 1), (None, 2), ("2025-03-03", 3)}
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert got.count() == 150 and len(files) <= 4

"""Log files on disk read back exactly as the lines they were written from."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from usagelens.operators import decoding
from usagelens.sources import logs
from usagelens.sources.tables import read_table
from usagelens.streaming import runner

from .conftest import data_root


@pytest.fixture(scope="module")
def log_folder(scratch):
    """The sf0.001 log lines written out as .log files, plus a file of another kind."""
    folder = f"{scratch}/logs-{uuid.uuid4().hex}"
    os.makedirs(folder)
    table = pq.read_table(os.path.join(data_root(), "sf0.001", "log_lines.parquet")).to_pylist()
    files = {}
    for row in table:
        files.setdefault(row["file_name"], []).append(row)
    for name, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
        path = f"{folder}/{name}"
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(r["line"] + "\n" for r in rows))
        stamp = rows[0]["modified"].timestamp()
        os.utime(path, (stamp, stamp))
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("not a log\n")
    return folder


def _expected(spark):
    lines = read_table(spark, os.path.join(data_root(), "sf0.001"), "log_lines")
    return lines.select("file_name", "line_no", F.date_trunc("millisecond", "modified")
                        .alias("modified"), "line")


def _same(got, want):
    got = got.select("file_name", "line_no", F.date_trunc("millisecond", "modified")
                     .alias("modified"), "line")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_batch_read_of_log_files(spark, log_folder):
    _same(logs.read_log_files(spark, log_folder), _expected(spark))


def test_directory_read_takes_every_file(spark, log_folder):
    got = logs.read_log_directory(spark, f"file://{log_folder}")
    assert got.where(F.col("file_name") == "notes.txt").count() == 1
    _same(got.where(F.col("file_name") != "notes.txt"), _expected(spark))


def test_day_files_are_chosen_by_name(spark, log_folder):
    got = logs.read_day_files(spark, log_folder, "2025-03-10")
    want = _expected(spark).where(F.col("file_name").startswith("2025-03-10"))
    assert want.count() > 0
    _same(got, want)
    assert logs.read_day_files(spark, log_folder, "1999-01-01").count() == 0


def test_stream_read_takes_each_file_once(spark, log_folder, scratch):
    stream = logs.read_log_files(spark, log_folder, stream=True, max_files_per_trigger=3)
    parsed = decoding.read_reports(stream)
    out = f"{scratch}/logstream-{uuid.uuid4().hex}"
    query = (parsed.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{out}-checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.read.schema(parsed.schema).parquet(out)
    want = decoding.read_reports(read_table(spark, os.path.join(data_root(), "sf0.001"),
                                            "log_lines"))
    trunc = F.date_trunc("millisecond", "arrival_time").alias("arrival_time")
    cols = [c if c != "arrival_time" else trunc for c in want.columns]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_large_files_split_into_blocks_keep_their_line_numbers(spark, log_folder):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        files = spark.read.format("text").option("pathGlobFilter", "*.log").load(log_folder)
        assert files.rdd.getNumPartitions() > 20
        _same(logs.read_log_files(spark, log_folder), _expected(spark))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_large_files_stream_in_blocks(spark, scratch):
    folder, out = (f"{scratch}/{name}-{uuid.uuid4().hex}" for name in ("blocks", "numbered"))
    os.makedirs(folder)
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    with open(f"{folder}/a.log", "w") as log:
        log.write("\n".join(lines) + "\n")

    def write(batch, batch_id):
        numbered = logs.number_lines(batch)
        assert batch.select("_block").distinct().count() > 5
        numbered.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        runner.run_until_drained(logs.stream_log_blocks(spark, folder), "blocks", f"{out}-checkpoint",
                                 output_mode="append", write_batch=write)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = spark.read.parquet(out).collect()
    assert sorted((r.line_no, r.line) for r in got) == list(enumerate(lines, 1))

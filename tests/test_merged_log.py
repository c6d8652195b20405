"""The merged change log: same result at every batch, few folders read, retries and lost merges."""

import random
import uuid

from pyspark.sql.types import StructType

from usagelens.streaming import merged_log, sinks

SCHEMA = StructType().add("k", "string").add("day", "string").add("v", "long")


def test_replay_equals_the_plain_one_after_every_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(merged_log, "FAN", 3)
    path = f"{scratch}/log-{uuid.uuid4().hex}"
    write, rng = merged_log.merging_writer(path, ["k", "day"]), random.Random(3)
    assert merged_log.replay(spark, path, SCHEMA, ["k", "day"]).count() == 0
    current = {}
    for batch in range(19):
        new = {(k, d): rng.choice([None, batch]) for k in rng.sample(["a", "b", "", None], 2)
               for d in ("x", None)}
        rows = spark.createDataFrame([(*key, v) for key, v in new.items()], SCHEMA).coalesce(1)
        write(rows, batch)
        if batch in (8, 13):
            write(rows, batch)  # a retry
        current |= new
        if batch in (0, 2, 7, 8, 13, 17, 18):
            got = merged_log.replay(spark, path, SCHEMA, ["k", "day"]).collect()
            assert {(r.k, r.day): r.v for r in got} == current and len(got) == len(current)
    folders = [folder for _, folder in merged_log.runs(spark, path, 0, 19)]
    assert [folder.partition("level=")[2] for folder in folders] == ["2/from=0", "2/from=9", ""]
    # Where a merge is missing, its parts are read.
    monkeypatch.setattr(merged_log, "_run", lambda path, level, first, run=merged_log._run: run(
        path, level if level < 2 else 9, first))
    got = merged_log.replay(spark, path, SCHEMA, ["k", "day"])
    assert {(r.k, r.day): r.v for r in got.collect()} == current
    assert sinks.read_changelog(spark, path, SCHEMA).select("batch_id").distinct().count() == 19

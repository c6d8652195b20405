"""Growing log files: every complete line once, wherever appended parts and blocks end."""

import io
import os
import random
import uuid

import pytest

from usagelens.plans import jobs
from usagelens.sources import growing_logs as G
from usagelens.streaming import sinks


def test_blocks_of_any_size_give_each_line_once(monkeypatch):
    monkeypatch.setattr(G, "_CHUNK", 5)
    monkeypatch.setattr(G, "_LOOK_BACK", 3)
    rng = random.Random(1)
    for _ in range(300):
        data = bytes(rng.choices(b"ab\r\n\n ", k=rng.randint(0, 40)))
        cuts = sorted({0, len(data), *(rng.randint(0, len(data)) for _ in range(3))})
        got = [line for a, b in zip(cuts, cuts[1:])
               for lines in G.complete_lines(io.BytesIO(data), a, b) for line in lines]
        assert got == data.split(b"\n")[:-1]


def test_small_files_share_tasks(tmp_path):
    for i in range(300):
        (tmp_path / f"{i:03d}.log").write_bytes(b"a line\n" * i)
    reader = G._Reader({"path": str(tmp_path)})
    tasks = reader.partitions({}, reader.latestOffset())
    assert len(tasks) < 10
    assert sum(batch.num_rows for task in tasks for batch in reader.read(task)) == sum(range(300))


def test_appended_lines_arrive_once_also_after_restarts(spark, scratch):
    root = f"{scratch}/growing-{uuid.uuid4().hex}"
    os.makedirs(f"{root}/logs")
    rng = random.Random(2)
    whole = {f"2025-03-0{i}.log": "".join(
        rng.choice(["", " ", "é日\r", '{"a": 1}', "x" * 300]) + "\n" for _ in range(400)).encode()
        for i in range(1, 5)}
    whole["2025-03-09.log"] = b"no line feed yet"
    whole["other.txt"] = b"not a log\n"
    done = dict.fromkeys(whole, 0)

    def grow(share):
        for name, data in whole.items():
            upto = len(data) if share == 1 else rng.randint(done[name], int(len(data) * share))
            with open(f"{root}/logs/{name}", "ab") as file:
                file.write(data[done[name]:upto])
            done[name] = upto

    def lines_so_far():
        return {(name, i + 1, line.decode()) for name, data in whole.items() if name != "other.txt"
                for i, line in enumerate(data[:done[name]].split(b"\n")[:-1])}

    def stored():
        lines = sinks.read_changelog(spark, f"{root}/lines", follow().schema)
        return [(r.file_name, r.line_no, r.line) for r in G.number_lines(lines).collect()]

    def follow():
        return G.follow_log_files(spark, f"{root}/logs", block_bytes=10_000)

    for share in (0.3, 0.3, 0.7, 1):
        grow(share)
        jobs.follow_logs(follow(), f"{root}/lines", f"{root}/checkpoint")
        got = stored()
        assert len(got) == len(set(got)) and set(got) == lines_so_far()
    query = jobs.follow_logs(follow(), f"{root}/lines", f"{root}/checkpoint", trigger="0 seconds")
    try:
        for number in range(2):  # while the job runs
            with open(f"{root}/logs/2025-03-09.log", "ab") as file:
                file.write(b"\nline %d" % number)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row for row in stored() if row[0] == "2025-03-09.log") == [
        ("2025-03-09.log", 1, "no line feed yet"), ("2025-03-09.log", 2, "line 0")]
    with open(f"{root}/logs/2025-03-09.log", "wb") as file:
        file.write(b"shorter")
    with pytest.raises(Exception, match="were read before"):
        jobs.follow_logs(follow(), f"{root}/lines", f"{root}/checkpoint")

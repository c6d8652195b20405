"""Log files that are still being written, followed as a stream by byte position.

Spark's own file source takes each file once. This one remembers how many bytes of every file it
has delivered, so a line arrives once, as soon as its line feed is written, also across restarts.
New bytes are read in blocks by many tasks. A task delivers the lines whose line feeds lie in its
block, and looks back for the start of the first one, so blocks and appended parts may end
anywhere, even inside a character.
"""

from __future__ import annotations

import fnmatch
import posixpath
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

_SCHEMA = "file_name string, modified timestamp, block bigint, place int, line string"
_CHUNK = 4 << 20
_LOOK_BACK = 64 << 10
_OPEN_COST = 128 << 10
_TASK = 16 << 20

# The source runs in Python processes of its own, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Block:
    path: str
    modified: datetime
    start: int
    end: int


@dataclass
class Blocks(InputPartition):
    """What one task reads: one large block, or many small ones."""

    blocks: list[Block]


def _dealt(blocks: list[Block], size: int) -> list[Blocks]:
    """The blocks in tasks of about ``size`` bytes; opening a file counts as some."""
    tasks, room = [Blocks([])], size
    for block in blocks:
        cost = block.end - block.start + _OPEN_COST
        if tasks[-1].blocks and cost > room:
            tasks.append(Blocks([]))
            room = size
        tasks[-1].blocks.append(block)
        room -= cost
    return tasks


def _line_start(file: pa.NativeFile, at: int) -> int:
    """Where the line begins that holds the byte at ``at``."""
    while at:
        before = max(0, at - _LOOK_BACK)
        file.seek(before)
        found = file.read(at - before).rfind(b"\n")
        if found >= 0:
            return before + found + 1
        at = before
    return 0


def complete_lines(file: pa.NativeFile, start: int, end: int) -> Iterator[list[bytes]]:
    """The lines whose line feeds lie from ``start`` to before ``end``, some at a time."""
    at = _line_start(file, start)
    file.seek(at)
    rest = []
    while at < end:
        data = file.read(min(_CHUNK, end - at))
        if not data:
            raise EOFError(f"a log file ends at byte {at}, but had {end}")
        at += len(data)
        first, *others = data.split(b"\n")
        rest.append(first)
        if others:
            lines = [b"".join(rest), *others]
            rest = [lines.pop()]
            yield lines


class _Reader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.files, self.folder = fs.FileSystem.from_uri(options["path"])
        self.glob = options.get("glob", "*.log")
        self.block = int(options.get("blockBytes", 64 << 20))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The size of each file, by name."""
        return {info.base_name: info.size for info in self.files.get_file_info(
            fs.FileSelector(self.folder, allow_not_found=True))
            if info.is_file and fnmatch.fnmatchcase(info.base_name, self.glob)}

    def partitions(self, start: dict, end: dict) -> list[Blocks]:
        blocks = []
        grown = [name for name, size in end.items() if size != start.get(name, 0)]
        paths = [posixpath.join(self.folder, name) for name in grown]
        for name, info in zip(grown, self.files.get_file_info(paths), strict=True):
            done = start.get(name, 0)
            if end[name] < done:
                raise ValueError(f"{name} has {end[name]} bytes, but {done} were read before")
            blocks += [Block(info.path, info.mtime, at, min(at + self.block, end[name]))
                       for at in range(done, end[name], self.block)]
        return _dealt(blocks, min(self.block, _TASK))

    def read(self, task: Blocks) -> Iterator[pa.RecordBatch]:
        for block in task.blocks:
            yield from self._read_block(block)

    def _read_block(self, block: Block) -> Iterator[pa.RecordBatch]:
        place = 0
        with self.files.open_input_file(block.path) as file:
            for lines in complete_lines(file, block.start, block.end):
                n = len(lines)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([posixpath.basename(block.path)] * n),
                     pa.array([block.modified] * n, pa.timestamp("us", "UTC")),
                     pa.array([block.start] * n, pa.int64()),
                     pa.array(range(place, place + n), pa.int32()),
                     pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())],
                    ["file_name", "modified", "block", "place", "line"])
                place += n


class GrowingLogs(DataSource):
    """``path``: a folder that pyarrow can open; ``glob``: names to read; ``blockBytes``."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return _SCHEMA

    def streamReader(self, schema) -> _Reader:
        return _Reader(self.options)


def follow_log_files(spark: SparkSession, folder: str, glob: str = "*.log",
                     block_bytes: int = 64 << 20) -> DataFrame:
    """A stream of the lines that are appended to the files in ``folder``.

    Gives ``file_name``, ``modified``, ``line`` and its position: ``block``, the byte at which the task
    that found it began, and ``place`` from 0 in there. ``number_lines`` turns positions into line
    numbers once lines are stored. Only a line feed ends a line. Files may grow but never
    shrink. The checkpoint names each file in the folder that matches ``glob``, so follow
    one day's files, or move finished ones away, where there are very many.
    """
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format("growing_logs").option("glob", glob) \
        .option("blockBytes", str(block_bytes)).load(folder)


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``modified`` and ``line`` of all lines followed so far.

    A file's lines are numbered by a running sum over its blocks, so no task sorts the lines of a
    file. Numbers stay the same when more lines come.
    """
    blocks = lines.groupBy("file_name", "block").agg((F.max("place") + 1).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    before = blocks.select("file_name", "block",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(before, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("place") + 1).cast("int").alias("line_no"), "modified",
        "line")

"""Writing result tables so that reruns and readers stay safe.

* ``write_partitions`` replaces only the partitions a run writes (dynamic overwrite), so a
  rerun of a backfill replaces its own output instead of adding copies.
* ``write_version`` and ``read_current`` publish a table as numbered versions: a reader takes
  the newest version whose writing job finished, so it sees the old table or the new one
  whole, never a mix.

Paths are any Hadoop file system address; folders are listed through Spark's Hadoop
configuration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .session import settings

_DONE = "_SUCCESS"
_MANY_COPIES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def write_partitions(df: DataFrame, path: str, by: Sequence[str],
                     max_records_per_file: int = 5_000_000, replace: str = "dynamic",
                     find_by: str | None = None, row_group_bytes: int = 128 << 20,
                     copies_of: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    With ``replace="static"`` it replaces the whole table.

    Folders are named by copies of the columns (``part_<name>``), and the files keep the columns
    themselves, so every value reads back exactly, an empty text too. A null partition value
    has a partition that it shares with the empty text. Rows are first brought together by
    partition, where adaptive execution splits large partitions and merges small ones; files
    hold at most ``max_records_per_file`` rows. With ``find_by``, rows are sorted by that column within a
    file, and every ``row_group_bytes`` of it have a Bloom filter, so a reader that looks for one
    value skips the rest.

    ``copies_of`` makes the rows to write, many of each row of ``df`` and in its partition. Only the
    rows of ``df`` are then shuffled, and a task writes its partitions side by side instead of
    sorting all copies.
    """
    copies = [partition_column(c) for c in by]
    rows = with_partitions(df, by).hint("rebalance", *copies)
    options = {}
    if find_by:
        rows = rows.sortWithinPartitions(*copies, find_by)
        options = {f"parquet.bloom.filter.enabled#{find_by}": "true",
                   "parquet.block.size": str(row_group_bytes)}
    with settings(df.sparkSession, _MANY_COPIES if copies_of else {}):
        ((copies_of(rows) if copies_of else rows)
         .write.mode("overwrite").options(**options).option("partitionOverwriteMode", replace)
         .option("maxRecordsPerFile", max_records_per_file)
         .partitionBy(*copies).parquet(path))


def partition_column(name: str) -> str:
    return f"part_{name}"


def with_partitions(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` with a copy of each column in ``by`` to name folders by."""
    return df.withColumns({partition_column(c): df[c] for c in by})


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from a partitioned table, as they were written."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def last_number(spark: SparkSession, path: str, name: str) -> int:
    """The highest ``n`` of the folders ``<name>=<n>`` in ``path``, or -1."""
    fs, jpath = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return max((int(n.partition("=")[2]) for n in names if n.startswith(f"{name}=")), default=-1)


def versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """``(version, finished)`` for each ``v=<n>`` folder under ``root``."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), _DONE))
            out.append((int(name[2:]), bool(done)))
    return sorted(out)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root`` and return its path.

    The version becomes visible to ``read_current`` only when the job commits and writes its
    success marker.
    """
    spark = df.sparkSession
    existing = versions(spark, root)
    n = (existing[-1][0] + 1) if existing else 0
    path = f"{root.rstrip('/')}/v={n}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version under ``root``."""
    done = [v for v, finished in versions(spark, root) if finished]
    if not done:
        raise FileNotFoundError(f"no finished version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/v={done[-1]}")

"""Report log files: JSON lines in files named ``yyyy-MM-dd-HH-mm-ss--N.log``.

The readers return the raw-line layout ``file_name, line_no, modified, line`` (one row per
line, blank and repeated lines included) that the parsers take.

A batch read splits large files into blocks like any text scan, so one huge file is read by
many tasks. Line numbers come from a small table of per-block line counts: a running sum over a
file's blocks gives the number of lines before each block, and a line's place inside its block
is its row position there. A stream of small files reads each new file whole and numbers its
lines directly; ``stream_log_blocks`` splits large ones and leaves the numbering to each batch.
Read as a stream, every new file is taken once, and
the checkpoint remembers which files were read across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _lines_of_files(files: DataFrame) -> DataFrame:
    numbered = files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
        F.size(F.split(F.col("value"), "\n")).alias("_n"))
    # A final newline ends the last line; it does not start an empty one.
    return (numbered.where(~((F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "modified",
                    "line"))


def _lines_of_blocks(lines: DataFrame) -> DataFrame:
    """Lines with their file and the block of it that they were read from."""
    return lines.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of files that were read in blocks.

    Rows of one block are read in order and sit together in one task, where
    ``monotonically_increasing_id`` counts them without gaps; the block table (one row per
    block) is small and is joined back without moving lines between tasks when Spark can
    broadcast it.
    """
    rows = lines.withColumn("_id", F.monotonically_increasing_id())
    blocks = rows.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_id").alias("_first"))
    earlier = (Window.partitionBy("_path").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("_path", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_before") + (F.col("_id") - F.col("_first")) + 1
    return (rows.join(starts, ["_path", "_block"])
            .select("file_name", line_no.cast("int").alias("line_no"), "modified", "line"))


def _reader(spark: SparkSession, stream: bool, max_files_per_trigger: int | None):
    reader = (spark.readStream if stream else spark.read).format("text")
    # Lines end at "\n" only, so a trailing "\r" stays part of the line's text.
    reader = reader.option("lineSep", "\n")
    if stream:
        reader = reader.option("wholetext", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _lines(files: DataFrame, stream: bool) -> DataFrame:
    return _lines_of_files(files) if stream else number_lines(_lines_of_blocks(files))


def read_log_files(spark: SparkSession, folder: str, glob: str = "*.log", stream: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files in ``folder`` whose names match ``glob`` (``*.log`` by default)."""
    reader = _reader(spark, stream, max_files_per_trigger).option("pathGlobFilter", glob)
    return _lines(reader.load(folder), stream)


def stream_log_blocks(spark: SparkSession, folder: str, glob: str = "*.log",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of log lines for files of any size, read in blocks by many tasks.

    A line's number depends on the blocks before it, which a stream cannot look up: call
    ``number_lines`` on each batch, inside ``foreachBatch``. A file is in one batch as a whole.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_of_blocks(reader.load(folder))


def read_day_files(spark: SparkSession, folder: str, day: str, stream: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the log files whose names start with ``day`` (``yyyy-MM-dd``).

    Files are chosen by name, the device's local creation time, not by the ``day`` inside.
    A day with no files gives no rows.
    """
    return read_log_files(spark, folder, f"{day[:10]}*.log", stream, max_files_per_trigger)


def read_log_directory(spark: SparkSession, uri: str, stream: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every file under a directory on any Hadoop file system (``hdfs://``,
    ``s3a://``, ``file://``...), whatever the file names."""
    reader = _reader(spark, stream, max_files_per_trigger).option("recursiveFileLookup", "true")
    return _lines(reader.load(uri), stream)

"""Parquet tables of reports, log lines, topic records and stored totals.

A table is ``<folder>/<name>.parquet``, a file or a folder of parquet files. The batch reader
lets Catalyst prune columns and push filters into the scan; the stream reader replays the same
files as a file stream, one file per trigger if asked, with the table's fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S

SCHEMAS = {
    "usage_reports": S.PARSED_REPORTS,
    "log_lines": S.LOG_LINES,
    "topic_messages": S.TOPIC_RECORDS,
    "daily_usage_store": S.DAILY_TOTALS_LOG,
}


# Session setting: files per micro-batch for table streams (default: all new files at once).
MAX_FILES_CONF = "usagelens.stream.maxFilesPerTrigger"
# Session setting: partitions to deal batch reads over (default: those of the scan).
SCAN_PARTITIONS_CONF = "usagelens.scan.partitions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table.

    A file stream watches a folder, so a single-file table is read through its parent folder
    with a name filter; a folder table is streamed directly.
    """
    schema = SCHEMAS.get(name) or read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).format("parquet")
    max_files_per_trigger = max_files_per_trigger or spark.conf.get(MAX_FILES_CONF, None)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder.rstrip("/"))


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Deal a batch read over as many partitions as ``usagelens.scan.partitions`` says.

    Unset, the read stays as it is. The setting is for tables written as a few large row groups
    on a single machine, where a shuffle costs less than a scan by one task.
    """
    partitions = spark.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df

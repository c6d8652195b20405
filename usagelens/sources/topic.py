"""The report topic.

``subscribe`` and ``subscribe_latest`` read a Kafka topic through Spark's Kafka source, which
must be on the class path (the ``spark-sql-kafka`` package). Progress lives in the stream's
checkpoint, never in the broker's committed offsets, so a restart neither skips nor repeats
records.

``records_from_table`` replays stored records that have the Kafka source's columns (for
example a topic dump), so the same jobs run without a broker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables_io
from .tables import read_table, stream_table


def subscribe(spark: SparkSession, servers: str, topics: str | Sequence[str],
              starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """A stream of binary records with ``key, value, topic, partition, offset, timestamp,
    timestampType``."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", names)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def as_text(records: DataFrame) -> DataFrame:
    """Keys and values decoded as UTF-8 text; null stays null."""
    return records.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          "topic", "partition", "offset", "timestamp")


def subscribe_latest(spark: SparkSession, servers: str, topics: Sequence[str],
                     group_prefix: str = "usagelens") -> DataFrame:
    """Records appended after the job starts, keys and values as text.

    Starts at the end of every partition, under a consumer group prefix; offsets are not
    committed back to the broker.
    """
    return as_text(subscribe(spark, servers, topics, starting_offsets="latest",
                             groupIdPrefix=group_prefix))


def records_from_table(spark: SparkSession, folder: str, topics: Sequence[str] | None = None,
                       stream: bool = False, table: str = "topic_messages") -> DataFrame:
    """Stored topic records, as a batch or a stream, limited to ``topics`` if given."""
    df = stream_table(spark, folder, table) if stream else read_table(spark, folder, table)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def end_offsets(at_start: DataFrame) -> list[tuple[str, int, int]]:
    """The last offset of every topic partition in ``at_start``.

    One row per topic partition comes back to the driver, as the Kafka source itself keeps
    starting offsets there.
    """
    ends = at_start.groupBy("topic", "partition").agg(F.max("offset").alias("end"))
    return [(r["topic"], r["partition"], r["end"]) for r in ends.collect()]


def starting_offsets(records: DataFrame, path: str) -> list[tuple[str, int, int]]:
    """The end offsets at which a job first started, kept at ``path``.

    A restarted job gets the stored ones, so it also delivers what arrived while it was down.
    """
    spark = records.sparkSession
    if not tables_io.exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame(end_offsets(records), "topic string, partition int, end bigint") \
            .coalesce(1).write.mode("overwrite").parquet(path)
    return [tuple(row) for row in spark.read.parquet(path).collect()]


def after_offsets(records: DataFrame, ends: list[tuple[str, int, int]]) -> DataFrame:
    """Records past the given end offset of their partition; partitions not listed pass.

    The offsets table has one row per topic partition, so it is broadcast.
    """
    spark = records.sparkSession
    table = spark.createDataFrame(ends, "topic string, partition int, _end bigint")
    joined = records.join(F.broadcast(table), ["topic", "partition"], "left")
    return (joined.where(F.col("_end").isNull() | (F.col("offset") > F.col("_end")))
            .select(*records.columns))

"""Topic records: redelivery removal and per-partition offset monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def dedup_redelivered(records: DataFrame) -> DataFrame:
    """One record per distinct value: the first delivery.

    Records with equal value bytes are deliveries of one report, whatever their key or topic.
    The kept delivery has the smallest timestamp, then topic, partition and offset. A ``min``
    over structs is an ordinary aggregate, so redelivered copies combine before the shuffle.
    Null values are dropped.
    """
    first = F.min(F.struct("timestamp", "topic", "partition", "offset", "key", "timestampType"))
    return (records.where(F.col("value").isNotNull())
            .groupBy("value").agg(first.alias("f"))
            .select("f.key", "value", "f.topic", "f.partition", "f.offset", "f.timestamp",
                    "f.timestampType"))


def partition_offsets(records: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Per topic partition: record count, offset range and gaps, null values, time range, and
    ``backward``, the records whose timestamp is earlier than that of the record with the next
    lower offset.

    A partition can hold billions of records, so it is never ordered in one task. Offsets are
    cut into chunks of ``chunk``; each chunk is ordered on its own, and the step across a
    chunk boundary is checked on the small per-chunk table.
    """
    keys = ["topic", "partition"]
    r = records.select(*keys, "offset", "timestamp", F.col("value").isNull().alias("empty"),
                       F.expr(f"offset div {int(chunk)}").alias("chunk"))
    w = Window.partitionBy(*keys, "chunk").orderBy("offset")
    stepped = r.withColumn("prev", F.lag("timestamp").over(w))
    per_chunk = stepped.groupBy(*keys, "chunk").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("empty"), 1)).alias("null_values"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("timestamp") < F.col("prev"), 1)).alias("inner_backward"),
        F.min_by("timestamp", "offset").alias("first_ts"),
        F.max_by("timestamp", "offset").alias("last_ts"))
    cw = Window.partitionBy(*keys).orderBy("chunk")
    crossing = F.when(F.col("first_ts") < F.lag("last_ts").over(cw), 1).otherwise(0)
    chunks = per_chunk.withColumn("backward", F.col("inner_backward") + crossing)
    return (chunks.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.min("min_offset").alias("min_offset"), F.max("max_offset").alias("max_offset"),
        F.sum("null_values").alias("null_values"),
        F.min("min_timestamp").alias("min_timestamp"),
        F.max("max_timestamp").alias("max_timestamp"),
        F.sum("backward").alias("backward"))
        .select(*keys, F.col("records").cast("bigint"), "min_offset", "max_offset",
                (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                .cast("bigint").alias("gaps"),
                F.col("null_values").cast("bigint"), "min_timestamp", "max_timestamp",
                F.col("backward").cast("bigint")))

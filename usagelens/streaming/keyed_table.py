"""A table with one current row per key, updated in hash buckets.

Keys are dealt over a fixed number of buckets, and a batch of changes reads and rewrites only
those that it touches. Every bucket has two places. Its new rows go to the one that readers don't
use, and a list of the current places, written last, makes them visible. So readers see the table
before a batch or after it; a batch that failed is simply run again; and a bucket takes the space of
two versions at most, since the next rewrite replaces the older one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import tables_io

_CURRENT = "batch_id bigint, places array<int>"
_EMPTY = -1
_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class KeyedTable:
    """The table under ``root`` with the columns of ``schema``, one row for each value of ``keys``.

    ``buckets`` counts for a new table, which keeps its number for good. Null keys match
    each other.
    """

    root: str
    schema: StructType
    keys: Sequence[str]
    buckets: int = 64

    def _list(self, place: int) -> str:
        return f"{self.root.rstrip('/')}/current/place={place}"

    def _current(self, spark: SparkSession) -> tuple[int, list[int], int]:
        """The last batch in the table, the current place of each bucket, and where both stand."""
        found = [(-1, [_EMPTY] * self.buckets, 1)]
        for place in (0, 1):
            if tables_io.exists(spark, f"{self._list(place)}/_SUCCESS"):
                row = spark.read.schema(_CURRENT).parquet(self._list(place)).first()
                found.append((row["batch_id"], row["places"], place))
        return max(found)

    def _rows(self, spark: SparkSession, places: dict[int, int]) -> DataFrame:
        paths = [f"{self.root.rstrip('/')}/rows/place={place}/bucket={bucket}"
                 for bucket, place in places.items() if place != _EMPTY]
        return (spark.read.schema(self.schema).parquet(*paths) if paths
                else spark.createDataFrame([], self.schema))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows. Read them before the second next batch replaces their files."""
        return self._rows(spark, dict(enumerate(self._current(spark)[1])))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Put ``changes``, one row per key, in place of the rows that have their keys.

        Fits ``foreachBatch`` in update mode. A batch that is in the table already changes nothing, so
        tie each table to one checkpoint, whose batch ids only grow.
        """
        self._merge(changes, batch_id)

    def add(self, changes: DataFrame, batch_id: int, value: str = "active_time") -> None:
        """As ``upsert``, but ``value`` is added to that of the row with the same keys.

        So the table itself carries totals from batch to batch.
        """
        self._merge(changes, batch_id, value)

    def _merge(self, changes: DataFrame, batch_id: int, added: str | None = None) -> None:
        spark, root = changes.sparkSession, self.root.rstrip("/")
        done, places, at = self._current(spark)
        if batch_id <= done:
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(places))).cast("int").alias("bucket")
        changes.select(*self.schema.names).write.mode("overwrite").parquet(f"{root}/changes")
        changes = spark.read.schema(self.schema).parquet(f"{root}/changes")
        sizes = {row["bucket"]: row["count"] for row in changes.groupBy(bucket).count().collect()}
        if not sizes:
            return
        old = self._rows(spark, {b: places[b] for b in sizes})
        both = old.select("*", bucket, F.lit(0).alias("_new")).union(
            changes.select("*", bucket, F.lit(1).alias("_new")))
        # Large buckets are rewritten by several tasks each.
        parts = 1 + (max(sizes.values()) + old.count() // len(sizes)) // _ROWS_PER_TASK
        part = F.pmod(F.xxhash64(F.lit("part"), *self.keys), F.lit(parts)).alias("_part")
        values = [name for name in self.schema.names if name not in self.keys]
        merged = both.withColumn("_part", part).repartition(len(sizes) * parts, "bucket", "_part") \
            .groupBy("bucket", "_part", *self.keys).agg(*(
                (F.sum(name) if name == added else F.max_by(name, "_new")).alias(name) for name in values))
        for b in sizes:
            places[b] = 1 if places[b] == 0 else 0
        (merged.select(*self.schema.names, "bucket",
                       F.get(F.lit(places), F.col("bucket")).alias("place"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("place", "bucket").parquet(f"{root}/rows"))
        spark.createDataFrame([(batch_id, places)], _CURRENT).coalesce(1) \
            .write.mode("overwrite").parquet(self._list(1 - at))

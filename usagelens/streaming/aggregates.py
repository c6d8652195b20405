"""Streaming totals in the three output modes.

* complete: every batch re-emits the whole result table (all groups seen so far);
* update: a batch emits only the groups it changed, with their new running totals;
* append with a watermark: a window is emitted once, when the watermark passes its end, and
  reports later than the watermark are dropped (``open_totals`` does so without keyed state).

Without a watermark no state is ever evicted, so a report revises its window however late it
arrives; with one, state older than the watermark is dropped and its memory freed. A
watermark has no effect in complete mode, nor on totals whose keys hold no event time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import tables_io
from ..operators.windows import pane_sums, windows_from_panes
from .merged_log import FAN
from .sinks import BATCH, with_batch


def with_watermark(usage: DataFrame, delay: str | None, time: str = "end_time") -> DataFrame:
    return usage.withWatermark(time, delay) if delay else usage


def _batches_in(batch_id: int) -> int:
    """How many batches, up to this one, are in the sums that it stores."""
    held = 1
    while (batch_id + 1) % (held * FAN) == 0:
        held *= FAN
    return held


@dataclass(frozen=True)
class WholeTable:
    """Running sums of the columns ``sums`` per values of all others.

    A batch stores what it adds. Every ``FAN``-th also takes in the sums of the batches since the last
    such one, every ``FAN * FAN``-th all since the last of those, and so on. So a total is
    rewritten a few times, not by every batch, and few folders hold the whole table. Folders are used
    again only after their sums were taken in by a later batch. So old sums don't pile up, a retried
    batch finds what those before it left, and a table that was read stays valid during the next batch.
    """

    state: str
    schema: StructType
    sums: Sequence[str]

    def _folders(self, first: int, last: int) -> list[str]:
        """Where the sums of the batches from ``first`` to ``last`` are, in as few folders as hold just these."""
        folders = []
        while last >= first:
            held = _batches_in(last)
            folders.append(f"{self.state}/batches={held}/place={(last + 1) // held % FAN}")
            last -= held
        return folders

    def _summed(self, rows: DataFrame) -> DataFrame:
        keys = [name for name in self.schema.names if name not in self.sums]
        return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in self.sums)).select(*self.schema.names)

    def _after(self, spark: SparkSession, batch_id: int) -> DataFrame:
        folders = self._folders(0, batch_id)
        rows = spark.read.schema(self.schema).parquet(*folders)
        return rows if len(folders) == 1 else self._summed(rows)

    def add(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Add ``changes``, one row per key, to the totals before this batch. Returns the new totals."""
        spark, changes = changes.sparkSession, changes.select(*self.schema.names)
        taken_in = self._folders(batch_id + 1 - _batches_in(batch_id), batch_id - 1)
        if taken_in:
            changes = self._summed(changes.union(spark.read.schema(self.schema).parquet(*taken_in)))
        changes.withColumn(BATCH, F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(self._folders(batch_id, batch_id)[0])
        return self._after(spark, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The totals after the last batch; none if there was no batch."""
        if not tables_io.exists(spark, self.state):
            return spark.createDataFrame([], self.schema)
        last = spark.read.schema(with_batch(self.schema)).parquet(self.state).agg(F.max(BATCH)).first()[0]
        return self._after(spark, last or 0)


def sliding_snapshot_writer(write: Callable[[DataFrame, int], None], state: str, keys: list[str],
                            duration: str, slide: str,
                            value: str = "active_time") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for a stream of usage rows: each batch hands the sliding-window
    totals of all rows so far to ``write``.

    Between batches the job keeps one row per key and pane instead of one per key and window (60
    times fewer for an hour sliding by a minute), in the folder ``state`` beside the checkpoint. Panes
    are dealt over as many tasks as the session shuffles to, since they are small beside
    their windows.
    """
    def expand(rows: DataFrame, batch_id: int) -> None:
        panes = pane_sums(rows, keys, duration, slide, value=value)
        panes = WholeTable(state, panes.schema, ("_v", "_c")).add(panes, batch_id)
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        write(windows_from_panes(panes.repartition(partitions, *keys), keys, duration, slide, value), batch_id)
    return expand

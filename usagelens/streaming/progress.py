"""How running jobs fare, batch by batch, in a table that outlives them."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

PROGRESS = ("job string, batch_id bigint, started_at timestamp, input_rows bigint, state_rows bigint, "
            "watermark timestamp, delay_ms bigint")
_READ = "rows_read"


def counted(rows: DataFrame) -> DataFrame:
    """``rows``, whose number in each batch shows in the job's progress as what it read.

    Put it where a record of the source is one row, behind any choice of records. Spark's own number
    counts what a source scanned, other topics included.
    """
    return rows.observe(_READ, F.count(F.lit(1)).alias("n"))


class ProgressTable(StreamingQueryListener):
    """Adds a row to the table under ``path`` for each batch of each named job.

    A batch that is run again after a failure replaces its row. Trouble with the table is logged and
    leaves the jobs alone.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name is None:
            return
        try:
            found = progress.observedMetrics.get(_READ)
            rows = progress.numInputRows if found is None else found["n"]
            if not rows and not progress.numInputRows and "addBatch" not in progress.durationMs:
                return  # nothing ran since the last report
            state = sum(operator.numRowsTotal for operator in progress.stateOperators)
            row = (progress.name, progress.batchId, progress.timestamp, rows, state,
                   json.loads(progress.json).get("eventTime", {}).get("watermark"),
                   progress.durationMs.get("triggerExecution"))
            self.spark.createDataFrame([row], "job string, batch_id bigint, started_at string, "
                                       "input_rows bigint, state_rows bigint, watermark string, "
                                       "delay_ms bigint") \
                .withColumns({c: F.col(c).cast("timestamp") for c in ("started_at", "watermark")}) \
                .coalesce(1).write.mode("overwrite") \
                .parquet(f"{self.path}/{progress.name}-{progress.batchId}")
        except Exception:
            logging.getLogger(__name__).exception("progress of %s is not stored", progress.name)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


@contextmanager
def recorded(spark: SparkSession, path: str) -> Iterator[None]:
    """Record the jobs that run inside the block, up to their last batch."""
    listener = ProgressTable(spark, path)
    spark.streams.addListener(listener)
    try:
        yield
        # Progress is delivered behind the jobs' backs; wait until all of it has come.
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(listener)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """One row per job and batch: records read, rows in state, watermark and time taken."""
    return spark.read.schema(PROGRESS).option("recursiveFileLookup", "true").parquet(path)

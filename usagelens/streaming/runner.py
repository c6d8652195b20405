"""Running a source -> transform -> sink pipeline as a named continuous job.

A job has a name, a trigger and a checkpoint folder. The checkpoint holds the source
positions (files read, topic offsets) and the aggregation state, so a stopped or failed job
resumes where it left off: nothing is lost and nothing counted twice. Tie each checkpoint to
one output folder; a new checkpoint starts its batch ids again at 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from .. import session

BatchWriter = Callable[[DataFrame, int], None]


def start(df: DataFrame, name: str, checkpoint: str, *, output_mode: str = "update",
          trigger: str | None = None, write_batch: BatchWriter | None = None,
          sink_format: str | None = None, path: str | None = None,
          partition_by: list[str] | None = None,
          options: dict[str, str] | None = None,
          state_partitions: int | None = None,
          settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a streaming job.

    ``trigger`` is ``None`` or ``"available-now"`` to drain what is there and stop, or a
    processing interval such as ``"3 seconds"`` to run until stopped. Output goes to
    ``write_batch(batch_df, batch_id)`` (each batch once per attempt; writers must make a
    retried batch replace its own output), or to a Spark sink named by ``sink_format``.

    ``state_partitions`` sets the number of shuffle (and state) partitions of a new job, which its
    checkpoint keeps for good. This and other session ``settings`` apply only while the job starts;
    the session's own are left as they were.
    """
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if trigger in (None, "available-now"):
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    settings = dict(settings or {})
    if state_partitions:
        settings[_PARTITIONS] = str(state_partitions)
    with session.settings(df.sparkSession, settings):
        return _begin(writer, write_batch, sink_format, path, partition_by)


_PARTITIONS = "spark.sql.shuffle.partitions"


def _begin(writer, write_batch, sink_format, path, partition_by) -> StreamingQuery:
    if write_batch is not None:
        writer = writer.foreachBatch(write_batch)
    elif sink_format is not None:
        writer = writer.format(sink_format)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if path is not None:
            writer = writer.option("path", path)
    return writer.start()


def run_until_drained(df: DataFrame, name: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Run a job over all input available now, wait for it to finish and return it.

    Errors inside the job are raised here.
    """
    query = start(df, name, checkpoint, trigger="available-now", **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

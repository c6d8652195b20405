"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under the cluster's shared folder and read it back.

    Later steps read the files instead of running what made them again, on any executor. The
    folder is new for each call and stays, since the returned DataFrame reads it lazily.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

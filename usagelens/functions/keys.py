"""Record keys: stable, collision-free text keys for totals and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_key(*cols: str | Column) -> Column:
    """The values as a compact JSON array, e.g. ``["42","2025-03-03","com.a"]``.

    Strings are quoted and escaped, non-ASCII is kept and a null is written ``null``, so two
    different tuples never share a key.
    """
    return F.to_json(F.array(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def row_key(time: str | Column, *cols: str | Column) -> Column:
    """``<epoch milliseconds>_<JSON array of cols>``, e.g. ``1741000020000_["42","2025-03-03","com.a"]``."""
    t = F.col(time) if isinstance(time, str) else time
    return F.concat(F.unix_millis(t).cast("string"), F.lit("_"), json_key(*cols))

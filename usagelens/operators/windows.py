"""Event-time windows over usage rows and reports.

Windows are ``[start, start + duration)`` with ``start`` a whole multiple of ``slide`` since
1970-01-01 UTC, so every run and every cluster agrees on them. A row lies in every window that
holds its time; a null time lies in none. Nothing is prorated over a report's span: an entry's
whole active time counts in each of its windows.
"""

from __future__ import annotations

import math
import re

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .reshape import app_map, partitions_for

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def seconds(spec: str | int) -> int:
    """Length of a window or slide given as seconds or as text like ``"5 minutes"``."""
    if isinstance(spec, int):
        return spec
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", spec)
    if not m:
        raise ValueError(f"unsupported interval: {spec!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def _interval(secs: int) -> str:
    return f"{secs} seconds"


def window_of(time: str | Column, duration: str | int, slide: str | int | None = None) -> Column:
    """Spark's ``window()`` with whole-second lengths, aligned to the epoch."""
    t = F.col(time) if isinstance(time, str) else time
    d = seconds(duration)
    s = seconds(slide) if slide is not None else d
    return F.window(t, _interval(d), _interval(s))


def assign_windows(rows: DataFrame, duration: str | int, slide: str | int,
                   time: str = "end_time") -> DataFrame:
    """Every row once per window holding its time, with ``window_start, window_end`` first.

    A time exactly on a boundary lies in the window starting there, not the one ending there.
    """
    d = seconds(duration)
    start = F.explode(_window_starts(F.unix_seconds(time), d, seconds(slide))).alias("_start")
    return rows.select(start, *rows.columns).select(
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + d).alias("window_end"), *rows.columns)


def _floor_div(x: Column, n: int) -> Column:
    """Integer floor division of a long column by a positive constant, exact for negatives.

    The numerator is an exact multiple of ``n`` before dividing, so the quotient is whole.
    """
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def _window_starts(t: Column, d: int, s: int) -> Column:
    """The starts of all windows that hold the time ``t``, both in epoch seconds.

    Unlike ``window()``, exploding them keeps the rows' partitioning, so totals of rows that lie
    together by key already need no further shuffle. The code that makes them is as short for
    60 windows as for two; that of ``window()`` grows until it is no longer compiled.
    """
    last = t - F.pmod(t, F.lit(s))
    starts = F.sequence(last - (math.ceil(d / s) - 1) * s, last, F.lit(s).cast("long"))
    return starts if d % s == 0 else F.filter(starts, lambda start: start + d > t)


def _totals_by_hour(timed: DataFrame, keys: list[str], d: int, s: int, time: str, value: str) -> DataFrame:
    """Sums per window start ``_start`` and keys, where each row is shuffled once.

    Rows go to the others of their keys and hour. One whose windows start in two hours goes to both,
    and each hour sums up the windows that start in it. So a popular key is spread over as many
    tasks as there are hours, and no task holds more than its share of the totals. The rows are
    counted first, so that this share does not grow with them.
    """
    size, pane = s * math.ceil(max(d, 3600) / s), math.gcd(d, s)
    hour_of = lambda start: start - F.pmod(start, F.lit(size))
    t = F.unix_seconds(time)
    last = t - F.pmod(t, F.lit(s))
    hours = F.sequence(hour_of(last - (math.ceil(d / s) - 1) * s), hour_of(last), F.lit(size).cast("long"))
    partitions = partitions_for(timed.sparkSession, timed.count())
    together = timed.select(*keys, value, (t - F.pmod(t, F.lit(pane))).alias("_pane"),
                            F.explode(hours).alias("_hour")).repartition(partitions, *keys, "_hour")
    panes = together.groupBy(*keys, "_hour", "_pane").agg(F.sum(value).alias(value))
    starts = F.filter(_window_starts(F.col("_pane"), d, s), lambda start: hour_of(start) == F.col("_hour"))
    return panes.select(*keys, "_hour", value, F.explode(starts).alias("_start")) \
        .groupBy(*keys, "_hour", "_start").agg(F.sum(value).alias(value))


def pane_sums(timed: DataFrame, keys: list[str], duration: str | int, slide: str | int,
              time: str = "end_time", value: str = "active_time") -> DataFrame:
    """Per key and pane of ``gcd(duration, slide)``: ``_p`` (pane start, epoch seconds),
    ``_v`` (sum of ``value``) and ``_c`` (its non-null count). Works on streams too."""
    g = math.gcd(seconds(duration), seconds(slide))
    pane = F.unix_seconds(window_of(time, g).start)
    return (timed.where(F.col(time).isNotNull())
            .groupBy(*keys, pane.alias("_p"))
            .agg(F.sum(value).alias("_v"), F.count(value).alias("_c")))


def windows_from_panes(panes: DataFrame, keys: list[str], duration: str | int,
                       slide: str | int, value: str = "active_time") -> DataFrame:
    """Sliding sums from ``pane_sums`` by a running sum over window indexes (batch input).

    Pane ``p`` (length ``g = gcd(d, s)``) lies in the windows with index ``k`` (start
    ``k * s``) from ``ceil((p - d + g) / s)`` to ``floor(p / s)``.
    """
    d, s = seconds(duration), seconds(slide)
    g = math.gcd(d, s)
    v = F.coalesce(F.col("_v"), F.lit(0).cast("long"))
    return _windows_from_events(panes.select(*keys, _events(
        _floor_div(F.col("_p") - d + g + s - 1, s), _floor_div(F.col("_p"), s), v, F.col("_c"))),
        keys, d, s, value)


def _events(first: Column, last: Column, v: Column, c: Column) -> Column:
    """A value that enters at window index ``first`` and leaves after ``last``, as two rows."""
    one = F.lit(1).cast("long")
    return F.inline(F.array(
        F.struct(first.alias("k"), v.alias("dv"), one.alias("dn"), c.alias("dc")),
        F.struct((last + 1).alias("k"), (-v).alias("dv"), (-one).alias("dn"), (-c).alias("dc"))))


def _windows_from_events(events: DataFrame, keys: list[str], d: int, s: int,
                         value: str) -> DataFrame:
    """The total of every window at once, by a running sum of events per key in order of index.

    Windows holding nothing are skipped, and windows are generated row-locally at the end, so the
    shuffles carry events, never a copy of every row per window. A key's events are bounded by
    its distinct panes (time resolution), not by its number of rows.
    """
    order = Window.partitionBy(*keys).orderBy("k")
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    runs = events.select(*keys, "k",
                         F.sum("dv").over(upto).alias("v"), F.sum("dn").over(upto).alias("n"),
                         F.sum("dc").over(upto).alias("c"),
                         F.lead("k").over(order).alias("next"))
    live = runs.where((F.col("n") > 0) & (F.col("next") > F.col("k")))
    out = live.select(*keys, F.explode(F.sequence("k", F.col("next") - 1)).alias("_k"),
                      F.when(F.col("c") > 0, F.col("v")).alias(value))
    start = F.col("_k") * s
    return out.select(F.timestamp_seconds(start).alias("window_start"),
                      F.timestamp_seconds(start + d).alias("window_end"), *keys, value)


def distinct_per_window(rows: DataFrame, counted: str, keys: list[str], duration: str | int,
                        slide: str | int, time: str = "end_time", value: str = "users") -> DataFrame:
    """Exact number of distinct ``counted`` values per sliding window and keys (batch input).

    Distinct counts of panes can't be added up. But where a value's panes are in order, each can
    answer for the windows that its predecessors don't reach, so no value counts twice in a
    window, and sums work again. Rows are reduced to one per key, value and pane, and their events to
    one per key and window index. A window that holds only nulls has 0.
    """
    d, s = seconds(duration), seconds(slide)
    g = math.gcd(d, s)
    panes = rows.where(F.col(time).isNotNull()).select(
        *keys, counted, F.unix_seconds(window_of(time, g).start).alias("_p")).distinct()
    earlier = _floor_div(F.lag("_p").over(Window.partitionBy(*keys, counted).orderBy("_p")), s)
    first = F.greatest(_floor_div(F.col("_p") - d + g + s - 1, s), earlier + 1)  # skips a null
    spans = panes.select(*keys, first.alias("_first"), _floor_div(F.col("_p"), s).alias("_last"),
                         F.col(counted).isNotNull().cast("long").alias("_v"))
    events = spans.where("_first <= _last").select(*keys, _events(
        F.col("_first"), F.col("_last"), F.col("_v"), F.lit(1).cast("long")))
    return _windows_from_events(
        events.groupBy(*keys, "k").agg(*(F.sum(c).alias(c) for c in ("dv", "dn", "dc"))),
        keys, d, s, value)


def windowed_usage(usage: DataFrame, keys: list[str] | tuple[str, ...],
                   duration: str | int, slide: str | int | None = None,
                   time: str = "end_time", value: str = "active_time",
                   strategy: str | None = None, panes: bool | None = None) -> DataFrame:
    """Sum of ``value`` per sliding window and keys: ``window_start, window_end, *keys, value``.

    Strategies:

    * ``direct``: every row is copied into each of its windows and summed (partial sums before
      the shuffle). Works on streams, there by Spark's ``window()``.
    * ``panes``: rows are first summed into panes of ``gcd(duration, slide)``, the largest
      length that never straddles a window boundary, and panes are summed into windows (Li et
      al., "No pane, no gain", 2005). Pays off when many rows share a pane and key.
    * ``prefix``: pane sums turned into enter / leave events and a running sum per key
      (batch only); no per-window copies are shuffled. Pays off when rows fall in many
      windows.
    * ``hours``: rows are shuffled once, to the others of their keys and hour, and summed there
      (batch only). Pays off when most rows have a pane and key of their own.

    ``None`` picks ``prefix`` for batch input whose rows fall in ten windows or more, else
    ``direct``. (``panes=True`` is kept as a synonym of ``strategy="panes"``.)

    Null keys form their own groups; the sum skips null values and is null when all are.
    """
    d = seconds(duration)
    s = seconds(slide) if slide is not None else d
    per_row = math.ceil(d / s)
    if strategy is None:
        if panes is not None:
            strategy = "panes" if panes else "direct"
        elif not usage.isStreaming and per_row >= 10:
            strategy = "prefix"
        else:
            strategy = "direct"
    if usage.isStreaming and strategy != "direct":
        # A stream accepts chained aggregations only in append mode, and no window functions.
        strategy = "direct"
    keys = list(keys)
    timed = usage.where(F.col(time).isNotNull())
    if strategy == "prefix" and per_row > 1:
        return windows_from_panes(pane_sums(timed, keys, d, s, time, value), keys, d, s, value)
    if strategy == "panes" and per_row > 1:
        pane = math.gcd(d, s)
        by_pane = (timed.groupBy(window_of(time, pane).start.alias("_pane"), *keys)
                   .agg(F.sum(value).alias(value)))
        grouped = by_pane.groupBy(window_of("_pane", d, s).alias("w"), *keys)
    elif usage.isStreaming:
        grouped = timed.groupBy(window_of(time, d, s).alias("w"), *keys)
    else:
        if strategy == "hours":
            totals = _totals_by_hour(timed, keys, d, s, time, value)
        else:
            start = F.explode(_window_starts(F.unix_seconds(time), d, s)).alias("_start")
            totals = timed.select(start, *keys, value).groupBy("_start", *keys).agg(F.sum(value).alias(value))
        return totals.select(F.timestamp_seconds("_start").alias("window_start"),
                             F.timestamp_seconds(F.col("_start") + d).alias("window_end"), *keys, value)
    return grouped.agg(F.sum(value).alias(value)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *keys, value)


def usage_panes(usage: DataFrame, keys: list[str] | tuple[str, ...], pane: str | int = 60,
                time: str = "end_time", value: str = "active_time") -> DataFrame:
    """Per tumbling pane and keys: ``entries`` (rows, null values included) and the sum.

    Summing consecutive panes gives any sliding window whose length and slide are multiples
    of the pane.
    """
    keys = list(keys)
    return (usage.where(F.col(time).isNotNull())
            .groupBy(window_of(time, pane).alias("w"), *keys)
            .agg(F.count(F.lit(1)).alias("entries"), F.sum(value).alias(value))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "entries", value))


def recent_reports(reports: DataFrame, duration: str | int = "60 minutes",
                   slide: str | int = "1 minute") -> DataFrame:
    """Each report once per window of its arrival time: 60 times for an hour sliding by a minute.

    Windowing on the arrival time (a file's modification time or a record's timestamp), not on
    the wall clock, makes the result the same on every rerun; no state is needed. Reports are dealt
    evenly first, since a task that reads one large file would make all copies of it alone.
    """
    partitions = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return assign_windows(reports.repartition(partitions), duration, slide, "arrived").select(
        "window_start", "window_end",
        F.col("userId").alias("user_id"), "day", F.col("endtime").alias("end_time"),
        F.col("arrived").alias("arrival_time"), "source_file",
        F.col("data").alias("apps"))


def reports_of_last(reports: DataFrame, as_of: datetime, minutes: int = 60) -> DataFrame:
    """The reports that arrived in the ``minutes`` before ``as_of``, as wide rows.

    The range filter on the arrival time reaches the scan.
    """
    since = as_of - timedelta(minutes=minutes)
    return reports.where((F.col("arrived") >= F.lit(since)) & (F.col("arrived") < F.lit(as_of))) \
        .select(F.lit(as_of).alias("as_of"), F.col("userId").alias("user_id"), "day",
                F.col("endtime").alias("end_time"), F.col("arrived").alias("arrival_time"),
                "source_file", app_map(F.col("data")).alias("apps"))

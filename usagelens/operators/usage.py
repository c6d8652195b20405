"""Active-time totals: the sliding, hourly and daily presets.

``sum(active_time)`` is the one aggregate. It runs as a partial sum before the shuffle and a
final sum after it, so each task sends at most one row per key it saw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reshape import brought_together, flatten_usage, usage_from_parsed
from .windows import windowed_usage

USER_DAY_APP = ("user_id", "day", "package")


def total(value: str = "active_time"):
    return F.sum(value).alias(value)


def app_usage_sliding(usage: DataFrame) -> DataFrame:
    """Active time per app across all users, 5-minute windows sliding by 1 minute."""
    return windowed_usage(usage, ["package"], "5 minutes", "1 minute", strategy="hours")


def user_app_usage_sliding(usage: DataFrame) -> DataFrame:
    """Active time per user, day label and app, 2-minute windows sliding by 1 minute."""
    return windowed_usage(usage, list(USER_DAY_APP), "2 minutes", "1 minute")


def user_sliding_of_reports(reports: DataFrame) -> DataFrame:
    """``user_app_usage_sliding`` of reports, which are shuffled before they are flattened."""
    return user_app_usage_sliding(flatten_usage(brought_together(reports, "userId", "day")))


def user_sliding_of_parsed(parsed: DataFrame) -> DataFrame:
    """``user_app_usage_sliding`` of parsed reports, shuffled before they are flattened."""
    return user_app_usage_sliding(usage_from_parsed(brought_together(parsed, "user_id", "day")))


def user_trailing_hour_of_parsed(parsed: DataFrame) -> DataFrame:
    """``user_app_usage_trailing_hour`` of parsed reports, shuffled before they are flattened."""
    return user_app_usage_trailing_hour(
        usage_from_parsed(brought_together(parsed, "user_id", "day")))


def day_app_usage_trailing_hour(usage: DataFrame) -> DataFrame:
    """Active time per day label and app, 60-minute windows sliding by 1 minute."""
    return windowed_usage(usage, ["day", "package"], "60 minutes", "1 minute")


def user_app_usage_trailing_hour(usage: DataFrame) -> DataFrame:
    """Active time per user, day label and app, 60-minute windows sliding by 2 minutes."""
    return windowed_usage(usage, list(USER_DAY_APP), "60 minutes", "2 minutes")


def app_usage_daily(usage: DataFrame) -> DataFrame:
    """Active time per day label and app. The label is the device's, never the end time's date."""
    return usage.groupBy("day", "package").agg(total())


def app_usage_hourly(usage: DataFrame) -> DataFrame:
    """Active time per app in each UTC clock hour of end time."""
    return windowed_usage(usage, ["package"], "1 hour")


def user_app_usage_daily(usage: DataFrame) -> DataFrame:
    """Daily active time per user and app, by the report's day label."""
    return usage.groupBy(*USER_DAY_APP).agg(total())


def user_app_usage_hourly(usage: DataFrame) -> DataFrame:
    """Active time per user, day label and app in each UTC clock hour of end time."""
    return windowed_usage(usage, list(USER_DAY_APP), "1 hour")


def windowed_usage_custom(usage: DataFrame, keys: Sequence[str], duration: str | int,
                          slide: str | int) -> DataFrame:
    """Sliding-window active time for any duration, slide and keys."""
    return windowed_usage(usage, list(keys), duration, slide)

"""How likely users are to stop sending reports, from the days on which they sent some.

Every user has a chance of their own to be active on a day. How these chances spread over all users
is learned from the past as a beta distribution. It corrects what little is known of a single user:
somebody who was seen on one day of three is not taken for somebody seen on ten days of thirty.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Habit(NamedTuple):
    """The beta distribution of users' chances to be active on a day, and the days it rests on."""

    active: float
    silent: float
    days: int


def _active_days(usage: DataFrame, cutoff: str) -> DataFrame:
    """Per user with a usage row before ``cutoff``, the number of day labels that have one."""
    return usage.where(F.col("user_id").isNotNull() & (F.col("day") < cutoff)) \
        .groupBy("user_id", "day").agg(F.lit(1).alias("one")) \
        .groupBy("user_id").agg(F.count("*").alias("active_days"))


def learn_habit(usage: DataFrame, users: DataFrame, cutoff: str) -> Habit:
    """Fit the distribution to the mean and variance of ``active_days`` of all ``users``."""
    days = usage.where(F.col("user_id").isNotNull() & (F.col("day") < cutoff)) \
        .agg(F.count_distinct("day")).first()[0]
    mean, variance = users.agg(F.avg("active_days"), F.var_pop("active_days")).first()
    if not days:
        return Habit(1.0, 1.0, 0)
    # Kept off 0 and 1, which no finite number of days can prove.
    share = min(max(mean / days, 0.5 / days), 1 - 0.5 / (days + 1))
    by_chance = days * share * (1 - share)
    # How much alike the days of one user are: 0 if all users are the same, 1 if each is all or nothing.
    alike = (variance / by_chance - 1) / (days - 1) if days > 1 else 0.5
    weight = 1 / min(max(alike, 0.001), 0.999) - 1
    return Habit(share * weight, (1 - share) * weight, days)


def churn_risk(usage: DataFrame, cutoff: str, ahead: int = 7) -> DataFrame:
    """``user_id, risk`` for each user with a usage row on a day label before ``cutoff``.

    ``risk`` is the chance that the user sends nothing on the ``ahead`` days from ``cutoff`` on.
    Only earlier usage rows are read. Day labels compare as text.
    """
    users = _active_days(usage, cutoff)
    habit = learn_habit(usage, users, cutoff)
    silent = F.lit(habit.silent + habit.days) - F.col("active_days")

    def still_silent(day: int) -> Column:
        return (silent + day) / (habit.active + habit.silent + habit.days + day)

    return users.select("user_id", reduce(lambda a, b: a * b, map(still_silent, range(ahead)),
                                          F.lit(1.0)).alias("risk"))

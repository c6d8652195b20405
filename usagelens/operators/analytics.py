"""Analytics over usage rows and reports: rankings, shares, distinct users, quantiles,
roll-ups, hour-over-hour change, running totals, co-occurrence, first use and sessions.

Hot keys are expected (one device can send a large share of all reports, and a few apps
dominate), so every step either aggregates with a map-side partial before its shuffle or
orders rows only after they have been reduced to a size bounded by time resolution rather than
by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def top_apps_per_day(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` apps with the most active time per day label: ``day, rank, package, active_time``.

    Ties go to the smaller package name in code point order; ranks have no gaps or ties. Spark
    pushes the rank limit below the shuffle, so each task sends at most ``n`` rows per day.
    """
    w = Window.partitionBy("day").orderBy(F.col("active_time").desc(), F.col("package").asc())
    return (daily.where(F.col("package").isNotNull() & F.col("active_time").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("day", F.col("rank").cast("int"), "package", "active_time"))


def top_per_group(totals: DataFrame, keys: list[str], item: str = "package",
                  value: str = "active_time") -> DataFrame:
    """The item with the largest value per group; ties go to the smaller item.

    A ``min`` over ``(-value, item)`` pairs is an ordinary aggregate, so it combines map-side
    and never gathers a whole group in one place.
    """
    best = F.min(F.struct((F.lit(0) - F.col(value)).alias("neg"), F.col(item).alias("item")))
    return (totals.where(F.col(item).isNotNull() & F.col(value).isNotNull())
            .groupBy(*keys).agg(best.alias("best"))
            .select(*keys, F.col("best.item").alias(item),
                    (F.lit(0) - F.col("best.neg")).alias(value)))


def user_top_app_per_day(user_daily: DataFrame) -> DataFrame:
    """Each user's most-used app per day label."""
    return top_per_group(user_daily, ["user_id", "day"])


def app_share_of_day(daily: DataFrame) -> DataFrame:
    """Each app's share of all active time on its day label.

    The day total is a window sum over the daily table, which holds one row per day and app,
    so the reports are read and summed once.
    """
    day_total = F.sum("active_time").over(Window.partitionBy("day"))
    share = F.when(F.col("day_total") != 0,
                   F.col("active_time").cast("double") / F.col("day_total").cast("double"))
    return (daily.withColumn("day_total", day_total)
            .select("day", "package", "active_time", "day_total", share.alias("share")))


def distinct_users_per_app_daily(usage: DataFrame) -> DataFrame:
    """Exact number of distinct non-null users per day label and app."""
    return usage.groupBy("day", "package").agg(F.countDistinct("user_id").alias("users"))


def approx_distinct_users_per_app_daily(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per day label and app from a HyperLogLog++ sketch of bounded size."""
    return usage.groupBy("day", "package").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"))


def active_time_quantiles_per_app(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of entry active time per app.

    ``percentile_approx`` keeps a mergeable summary per task, so a popular app never has its
    entries gathered in one place; the rank error is at most ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx("active_time", [0.5, 0.9, 0.99], accuracy)
    return (usage.where(F.col("package").isNotNull() & F.col("active_time").isNotNull())
            .groupBy("package")
            .agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
            .select("package", "entries", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def daily_active_users(reports: DataFrame) -> DataFrame:
    """Distinct users, reports and usage rows per day label."""
    entries = F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data"))
    return reports.groupBy("day").agg(
        F.countDistinct("userId").alias("users"),
        F.count(F.lit(1)).alias("reports"),
        F.sum(entries).cast("bigint").alias("usage_rows"))


def app_usage_rollup(usage: DataFrame) -> DataFrame:
    """Active time per day and app, with a subtotal per day and a grand total.

    ``level`` (``day_package``, ``day`` or ``all``) tells a subtotal from a null group. The
    subtotals are rolled up from the daily totals, so usage rows are summed once.
    """
    daily = usage.groupBy("day", "package").agg(F.sum("active_time").alias("active_time"))
    level = (F.when(F.col("g") == 0, "day_package").when(F.col("g") == 1, "day")
             .otherwise("all"))
    return (daily.rollup("day", "package")
            .agg(F.sum("active_time").alias("active_time"), F.grouping_id().alias("g"))
            .select(level.alias("level"), "day", "package", "active_time"))


def app_usage_hour_over_hour(hourly: DataFrame) -> DataFrame:
    """Each app's hourly total beside its total in the previous hour, and the change.

    Each hourly row is sent twice, as itself and as the previous hour of the next hour, and
    one aggregation pairs them: a single shuffle and no join, with null packages matching.
    """
    roles = F.array(
        F.struct(F.col("window_start").alias("at"), F.lit(1).alias("is_cur"),
                 F.col("active_time").alias("cur"),
                 F.lit(None).cast("bigint").alias("prev")),
        F.struct((F.col("window_start") + F.expr(f"INTERVAL {HOUR} SECONDS")).alias("at"),
                 F.lit(0).alias("is_cur"), F.lit(None).cast("bigint").alias("cur"),
                 F.col("active_time").alias("prev")))
    paired = (hourly.select("package", F.inline(roles))
              .groupBy(F.col("at").alias("window_start"), "package")
              .agg(F.max("is_cur").alias("has_cur"), F.max("cur").alias("active_time"),
                   F.max("prev").alias("prev_active_time")))
    return (paired.where(F.col("has_cur") == 1)
            .select("window_start", "package", "active_time", "prev_active_time",
                    (F.col("active_time") - F.col("prev_active_time")).alias("change")))


def report_total(entries: Column) -> Column:
    """Sum of the non-null active times in a report's list; null when there are none."""
    return F.aggregate(entries, F.lit(None).cast("bigint"),
                       lambda acc, e: F.when(e["activetime"].isNull(), acc)
                       .otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + e["activetime"]))


def user_running_daily_total(reports: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Per report, its user's running active time for the day label up to its end time.

    Reports are summed per user, day and end time. The running sum is then taken inside
    chunks of ``chunk_seconds`` of end time, and each chunk starts from the total of the
    chunks before it, read from a small per-chunk table; no user-day is ordered whole in one
    task, however many reports it has. The result is joined back to the reports on the same
    three keys. Equal end times share one value; a sum with no non-null value is null.
    """
    rep = reports.where(F.col("endtime").isNotNull()).select(
        F.col("userId").alias("user_id"), "day", F.col("endtime").alias("end_time"),
        "source_file", report_total(F.col("data")).alias("report_time"))
    keys = ["user_id", "day", "end_time"]
    chunk = F.floor(F.unix_micros("end_time") / F.lit(chunk_seconds * 1_000_000))
    per_time = (rep.groupBy(*keys).agg(F.sum("report_time").alias("at_time"))
                .withColumn("_c", chunk))
    inside = (Window.partitionBy("user_id", "day", "_c").orderBy("end_time")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy("user_id", "day").orderBy("_c")
              .rowsBetween(Window.unboundedPreceding, -1))
    chunks = (per_time.groupBy("user_id", "day", "_c").agg(F.sum("at_time").alias("_t"))
              .select(F.col("user_id").alias("c_user"), F.col("day").alias("c_day"),
                      F.col("_c").alias("c_chunk"), F.sum("_t").over(before).alias("_base")))
    within = per_time.select(*keys, "_c", F.sum("at_time").over(inside).alias("_within"))
    on_chunk = [within["user_id"].eqNullSafe(chunks["c_user"]),
                within["day"].eqNullSafe(chunks["c_day"]), within["_c"] == chunks["c_chunk"]]
    running_time = (F.when(F.col("_base").isNull() & F.col("_within").isNull(), F.lit(None))
                    .otherwise(F.coalesce("_base", F.lit(0)) + F.coalesce("_within", F.lit(0))))
    running = within.join(chunks, on_chunk, "left").select(
        *[F.col(k).alias(f"r_{k}") for k in keys], running_time.alias("running_time"))
    cond = [rep[k].eqNullSafe(running[f"r_{k}"]) for k in keys]
    return rep.join(running, cond, "inner").select(*keys, "source_file", "report_time",
                                                    "running_time")


def app_cooccurrence(reports: DataFrame) -> DataFrame:
    """How many reports list each unordered pair of different apps.

    A report's distinct non-null packages are sorted, and each is paired with those after it,
    so a pair is emitted once per report as ``package_a < package_b``. The pairs are bounded by
    the list length of one report; the count is an ordinary partial-then-final aggregate.
    """
    sets = reports.select(F.array_sort(F.array_distinct(
        F.filter(F.col("data.package"), lambda p: p.isNotNull()))).alias("apps"))
    firsts = sets.where(F.size("apps") > 1).select("apps", F.posexplode("apps").alias("i", "a"))
    pairs = firsts.select(F.col("a").alias("package_a"), F.explode(
        F.slice("apps", F.col("i") + 2, F.size("apps") - F.col("i") - 1)).alias("package_b"))
    return pairs.groupBy("package_a", "package_b").agg(F.count(F.lit(1)).alias("reports"))


def first_seen_apps(usage: DataFrame) -> DataFrame:
    """Per app: first and last day label in text order, and the number of distinct days."""
    return (usage.where(F.col("package").isNotNull() & F.col("day").isNotNull())
            .groupBy("package")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.countDistinct("day").alias("days")))


def app_usage_session_windows(usage: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each user's use of each app, split by ``gap_seconds`` of silence.

    A session runs from its first end time to its last end time plus the gap. End times of
    one key that fall in the same gap-long bucket (aligned to the epoch) are less than a gap
    apart, so they always share a session: each (key, bucket) is first reduced to its first
    and last time, count and sum, an ordinary aggregate that combines map-side. Spark's
    session windows then merge the bucket summaries, each spanning from its first time to its
    last time plus the gap, so one key's ordered work is at most one row per gap of time
    span, however many rows it has and whatever the time resolution.
    """
    keys = ["user_id", "package"]
    micros = F.unix_micros("end_time")
    bucket = F.floor(micros / F.lit(gap_seconds * 1_000_000))
    buckets = (usage.where(F.col("end_time").isNotNull())
               .groupBy(*keys, bucket.alias("_b"))
               .agg(F.min("end_time").alias("_first"), F.max("end_time").alias("_last"),
                    F.count(F.lit(1)).alias("_n"), F.sum("active_time").alias("_v")))
    # Spark joins sessions that touch, but a silence of exactly one gap ends a session: each
    # summary stops a microsecond early.
    span = ((F.unix_micros("_last") - F.unix_micros("_first") - 1).cast("decimal(18,6)")
            / F.lit(1_000_000) + F.lit(gap_seconds))
    gap = F.make_interval(secs=span.cast("decimal(18,6)"))
    return (buckets.groupBy(*keys, F.session_window("_first", gap).alias("s"))
            .agg(F.sum("_n").alias("entries"), F.sum("_v").alias("active_time"),
                 F.max("_last").alias("_end"))
            .select(*keys, F.col("s.start").alias("session_start"),
                    (F.col("_end") + F.make_dt_interval(secs=F.lit(gap_seconds)))
                    .alias("session_end"), "entries", "active_time"))


def app_retention_next_day(usage: DataFrame) -> DataFrame:
    """Per app and day label: distinct users, how many of them used the app again on the next
    day label, and that share.

    Labels count as days only in ``yyyy-MM-dd`` form; for other labels ``retained`` and
    ``rate`` are null. Each (app, day, user) is sent as "present" on its day and as
    "returned" on the day before; one aggregation pairs them, so no join is needed and hot
    apps combine map-side.
    """
    base = usage.where(F.col("package").isNotNull() & F.col("day").isNotNull()
                       & F.col("user_id").isNotNull())
    as_date = F.to_date(F.try_to_timestamp(F.col("day"), F.lit("yyyy-MM-dd")))
    canonical = F.date_format(as_date, "yyyy-MM-dd") == F.col("day")
    before = F.when(canonical, F.date_format(F.date_sub(as_date, 1), "yyyy-MM-dd"))
    roles = F.array(
        F.struct(F.col("day").alias("d"), F.lit(1).alias("present"), F.lit(0).alias("back"),
                 canonical.alias("dated")),
        F.struct(before.alias("d"), F.lit(0).alias("present"), F.lit(1).alias("back"),
                 F.lit(True).alias("dated")))
    per_user = (base.select("package", "user_id", F.inline(roles))
                .where(F.col("d").isNotNull())
                .groupBy("package", F.col("d").alias("day"), "user_id")
                .agg(F.max("present").alias("present"), F.max("back").alias("back"),
                     F.max(F.col("dated").cast("int")).alias("dated"))
                .where(F.col("present") == 1))
    out = per_user.groupBy("package", "day").agg(
        F.count(F.lit(1)).alias("users"), F.sum("back").cast("bigint").alias("back"),
        F.max("dated").alias("dated"))
    retained = F.when(F.col("dated") == 1, F.col("back"))
    return out.select("package", "day", "users", retained.alias("retained"),
                      (retained / F.col("users")).alias("rate"))


def app_peak_hour(usage: DataFrame) -> DataFrame:
    """Per app, the UTC hour of day (0-23) of end time with the most active time, its total
    and the app's total; ties go to the earlier hour."""
    hourly = (usage.where(F.col("package").isNotNull() & F.col("end_time").isNotNull())
              .groupBy("package", F.pmod(F.floor(F.unix_seconds("end_time") / 3600), F.lit(24))
                       .cast("int").alias("hour"))
              .agg(F.sum("active_time").alias("active_time")))
    best = F.min(F.struct((F.lit(0) - F.col("active_time")).alias("neg"), F.col("hour")))
    return (hourly.where(F.col("active_time").isNotNull())
            .groupBy("package")
            .agg(best.alias("b"), F.sum("active_time").alias("total_time"))
            .select("package", F.col("b.hour").alias("peak_hour"),
                    (F.lit(0) - F.col("b.neg")).alias("peak_time"), "total_time"))


def app_new_users_daily(usage: DataFrame) -> DataFrame:
    """Per app and day label: users whose first day label with the app (in text order) is
    that day, and all of its users that day.

    Over usage rows that lie together by user, only counts per app and day are shuffled, and a task
    holds the apps and days of its own users alone.
    """
    base = usage.where(F.col("package").isNotNull() & F.col("day").isNotNull()
                       & F.col("user_id").isNotNull())
    first = F.min("day").over(Window.partitionBy("user_id", "package"))
    days = base.select("user_id", "package", "day").distinct().withColumn("first", first)
    return days.groupBy("package", "day").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("day") == F.col("first")).alias("new_users"))


def app_recommendations(usage: DataFrame, before: str, n: int = 10) -> DataFrame:
    """Per user, the ``n`` most widely used apps that are new to them, best first.

    Apps are ranked by their users on days before the label ``before``. An app that a user lacks
    and that belongs to their best ``n`` has at most ``n`` plus the number of their own apps in
    front of it, so each user's list comes from the places of their own apps alone, and users
    are never paired with all apps.
    """
    past = usage.where(F.col("user_id").isNotNull() & F.col("package").isNotNull()
                       & (F.col("day") < before)).select("user_id", "package").distinct()
    ranked = past.groupBy("package").agg(F.count("*").alias("users")).withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("users"), "package"))) \
        .select("package", "place")
    own = past.join(ranked, "package").groupBy("user_id").agg(F.collect_list("place").alias("own"))
    new = F.slice(F.array_except(F.sequence(F.lit(1), F.size("own") + n), "own"), 1, n)
    return own.select("user_id", F.posexplode(new).alias("rank", "place")) \
        .join(ranked, "place").select("user_id", (F.col("rank") + 1).alias("rank"), "package")


def _dated(usage: DataFrame) -> DataFrame:
    """Usage rows whose label is a real date in ``yyyy-MM-dd`` form, with ``date`` and its week's Monday."""
    date = F.to_date(F.try_to_timestamp(F.col("day"), F.lit("yyyy-MM-dd")))
    return usage.where("user_id is not null").withColumn("date", date) \
        .where(F.date_format("date", "yyyy-MM-dd") == F.col("day")) \
        .withColumn("week_start", F.date_trunc("week", "date").cast("date"))


def app_churn_weekly(usage: DataFrame) -> DataFrame:
    """Per app and week: the users of the week before, how many of them stayed away, and their share.

    Weeks run from Monday to Sunday by day label, up to the last one with any use. A user's weeks
    of an app are put in order, and a gap behind one means that the user was lost then.
    """
    weeks = _dated(usage).where("package is not null").select("package", "user_id", "week_start").distinct()
    last = weeks.agg(F.max("week_start")).first()[0]
    following = F.lead("week_start").over(Window.partitionBy("package", "user_id").orderBy("week_start"))
    after = F.date_add("week_start", 7)
    return weeks.select("package", after.alias("week_start"),
                        (~following.eqNullSafe(after)).alias("gone")) \
        .where(F.col("week_start") <= F.lit(last)).groupBy("package", "week_start").agg(
        F.count("*").alias("users_before"), F.count_if("gone").alias("lost")) \
        .withColumn("rate", F.col("lost") / F.col("users_before"))


def user_weekly_digest(usage: DataFrame) -> DataFrame:
    """Per user and week: active time, days of use, the most used app and the week before.

    Rows are first summed per app, and the days of a week are seven bits, so a user with very many
    reports is a few rows when their week is put together.
    """
    apps = _dated(usage).groupBy("user_id", "week_start", "package").agg(
        F.sum("active_time").alias("t"),
        F.bit_or(F.expr("shiftleft(1, weekday(date))")).alias("days"))
    top = F.min(F.when(F.col("package").isNotNull() & F.col("t").isNotNull(),
                       F.struct((-F.col("t")).alias("t"), "package")))
    weeks = apps.groupBy("user_id", "week_start").agg(
        F.sum("t").alias("active_time"), F.bit_count(F.bit_or("days")).cast("bigint").alias("active_days"),
        top.alias("top"))
    order = Window.partitionBy("user_id").orderBy("week_start")
    before = F.when(F.lag("week_start").over(order) == F.date_sub("week_start", 7),
                    F.lag("active_time").over(order))
    return weeks.select("user_id", "week_start", "active_time", "active_days",
                        F.col("top.package").alias("top_package"), (-F.col("top.t")).alias("top_time"),
                        before.alias("previous_time"))

"""Daily active devices (DAU), new devices and device activity.

The daily-active-device table holds one row per (mid, log_date): the
device's earliest launch that UTC day. Its row count for a date is that
date's DAU, and its log_hour is the hour of the device's first launch, which
is what the dashboard's hourly chart counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.functions.times import MS_PER_DAY, calendar_day, day_start_ms, utc_date
from shoppulse.operators.keyed import first_per_key
from shoppulse.plans import DEFAULT_DATE
from shoppulse.plans.logs import (DAU_COLUMNS, EARLIEST_LAUNCH_ORDER, has_mid, is_launch,
                                  launch_rows, with_body)
from shoppulse.sources.tables import app_logs


def _valid_date(date: str | None) -> bool:
    return calendar_day(date) is not None


# Widest distance of a zone's midnight from UTC midnight, in milliseconds.
_ZONE_SLACK_MS = 14 * 3_600_000


def launches_between(spark: SparkSession, tables_dir: str, first: str | None = None,
                     last: str | None = None, tz: str = "UTC") -> DataFrame:
    """Launch rows (copies kept) whose log_date in zone ``tz`` lies in
    [first, last].

    The bounds become a range on recv_ms (widened by the largest zone offset
    outside UTC), which Parquet row-group statistics use to skip data. An
    unparseable bound selects nothing.
    """
    utc = tz.upper() in ("UTC", "Z", "GMT")
    slack = 0 if utc else _ZONE_SLACK_MS
    raw = app_logs(spark, tables_dir).select("msg_offset", "recv_ms", "body")
    for bound, is_lower in ((first, True), (last, False)):
        if bound is None:
            continue
        if not _valid_date(bound):
            raw = raw.where(F.lit(False))
            continue
        start = day_start_ms(bound)
        raw = raw.where(F.col("recv_ms") >= start - slack) if is_lower else \
            raw.where(F.col("recv_ms") < start + MS_PER_DAY + slack)
    rows = launch_rows(with_body(raw), tz)
    if not utc:
        if first is not None:
            rows = rows.where(F.col("log_date") >= F.lit(first))
        if last is not None:
            rows = rows.where(F.col("log_date") <= F.lit(last))
    return rows


def earliest_launch_per_day(launch_df: DataFrame) -> DataFrame:
    """One row per (mid, log_date): the launch with the smallest ts, ties by
    uid, appid, area, os, ch, vs (nulls first, binary order)."""
    return first_per_key(launch_df.select(*DAU_COLUMNS), ["mid", "log_date"],
                         EARLIEST_LAUNCH_ORDER)


def dau_backfill(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Rebuild the daily-active-device table from every message (days in ``tz``)."""
    return earliest_launch_per_day(launches_between(spark, tables_dir, tz=tz))


def dau_total(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE,
              tz: str = "UTC") -> DataFrame:
    """One row: the number of distinct devices launching on ``date`` (0 when none)."""
    day = launches_between(spark, tables_dir, date, date, tz)
    return day.agg(F.count_distinct("mid").alias("dau"))


def dau_hourly(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE,
               tz: str = "UTC") -> DataFrame:
    """Devices per hour of their first launch on ``date``; sums to dau_total."""
    day = earliest_launch_per_day(launches_between(spark, tables_dir, date, date, tz))
    return day.groupBy("log_hour").agg(F.count("*").alias("dau"))


def new_device_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per device: its earliest launch ever (date, time and details)."""
    first = first_per_key(launches_between(spark, tables_dir).select(*DAU_COLUMNS),
                          ["mid"], EARLIEST_LAUNCH_ORDER)
    return first.select("mid", F.col("log_date").alias("first_date"),
                        F.col("ts").alias("first_ts"), "uid", "area", "os", "ch", "vs")


def new_devices(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE,
                tz: str = "UTC") -> DataFrame:
    """One row: devices whose first launch ever falls on ``date``.

    Launches after ``date`` cannot change the answer, so only data up to the
    end of that day is read.
    """
    upto = launches_between(spark, tables_dir, None, date, tz)
    firsts = upto.groupBy("mid").agg(F.min("log_date").alias("first_date"))
    return firsts.agg(F.count(F.when(F.col("first_date") == F.lit(date), 1)).alias("new_mid"))


def new_devices_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New devices per first date and the channel of their first launch."""
    return (new_device_table(spark, tables_dir)
            .groupBy("first_date", "ch").agg(F.count("*").alias("new_mid")))


def dau_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per launch day: active devices, new devices and launch messages."""
    launch_df = launches_between(spark, tables_dir)
    daily = (launch_df.select("msg_offset", "mid", "log_date").distinct()
             .groupBy("log_date")
             .agg(F.count_distinct("mid").alias("dau"), F.count("*").alias("launches")))
    firsts = (launch_df.groupBy("mid").agg(F.min("log_date").alias("log_date"))
              .groupBy("log_date").agg(F.count("*").alias("new_mid")))
    return (daily.join(firsts, "log_date", "left")
            .select("log_date", "dau", F.coalesce("new_mid", F.lit(0)).alias("new_mid"),
                    "launches"))


def dau_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per day and the area of each device's first launch that day."""
    return (dau_backfill(spark, tables_dir)
            .groupBy("log_date", "area").agg(F.count("*").alias("dau")))


def hourly_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices and launch messages in each UTC hour."""
    return (launches_between(spark, tables_dir)
            .select("msg_offset", "mid", "log_date", "log_hour").distinct()
            .groupBy("log_date", "log_hour")
            .agg(F.count_distinct("mid").alias("devices"), F.count("*").alias("launches")))


def version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's active devices on each app version."""
    per_version = (dau_backfill(spark, tables_dir)
                   .groupBy("log_date", "vs").agg(F.count("*").alias("devices")))
    day_total = F.sum("devices").over(Window.partitionBy("log_date"))
    return per_version.withColumn("share", F.col("devices") / day_total)


def seen_device_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of (log_date, mid) pairs already counted."""
    return launches_between(spark, tables_dir).select("log_date", "mid").distinct()


def dau_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of distinct devices (relative
    standard error ``rsd``); deterministic for the same input."""
    return (launches_between(spark, tables_dir)
            .groupBy("log_date")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("dau_estimate")))


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (mid, day) pairs with the day as a DATE."""
    return (launches_between(spark, tables_dir).select("mid", "log_date").distinct()
            .withColumn("day", F.to_date("log_date")))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cohort (devices first seen that day): its size and how many
    launch again exactly 1, 3 and 7 days later; null past the last log day."""
    act = _activity(spark, tables_dir)
    cohort = act.groupBy("mid").agg(F.min("day").alias("cohort_day"))
    gap = F.datediff(F.col("day"), F.col("cohort_day"))
    returns = (act.join(cohort, "mid").where(gap.isin(1, 3, 7))
               .groupBy("cohort_day")
               .agg(*[F.count(F.when(gap == n, 1)).alias(f"r{n}") for n in (1, 3, 7)]))
    sizes = cohort.groupBy("cohort_day").agg(F.count("*").alias("new_mid"))
    days = act.select(F.col("day").alias("cohort_day")).distinct()
    last_day = F.max("cohort_day").over(Window.partitionBy())
    per_day = (days.join(sizes, "cohort_day", "left").join(returns, "cohort_day", "left")
               .withColumn("last_day", last_day).where(F.col("new_mid").isNotNull()))

    def within(n: int):
        return F.when(F.date_add("cohort_day", n) <= F.col("last_day"),
                      F.coalesce(F.col(f"r{n}"), F.lit(0)))

    return per_day.select(F.col("cohort_day").cast("string").alias("cohort_date"), "new_mid",
                          within(1).alias("d1"), within(3).alias("d3"), within(7).alias("d7"))


def retention_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-launch date and acquisition channel (the channel of the
    device's first launch): new devices, and how many launched again exactly
    1 and 7 days later (null past the last log day)."""
    act = _activity(spark, tables_dir)
    first = new_device_table(spark, tables_dir).select(
        "mid", F.to_date("first_date").alias("cohort_day"), "ch")
    gap = F.datediff(F.col("day"), F.col("cohort_day"))
    back = (act.join(first, "mid").where(gap.isin(1, 7))
            .groupBy("cohort_day", "ch")
            .agg(*[F.count(F.when(gap == n, 1)).alias(f"r{n}") for n in (1, 7)]))
    sizes = first.groupBy("cohort_day", "ch").agg(F.count("*").alias("new_mid"))
    days = (act.select(F.col("day").alias("cohort_day")).distinct()
            .withColumn("last_day", F.max("cohort_day").over(Window.partitionBy())))
    per = sizes.join(back, ["cohort_day", "ch"], "left").join(days, "cohort_day")
    return per.select(
        F.col("cohort_day").cast("string").alias("cohort_date"), "ch", "new_mid",
        *[F.when(F.date_add("cohort_day", n) <= F.col("last_day"),
                 F.coalesce(F.col(f"r{n}"), F.lit(0))).alias(f"d{n}") for n in (1, 7)])


def rolling_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices over trailing 1, 7 and 30 days ending on each launch day.

    Each device-day opens a coverage interval that lasts ``w`` days or until
    the device's next active day, so intervals of one device never overlap.
    The count on day d is then the running sum of +1/-1 interval edges up to
    d: per-day edge totals are tiny, and no device-day is replicated w times.
    """
    act = _activity(spark, tables_dir)
    nxt = F.lead("day").over(Window.partitionBy("mid").orderBy("day"))
    act = act.withColumn("next_day", nxt)
    edges = []
    for name, w in (("wau", 7), ("mau", 30)):
        end = F.least(F.date_add("day", w),
                      F.coalesce(F.col("next_day"), F.date_add("day", w)))
        edges.append(act.select(F.col("day").alias("at"), F.lit(name).alias("metric"),
                                F.lit(1).alias("delta")))
        edges.append(act.select(end.alias("at"), F.lit(name).alias("metric"),
                                F.lit(-1).alias("delta")))
    per_day = edges[0]
    for e in edges[1:]:
        per_day = per_day.unionByName(e)
    per_day = (per_day.groupBy("at").pivot("metric", ["wau", "mau"]).agg(F.sum("delta"))
               .na.fill(0, ["wau", "mau"]))
    running = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolled = per_day.select(F.col("at").alias("day"), F.sum("wau").over(running).alias("wau"),
                            F.sum("mau").over(running).alias("mau"))
    dau = act.groupBy("day").agg(F.count("*").alias("dau"))
    return (dau.join(rolled, "day")
            .select(F.col("day").cast("string").alias("log_date"), "dau",
                    F.col("wau").cast("bigint").alias("wau"),
                    F.col("mau").cast("bigint").alias("mau")))


LATE_AFTER_MS = 7_200_000
# Messages per block of the two-level running maximum in late_log_audit.
OFFSET_BLOCK = 1 << 20


def late_log_audit(spark: SparkSession, tables_dir: str,
                   late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per UTC receive day: messages that arrived more than ``late_after_ms``
    behind the newest message already received, the launches among them and
    the largest delay.

    The running maximum of recv_ms in offset order is computed in two levels
    so that no single task sees the whole log: within fixed offset blocks,
    and across the (few) per-block maxima.
    """
    msgs = with_body(app_logs(spark, tables_dir).select("msg_offset", "recv_ms", "body"))
    v = F.col("v")
    flagged = (msgs.select("msg_offset", "recv_ms",
                           F.coalesce(v.isNotNull() & is_launch(v) & has_mid(v),
                                      F.lit(False)).alias("is_launch"))
               .distinct()
               .withColumn("block", F.floor(F.col("msg_offset") / OFFSET_BLOCK)))
    before = Window.partitionBy("block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    flagged = flagged.withColumn("max_in_block", F.max("recv_ms").over(before))
    blocks = flagged.groupBy("block").agg(F.max("recv_ms").alias("block_max"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.max("block_max").over(earlier).alias("max_before_block"))
    newest = F.greatest(F.col("max_in_block"), F.col("max_before_block"))
    delay = newest - F.col("recv_ms")
    late = (flagged.join(blocks, "block")
            .withColumn("delay", delay).where(F.col("delay") > late_after_ms))
    return (late.groupBy(utc_date(F.col("recv_ms")).alias("log_date"))
            .agg(F.count("*").alias("late_messages"),
                 F.count(F.when(F.col("is_launch"), 1)).alias("late_launches"),
                 F.max("delay").alias("max_delay_ms")))

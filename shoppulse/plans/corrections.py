"""Changes of the dashboard's hourly figures, so that stored totals are corrected, not recomputed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.times import utc_date, utc_hour
from shoppulse.operators.tables import merge_into_partitions, read_partitioned, table_exists
from shoppulse.plans.logs import launch_rows, with_body
from shoppulse.plans.orders import order_images, typed_orders
from shoppulse.sources.tables import app_logs, binlog_entries

#: The first moment of 2025-06-09, UTC.
SINCE_MS = 1_749_427_200_000
TOTALS_SCHEMA = "metric string, hour string, value decimal(38,2), batch long, day string"


def _moved(rows: DataFrame, metric: str) -> DataFrame:
    """Signed changes from rows with an ``old`` and a ``new`` place ``day, hour, value``, null if none."""
    places = F.array(F.struct(F.col("old.day"), F.col("old.hour"), (-F.col("old.value")).alias("change")),
                     F.struct(F.col("new.day"), F.col("new.hour"), F.col("new.value").alias("change")))
    return rows.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.explode(places).alias("c")).where(
        "c.day is not null").select(F.lit(metric).alias("metric"), "c.*")


def _first_launches(launches: DataFrame, keys: list[str], metric: str) -> DataFrame:
    """Changes of devices counted in the hour of their first launch per ``keys``."""
    place = lambda ms: F.when(ms.isNotNull(), F.struct(utc_date(ms).alias("day"), utc_hour(ms).alias("hour"),
                                                       F.lit(1).cast("decimal(38,2)").alias("value")))
    firsts = launches.groupBy(*keys).agg(F.min(F.when(~F.col("is_new"), F.col("ts"))).alias("before"), F.min("ts").alias("now"))
    return _moved(firsts.select(place(F.col("before")).alias("old"), place(F.col("now")).alias("new")), metric)


def _first_new(df: DataFrame, number: str, time: str, since_ms: int) -> Column:
    """Whether a row came with or after the first one of a time at or after ``since_ms``."""
    first = df.where(F.col(time) >= since_ms).agg(F.min(number)).first()[0]
    return F.lit(False) if first is None else F.col(number) >= first


def dashboard_corrections(spark: SparkSession, tables_dir: str, since_ms: int = SINCE_MS) -> DataFrame:
    """What messages and change entries since ``since_ms`` change in each hourly figure.

    A late launch takes its device from one hour and adds it to another; an order that is
    inserted again takes its amount along. Each device and order is looked at once, with
    its state before and after.
    """
    raw = app_logs(spark, tables_dir)
    new = _first_new(raw, "msg_offset", "recv_ms", since_ms)
    launches = launch_rows(with_body(raw.select("msg_offset", "recv_ms", "body"))).select(
        "mid", "log_date", "ts", new.alias("is_new"))
    entries = binlog_entries(spark, tables_dir)
    late = _first_new(entries, "entry_id", "exec_ms", since_ms)
    amount = F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(38,2)")
    image = F.struct("entry_id", "row_no", F.struct(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"),
                                                    amount.alias("value")).alias("place"))
    orders = typed_orders(order_images(entries)).groupBy("id").agg(
        F.max(F.when(~late, image)).alias("before"), F.max(image).alias("now"))
    changes = (_first_launches(launches, ["mid", "log_date"], "dau")
               .unionByName(_first_launches(launches, ["mid"], "new_mid"))
               .unionByName(_moved(orders.select(F.col("before.place").alias("old"), F.col("now.place").alias("new")),
                                   "order_amount")))
    return changes.groupBy("metric", "day", "hour").agg(
        F.sum("change").cast("decimal(38,2)").alias("change")).where("change != 0")


def apply_corrections(changes: DataFrame, totals_path: str, batch: int) -> None:
    """Add ``changes`` to the stored hourly totals, exactly once.

    ``batch`` must grow from one set of changes to the next. Each total keeps the last
    batch it took in, so a batch that is repeated after a stop adds only what is missing.
    """
    spark = changes.sparkSession
    rows = changes.select("metric", "hour", F.col("change").alias("value"), F.lit(batch).cast("long").alias("batch"), "day")
    if table_exists(spark, totals_path):
        days = [r[0] for r in rows.select("day").distinct().collect()]
        old = read_partitioned(spark, totals_path, TOTALS_SCHEMA).where(F.col("day").isin(days)).select(
            "metric", "day", "hour", F.col("value").alias("old"), F.col("batch").alias("taken"))
        rows = rows.join(old, ["metric", "day", "hour"], "left").where("taken is null or taken < batch").select(
            "metric", "hour", (F.col("value") + F.coalesce("old", F.lit(0))).cast("decimal(38,2)").alias("value"), "batch", "day")
    merge_into_partitions(rows, totals_path, "day", ["metric", "day", "hour"], ["batch"], "last")


def totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Hourly figures that are not 0: the tiles are their sums, the charts the rows themselves."""
    return read_partitioned(spark, totals_path, TOTALS_SCHEMA).where("value != 0").select("metric", "day", "hour", "value")

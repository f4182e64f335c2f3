"""Batch jobs that write tables: backfills, quarantine folders and keyed
upserts. Each takes the raw-table folder and an output path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators.tables import (append_new_keys, merge_into_partitions,
                                        read_partitioned, write_partitioned)
from shoppulse.plans import cdc, devices, logs, orders, sales
from shoppulse.plans.logs import DAU_COLUMNS, EARLIEST_LAUNCH_ORDER
from shoppulse.sources.schemas import DAU_SCHEMA

# Hash buckets of tables keyed by an id without a date.
BUCKETS = 64


def bucket_of(col: str) -> Column:
    """The hash bucket of a key."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def backfill_dau(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Rebuild the daily-active-device table from all messages, replacing
    only the dates present in the input."""
    write_partitioned(devices.dau_backfill(spark, tables_dir), out, "log_date")


def quarantine_log_rejects(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write unusable messages, with the reason, partitioned by reason."""
    logs.log_rejects(spark, tables_dir).write.mode("overwrite").partitionBy("reason").json(out)


def write_event_table(spark: SparkSession, tables_dir: str, out: str, quarantine: str) -> None:
    """Write the typed event table by log_date and quarantine bodies that
    are not JSON objects or have no mid."""
    write_partitioned(logs.event_log_table(spark, tables_dir), out, "log_date")
    quarantine_log_rejects(spark, tables_dir, quarantine)


def quarantine_order_rejects(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write order images that cannot become orders, partitioned by reason."""
    orders.order_rejects(spark, tables_dir).write.mode("overwrite").partitionBy("reason").json(out)


def write_sale_detail(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the sale-detail table partitioned by dt."""
    write_partitioned(sales.sale_detail_build(spark, tables_dir), out, "dt")


def append_seen_devices(launches: DataFrame, out: str) -> None:
    """Add the (log_date, mid) pairs of ``launches`` not yet in the seen table."""
    append_new_keys(launches.select("log_date", "mid"), out, "log_date", ["log_date", "mid"])


def serving_day(spark: SparkSession, path: str, schema, date_col: str,
                date: str) -> DataFrame:
    """One day of a date-partitioned serving table; only that partition is read."""
    return read_partitioned(spark, path, schema).where(F.col(date_col) == date)


def read_seen_devices(spark: SparkSession, dau_path: str, dates: list[str]) -> DataFrame:
    """Devices already counted on some dates, ``log_date, mid, ts`` of the counted launch.
    Only these dates' partitions and columns of the daily-active-device table are read."""
    return (read_partitioned(spark, dau_path, DAU_SCHEMA)
            .where(F.col("log_date").isin(dates)).select("log_date", "mid", "ts"))


def drop_seen_devices(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches that can change who is counted when: those of devices not yet counted on
    their day, and those no later than the counted launch. Equally early ones stay, so a
    batch that is repeated after a stop still finishes what it had begun."""
    counted = seen.select("log_date", "mid", F.col("ts").alias("counted_ts"))
    return (launches.join(counted, ["log_date", "mid"], "left")
            .where(F.col("counted_ts").isNull() | (F.col("ts") <= F.col("counted_ts"))).select(*launches.columns))


def upsert_new_devices(launches: DataFrame, out: str) -> None:
    """Upsert each device's earliest launch ever into the device table
    (bucketed by mid); a late launch that is earlier replaces the row."""
    rows = (launches.select(*DAU_COLUMNS).withColumn("bucket", bucket_of("mid")))
    merge_into_partitions(rows, out, "bucket", ["mid"], EARLIEST_LAUNCH_ORDER, "first")


def upsert_changes(spark: SparkSession, tables_dir: str, table: str, fields: list[str],
                   out: str, entry_range: tuple[int, int] | None = None) -> None:
    """Merge insert, update and delete changes of ``table`` into a keyed
    table bucketed by id. A delete is kept as a tombstone row (event_type
    'DELETE'), so an older change replayed later cannot bring the row back;
    ``current_rows`` hides tombstones."""
    entries = cdc.entries(spark, tables_dir)
    if entry_range:
        entries = entries.where(F.col("entry_id").between(*entry_range))
    changes = cdc.table_changes(entries, table, ["INSERT", "UPDATE", "DELETE"])
    image = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    rows = (changes.select("entry_id", "row_no", "event_type", *cdc.image_fields(image, fields))
            .where(F.col("id").isNotNull() & (F.col("id") != ""))
            .withColumn("bucket", bucket_of("id")))
    merge_into_partitions(rows, out, "bucket", ["id"], ["entry_id", "row_no"], "last")


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Live rows of a table kept by ``upsert_changes``."""
    return (spark.read.parquet(path).where(F.col("event_type") != "DELETE")
            .withColumnRenamed("entry_id", "applied_entry_id")
            .drop("row_no", "event_type", "bucket"))


def upsert_users(spark: SparkSession, tables_dir: str, out: str,
                 entry_range: tuple[int, int] | None = None) -> None:
    """Keep the current user table: inserts and updates upsert, deletes remove."""
    upsert_changes(spark, tables_dir, "user_info", cdc.USER_FIELDS, out, entry_range)


def upsert_order_state(spark: SparkSession, tables_dir: str, out: str,
                       entry_range: tuple[int, int] | None = None) -> None:
    """Keep the current order table with every insert, update and delete applied."""
    upsert_changes(spark, tables_dir, "order_info", cdc.ORDER_FIELDS, out, entry_range)


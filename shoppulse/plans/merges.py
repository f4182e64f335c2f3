"""Incremental merges: fold a new batch into an existing table so that the
result equals a full rebuild, rewriting only the partitions it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators.tables import (merge_into_partitions, read_partitioned,
                                        write_partitioned)
from shoppulse.plans.devices import earliest_launch_per_day
from shoppulse.plans.logs import DAU_COLUMNS, EARLIEST_LAUNCH_ORDER, launch_rows, with_body
from shoppulse.plans.orders import ORDER_COLUMNS, latest_orders, order_images, typed_orders
from shoppulse.session import scratch_path
from shoppulse.sources.schemas import DAU_SCHEMA, ORDER_TABLE_SCHEMA
from shoppulse.sources.tables import app_logs, binlog_entries


def _midpoint(df: DataFrame, col: str) -> int:
    row = df.agg(F.min(col), F.max(col)).first()
    return (row[0] + row[1]) // 2 if row[0] is not None else 0


def merge_launches(launch_batch: DataFrame, table_path: str) -> list:
    """Upsert launches into the daily-active-device table (earliest wins)."""
    return merge_into_partitions(launch_batch.select(*DAU_COLUMNS), table_path, "log_date",
                                 ["mid", "log_date"], EARLIEST_LAUNCH_ORDER, "first")


def merge_orders(order_batch: DataFrame, table_path: str, journal_path: str | None = None) -> list:
    """Upsert typed orders into the order table (largest entry_id, row_no wins)."""
    cols = [f.name for f in ORDER_TABLE_SCHEMA.fields]
    return merge_into_partitions(order_batch.select(*cols), table_path, "create_date", ["id"],
                                 ["entry_id", "row_no"], "last", moved_keys=True,
                                 journal_path=journal_path)


def dau_incremental_merge(spark: SparkSession, tables_dir: str, m: int | None = None) -> DataFrame:
    """Build the table from messages below offset ``m`` (default: the middle
    of the offset range), then merge the launches at or above ``m``."""
    raw = app_logs(spark, tables_dir).select("msg_offset", "recv_ms", "body")
    if m is None:
        m = _midpoint(raw, "msg_offset")
    table = scratch_path(spark, "dau_table")
    existing = earliest_launch_per_day(launch_rows(with_body(raw.where(F.col("msg_offset") < m))))
    write_partitioned(existing.select(*DAU_COLUMNS), table, "log_date")
    batch = launch_rows(with_body(raw.where(F.col("msg_offset") >= m)))
    merge_launches(batch, table)
    return read_partitioned(spark, table, DAU_SCHEMA).select(*DAU_COLUMNS)


def order_incremental_merge(spark: SparkSession, tables_dir: str,
                            m: int | None = None) -> DataFrame:
    """Build the order table from entries below ``m`` (default: the middle of
    the entry range), then merge the order inserts at or above ``m``."""
    entries = binlog_entries(spark, tables_dir)
    if m is None:
        m = _midpoint(entries, "entry_id")
    cols = [f.name for f in ORDER_TABLE_SCHEMA.fields]
    table = scratch_path(spark, "order_table")
    existing = latest_orders(typed_orders(order_images(entries.where(F.col("entry_id") < m))))
    write_partitioned(existing.select(*cols), table, "create_date")
    batch = typed_orders(order_images(entries.where(F.col("entry_id") >= m)))
    merge_orders(batch, table)
    return read_partitioned(spark, table, ORDER_TABLE_SCHEMA).select(*ORDER_COLUMNS)

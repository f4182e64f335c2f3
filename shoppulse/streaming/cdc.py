"""Streaming jobs over the database change feed."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.tables import read_partitioned, remove_own_path, write_partitioned
from shoppulse.plans.cdc import each_message, with_messages
from shoppulse.plans.merges import merge_orders
from shoppulse.plans.orders import ORDER_COLUMNS, order_images, typed_orders
from shoppulse.sources.schemas import ORDER_TABLE_SCHEMA
from shoppulse.streaming.common import (AVAILABLE_NOW, DEFAULT_TRIGGER, await_all,
                                        binlog_stream, run_dirs, table_input, with_trigger)
from shoppulse.streaming.deliveries import first_deliveries

HOURLY_SCHEMA = "create_hour string, orders bigint, gmv double, create_date string"


def decoded(entries: DataFrame) -> DataFrame:
    """Entries that decoded: a feed position and an entry type are present."""
    return entries.where(F.col("entry_id").isNotNull() & F.col("entry_type").isNotNull())


def run_cdc_order_relay(spark: SparkSession, input_path: str, output_path: str,
                        checkpoint_path: str, trigger: str = DEFAULT_TRIGGER, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish one flat JSON message per inserted order row to the order
    topic folder (JSON lines of entry_id, row_no, value). Entries that fail
    to decode are skipped; redelivered entries are published once.

    A copy may come at any time, so the state keeps which entry ids came, as ranges.
    """
    src = decoded(binlog_stream(spark, input_path, fmt, max_files_per_trigger))
    msgs = each_message(first_deliveries(with_messages(src), "entry_id")).drop("exec_ms")
    writer = (msgs.writeStream.format("json").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    return with_trigger(writer, trigger).start()


def write_rejects(images: DataFrame, output_path: str, batch_id: int) -> None:
    (images.where(F.col("reason").isNotNull())
     .select("entry_id", "row_no", "id", "reason")
     .write.mode("overwrite").partitionBy("reason")
     .json(os.path.join(output_path, "quarantine", f"batch_id={batch_id}")))


def run_order_stream(spark: SparkSession, input_path: str, output_path: str,
                     checkpoint_path: str, trigger: str = DEFAULT_TRIGGER, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert order inserts into the masked order table keyed by id.

    Outputs under ``output_path``: ``orders/`` partitioned by create_date
    (a later entry's image replaces the row, moving it if its date changed)
    and ``quarantine/`` for images without id or with an unreadable
    create_time. Phones are masked before anything is written.
    """
    table = os.path.join(output_path, "orders")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        images = order_images(decoded(batch)).persist()
        write_rejects(images, output_path, batch_id)
        merge_orders(typed_orders(images), table)
        images.unpersist()

    src = binlog_stream(spark, input_path, fmt, max_files_per_trigger)
    writer = src.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def hourly_from_orders(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("create_date", "create_hour")
            .agg(F.count("*").alias("orders"),
                 F.sum("total_amount").cast("double").alias("gmv")))


def run_stream_gmv_hourly(spark: SparkSession, input_path: str, output_path: str,
                          checkpoint_path: str, trigger: str = DEFAULT_TRIGGER,
                          fmt: str = "parquet",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep hourly order counts and turnover per creation date and hour.

    Each micro-batch upserts its orders into a keyed order table
    (``orders/``), then recomputes the hour rows of every creation date it
    touched, including dates an order moved away from, and replaces those
    dates in ``hourly/``. The dates are noted until the hours are written, so a
    restart in between still recomputes them. Nothing is dropped for lateness.
    """
    table = os.path.join(output_path, "orders")
    hourly = os.path.join(output_path, "hourly")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        images = order_images(decoded(batch))
        journal = os.path.join(output_path, "_touched", str(batch_id), uuid.uuid4().hex)
        dates = merge_orders(typed_orders(images), table, journal)
        if not dates:
            return
        current = (read_partitioned(spark, table, ORDER_TABLE_SCHEMA)
                   .where(F.col("create_date").isin(dates)))
        rows = hourly_from_orders(current).select("create_hour", "orders", "gmv",
                                                  "create_date")
        staged = os.path.join(output_path, "_hourly_staging", str(batch_id))
        rows.write.mode("overwrite").parquet(staged)
        staged_rows = spark.read.schema(HOURLY_SCHEMA).parquet(staged)
        write_partitioned(staged_rows, hourly, "create_date")
        kept = {r[0] for r in staged_rows.select("create_date").distinct().collect()}
        emptied = [d for d in dates if d not in kept]
        if emptied:
            # dates whose orders all moved away keep an empty partition
            empty = spark.createDataFrame([], "create_hour string, orders bigint, gmv double")
            for d in emptied:
                empty.write.mode("overwrite").parquet(os.path.join(hourly, f"create_date={d}"))
        remove_own_path(spark, staged)
        remove_own_path(spark, journal)

    src = binlog_stream(spark, input_path, fmt, max_files_per_trigger)
    writer = src.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def cdc_order_relay_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the binlog_entries table to an order topic folder and read it back."""
    out, ckpt = run_dirs(spark, "order_relay")
    await_all(run_cdc_order_relay(spark, table_input(tables_dir, "binlog_entries"), out, ckpt,
                                  AVAILABLE_NOW))
    return spark.read.schema("entry_id bigint, row_no int, value string").json(out)


def order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the binlog_entries table into the order table and read it back."""
    out, ckpt = run_dirs(spark, "order_stream")
    await_all(run_order_stream(spark, table_input(tables_dir, "binlog_entries"), out, ckpt,
                               AVAILABLE_NOW))
    return (read_partitioned(spark, os.path.join(out, "orders"), ORDER_TABLE_SCHEMA)
            .select(*ORDER_COLUMNS))


def stream_gmv_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the binlog_entries table into hourly turnover and read it back."""
    out, ckpt = run_dirs(spark, "gmv_hourly")
    await_all(run_stream_gmv_hourly(spark, table_input(tables_dir, "binlog_entries"), out, ckpt,
                                    AVAILABLE_NOW))
    return (spark.read.schema(HOURLY_SCHEMA).parquet(os.path.join(out, "hourly"))
            .select("create_date", "create_hour", "orders", "gmv"))

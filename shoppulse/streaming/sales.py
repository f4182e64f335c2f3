"""Streaming sale detail: order inserts, line inserts and user changes
joined as they arrive, lines before or after their order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.tables import merge_into_partitions, next_version, table_exists
from shoppulse.plans.cdc import LINE_FIELDS, has_duplicate_names, image_fields, table_changes
from shoppulse.plans.orders import order_images, typed_orders
from shoppulse.plans.sales import (SALE_COLUMNS, build_sale_detail_as_of, sku_dimension,
                                   user_changes, users_as_of)
from shoppulse.functions.text import plain_integer
from shoppulse.streaming.common import (AVAILABLE_NOW, DEFAULT_TRIGGER, await_all,
                                        binlog_stream, run_dirs, table_input, with_trigger)

# Hash buckets of the keyed side tables; a batch reads only the buckets of
# the keys it touches.
BUCKETS = 64

ORDERS_SCHEMA = ("id string, user_id string, province_id string, create_date string, "
                 "entry_id bigint, row_no int, bucket int")
LINES_SCHEMA = ("order_detail_id string, order_id string, sku_id string, sku_num bigint, "
                "entry_id bigint, row_no int, bucket int")
BY_USER_SCHEMA = "user_id string, id string, entry_id bigint, row_no int, bucket int"
CHANGES_SCHEMA = ("id string, entry_id bigint, row_no int, event_type string, gender string, "
                  "birthday string, user_level string, bucket int")
SALE_SCHEMA = ("order_detail_id string, order_id string, user_id string, sku_id string, "
               "user_gender string, user_age int, user_level int, sku_price decimal(16,2), "
               "sku_name string, sku_tm_id string, sku_num bigint, province_id string, "
               "version bigint, dt string")


def _bucket(col: str):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def _buckets_of(keys: DataFrame, key: str) -> list[int]:
    return [r[0] for r in keys.select(_bucket(key)).distinct().collect()]


def _in_buckets(spark, path, schema, keys: DataFrame, key: str, buckets: list[int] | None = None) -> DataFrame:
    """Rows of a bucketed side table whose ``key`` is among ``keys``, which lie in
    ``buckets`` if those are known."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    if buckets is None:
        buckets = _buckets_of(keys, key)
    rows = spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(buckets))
    return rows.join(keys.select(key).distinct(), key, "left_semi")


def run_stream_sale_detail(spark: SparkSession, input_path: str, output_path: str,
                           checkpoint_path: str, tables_dir: str,
                           trigger: str = DEFAULT_TRIGGER,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the sale-detail table from the change feed.

    Side tables under ``output_path`` keep the latest order insert per id,
    the orders of each buyer, the latest line insert per line id and every
    user change, bucketed by key. Each micro-batch recomputes the rows of
    the orders it touched (new or re-inserted orders, orders that gained
    lines, and orders of buyers whose profile changes arrived), with the
    buyer's profile as of the order's insert, and upserts them into
    ``sale/`` partitioned by dt. Because the profile is chosen by feed
    position, a change arriving late fixes the rows it precedes and leaves
    later orders alone, so the table does not depend on arrival order.
    ``tables_dir`` supplies the SKU catalogue.
    """
    orders_path = os.path.join(output_path, "_orders")
    by_user_path = os.path.join(output_path, "_orders_by_user")
    lines_path = os.path.join(output_path, "_lines")
    changes_path = os.path.join(output_path, "_user_changes")
    sale_path = os.path.join(output_path, "sale")
    skus = sku_dimension(spark, tables_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        kept: list[DataFrame] = []
        try:
            merge_batch(batch, kept)
        finally:
            for df in kept:
                df.unpersist()

    def merge_batch(batch: DataFrame, kept: list[DataFrame]) -> None:
        def keep(df: DataFrame) -> DataFrame:
            """What several steps of the batch read is worked out once."""
            kept.append(df.persist())
            return df

        entries = keep(batch.where(F.col("entry_id").isNotNull()))
        orders = keep(typed_orders(order_images(entries))
                      .select("id", "user_id", "province_id", "create_date", "entry_id", "row_no")
                      .withColumn("bucket", _bucket("id")))
        merge_into_partitions(orders, orders_path, "bucket", ["id"], ["entry_id", "row_no"],
                              "last")
        changes = table_changes(entries, "order_detail", ["INSERT"])
        lines = keep(changes.where(~has_duplicate_names(F.col("after")))
                     .select("entry_id", "row_no", *image_fields(F.col("after"), LINE_FIELDS))
                     .where(F.col("id").isNotNull() & (F.col("id") != ""))
                     .select(F.col("id").alias("order_detail_id"), "order_id", "sku_id",
                             plain_integer(F.col("sku_num")).alias("sku_num"), "entry_id", "row_no")
                     .withColumn("bucket", _bucket("order_id")))
        merge_into_partitions(lines, lines_path, "bucket", ["order_detail_id"],
                              ["entry_id", "row_no"], "last", moved_keys=True)
        uc = keep(user_changes(entries).withColumn("bucket", _bucket("id")))
        merge_into_partitions(uc, changes_path, "bucket", ["id", "entry_id", "row_no"],
                              ["entry_id"], "last")
        # Only orders of earlier batches are looked up by buyer: this batch's are touched anyway
        # and join the table last.
        changed_users = uc.select(F.col("id").alias("user_id")).distinct()
        buyers_orders = _in_buckets(spark, by_user_path, BY_USER_SCHEMA, changed_users,
                                    "user_id").select(F.col("id").alias("order_id"))
        touched = keep(orders.select(F.col("id").alias("order_id"))
                       .unionByName(lines.select("order_id"))
                       .unionByName(buyers_orders)
                       .where(F.col("order_id").isNotNull()).distinct())
        buckets = _buckets_of(touched, "order_id")
        cur_orders = keep(_in_buckets(spark, orders_path, ORDERS_SCHEMA,
                                      touched.withColumnRenamed("order_id", "id"), "id", buckets))
        cur_lines = _in_buckets(spark, lines_path, LINES_SCHEMA, touched, "order_id", buckets)
        buyers = cur_orders.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull())
        cur_changes = keep(_in_buckets(spark, changes_path, CHANGES_SCHEMA, buyers, "id"))
        profiles = users_as_of(cur_orders, cur_changes)
        rows = keep(build_sale_detail_as_of(cur_lines, cur_orders, profiles, skus)
                    .withColumn("version", F.lit(next_version(spark, sale_path, "version")).cast("bigint")))
        merge_into_partitions(rows, sale_path, "dt", ["order_detail_id"], ["version"], "last", moved_keys=True)
        by_user = (orders.where(F.col("user_id").isNotNull())
                   .select("user_id", "id", "entry_id", "row_no")
                   .withColumn("bucket", _bucket("user_id")))
        merge_into_partitions(by_user, by_user_path, "bucket", ["user_id", "id"],
                              ["entry_id", "row_no"], "last")

    src = binlog_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    writer = src.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def stream_sale_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the binlog_entries table into the sale detail and read it back."""
    out, ckpt = run_dirs(spark, "sale_stream")
    await_all(run_stream_sale_detail(spark, table_input(tables_dir, "binlog_entries"), out, ckpt,
                                     tables_dir, AVAILABLE_NOW))
    return (spark.read.schema(SALE_SCHEMA).parquet(os.path.join(out, "sale"))
            .select(*SALE_COLUMNS))

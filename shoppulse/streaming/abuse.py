"""Alerts for devices on which several users claim coupons within a short time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.tables import make_folder, merge_into_partitions
from shoppulse.plans.jobs import bucket_of
from shoppulse.plans.logs import event_rows, with_body
from shoppulse.streaming.common import (AVAILABLE_NOW, DEFAULT_TRIGGER, app_log_stream, await_all,
                                        run_dirs, table_input, with_trigger)

MIN_USERS, MINUTES = 3, 60
CLAIM_SCHEMA = "msg_offset long, mid string, uid string, ts long, bucket int"
ALERT_SCHEMA = "msg_offset long, mid string, uid string, ts long, users long, bucket int"


def coupon_claims(events: DataFrame) -> DataFrame:
    """Claims by a known user: msg_offset, mid, uid, ts."""
    return events.where((F.col("evid") == "coupon_claim") & (F.col("uid") != "")).select("msg_offset", "mid", "uid", "ts")


def shared_devices(claims: DataFrame, min_users: int = MIN_USERS, minutes: int = MINUTES) -> DataFrame:
    """``claims`` with ``users``, how many users claimed on the device in the ``minutes`` up to
    the claim, where there are at least ``min_users``. Each claim must be there once."""
    trailing = Window.partitionBy("mid").orderBy("ts").rangeBetween(1 - minutes * 60_000, 0)
    users = F.size(F.collect_set("uid").over(trailing)).cast("long")
    return claims.withColumn("users", users).where(F.col("users") >= min_users)


def run_coupon_abuse(spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str,
                     min_users: int = MIN_USERS, minutes: int = MINUTES, trigger: str = DEFAULT_TRIGGER,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``alerts/`` under ``output_path``, one row per claim with its number of users.

    Claims are kept in ``claims/`` by a hash of their device. A micro-batch looks again only
    at devices with new claims, and only at claims that a new one can reach. A late claim
    may add alerts and raise others; it never takes one away, so the larger number wins.
    """
    claims_path, alerts_path = os.path.join(output_path, "claims"), os.path.join(output_path, "alerts")
    reach = minutes * 60_000

    def look(batch: DataFrame, batch_id: int) -> None:
        new = coupon_claims(event_rows(with_body(batch))).withColumn("bucket", bucket_of("mid")).persist()
        buckets = [r[0] for r in new.select("bucket").distinct().collect()]
        if buckets:
            merge_into_partitions(new, claims_path, "bucket", ["msg_offset"], ["ts"], "last")
            spans = new.groupBy("mid").agg((F.min("ts") - reach).alias("first"), (F.max("ts") + reach).alias("last"))
            near = (spark.read.schema(CLAIM_SCHEMA).parquet(claims_path).where(F.col("bucket").isin(buckets))
                    .join(spans, "mid").where(F.col("ts").between(F.col("first"), F.col("last"))))
            alerts = shared_devices(near.select("msg_offset", "mid", "uid", "ts", "bucket"), min_users, minutes)
            merge_into_partitions(alerts.select("msg_offset", "mid", "uid", "ts", "users", "bucket"), alerts_path,
                                  "bucket", ["msg_offset"], ["users"], "last")
        new.unpersist()

    messages = app_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    writer = messages.writeStream.foreachBatch(look).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def stream_coupon_abuse(spark: SparkSession, tables_dir: str, min_users: int = MIN_USERS,
                        minutes: int = MINUTES) -> DataFrame:
    """Stream the app_logs table and read the alerts back."""
    out, ckpt = run_dirs(spark, "coupon_abuse")
    await_all(run_coupon_abuse(spark, table_input(tables_dir, "app_logs"), out, ckpt, min_users, minutes, AVAILABLE_NOW))
    alerts = os.path.join(out, "alerts")
    make_folder(spark, alerts)
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts).drop("bucket")

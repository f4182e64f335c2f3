"""The live dashboard: raw messages and the change feed through topics into stored tables.

Two jobs publish: the log collector stamps, archives and routes app messages, and the
relay sends order inserts. Two more read the launch and order topics back and keep the
tables that the dashboard reads. All four start again where they stopped, and every
table is keyed, so messages that come twice, late or in another order change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.plans import serving
from shoppulse.plans.cdc import relay_messages
from shoppulse.plans.jobs import drop_seen_devices, read_seen_devices, upsert_new_devices
from shoppulse.plans.logs import DAU_COLUMNS, launch_rows, with_body
from shoppulse.plans.merges import merge_launches, merge_orders
from shoppulse.plans.orders import relayed_images, typed_orders
from shoppulse.operators.tables import table_exists
from shoppulse.sources.topics import topic_sink, topic_source
from shoppulse.streaming.cdc import decoded, write_rejects
from shoppulse.streaming.common import (AVAILABLE_NOW, DEFAULT_TRIGGER, await_all, binlog_stream,
                                        run_dirs, table_input, with_trigger)
from shoppulse.streaming.logs import run_log_collector

LAUNCHES, ORDERS = "startup", "order"


def run_publishers(spark: SparkSession, logs_path: str, changes_path: str, output_path: str,
                   checkpoint_path: str, trigger: str = DEFAULT_TRIGGER,
                   max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Write the launch, event and order topics, the daily archive and unusable messages.

    Outputs under ``output_path`` are those of the log collector, and ``order_topics/``,
    where each inserted order row is a message with its place in the feed. A redelivered
    entry is sent again; the order table takes it once.
    """
    collector = run_log_collector(spark, logs_path, output_path, os.path.join(checkpoint_path, "collector"),
                                  trigger, max_files_per_trigger, reasons=("not_json", "no_mid"))
    rows = relay_messages(decoded(binlog_stream(spark, changes_path, max_files_per_trigger=max_files_per_trigger)))
    messages = rows.select(F.to_json(F.struct("entry_id", "row_no", "exec_ms", "value")).alias("value"),
                           F.lit(ORDERS).alias("topic"))
    relay = topic_sink(messages, os.path.join(checkpoint_path, "relay"), root=os.path.join(output_path, "order_topics"))
    return [*collector, with_trigger(relay, trigger).start()]


def run_table_keepers(spark: SparkSession, output_path: str, checkpoint_path: str, trigger: str = DEFAULT_TRIGGER,
                      max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Keep ``dau/`` and ``orders/`` by date and ``devices/`` by device from the topics.

    A batch first drops launches of devices that were counted earlier on their day; most
    batches then touch few dates. Phones are masked before orders are stored, and orders
    that can't be read go to ``quarantine_orders/``.
    """
    dau, devices, orders = (os.path.join(output_path, n) for n in ("dau", "devices", "orders"))

    def keep_launches(batch: DataFrame, batch_id: int) -> None:
        sent = batch.select(F.lit(None).cast("long").alias("msg_offset"), F.col("value").alias("body"),
                            F.get_json_object("value", "$.ts").cast("long").alias("recv_ms"))
        launches = launch_rows(with_body(sent)).select(*DAU_COLUMNS).persist()
        fresh = launches
        if table_exists(spark, dau):
            dates = [r[0] for r in launches.select("log_date").distinct().collect()]
            fresh = drop_seen_devices(launches, read_seen_devices(spark, dau, dates)).persist()
        if not fresh.isEmpty():
            upsert_new_devices(fresh, devices)
            merge_launches(fresh, dau)
        fresh.unpersist()
        launches.unpersist()

    def keep_orders(batch: DataFrame, batch_id: int) -> None:
        images = relayed_images(batch).persist()
        write_rejects(images, os.path.join(output_path, "quarantine_orders"), batch_id)
        merge_orders(typed_orders(images), orders)
        images.unpersist()

    started = []
    for topic, root, keep in ((LAUNCHES, "topics", keep_launches), (ORDERS, "order_topics", keep_orders)):
        messages = topic_source(spark, topic, root=os.path.join(output_path, root),
                                max_files_per_trigger=max_files_per_trigger)
        writer = messages.writeStream.foreachBatch(keep).option(
            "checkpointLocation", os.path.join(checkpoint_path, f"keep_{topic}"))
        started.append(with_trigger(writer, trigger).start())
    return started


def dashboard(spark: SparkSession, output_path: str) -> DataFrame:
    """Tiles and hourly series of every day, from the tables under ``output_path``."""
    return serving.dashboard_days(spark, *(os.path.join(output_path, n) for n in ("dau", "devices", "orders")))


def live_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole chain over the tables app_logs and binlog_entries and show every day."""
    out, ckpt = run_dirs(spark, "live")
    await_all(run_publishers(spark, table_input(tables_dir, "app_logs"), table_input(tables_dir, "binlog_entries"),
                             out, ckpt, AVAILABLE_NOW))
    await_all(run_table_keepers(spark, out, ckpt, AVAILABLE_NOW))
    return dashboard(spark, out)

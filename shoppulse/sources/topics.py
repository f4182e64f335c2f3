"""Message topics: a Kafka topic, or a folder of files standing in for one.

A topic is a stream of unkeyed string messages. With ``bootstrap_servers``
the Kafka source or sink is used (this needs Spark's Kafka connector on the
classpath); otherwise all topics share the folder ``root`` of text files, one
message a line and one subfolder a topic, which :func:`topic_sink` writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoppulse.operators.tables import make_folder


def topic_source(spark: SparkSession, topic: str, root: str | None = None,
                 bootstrap_servers: str | None = None,
                 starting_offsets: str = "latest",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame with one string column ``value`` per message.

    Kafka starts at ``starting_offsets`` when the query has no stored
    offsets; afterwards the query's checkpoint decides.
    """
    if bootstrap_servers:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic).option("startingOffsets", starting_offsets)
                .load().select(F.col("value").cast("string").alias("value")))
    make_folder(spark, root)
    lines = spark.readStream.schema("value string, topic string")
    if max_files_per_trigger:
        lines = lines.option("maxFilesPerTrigger", max_files_per_trigger)
    return lines.text(root).where(F.col("topic") == topic).select("value")


def topic_sink(df: DataFrame, checkpoint: str, topic_col: str = "topic",
               root: str | None = None,
               bootstrap_servers: str | None = None) -> DataStreamWriter:
    """A writer publishing ``value`` to the topic named in ``topic_col``."""
    if bootstrap_servers:
        return (df.select(F.col(topic_col).alias("topic"), F.col("value").cast("string"))
                .writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("checkpointLocation", checkpoint))
    return (df.select("value", topic_col).writeStream.format("text").partitionBy(topic_col)
            .option("path", root).option("checkpointLocation", checkpoint))


def log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw app-log JSON lines landed as text files, as a stream of bodies.

    The receive time is the landing file's modification time, the nearest
    stand-in for the collector's clock when messages arrive as files.
    """
    return (spark.readStream.text(path)
            .select(F.col("value").alias("body"),
                    F.unix_millis(F.col("_metadata.file_modification_time")).alias("recv_ms")))

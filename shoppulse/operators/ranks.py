"""Exact ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.operators.tables import stored


def with_rows_below(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with, for each ``column: output``, how many rows have a strictly smaller value.

    Rows are first counted per distinct value, so frequent values cost nothing more. The
    values are then sorted into ranges, one per task; a value's rank is the count within
    its range before it plus the counts of earlier ranges, one number a range. Nulls have
    no rank.
    """
    for column, output in columns.items():
        ranges = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
        ranges = stored(ranges.repartitionByRange(column).withColumn("part", F.spark_partition_id()), "ranges")
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        starts = ranges.groupBy("part").agg(F.sum("rows").alias("total")).select(
            "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
        inside = Window.partitionBy("part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
        below = (ranges.withColumn("inside", F.coalesce(F.sum("rows").over(inside), F.lit(0))).join(starts, "part")
                 .select(column, (F.col("start") + F.col("inside")).alias(output)))
        df = df.join(below, column, "left")
    return df

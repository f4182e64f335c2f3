"""The shop's database as it stood at any moment, rebuilt from the change feed."""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators.keyed import last_per_key
from shoppulse.operators.tables import stored
from shoppulse.plans.cdc import SHOP_DB, as_map, entries

#: 2025-06-08 00:00 UTC.
AS_OF_MS = 1_749_340_800_000


def _changes(entry_df: DataFrame, as_of_ms: int) -> DataFrame:
    """Row changes up to a moment, with the image each goes by and that image's ``id``."""
    told = entry_df.where((F.col("entry_type") == "ROWDATA") & (F.col("db_name") == SHOP_DB)
                          & F.col("table_name").isNotNull() & (F.col("exec_ms") <= as_of_ms)
                          & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    each = told.select("table_name", "event_type", "entry_id", F.posexplode("row_changes").alias("row_no", "change"))
    image = F.when(F.col("event_type") == "DELETE", F.col("change.before")).otherwise(F.col("change.after"))
    id_before = F.get(F.filter("change.before", lambda c: c["name"] == "id"), F.lit(0))["value"]
    return each.select("table_name", "event_type", "entry_id", "row_no", image.alias("image"),
                       as_map(image)["id"].alias("id"), id_before.alias("id_before"))


def database_rows(entry_df: DataFrame, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """``table_name, id, row_values, entry_id``: every row that exists at ``as_of_ms``.

    An update that gives a row another id takes its old id away. Changes without a
    readable id have no effect (see :func:`unusable_changes`).
    """
    usable = _changes(entry_df, as_of_ms).where("id != ''")
    kept = F.when(F.col("event_type") != "DELETE", F.col("image"))
    moved = usable.where("event_type = 'UPDATE' and id_before != '' and id_before != id")
    steps = usable.select("table_name", "id", "entry_id", "row_no", kept.alias("image")).unionByName(
        moved.select("table_name", F.col("id_before").alias("id"), "entry_id", "row_no"), allowMissingColumns=True)
    last = last_per_key(steps, ["table_name", "id"], ["entry_id", "row_no"]).where("image is not null")
    return last.select("table_name", "id", F.map_from_entries("image").alias("row_values"), "entry_id")


def unusable_changes(entry_df: DataFrame, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Changes whose image has no id, or a column name that is null or comes twice."""
    return _changes(entry_df, as_of_ms).where("id is null or id = ''").select(
        "table_name", "event_type", "entry_id", "row_no", "image").distinct()


def restore_database(entry_df: DataFrame, output_path: str, as_of_ms: int = AS_OF_MS) -> list[str]:
    """Write ``<table>/`` for every table of the database, with its own columns as text, and
    ``_quarantine/`` with the changes that can't be used. Returns the names of the tables.

    A column whose name differs from another's only in case gets a number after it.
    """
    rows = stored(database_rows(entry_df, as_of_ms), "database")
    unusable_changes(entry_df, as_of_ms).write.mode("overwrite").parquet(os.path.join(output_path, "_quarantine"))
    names = rows.select("table_name", F.explode(F.map_keys("row_values")).alias("column")).distinct()
    tables: dict[str, list[str]] = {}
    for table, column in names.orderBy("table_name", "column").collect():  # one row per column of the database
        tables.setdefault(table, []).append(column)
    for table, columns in tables.items():
        lower = [c.lower() for c in columns]
        each = [F.col("row_values")[c].alias(c if lower.index(c.lower()) == i else f"{c}_{i}") for i, c in enumerate(columns)]
        (rows.where(F.col("table_name") == table).select(*each)
         .write.mode("overwrite").parquet(os.path.join(output_path, quote(table, safe=""))))
    return list(tables)


def database_restore(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Every row of every shop table as it stood at ``as_of_ms``."""
    return database_rows(entries(spark, tables_dir), as_of_ms)

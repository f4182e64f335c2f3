"""Products for each buyer, from what buyers of the same products bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators.likeness import recommend
from shoppulse.plans.sales import sale_detail_build


def sku_recommendations(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """Per buyer, up to ``most`` SKUs not yet bought, the likeliest first.

    A SKU scores by how many buyers it shares with each SKU of the buyer, set against how
    many buyers either has. Buying a SKU again changes nothing.
    """
    bought = sale_detail_build(spark, tables_dir).where("user_id != '' and sku_id != ''")
    found = recommend(bought.selectExpr("user_id as user", "sku_id as item").distinct(), most)
    return found.selectExpr("user as user_id", "rank", "item as sku_id", "score")

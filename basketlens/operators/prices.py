"""How sales react to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this variance of the logarithm a price counts as never changed.
LEAST_VARIANCE = 1e-12


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Per product the slope of ln(units) over ln(price paid), fitted to its weeks in each store.

    Weeks with no units or sales left after returns are skipped. The slope is NULL where
    the price never changed. Lines are summed per product, store and week and then per
    product, both in each task first, so a product with very many lines needs no task of its own.
    """
    weeks = (lines.where("product_id is not null").groupBy("product_id", "store_id", "week_no")
             .agg(F.sum("quantity").alias("units"), F.sum("sales_value").alias("sales"))
             .where("units > 0 and sales > 0")
             .select("product_id", F.ln("units").alias("units"),
                     F.ln(F.col("sales").cast("double") / F.col("units")).alias("price")))
    return weeks.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.when(F.var_pop("price") >= LEAST_VARIANCE, F.regr_slope("units", "price")).alias("elasticity"))

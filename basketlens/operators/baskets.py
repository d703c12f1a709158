"""Basket roll-up: one row per household, basket and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET_KEYS: tuple[str, ...] = ("household_id", "basket_id", "day")

# Output columns of basket_fact, in order.
BASKET_FACT_COLUMNS: tuple[str, ...] = BASKET_KEYS + (
    "n_items", "qty", "sales", "retail_disc", "coupon_disc", "coupon_match_disc")


def basket_fact(lines: DataFrame) -> DataFrame:
    """Group all lines by household, basket and day.

    n_items counts lines with a product id (lines, not units); qty and sales are
    plain sums; the three discounts are signed sums with NULLs skipped and 0 when
    every value is NULL. A basket whose lines fall on two days gives two rows.
    """
    return (lines.groupBy(*BASKET_KEYS)
            .agg(F.count("product_id").alias("n_items"),
                 F.sum("quantity").cast("bigint").alias("qty"),
                 F.sum("sales_value").cast("double").alias("sales"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c)
                   for c in ("retail_disc", "coupon_disc", "coupon_match_disc")])
            .select(*BASKET_FACT_COLUMNS))

"""Household features: spend, baskets, recency, discounts, coupons and tiers.

The line table is aggregated once, in two levels: by (household, basket) and then
by household, so the exact distinct basket count costs no extra pass and every
household sum is combined map-side before the shuffle. A household that holds a
large share of the lines is spread over many tasks at the basket level and only
reaches one task as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import discount_ratio
from basketlens.functions.tiers import (frequency_edges, overall_segment, spend_segment,
                                       tier_from_edges)
from basketlens.session import materialize
from basketlens.sources.tables import DEMOGRAPHIC_COLUMNS

HOUSEHOLD = "household_id"

# Output columns of customer_features, in order.
CUSTOMER_FEATURE_COLUMNS: tuple[str, ...] = (
    "household_id", "total_sales", "basket_count", "avg_basket_size", "segment",
    "frequency_segment", "overall_segment", "recency", "total_retail_disc",
    "total_coupon_disc", "total_discount", "total_coupons_redeemed", "discount_ratio",
) + DEMOGRAPHIC_COLUMNS

# The nine numeric household features the model matrix scales.
NUMERIC_FEATURES: tuple[str, ...] = (
    "total_sales", "basket_count", "avg_basket_size", "recency", "total_retail_disc",
    "total_coupon_disc", "total_discount", "total_coupons_redeemed", "discount_ratio")


def basket_totals(lines: DataFrame) -> DataFrame:
    """One row per (household, basket): exact money sums, units, line count and
    first and last day. Discounts are summed as absolute values, NULLs skipped."""
    return (lines.groupBy(HOUSEHOLD, "basket_id")
            .agg(F.sum("sales_value").alias("sales"),
                 F.sum(F.abs("retail_disc")).alias("retail_abs"),
                 F.sum(F.abs("coupon_disc")).alias("coupon_abs"),
                 F.sum("quantity").alias("qty"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min("day").alias("first_day"),
                 F.max("day").alias("last_day")))


def household_summary(lines: DataFrame) -> DataFrame:
    """One row per household: exact decimal totals, distinct baskets, last day, units.

    Columns: household_id, total_sales_dec, basket_count, last_day,
    retail_disc_dec, coupon_disc_dec, quantity.
    """
    return (basket_totals(lines).groupBy(HOUSEHOLD)
            .agg(F.sum("sales").alias("total_sales_dec"),
                 F.count(F.lit(1)).alias("basket_count"),
                 F.max("last_day").alias("last_day"),
                 F.coalesce(F.sum("retail_abs"), F.lit(0)).alias("retail_disc_dec"),
                 F.coalesce(F.sum("coupon_abs"), F.lit(0)).alias("coupon_disc_dec"),
                 F.sum("qty").alias("quantity")))


def household_quantity(lines: DataFrame) -> DataFrame:
    """Units bought per household (returns reduce it)."""
    return lines.groupBy(HOUSEHOLD).agg(F.sum("quantity").cast("bigint").alias("quantity"))


def coupon_redemptions(redemptions: DataFrame) -> DataFrame:
    """Redemption rows per household, repeats included."""
    return redemptions.groupBy(HOUSEHOLD).agg(F.count(F.lit(1)).alias("total_coupons_redeemed"))


def distinct_demographics(demographics: DataFrame) -> DataFrame:
    """One row per household from a demographics table whose rows with equal
    household ids are copies."""
    return demographics.select(HOUSEHOLD, *DEMOGRAPHIC_COLUMNS).dropDuplicates([HOUSEHOLD])


def with_tiers(summary: DataFrame) -> DataFrame:
    """Add spend tier, frequency tier and the combined label to a household summary.

    The frequency edges are the quartiles of basket_count over all rows of
    ``summary``, computed once and read by every row as literals.
    """
    edges = frequency_edges(summary, "basket_count")
    seg = spend_segment(F.col("total_sales_dec"))
    freq = tier_from_edges(F.col("basket_count"), edges)
    return (summary.withColumn("segment", seg)
            .withColumn("frequency_segment", freq)
            .withColumn("overall_segment", overall_segment(F.col("segment"),
                                                           F.col("frequency_segment"))))


def customer_features(lines: DataFrame, demographics: DataFrame,
                      redemptions: DataFrame) -> DataFrame:
    """One row per purchasing household with RFM, tiers, discounts, coupons and
    demographics (columns :data:`CUSTOMER_FEATURE_COLUMNS`).

    recency is the table's last day minus the household's last day.
    discount_ratio is total_discount / total_sales, 0 when both are 0 and
    Infinity when only sales are 0.
    """
    return features_from_summary(materialize(household_summary(lines)),
                                 coupon_redemptions(redemptions),
                                 distinct_demographics(demographics))


def features_from_summary(summary: DataFrame, coupons: DataFrame, demo: DataFrame) -> DataFrame:
    """customer_features from a :func:`household_summary`, redemptions per
    household (household_id, total_coupons_redeemed) and one demographics row
    per household. Recency and frequency tiers are taken over all rows of
    ``summary``."""
    analysis_day = summary.select(F.max("last_day")).scalar()
    tiered = with_tiers(summary)
    total_discount = F.col("retail_disc_dec") + F.col("coupon_disc_dec")
    out = (tiered.join(coupons, HOUSEHOLD, "left")
           .join(demo, HOUSEHOLD, "left")
           .select(
               F.col(HOUSEHOLD),
               F.col("total_sales_dec").cast("double").alias("total_sales"),
               F.col("basket_count"),
               (F.col("total_sales_dec").cast("double") / F.col("basket_count"))
               .alias("avg_basket_size"),
               "segment", "frequency_segment", "overall_segment",
               (analysis_day - F.col("last_day")).cast("bigint").alias("recency"),
               F.col("retail_disc_dec").cast("double").alias("total_retail_disc"),
               F.col("coupon_disc_dec").cast("double").alias("total_coupon_disc"),
               total_discount.cast("double").alias("total_discount"),
               F.coalesce(F.col("total_coupons_redeemed"), F.lit(0)).cast("bigint")
               .alias("total_coupons_redeemed"),
               discount_ratio(total_discount, F.col("total_sales_dec")).alias("discount_ratio"),
               *DEMOGRAPHIC_COLUMNS))
    return out


def segment_profile(features: DataFrame, demographics: DataFrame) -> DataFrame:
    """Tiers of the purchasing households that have demographics, beside them."""
    demo = distinct_demographics(demographics)
    return (features.select(HOUSEHOLD, "segment", "frequency_segment", "overall_segment")
            .join(demo, HOUSEHOLD, "inner"))

"""One modeling-ready row per household from calendar, promotion and shopping behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import existing_columns, numeric_columns
from basketlens.operators import behaviour
from basketlens.operators.calendar_rfm import calendar_rfm_features
from basketlens.operators.model_matrix import measure_moments, zscore
from basketlens.session import materialize
from basketlens.sources.tables import DEMOGRAPHIC_COLUMNS

HH = "household_id"

# Columns of the matrix after the household id, in order.
MATRIX_COLUMNS: tuple[str, ...] = (
    "recency", "frequency", "monetary", "coupon_uses", "avg_basket_size", "coupon_usage_rate",
    "discounted_share", "campaign_uplift", "departments", "units_per_basket", "mean_gap_days",
    "q1_share", "q2_share", "q3_share", "q4_share") + DEMOGRAPHIC_COLUMNS


def household_behaviour(lines: DataFrame, demographics: DataFrame, products: DataFrame,
                        redemptions: DataFrame, campaign_links: DataFrame,
                        campaigns: DataFrame) -> DataFrame:
    """The behaviour measures of every purchasing household side by side, unscaled. Each
    part is one row per household before it is joined."""
    quarters = behaviour.seasonality(lines).groupBy(HH).agg(*[
        F.coalesce(F.max(F.when(F.col("quarter") == q, F.col("share"))), F.lit(0.0)).alias(f"q{q}_share")
        for q in range(1, 5)])
    parts = [
        behaviour.coupon_usage_rate(lines).select(HH, "coupon_usage_rate"),
        behaviour.discounted_purchase_share(lines).select(HH, F.col("share").alias("discounted_share")),
        behaviour.campaign_basket_uplift(lines, campaign_links, campaigns).select(
            HH, F.col("uplift").alias("campaign_uplift")),
        behaviour.category_breadth(lines, products),
        behaviour.purchase_cadence(lines).select(HH, "units_per_basket", "mean_gap_days"),
        quarters]
    out = calendar_rfm_features(lines, demographics, redemptions).withColumn(
        "avg_basket_size", F.col("monetary") / F.col("frequency"))
    for part in parts:
        out = out.join(part, HH, "left")
    return out


def scaled_matrix(features: DataFrame, columns=MATRIX_COLUMNS) -> DataFrame:
    """``columns`` of ``features``, then any others it has, with every numeric one z-scored
    and NULL as 0. A listed column that is absent is named in a warning and left out."""
    present = existing_columns(features, columns)
    rest = [c for c in features.columns if c not in (HH, *present)]
    numeric = numeric_columns(features, exclude=[HH])
    filled = materialize(features.select(HH, *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in numeric else c
        for c in (*present, *rest)]))
    moments = measure_moments(filled, numeric)
    return filled.select(HH, *[zscore(c, moments).alias(c) if c in numeric else c for c in filled.columns[1:]])

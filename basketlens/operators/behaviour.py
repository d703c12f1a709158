"""Promotion and shopping behaviour per household: coupon use, discounted share,
campaign uplift, department breadth, cadence and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import ratio
from basketlens.operators.products import departments
from basketlens.session import materialize

HH = "household_id"


def coupon_usage_rate(lines: DataFrame) -> DataFrame:
    """Share of a household's distinct baskets with a line whose coupon_disc < 0."""
    per_basket = (lines.groupBy(HH, "basket_id")
                  .agg(F.max((F.col("coupon_disc") < 0).cast("int")).alias("_coupon")))
    return (per_basket.groupBy(HH)
            .agg(F.count(F.lit(1)).alias("baskets"),
                 F.count_if(F.col("_coupon") == 1).alias("coupon_baskets"))
            .withColumn("coupon_usage_rate", ratio(F.col("coupon_baskets"), F.col("baskets"))))


def discounted_purchase_share(lines: DataFrame) -> DataFrame:
    """Share of a household's lines with a retail or coupon discount (NULL retail
    discount counts as none)."""
    disc = (F.coalesce(F.col("retail_disc"), F.lit(0)) != 0) | (F.col("coupon_disc") != 0)
    return (lines.groupBy(HH)
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(disc).alias("discounted_lines"))
            .withColumn("share", ratio(F.col("discounted_lines"), F.col("lines"))))


def household_campaign_windows(campaign_links: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per targeted household with the array of its campaigns' day
    windows; repeated links count once. The array is bounded by the campaign
    master, which is a small dimension."""
    desc = campaigns.select("campaign_id", "start_day", "end_day")
    return (campaign_links.select(HH, "campaign_id").distinct()
            .join(desc, "campaign_id", "inner")
            .groupBy(HH)
            .agg(F.collect_list(F.struct("start_day", "end_day")).alias("_windows")))


def campaign_basket_uplift(lines: DataFrame, campaign_links: DataFrame,
                           campaigns: DataFrame) -> DataFrame:
    """Mean basket value inside a household's campaign windows over the mean
    outside them, minus 1.

    A basket's value is the sum of its lines and its day the first day of its
    lines; it is inside if that day falls in any window of a campaign linked to
    the household. Each basket meets one row (its household's windows), so
    overlapping campaigns never double count and no basket-campaign pairs are built.
    """
    baskets = (lines.groupBy(HH, "basket_id")
               .agg(F.sum("sales_value").alias("value"), F.min("day").alias("day")))
    # Written out, as Spark splits a hot household's baskets only then.
    windows = materialize(household_campaign_windows(campaign_links, campaigns))
    inside = F.coalesce(F.exists(F.col("_windows"),
                                 lambda w: F.col("day").between(w["start_day"], w["end_day"])),
                        F.lit(False))
    flagged = baskets.join(windows, HH, "left").select(HH, "value", inside.alias("_in"))
    agg = flagged.groupBy(HH).agg(
        F.count_if(F.col("_in")).alias("inside_baskets"),
        F.count_if(~F.col("_in")).alias("outside_baskets"),
        F.sum(F.when(F.col("_in"), F.col("value"))).alias("_in_sum"),
        F.sum(F.when(~F.col("_in"), F.col("value"))).alias("_out_sum"))
    in_mean = ratio(F.col("_in_sum"), F.col("inside_baskets"))
    out_mean = ratio(F.col("_out_sum"), F.col("outside_baskets"))
    return agg.select(
        HH, "inside_baskets", "outside_baskets", in_mean.alias("inside_mean"),
        out_mean.alias("outside_mean"),
        (F.try_divide(in_mean, out_mean) - F.lit(1.0)).alias("uplift"))


def category_breadth(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct non-NULL departments (as stored) per household; 0 if none matched.

    Lines are first reduced to distinct (household, product) pairs, so the
    product join sees each pair once.
    """
    pairs = lines.select(HH, "product_id").distinct()
    dept = departments(products)
    counted = (pairs.join(dept, "product_id", "inner").select(HH, "department").distinct()
               .groupBy(HH).agg(F.count(F.lit(1)).alias("departments")))
    households = pairs.select(HH).distinct()
    return (households.join(counted, HH, "left")
            .select(HH, F.coalesce(F.col("departments"), F.lit(0)).cast("bigint")
                    .alias("departments")))


def purchase_cadence(lines: DataFrame) -> DataFrame:
    """Units per basket, distinct shopping days and the mean gap in days between
    shopping days (NULL for one day). The basket and day distincts are two
    separate pre-aggregations joined by household, instead of one expanded pass."""
    per_basket = (lines.groupBy(HH, "basket_id").agg(F.sum("quantity").alias("q"))
                  .groupBy(HH).agg(F.sum("q").alias("units"), F.count(F.lit(1)).alias("baskets")))
    per_day = (lines.select(HH, "day").distinct()
               .groupBy(HH).agg(F.count(F.lit(1)).alias("shopping_days"),
                                F.min("day").alias("_first"), F.max("day").alias("_last")))
    return (per_basket.join(per_day, HH, "inner")
            .select(HH, ratio(F.col("units"), F.col("baskets")).alias("units_per_basket"),
                    "shopping_days",
                    ratio(F.col("_last") - F.col("_first"), F.col("shopping_days") - 1)
                    .alias("mean_gap_days")))


def seasonality(lines: DataFrame, ts_column: str = "trans_ts") -> DataFrame:
    """Share of each household's spend in each calendar quarter (years pooled);
    NULL share when the household's total is 0."""
    by_q = (lines.groupBy(HH, F.quarter(ts_column).alias("quarter"))
            .agg(F.sum("sales_value").alias("_sales")))
    total = F.sum("_sales").over(Window.partitionBy(HH))
    return by_q.select(HH, F.col("quarter").cast("int"), F.col("_sales").cast("double").alias("sales"),
                       F.try_divide(F.col("_sales").cast("double"), total.cast("double"))
                       .alias("share"))

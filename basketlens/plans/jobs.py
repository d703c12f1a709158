"""Jobs over a folder of raw tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one ``<table>.parquet`` per raw table. Jobs whose purpose is to
produce a table write it into a fresh run folder under the session's work folder
(see :func:`basketlens.session.work_dir`) when one is configured, and return the
table as written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import (baskets, behaviour, behaviour_matrix, calendar_rfm, campaigns,
                                  cohorts, cross_sell, distributions, households, prices, products,
                                  quality, segments, weekly)
from basketlens.session import materialize, new_run_dir
from basketlens.sources.files import write_table
from basketlens.sources.tables import RAW_TABLES, load_table


def _lines(spark, root):
    return load_table(spark, root, "transaction_data")


def publish(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under a fresh run folder of ``job`` and return it as read back."""
    path = os.path.join(new_run_dir(spark, job), job)
    write_table(df, path)
    return spark.read.parquet(path)


def features_frame(spark: SparkSession, root: str) -> DataFrame:
    """customer_features over ``root`` without writing it."""
    return households.customer_features(
        _lines(spark, root), load_table(spark, root, "hh_demographic"),
        load_table(spark, root, "coupon_redempt"))


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per purchasing household: spend, baskets, recency, discounts,
    coupons, spend and frequency tiers and demographics; writes the table."""
    return publish(spark, features_frame(spark, root), "customer_features")


def basket_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per household, basket and day; writes the basket_fact table."""
    return publish(spark, baskets.basket_fact(_lines(spark, root)), "basket_fact")


def household_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Units bought per household."""
    return households.household_quantity(_lines(spark, root))


def _spend_tiers(spark, root):
    """(household_id, segment) for every purchasing household."""
    summary = households.household_summary(_lines(spark, root))
    return summary.select("household_id",
                          households.spend_segment(F.col("total_sales_dec")).alias("segment"))


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Tiers beside demographics for purchasing households with demographics;
    writes the segment_profile table."""
    prof = households.segment_profile(features_frame(spark, root),
                                      load_table(spark, root, "hh_demographic"))
    return publish(spark, prof, "segment_profile")


def enriched_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase line with its household's spend tier and product attributes."""
    # Spark splits a hot household's lines only if the tiers don't come straight from an aggregate.
    return products.enriched_lines(_lines(spark, root), materialize(_spend_tiers(spark, root)),
                                   load_table(spark, root, "product"))


def department_segment_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per department and spend tier, 0 for empty pairs; writes the
    product_segment_performance table."""
    out = products.department_segment_sales(_lines(spark, root), _spend_tiers(spark, root),
                                            load_table(spark, root, "product"))
    return publish(spark, out, "product_segment_performance")


def product_segment_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per product and spend tier, 0 for empty pairs; writes the
    top_products_by_segment table."""
    out = products.product_segment_sales(_lines(spark, root), _spend_tiers(spark, root))
    return publish(spark, out, "top_products_by_segment")


def department_coupon_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per department and spend tier, sales bought with a coupon discount beside
    the other sales and the coupon share: where coupons move spend, by tier."""
    return products.department_coupon_sales(_lines(spark, root), _spend_tiers(spark, root),
                                            load_table(spark, root, "product"))


def top_departments(spark: SparkSession, root: str) -> DataFrame:
    """The ten departments where VIP households spend most."""
    return products.top_departments(_lines(spark, root), _spend_tiers(spark, root),
                                    load_table(spark, root, "product"))


def household_week_spend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly spend per household with a trailing four-week mean, for churn and recency trends."""
    return weekly.household_week_spend(_lines(spark, root))


def display_mailer_effect(spark: SparkSession, root: str) -> DataFrame:
    """Sales per product and week in stores with and without a display or mailer placement."""
    return weekly.display_mailer_effect(_lines(spark, root), load_table(spark, root, "causal_data"))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Households per spend tier and per frequency tier."""
    summary = materialize(households.household_summary(_lines(spark, root)))
    return segments.segment_counts(households.with_tiers(summary))


def frequency_tier_edges(spark: SparkSession, root: str) -> DataFrame:
    """Quartile edges of basket count and households per frequency tier."""
    summary = materialize(households.household_summary(_lines(spark, root)))
    return segments.frequency_tier_edges(summary)


def income_segment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Households with demographics per income band and spend tier."""
    prof = households.segment_profile(features_frame(spark, root),
                                      load_table(spark, root, "hh_demographic"))
    return segments.income_segment_breakdown(prof)


def coupon_usage_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each household's baskets that carry a coupon discount."""
    return behaviour.coupon_usage_rate(_lines(spark, root))


def discounted_purchase_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each household's lines with a retail or coupon discount."""
    return behaviour.discounted_purchase_share(_lines(spark, root))


def campaign_basket_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Mean basket value inside targeted campaigns over outside, minus one."""
    return behaviour.campaign_basket_uplift(_lines(spark, root),
                                            load_table(spark, root, "campaign_table"),
                                            load_table(spark, root, "campaign_desc"))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: households targeted and redeeming, redemptions, and what its products
    sold among targeted households while it ran."""
    return campaigns.campaign_performance(_lines(spark, root), *[load_table(spark, root, t) for t in (
        "campaign_desc", "campaign_table", "coupon", "coupon_redempt")])


def cross_sell_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Commodities bought together, with their lift over chance."""
    return cross_sell.cross_sell_pairs(_lines(spark, root), load_table(spark, root, "product"))


def campaign_incremental_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: what its targeted households spent more than before, against all others."""
    return campaigns.incremental_sales(
        _lines(spark, root), load_table(spark, root, "campaign_desc"), load_table(spark, root, "campaign_table"))


def cross_sell_offers(spark: SparkSession, root: str) -> DataFrame:
    """Ten commodities per household that it has never bought and that suit what it buys."""
    return cross_sell.cross_sell_offers(_lines(spark, root), load_table(spark, root, "product"))


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each product's unit sales react to the price paid."""
    return prices.price_elasticity(_lines(spark, root))


def category_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Distinct departments each household buys from."""
    return behaviour.category_breadth(_lines(spark, root), load_table(spark, root, "product"))


def purchase_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Units per basket and mean gap between shopping days per household."""
    return behaviour.purchase_cadence(_lines(spark, root))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Share of each household's spend in each calendar quarter."""
    return behaviour.seasonality(_lines(spark, root))


# Raw tables and natural keys whose uniqueness is profiled.
UNIQUENESS_KEYS = (("hh_demographic", "household_id"), ("product", "product_id"),
                   ("campaign_desc", "campaign_id"), ("transaction_data", "basket_id"),
                   ("coupon", "coupon_upc"))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of each raw table, under conformed names."""
    return quality.union_all(quality.null_counts(load_table(spark, root, t), t)
                             for t in RAW_TABLES)


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys over rows for the natural key of five tables."""
    return quality.union_all(quality.key_uniqueness(load_table(spark, root, t), t, k)
                             for t, k in UNIQUENESS_KEYS)


def customer_features_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """customer_features rows of the ``n`` lowest household ids."""
    return features_frame(spark, root).orderBy("household_id").limit(n)


def customer_features_tail(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """customer_features rows of the ``n`` highest household ids, ascending."""
    tail = features_frame(spark, root).orderBy(F.col("household_id").desc()).limit(n)
    return tail.orderBy("household_id")


def _metric_table(spark, root):
    """Per household: quantity, total_sales, basket_count and avg_basket_size."""
    s = households.household_summary(_lines(spark, root))
    return s.select("household_id", F.col("quantity").cast("bigint").alias("quantity"),
                    F.col("total_sales_dec").cast("double").alias("total_sales"),
                    "basket_count",
                    (F.col("total_sales_dec").cast("double") / F.col("basket_count"))
                    .alias("avg_basket_size"))


# Household metrics summarised by describe_household_metrics, in order.
SUMMARY_METRICS = ("quantity", "total_sales", "basket_count", "avg_basket_size")


def describe_household_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of four household metrics."""
    return distributions.describe(materialize(_metric_table(spark, root)), SUMMARY_METRICS)


def approx_household_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the four household metrics."""
    return distributions.approx_quantiles(_metric_table(spark, root), SUMMARY_METRICS)


def approx_basket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct baskets per household."""
    return distributions.approx_basket_counts(_lines(spark, root))


def metric_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histograms of household spend, baskets and basket value."""
    return distributions.histogram(_metric_table(spark, root))


def kde_curves(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density curves of household spend, baskets and basket value."""
    return distributions.kde_curve(materialize(_metric_table(spark, root)))


def scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Per household: baskets, basket value, spend and combined tier."""
    return distributions.scatter_points(features_frame(spark, root))


def calendar_features_frame(spark: SparkSession, root: str) -> DataFrame:
    """calendar_rfm_features over ``root`` without writing it."""
    return calendar_rfm.calendar_rfm_features(
        _lines(spark, root), load_table(spark, root, "hh_demographic"),
        load_table(spark, root, "coupon_redempt"))


def calendar_rfm_features(spark: SparkSession, root: str) -> DataFrame:
    """Timestamp-based RFM per household with demographics and distinct coupons;
    writes the calendar feature table."""
    return publish(spark, calendar_features_frame(spark, root), "calendar_customer_features")


def behaviour_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Calendar RFM, promotion and shopping behaviour per household, z-scored, beside the
    demographics; writes the matrix."""
    features = behaviour_matrix.household_behaviour(_lines(spark, root), *[load_table(spark, root, t) for t in (
        "hh_demographic", "product", "coupon_redempt", "campaign_table", "campaign_desc")])
    return publish(spark, behaviour_matrix.scaled_matrix(features), "behaviour_feature_matrix")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Households that keep buying, month by month after their first purchase."""
    return cohorts.cohort_retention(_lines(spark, root))

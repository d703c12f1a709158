"""Reports over clustered households: sizes, profiles, box-plot statistics and
outliers, demographic mix and department mix.

Inputs are the household feature table with a ``cluster`` column. Every report
is a grouped aggregate; where a per-group statistic needs all of a group's values
(quartiles), it uses the range-partitioned exact quantiles, which never gather a
cluster into one task. The per-(cluster, metric) statistics are at most a few
dozen rows and are broadcast back to the households.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import ratio, round_half_even
from basketlens.operators.distributions import long_metrics
from basketlens.operators.products import departments
from basketlens.operators.quantiles import quantile_columns
from basketlens.session import materialize

HH = "household_id"

# Metrics of the box plots, in order.
BOX_METRICS: tuple[str, ...] = ("recency", "basket_count", "total_sales",
                                "total_coupons_redeemed", "discount_ratio")

# Means the cluster profile reports, and the bands whose commonest value it names.
PROFILE_MEANS: tuple[str, ...] = ("total_sales", "basket_count", "recency",
                                  "total_coupons_redeemed", "discount_ratio")
PROFILE_MODES: tuple[str, ...] = ("income_desc", "age_desc")
NO_MODE = "N/A"

# Demographic attributes of the category breakdown.
BREAKDOWN_ATTRIBUTES: tuple[str, ...] = ("age_desc", "income_desc", "household_size_desc")

# Whisker reach in interquartile ranges.
WHISKER_IQR = 1.5


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Households per cluster that has any, in cluster order."""
    return (clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("households"))
            .orderBy("cluster"))


def mode_of(clustered: DataFrame, column: str) -> DataFrame:
    """(cluster, <column>_mode): the commonest non-NULL value per cluster, ties to
    the smallest by code point. Counts are combined per (cluster, value) first."""
    counts = (clustered.where(F.col(column).isNotNull())
              .groupBy("cluster", column).agg(F.count(F.lit(1)).alias("_n")))
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(column).alias("_v")))
    return counts.groupBy("cluster").agg(best["_v"].alias(f"{column}_mode"))


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: rounded means, households with spend, and the commonest
    income and age band ('N/A' when a cluster has none)."""
    means = clustered.groupBy("cluster").agg(
        *[round_half_even(F.avg(c)).alias(f"{c}_mean") for c in PROFILE_MEANS],
        F.count("total_sales").alias("total_sales_count"))
    out = means
    for c in PROFILE_MODES:
        out = out.join(mode_of(clustered, c), "cluster", "left")
    return out.select("cluster", "total_sales_mean", "total_sales_count", "basket_count_mean",
                      "recency_mean", "total_coupons_redeemed_mean", "discount_ratio_mean",
                      *[F.coalesce(F.col(f"{c}_mode"), F.lit(NO_MODE)).alias(f"{c}_mode")
                        for c in PROFILE_MODES]).orderBy("cluster")


def _box_values(clustered: DataFrame, metrics) -> DataFrame:
    long = long_metrics(clustered, metrics, ids=(HH, "cluster"))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")
                      & ~F.col("value").isin(float("inf"), float("-inf")))


def cluster_box_stats(clustered: DataFrame, metrics=BOX_METRICS) -> DataFrame:
    """Per cluster and metric over finite values: count, quartiles and whiskers."""
    values = _box_values(clustered, metrics)
    quart = quantile_columns(values, ["cluster", "metric"], "value", (0.25, 0.5, 0.75),
                             ("q1", "median", "q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = F.broadcast(quart.select(
        "cluster", "metric", "q1", "median", "q3",
        (F.col("q1") - WHISKER_IQR * iqr).alias("_lo"),
        (F.col("q3") + WHISKER_IQR * iqr).alias("_hi")))
    v = F.col("value")
    reach = (values.join(fences, ["cluster", "metric"], "inner")
             .groupBy("cluster", "metric")
             .agg(F.count(F.lit(1)).alias("values"),
                  F.min(F.when(v >= F.col("_lo"), v)).alias("_wl"),
                  F.max(F.when(v <= F.col("_hi"), v)).alias("_wh")))
    order = F.create_map(*[x for i, m in enumerate(metrics) for x in (F.lit(m), F.lit(i))])
    return (reach.join(fences, ["cluster", "metric"], "inner")
            .select("cluster", "metric", "values", "q1", "median", "q3",
                    F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
                    F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"))
            .orderBy("cluster", order[F.col("metric")]))


def cluster_box_outliers(clustered: DataFrame, stats: DataFrame, metrics=BOX_METRICS) -> DataFrame:
    """Households whose finite metric lies strictly outside their cluster's whiskers."""
    whiskers = F.broadcast(stats.select("cluster", "metric", "whisker_low", "whisker_high"))
    v = F.col("value")
    return (_box_values(clustered, metrics).join(whiskers, ["cluster", "metric"], "inner")
            .where((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
            .select(HH, "metric", "cluster", "value"))


def cluster_category_breakdown(clustered: DataFrame, attributes=BREAKDOWN_ATTRIBUTES) -> DataFrame:
    """Households per (attribute, value, cluster), NULL values left out, with the
    value's total over all clusters."""
    long = (clustered.select("cluster", *attributes)
            .unpivot(["cluster"], list(attributes), "attribute", "value")
            .where(F.col("value").isNotNull()))
    counts = long.groupBy("attribute", "value", "cluster").agg(
        F.count(F.lit(1)).alias("households"))
    total = F.sum("households").over(Window.partitionBy("attribute", "value"))
    return counts.select("attribute", "value", "cluster", "households",
                         total.alias("value_total"))


def segment_mix(lines: DataFrame, products: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster and department: sales over lines with a department, and the
    department's share of the cluster's sales (NULL when that total is 0).

    Lines are summed to (household, product) before the product join and to
    (household, department) before the cluster join, so neither join sees lines.
    """
    hp = (lines.where(F.col("product_id").isNotNull())
          .groupBy(HH, "product_id").agg(F.sum("sales_value").alias("_s")))
    hd = hp.join(departments(products), "product_id", "inner").groupBy(HH, "department").agg(F.sum("_s").alias("_s"))
    cd = (hd.join(clusters.select(HH, "cluster"), HH, "inner")
          .groupBy("cluster", "department").agg(F.sum("_s").alias("_s")))
    cluster_total = F.sum("_s").over(Window.partitionBy("cluster"))
    return cd.select("cluster", "department", F.col("_s").cast("double").alias("sales_value"),
                     ratio(F.col("_s"), cluster_total).alias("share"))


def campaign_response(labels: DataFrame, campaign_links: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Households targeted by each campaign and those that redeemed one of its coupons, per
    cluster. ``labels`` has household_id and cluster; repeated rows count once, and a
    cluster without targeted households has a NULL rate."""
    pair = ["household_id", "campaign_id"]
    redeemed = redemptions.select(*pair).distinct().withColumn("redeemed", F.lit(True))
    counts = materialize(
        campaign_links.select(*pair).distinct().join(redeemed, pair, "left")
        .join(labels.select("household_id", "cluster"), "household_id")
        .groupBy("cluster", "campaign_id")
        .agg(F.count(F.lit(1)).alias("targeted"), F.count("redeemed").alias("redeeming")))
    clusters = [r["cluster"] for r in labels.select("cluster").distinct().collect()]
    pairs = counts.select("campaign_id").distinct().withColumn(
        "cluster", F.explode(F.lit(clusters).cast("array<int>")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return pairs.join(counts, ["cluster", "campaign_id"], "left").select(
        "cluster", "campaign_id", count("targeted").alias("targeted_households"),
        count("redeeming").alias("redeeming_households"),
        F.try_divide("redeeming", "targeted").alias("response_rate"))

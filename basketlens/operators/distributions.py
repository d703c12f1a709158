"""Distribution statistics behind the household charts: summaries, histograms,
kernel density curves, scatter points and approximate quantiles and counts.

Charts are drawn elsewhere; these operators compute the numbers on Spark over
whole tables and return small result tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.quantiles import quantile_columns
from basketlens.session import materialize

HH = "household_id"

# Metrics of the household charts and their histogram bin counts.
HISTOGRAM_BINS: dict[str, int] = {"total_sales": 50, "basket_count": 40, "avg_basket_size": 40}

# Grid points of a kernel density curve.
KDE_POINTS = 200

# Reach of the kernel in bandwidths: exp(-x * x / 2) is 0 in double precision beyond it.
KDE_REACH = 39


def long_metrics(df: DataFrame, metrics, ids=(HH,)) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into (ids..., metric, value) with double values."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(list(ids), list(metrics), "metric", "value")


def describe(df: DataFrame, metrics) -> DataFrame:
    """Per metric: count of non-NULL values, mean, sample deviation, min,
    linearly interpolated quartiles and max."""
    long = long_metrics(df, metrics).where(F.col("value").isNotNull())
    moments = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = quantile_columns(long, ["metric"], "value", (0.25, 0.5, 0.75), ("p25", "p50", "p75"))
    return (moments.join(qs, "metric", "left")
            .select("metric", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def histogram(df: DataFrame, bins: dict[str, int] = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms, one row per metric and bin, empty bins included.

    Bin i covers [lo + i*w, lo + (i+1)*w), the last also holds the maximum; a
    constant metric uses lo - 0.5 and hi + 0.5.
    """
    long = long_metrics(df, list(bins)).where(F.col("value").isNotNull())
    nbins = F.create_map(*[x for m, n in bins.items() for x in (F.lit(m), F.lit(n))])
    stats = (long.groupBy("metric").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
             .select("metric", nbins[F.col("metric")].alias("_bins"),
                     F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5)
                     .otherwise(F.col("_min")).alias("_lo"),
                     F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5)
                     .otherwise(F.col("_max")).alias("_hi")))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))
    small = F.broadcast(stats)
    idx = F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int"),
                  F.col("_bins") - 1)
    counts = (long.join(small, "metric").select("metric", idx.alias("bin"))
              .groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("_n")))
    grid = stats.select("metric", "_lo", "_w",
                        F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    return (grid.join(counts, ["metric", "bin"], "left")
            .select("metric", F.col("bin").cast("int"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"),
                    (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_high"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("households")))


def kde_curve(df: DataFrame, bins: dict[str, int] = HISTOGRAM_BINS,
              points: int = KDE_POINTS) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced values from min to max.

    Bandwidth is the sample deviation times n^(-1/5); count_scaled multiplies the
    density by n and the metric's histogram bin width. Values are first reduced
    to (metric, value, count), which is exact and shrinks repeated values such as
    basket counts. Each distinct value then meets only the grid points it can reach,
    which are few on a large table, where the bandwidth is small against the range; the
    sums are combined map-side before the shuffle.
    """
    long = long_metrics(df, list(bins)).where(F.col("value").isNotNull())
    nbins = F.create_map(*[x for m, n in bins.items() for x in (F.lit(m), F.lit(n))])
    stats = (long.groupBy("metric").agg(F.count(F.lit(1)).alias("_n"),
                                       F.stddev_samp("value").alias("_sd"),
                                       F.min("value").alias("_min"), F.max("value").alias("_max"))
             .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
             .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
             .withColumn("_bw", (F.col("_max") - F.col("_min")) / nbins[F.col("metric")]))
    distinct = long.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("_k"))
    stats = materialize(stats.withColumn("_step", (F.col("_max") - F.col("_min")) / F.lit(points - 1)))
    offset = F.col("value") - F.col("_min")
    reach = F.lit(KDE_REACH) * F.col("_h")
    near = F.sequence(F.greatest(F.lit(0), F.ceil((offset - reach) / F.col("_step"))).cast("int"),
                      F.least(F.lit(points - 1), F.floor((offset + reach) / F.col("_step"))).cast("int"),
                      F.lit(1))
    between = F.ceil((offset - reach) / F.col("_step")) <= F.floor((offset + reach) / F.col("_step"))
    z = (F.col("point") * F.col("_step") - F.col("_offset")) / F.col("_h")
    sums = (distinct.join(F.broadcast(stats), "metric").where(between)
            .select("metric", offset.alias("_offset"), "_k", "_h", "_step", F.explode(near).alias("point"))
            .groupBy("metric", "point").agg(F.sum(F.col("_k") * F.exp(-0.5 * z * z)).alias("_s")))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    density = F.coalesce("_s", F.lit(0.0)) / (F.lit(math.sqrt(2 * math.pi)) * F.col("_n") * F.col("_h"))
    return (grid.join(sums, ["metric", "point"], "left")
            .select("metric", "point", (F.col("_min") + F.col("point") * F.col("_step")).alias("x"),
                    density.alias("density"), (density * F.col("_n") * F.col("_bw")).alias("count_scaled")))


def scatter_points(features: DataFrame) -> DataFrame:
    """Per household: baskets, basket value, spend and combined tier; all
    households with the three values, no sampling."""
    return (features.select(HH, "basket_count", "avg_basket_size", "total_sales", "overall_segment")
            .dropna(subset=["basket_count", "avg_basket_size", "total_sales"]))


def approx_quantiles(df: DataFrame, metrics, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per metric with Spark's quantile sketch; the rank
    error is at most n / accuracy. Each quartile is one of the metric's values."""
    long = long_metrics(df, metrics).where(F.col("value").isNotNull())
    qs = F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (long.groupBy("metric").agg(F.count(F.lit(1)).alias("values"), qs.alias("_q"))
            .select("metric", "values", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def approx_basket_counts(lines: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Approximate distinct baskets per household with HyperLogLog sketches.

    A sketch lists a household's first baskets, so few of them cost few bytes and are
    counted almost exactly; beyond that it keeps ``2 ** lg_registers`` registers, for a
    relative standard error of 1.04 / sqrt(registers), 1.6 % by default. Sketches merge
    map-side, so no household's baskets are gathered in one place."""
    sketch = F.hll_sketch_agg("basket_id", F.lit(lg_registers))
    return lines.groupBy(HH).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_baskets"))

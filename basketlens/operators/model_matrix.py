"""The household model matrix: scaler moments, one-hot levels and z-scored features.

The matrix is a pure projection of the household feature table: the scaler's
moments are one aggregate, run once, whose numbers every row reads as literals; the
one-hot columns compare each row with the list of distinct demographic values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.households import NUMERIC_FEATURES
from basketlens.sources.tables import DEMOGRAPHIC_COLUMNS

HH = "household_id"

# Text a missing demographic value is encoded as before one-hot encoding.
MISSING_LEVEL = "Unknown"

# Features the as-written matrix copies unscaled, and those it z-scores, in order.
UNSCALED_AS_WRITTEN: tuple[str, ...] = ("recency", "total_retail_disc", "total_coupon_disc")
SCALED_AS_WRITTEN: tuple[str, ...] = ("total_sales", "basket_count", "avg_basket_size",
                                      "total_discount", "total_coupons_redeemed",
                                      "discount_ratio")


def _finite_or_fail(agg: Column, column: str, name: str) -> Column:
    """``agg`` unless ``column`` holds an infinite value, in which case the job fails."""
    inf = F.sum(F.when(F.col(column).cast("double").isin(float("inf"), float("-inf")), 1)
                .otherwise(0))
    return F.when(inf > 0, F.raise_error(F.lit(f"feature {name!r} has an infinite value"))
                  ).otherwise(agg)


def feature_moments(features: DataFrame, columns=NUMERIC_FEATURES) -> DataFrame:
    """One row per feature: mean, population deviation and rows; fails on an
    infinite value, naming the feature."""
    long = (features.select(*[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot([], list(columns), "feature", "value"))
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    inf = F.sum(F.when(F.col("value").isin(float("inf"), float("-inf")), 1).otherwise(0))
    return (long.groupBy("feature")
            .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                 F.count(F.lit(1)).alias("households"), inf.alias("_inf"))
            .select("feature",
                    F.when(F.col("_inf") > 0,
                           F.raise_error(F.concat(F.lit("feature '"), F.col("feature"),
                                                  F.lit("' has an infinite value"))))
                    .otherwise(F.col("mean")).alias("mean"),
                    "std", "households")
            .orderBy(order[F.col("feature")]))


def measure_moments(features: DataFrame, columns) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column, from one aggregate over all rows;
    two numbers per column reach the Spark driver. Fails on an infinite value, naming
    the column."""
    fields = []
    for c in columns:
        x = F.col(c).cast("double")
        fields += [_finite_or_fail(F.avg(x), c, c).alias(f"{c}_mean"),
                   _finite_or_fail(F.stddev_pop(x), c, c).alias(f"{c}_std")]
    row = features.select(*fields).first()
    return {c: (row[f"{c}_mean"], row[f"{c}_std"]) for c in columns}


def zscore(column: str, moments: dict[str, tuple[float, float]]) -> Column:
    """``(x - mean) / std`` with the population deviation; 0 where it is 0."""
    mean, std = moments[column]
    if std == 0:
        return F.lit(0.0)
    return (F.col(column).cast("double") - F.lit(mean)) / F.lit(std)


def encoded(attribute: str) -> Column:
    """A demographic attribute with NULL replaced by the missing level."""
    return F.coalesce(F.col(attribute), F.lit(MISSING_LEVEL))


def one_hot_levels(features: DataFrame, attributes=DEMOGRAPHIC_COLUMNS) -> DataFrame:
    """One row per dummy column: every level of an attribute but the smallest by
    code point, after NULL becomes the missing level, with its household count."""
    long = (features.select(HH, *[encoded(a).alias(a) for a in attributes])
            .unpivot([HH], list(attributes), "attribute", "level"))
    counts = long.groupBy("attribute", "level").agg(F.count(F.lit(1)).alias("households"))
    first = F.min("level").over(Window.partitionBy("attribute"))
    return (counts.withColumn("_first", first).where(F.col("level") != F.col("_first"))
            .select("attribute", "level",
                    F.concat(F.col("attribute"), F.lit("_"), F.col("level")).alias("dummy_column"),
                    "households"))


def dummy_spec(features: DataFrame, attributes=DEMOGRAPHIC_COLUMNS) -> list[tuple[str, str, str]]:
    """(attribute, level, dummy column) of every one-hot column, attributes in
    order and levels by code point.

    The list decides the matrix schema, so it is brought to the Spark driver; it holds
    one entry per distinct demographic value.
    """
    order = F.create_map(*[x for i, a in enumerate(attributes) for x in (F.lit(a), F.lit(i))])
    rows = (one_hot_levels(features, attributes)
            .orderBy(order[F.col("attribute")], "level")
            .select("attribute", "level", "dummy_column").collect())
    return [(r.attribute, r.level, r.dummy_column) for r in rows]


def dummies_of(columns, attributes=DEMOGRAPHIC_COLUMNS) -> list[tuple[str, str, str]]:
    """The one-hot columns among matrix ``columns`` in the form of :func:`dummy_spec`, to
    build the matrix of other households with the same columns."""
    return [(a, c.removeprefix(f"{a}_"), c) for c in columns for a in attributes if c.startswith(f"{a}_")]


def with_model_columns(features: DataFrame, dummies, moments: dict[str, tuple[float, float]],
                       prefix: str = "z_") -> tuple[DataFrame, list[str]]:
    """``features`` plus the matrix columns (numerics z-scored by ``moments``, then
    dummies), and the matrix column names in order. Numeric matrix columns get
    ``prefix`` so the unscaled values stay beside them."""
    cols = {f"{prefix}{c}": zscore(c, moments) for c in moments}
    for attribute, level, name in dummies:
        cols[name] = F.when(encoded(attribute) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
    return features.withColumns(cols), list(cols)


def model_ready_features(features: DataFrame, dummies) -> DataFrame:
    """One row per household: the nine z-scored numerics and the one-hot columns
    of the imputed demographics; tier labels and raw demographics dropped."""
    wide, names = with_model_columns(features, dummies, measure_moments(features, NUMERIC_FEATURES))
    return wide.select(HH, *[F.col(n).alias(n.removeprefix("z_")) if n.startswith("z_") else n
                             for n in names])


def model_ready_features_as_written(features: DataFrame) -> DataFrame:
    """The matrix with demographics dropped, recency and the two discount
    subtotals unscaled and the other six numerics z-scored."""
    moments = measure_moments(features, SCALED_AS_WRITTEN)
    return features.select(HH, *UNSCALED_AS_WRITTEN,
                           *[zscore(c, moments).alias(c) for c in SCALED_AS_WRITTEN])

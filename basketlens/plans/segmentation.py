"""Segmentation jobs: model matrix, K-Means clustering, scoring and cluster reports.

Each job takes ``(spark, root)`` like :mod:`basketlens.plans.jobs`. The household
feature table is checkpointed once per job and every matrix column is a
projection of it, so clusters are attached to households without any join.
A K-Means solution is a handful of centroids. Each job fits anew unless it gets the
path of a saved fit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import existing_columns, numeric_columns
from basketlens.operators import calendar_rfm, clustering, cluster_report, model_matrix
from basketlens.operators.households import CUSTOMER_FEATURE_COLUMNS, NUMERIC_FEATURES
from basketlens.plans.jobs import calendar_features_frame, features_frame, publish
from basketlens.session import materialize, new_run_dir
from basketlens.sources.files import write_table
from basketlens.sources.tables import load_table

HH = "household_id"

# Final fit: clusters, seed and seeded starts; elbow fits use their own seed.
K = 5
SEED = 42
STARTS = 10
ELBOW_SEED = 37

# Days of the later period when segments of two periods are compared.
PERIOD_DAYS = 364


def _features(spark: SparkSession, root: str) -> DataFrame:
    return materialize(features_frame(spark, root))


def _matrix(spark: SparkSession, root: str, fit: clustering.Fit | None = None,
            ) -> tuple[DataFrame, list[str], dict[str, tuple[float, float]]]:
    """Household features with the model matrix columns beside them, the matrix column
    names and the moments they were scaled with. With a saved ``fit``, levels and
    moments are those of the fit."""
    features = _features(spark, root)
    if fit:
        moments, dummies = fit.moments, model_matrix.dummies_of(fit.columns)
    else:
        moments = model_matrix.measure_moments(features, NUMERIC_FEATURES)
        dummies = model_matrix.dummy_spec(features)
    wide, cols = model_matrix.with_model_columns(features, dummies, moments)
    return materialize(wide), cols, moments


def _as_written_matrix(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    features = _features(spark, root)
    moments = model_matrix.measure_moments(features, model_matrix.SCALED_AS_WRITTEN)
    wide = features.withColumns({f"z_{c}": model_matrix.zscore(c, moments)
                                 for c in model_matrix.SCALED_AS_WRITTEN})
    cols = [*model_matrix.UNSCALED_AS_WRITTEN, *[f"z_{c}" for c in model_matrix.SCALED_AS_WRITTEN]]
    return materialize(wide), cols


def _fit(wide: DataFrame, cols: list[str], moments=None, starts: int = STARTS) -> clustering.Fit:
    points = clustering.point_vectors(wide, cols)
    try:
        return clustering.ordered_fit(clustering.fit_kmeans(points, K, SEED, starts=starts), cols, moments)
    finally:
        points.unpersist()


def feature_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of the nine numeric household features."""
    return model_matrix.feature_moments(features_frame(spark, root))


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    """The one-hot columns of the model matrix with their household counts."""
    return model_matrix.one_hot_levels(features_frame(spark, root))


def model_ready_features(spark: SparkSession, root: str) -> DataFrame:
    """The model matrix: z-scored numerics and one-hot demographics per
    household; writes the model_ready_features table."""
    features = _features(spark, root)
    matrix = model_matrix.model_ready_features(features, model_matrix.dummy_spec(features))
    return publish(spark, matrix, "model_ready_features")


def model_ready_features_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The matrix without demographics and with three numerics unscaled; writes
    the model_ready_features table."""
    matrix = model_matrix.model_ready_features_as_written(_features(spark, root))
    return publish(spark, matrix, "model_ready_features")


def kmeans_fit(spark: SparkSession, root: str, fit_path: str | None = None) -> DataFrame:
    """Five-cluster K-Means, best of ten seeded starts, as numbered centroids with
    their households and within-cluster cost; saves the fit under ``fit_path``, else in
    a new run folder, for later scoring."""
    wide, cols, moments = _matrix(spark, root)
    fit = _fit(wide, cols, moments)
    save_fit(spark, fit, fit_path or os.path.join(new_run_dir(spark, "kmeans_fit"), "centroids"))
    return clustering.fit_summary(wide, fit)


FIT_SCHEMA = ("cluster INT, centroid ARRAY<DOUBLE>, feature_columns ARRAY<STRING>, "
              "moments MAP<STRING, STRUCT<mean: DOUBLE, std: DOUBLE>>")


def save_fit(spark: SparkSession, fit: clustering.Fit, path: str) -> None:
    """Write centroids, column order and the scaled features' moments as one table."""
    rows = [(i, list(c), list(fit.columns), fit.moments) for i, c in enumerate(fit.centroids)]
    write_table(spark.createDataFrame(rows, FIT_SCHEMA), path)


def load_fit(spark: SparkSession, path: str) -> clustering.Fit:
    """A saved K-Means solution (k rows) read back for scoring."""
    rows = spark.read.parquet(path).orderBy("cluster").collect()
    return clustering.Fit(tuple(tuple(r.centroid) for r in rows), tuple(rows[0].feature_columns),
                          {c: tuple(m) for c, m in rows[0].moments.items()})


def segments_frame(spark: SparkSession, root: str, fit_path: str | None = None) -> DataFrame:
    """customer_features with the cluster of each household, learned from these
    households or by the saved fit under ``fit_path``, whose moments scale them."""
    saved = load_fit(spark, fit_path) if fit_path else None
    wide, cols, moments = _matrix(spark, root, saved)
    return clustering.assign(wide, saved or _fit(wide, cols, moments),
                             keep=CUSTOMER_FEATURE_COLUMNS).drop("d2")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """customer_features plus the K-Means cluster; writes customer_segments."""
    return publish(spark, segments_frame(spark, root), "customer_segments")


def cluster_campaign_response(spark: SparkSession, root: str) -> DataFrame:
    """Per K-Means segment and campaign, the share of targeted households that redeemed."""
    labels = materialize(segments_frame(spark, root).select("household_id", "cluster"))
    return cluster_report.campaign_response(
        labels, load_table(spark, root, "campaign_table"), load_table(spark, root, "coupon_redempt"))


def customer_segments_as_written(spark: SparkSession, root: str) -> DataFrame:
    """customer_features plus the cluster of K-Means on the as-written matrix."""
    wide, cols = _as_written_matrix(spark, root)
    fit = _fit(wide, cols)
    return clustering.assign(wide, fit, keep=CUSTOMER_FEATURE_COLUMNS).drop("d2")


def elbow_curve(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster cost of seeded K-Means fits for k = 1..10."""
    wide, cols, _ = _matrix(spark, root)
    return clustering.elbow_curve(wide, cols, seed=ELBOW_SEED)


def learned_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Households per learned segment."""
    return cluster_report.cluster_sizes(segments_frame(spark, root))


def _cluster_means(clustered: DataFrame) -> DataFrame:
    metrics = [m for _, m in clustering.PERSONA_RULES]
    return clustered.groupBy("cluster").agg(*[F.avg(m).alias(m) for m in metrics])


def learned_segment_personas(spark: SparkSession, root: str) -> DataFrame:
    """Persona of each learned segment."""
    return clustering.name_clusters(_cluster_means(materialize(segments_frame(spark, root))))


def learned_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cluster profile over the learned segments."""
    return cluster_report.cluster_profile(materialize(segments_frame(spark, root)))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    """customer_features with cluster and distance to the nearest of the vectors
    of the five lowest household ids, over the nine z-scored numerics."""
    features = _features(spark, root)
    moments = model_matrix.measure_moments(features, NUMERIC_FEATURES)
    wide = materialize(features.withColumns({f"z_{c}": model_matrix.zscore(c, moments)
                                             for c in NUMERIC_FEATURES}))
    zcols = [f"z_{c}" for c in NUMERIC_FEATURES]
    coordinate = clustering.centroids_from_rows(wide, zcols, K)
    best = clustering.nearest([F.col(c) for c in zcols], coordinate, K)
    return materialize(wide.withColumn("_best", best).select(
        *CUSTOMER_FEATURE_COLUMNS, F.col("_best.cluster").cast("int").alias("cluster"),
        F.sqrt(F.col("_best.d2")).alias("distance")))


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and distance of every household against the given centroids."""
    return _scored(spark, root).select(HH, "cluster", "distance")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Households per scored cluster."""
    return cluster_report.cluster_sizes(_scored(spark, root))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Means, counts and commonest bands per scored cluster."""
    return cluster_report.cluster_profile(_scored(spark, root))


def cluster_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per scored cluster and metric."""
    return cluster_report.cluster_box_stats(_scored(spark, root))


def cluster_box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Households beyond their scored cluster's whiskers."""
    scored = _scored(spark, root)
    stats = materialize(cluster_report.cluster_box_stats(scored))
    return cluster_report.cluster_box_outliers(scored, stats)


def cluster_category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Households per scored cluster and demographic value."""
    return cluster_report.cluster_category_breakdown(_scored(spark, root))


def name_segments(spark: SparkSession, root: str) -> DataFrame:
    """Persona of each scored cluster."""
    return clustering.name_clusters(_cluster_means(_scored(spark, root)))


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Department shares of each scored cluster's sales."""
    return cluster_report.segment_mix(load_table(spark, root, "transaction_data"),
                                      load_table(spark, root, "product"),
                                      _scored(spark, root))


def segment_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole report over the scored clusters: writes sizes, box statistics,
    outliers, demographic breakdown, profile and personas under one report folder
    and returns one row per cluster with its size,
    persona and profile."""
    scored = _scored(spark, root)
    sizes = cluster_report.cluster_sizes(scored)
    profile = cluster_report.cluster_profile(scored)
    personas = clustering.name_clusters(_cluster_means(scored))
    stats = materialize(cluster_report.cluster_box_stats(scored))
    parts = {"cluster_sizes": sizes, "cluster_box_stats": stats,
             "cluster_box_outliers": cluster_report.cluster_box_outliers(scored, stats),
             "cluster_category_breakdown": cluster_report.cluster_category_breakdown(scored),
             "cluster_profile": profile, "segment_personas": personas}
    run = new_run_dir(spark, "segment_report")
    for name, df in parts.items():
        write_table(df, os.path.join(run, name))
    sizes, personas, profile = (spark.read.parquet(os.path.join(run, name)) for name in (
        "cluster_sizes", "segment_personas", "cluster_profile"))
    return (sizes.join(personas, "cluster", "inner").join(profile, "cluster", "inner")
            .orderBy("cluster"))


def _scaled(features: DataFrame, columns, moments) -> DataFrame:
    """Households with ``columns`` z-scored by ``moments``, NULL as 0."""
    filled = features.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns})
    return filled.select(HH, *[model_matrix.zscore(c, moments).alias(c) for c in columns])


def fit_numeric_segments(features: DataFrame) -> clustering.Fit:
    """K-Means over every numeric column of ``features`` but the household id, z-scored,
    NULL as 0. ``features`` is read several times."""
    columns = numeric_columns(features, exclude=[HH])
    moments = model_matrix.measure_moments(features.fillna(0, columns), columns)
    return _fit(materialize(_scaled(features, columns, moments)), columns, moments, starts=1)


def score_numeric_segments(features: DataFrame, fit: clustering.Fit) -> DataFrame:
    """(household_id, segment): the nearest centroid of ``fit``, with the features scaled
    as they were for the fit. A fitted column that ``features`` lacks counts as 0."""
    present = existing_columns(features, fit.columns)
    whole = features.withColumns({c: F.lit(0.0) for c in fit.columns if c not in present})
    return (clustering.assign(_scaled(whole, fit.columns, fit.moments), fit)
            .select(HH, F.col("cluster").alias("segment")))


def calendar_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five K-Means segments over the numeric calendar features; writes the calendar
    customer_segments table."""
    features = materialize(calendar_features_frame(spark, root))
    out = score_numeric_segments(features, fit_numeric_segments(features))
    return publish(spark, out, "calendar_customer_segments")


def segment_migration(spark: SparkSession, root: str, fit_path: str | None = None) -> DataFrame:
    """Who changed segment within the past year: households' calendar behaviour up to a
    year before the latest purchase is segmented and the fit saved under ``fit_path``,
    else in a new run folder; the past year is then scored with the saved fit.

    One row per household that bought in either period, with the features of the past
    year; a household that did not buy in a period has no segment there.
    """
    lines, redemptions = (load_table(spark, root, t) for t in ("transaction_data", "coupon_redempt"))
    last = lines.agg(F.max("day")).first()[0]
    if last is None:
        raise ValueError("no purchase lines to segment")
    earlier = F.col("day") <= last - PERIOD_DAYS
    before, after = (materialize(calendar_rfm.calendar_rfm(lines.where(p), redemptions.where(p)))
                     for p in (earlier, ~earlier))
    if before.isEmpty():
        raise ValueError(f"no purchase lines up to day {last - PERIOD_DAYS} to fit segments on")
    path = fit_path or os.path.join(new_run_dir(spark, "segment_migration"), "fit")
    save_fit(spark, fit_numeric_segments(before), path)
    fit = load_fit(spark, path)
    old = score_numeric_segments(before, fit).withColumnRenamed("segment", "earlier_segment")
    new = score_numeric_segments(after, fit).withColumnRenamed("segment", "later_segment")
    return (old.join(new.join(after, HH), HH, "full")
            .select(HH, "earlier_segment", "later_segment", *[c for c in after.columns if c != HH]))

"""K-Means fitting, scoring and persona naming against brute-force versions."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from basketlens.operators import cluster_report, clustering
from basketlens.operators.households import NUMERIC_FEATURES
from basketlens.plans import jobs, segmentation
from conftest import data_dir


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    d2 = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    return d2.argmin(axis=1)  # first minimum: ties go to the lower cluster


def test_assign_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(200, 3)).round(1)
    cents = np.array([[0.0, 0.0, 0.0], [1.0, 0.0, 0.0], [0.0, 1.0, 1.0], [-1.0, -1.0, 0.5]])
    # A point halfway between centroids 0 and 1 ties; it belongs to cluster 0.
    pts = np.vstack([pts, [[0.5, 0.0, 0.0]]])
    df = spark.createDataFrame(pd.DataFrame({"household_id": range(len(pts)),
                                             "a": pts[:, 0], "b": pts[:, 1], "c": pts[:, 2]}))
    fit = clustering.Fit(tuple(map(tuple, cents)), ("a", "b", "c"))
    got = clustering.assign(df, fit).toPandas().sort_values("household_id")
    assert got["cluster"].tolist() == _nearest(pts, cents).tolist()
    assert got["cluster"].iloc[-1] == 0


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0.0, 0.0], [10.0, 10.0], [-10.0, 10.0]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(60, 2)) for c in centres])
    df = spark.createDataFrame(pd.DataFrame({"household_id": range(len(pts)),
                                             "x": pts[:, 0], "y": pts[:, 1]}))
    cents = clustering.fit_kmeans(clustering.point_vectors(df, ["x", "y"]), 3, seed=1, starts=3)
    fit = clustering.ordered_fit(cents, ["x", "y"])
    truth = sorted(tuple(pts[i * 60:(i + 1) * 60].mean(axis=0)) for i in range(3))
    assert np.allclose(np.array(fit.centroids), np.array(truth), atol=1e-9)


def test_elbow_one_cluster_cost_is_total_sum_of_squares(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(80, 2))
    df = spark.createDataFrame(pd.DataFrame({"household_id": range(80),
                                             "x": pts[:, 0], "y": pts[:, 1]}))
    curve = clustering.elbow_curve(df, ["x", "y"], ks=range(1, 4), seed=2).toPandas()
    assert curve["k"].tolist() == [1, 2, 3]
    total = ((pts - pts.mean(axis=0)) ** 2).sum()
    assert curve["inertia"].iloc[0] == pytest.approx(total, rel=1e-9)
    assert (curve["inertia"].iloc[1:] <= total + 1e-9).all()


def test_personas_follow_the_greedy_rule(spark):
    # Made-up cluster means for the test.
    means = spark.createDataFrame(pd.DataFrame({
        "cluster": [0, 1, 2, 3, 4, 5],
        "total_sales": [10.0, 90.0, 50.0, 90.0, 20.0, 5.0],
        "recency": [100.0, 300.0, 10.0, 5.0, 40.0, 1.0],
        "basket_count": [3.0, 50.0, 40.0, 2.0, 1.0, 1.0],
        "discount_ratio": [0.1, 0.9, 0.2, 0.3, 0.05, 0.0]}))
    got = dict(clustering.name_clusters(means).toPandas().values.tolist())
    # Spend ties between 1 and 3 go to 1; 1 is taken, so recency goes to 0;
    # baskets to 2; discount ratio to 3; the rest are new.
    assert got == {0: "At Risk", 1: "VIP & Loyal", 2: "Loyal Deal-Seeker",
                   3: "Price Sensitive", 4: "New/Exploring", 5: "New/Exploring"}


def test_assign_clusters_matches_numpy_on_the_tables(spark):
    root = data_dir("sf0.01")
    feats = jobs.features_frame(spark, root).toPandas().sort_values("household_id")
    x = feats[list(NUMERIC_FEATURES)].astype(float).to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=0)
    centroids = z[:5]
    d2 = ((z[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    got = segmentation.assign_clusters(spark, root).toPandas().sort_values("household_id")
    assert got["household_id"].tolist() == feats["household_id"].tolist()
    assert got["cluster"].tolist() == d2.argmin(axis=1).tolist()
    assert np.allclose(got["distance"].to_numpy(), np.sqrt(d2.min(axis=1)), rtol=1e-9, atol=1e-9)


def test_feature_moments_are_population_moments(spark):
    root = data_dir("odd")
    feats = jobs.features_frame(spark, root).toPandas()
    got = segmentation.feature_moments(spark, root).toPandas().set_index("feature")
    for c in NUMERIC_FEATURES:
        v = feats[c].astype(float)
        assert got.loc[c, "mean"] == pytest.approx(v.mean(), rel=1e-9)
        assert got.loc[c, "std"] == pytest.approx(v.std(ddof=0), rel=1e-9, abs=1e-12)


def test_fit_follows_the_data_and_a_saved_fit_scores(spark, sf001):
    root, scratch = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in os.listdir(sf001):
        if os.path.isfile(os.path.join(sf001, name)):
            shutil.copyfile(os.path.join(sf001, name), os.path.join(root, name))
    saved = os.path.join(scratch, "fit")
    segmentation.kmeans_fit(spark, root, saved)
    old = segmentation.load_fit(spark, saved)
    lines = pq.read_table(os.path.join(root, "transaction_data.parquet"))
    half = lines.filter(pc.less(lines["day"], 300))
    pq.write_table(half, os.path.join(root, "transaction_data.parquet"))
    spark.catalog.clearCache()
    segmentation.kmeans_fit(spark, root, saved + "-2")
    assert segmentation.load_fit(spark, saved + "-2").centroids != old.centroids
    scored = segmentation.segments_frame(spark, sf001, saved)
    assert scored.select("cluster").distinct().count() == len(old.centroids)


def test_campaign_response_counts_households_once(spark):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "household_id long, cluster int")
    links = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 8), (9, 9)], "household_id long, campaign_id long")
    used = spark.createDataFrame([(1, 7), (1, 7), (2, 8), (9, 9)], "household_id long, campaign_id long")
    got = {tuple(r) for r in cluster_report.campaign_response(labels, links, used).collect()}
    assert got == {(0, 7, 2, 1, 0.5), (1, 7, 0, 0, None), (0, 8, 0, 0, None), (1, 8, 1, 0, 0.0)}


def test_fit_does_not_depend_on_the_shuffle_partitions(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    fits = []
    try:
        for n in ("5", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            fits.append(segmentation.kmeans_fit(spark, sf01).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b = fits
    assert a["households"].tolist() == b["households"].tolist()
    assert np.allclose(np.stack(a["centroid"]), np.stack(b["centroid"]), atol=1e-9)


def test_a_saved_fit_scores_with_its_own_moments(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fit")
    got = segmentation.segment_migration(spark, sf01, path).toPandas().set_index("household_id")
    lines = pq.read_table(os.path.join(sf01, "transaction_data.parquet")).to_pandas()
    used = pq.read_table(os.path.join(sf01, "coupon_redempt.parquet")).to_pandas()
    cut = lines["day"].max() - 364
    periods = []
    for part in (lambda d: d["day"] <= cut, lambda d: d["day"] > cut):
        rows, coupons = lines[part(lines)], used[part(used)]
        by = rows.groupby("household_key")
        end = rows["trans_ts"].max() + pd.Timedelta(days=1)
        periods.append(pd.DataFrame({
            "frequency": by["basket_id"].nunique(), "monetary": by["sales_value"].sum().astype(float),
            "recency": (end - by["trans_ts"].max()).dt.days,
            "coupon_uses": coupons.groupby("household_key")["coupon_upc"].nunique()}
        ).loc[by.size().index].fillna({"coupon_uses": 0}).astype(float))
    old, new = periods
    assert set(got.index) == set(old.index) | set(new.index)
    fit = segmentation.load_fit(spark, path)
    assert fit.columns == tuple(old.columns)
    centroids = np.array(fit.centroids)
    scale = lambda x: ((x - old.mean()) / old.std(ddof=0)).to_numpy()
    for part, column in ((old, "earlier_segment"), (new, "later_segment")):
        assert got.loc[part.index, column].astype(int).tolist() == _nearest(scale(part), centroids).tolist()
        assert got[column].isna().sum() == len(got) - len(part)
    assert np.allclose(got.loc[new.index, list(new.columns)].astype(float), new)
    for i, c in enumerate(centroids):
        assert np.allclose(scale(old)[got.loc[old.index, "earlier_segment"] == i].mean(axis=0), c, atol=1e-6)


def test_numeric_segments_take_every_numeric_column(spark, caplog):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"household_id": range(60), "label": "x", "a": np.repeat([0.0, 9.0], 30),
                         "extra": rng.normal(size=60)})
    df = spark.createDataFrame(rows)
    fit = segmentation.fit_numeric_segments(df)
    assert fit.columns == ("a", "extra") and set(fit.moments) == {"a", "extra"}
    with caplog.at_level("WARNING"):
        scored = segmentation.score_numeric_segments(df.drop("extra"), fit)
    assert scored.count() == 60 and "extra" in caplog.text

"""Model matrix, learned segments and cluster reports against pandas calculations."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from basketlens import session
from basketlens.functions.numeric import round_half_even
from basketlens.operators import cluster_report, products
from basketlens.operators.households import NUMERIC_FEATURES
from basketlens.plans import jobs, segmentation
from basketlens.sources.tables import DEMOGRAPHIC_COLUMNS, RAW_TABLES

HH = "household_id"
BOX_METRICS = ["recency", "basket_count", "total_sales", "total_coupons_redeemed", "discount_ratio"]


@pytest.fixture(scope="module")
def features(spark, odd):
    return jobs.features_frame(spark, odd).toPandas().set_index(HH).sort_index()


@pytest.fixture(scope="module")
def scored(spark, odd):
    """The scored households as Spark and pandas see them."""
    df = segmentation._scored(spark, odd)
    return df, df.toPandas().set_index(HH).sort_index()


def _z(frame: pd.DataFrame) -> pd.DataFrame:
    x = frame.astype(float)
    return ((x - x.mean()) / x.std(ddof=0).replace(0, np.inf)).fillna(0.0)


def _dummies(features: pd.DataFrame) -> pd.DataFrame:
    filled = features[list(DEMOGRAPHIC_COLUMNS)].fillna("Unknown")
    parts = []
    for c in DEMOGRAPHIC_COLUMNS:
        levels = sorted(filled[c].unique(), key=lambda s: s.encode())[1:]
        parts += [(filled[c] == level).astype(float).rename(f"{c}_{level}") for level in levels]
    return pd.concat(parts, axis=1)


def test_null_counts(spark, odd):
    got = {(r.table_name, r.column_name): (r.nulls, r.rows) for r in jobs.null_counts(spark, odd).collect()}
    renamed = {"household_key": HH, "campaign": "campaign_id"}
    want = {}
    for name in RAW_TABLES:
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        for c in table.column_names:
            want[name, renamed.get(c, c)] = (table[c].null_count, table.num_rows)
    assert got == want and any(n for n, _ in got.values())


def test_one_hot_levels_and_model_matrix(spark, odd, features):
    dummies = _dummies(features)
    levels = segmentation.one_hot_levels(spark, odd).toPandas().set_index("dummy_column")["households"]
    assert levels.to_dict() == dummies.sum().astype(int).to_dict()
    want = pd.concat([_z(features[list(NUMERIC_FEATURES)]), dummies], axis=1)
    got = segmentation.model_ready_features(spark, odd).toPandas().set_index(HH).sort_index()
    assert list(got.columns) == list(want.columns)
    assert np.allclose(got, want, atol=1e-9)


def test_as_written_matrix_leaves_three_features_unscaled(spark, odd, features):
    got = segmentation.model_ready_features_as_written(spark, odd).toPandas().set_index(HH).sort_index()
    plain = ["recency", "total_retail_disc", "total_coupon_disc"]
    rest = [c for c in NUMERIC_FEATURES if c not in plain]
    assert set(got.columns) == {*plain, *rest}
    assert np.allclose(got[plain], features[plain].astype(float))
    assert np.allclose(got[rest], _z(features[rest]), atol=1e-9)


def _assert_settled(points: np.ndarray, clusters: np.ndarray) -> None:
    """Each point is nearest to the mean of its own cluster."""
    names = sorted(set(clusters))
    means = np.stack([points[clusters == k].mean(axis=0) for k in names])
    d2 = ((points[:, None, :] - means[None]) ** 2).sum(axis=2)
    own = d2[np.arange(len(points)), [names.index(k) for k in clusters]]
    assert (own <= d2.min(axis=1) + 1e-6).all()


def test_learned_segments_and_their_reports(spark, odd, features):
    got = segmentation.customer_segments(spark, odd).toPandas().set_index(HH).sort_index()
    assert np.allclose(got[list(NUMERIC_FEATURES)].astype(float), features[list(NUMERIC_FEATURES)].astype(float))
    points = pd.concat([_z(features[list(NUMERIC_FEATURES)]), _dummies(features)], axis=1)
    _assert_settled(points.to_numpy(), got["cluster"].to_numpy())
    sizes = segmentation.learned_cluster_sizes(spark, odd).toPandas().set_index("cluster")["households"]
    assert sizes.to_dict() == got["cluster"].value_counts().to_dict()
    profile = segmentation.learned_cluster_profile(spark, odd).toPandas().set_index("cluster")
    means = got.groupby("cluster")["total_sales"].mean()
    assert np.allclose(profile["total_sales_mean"].astype(float), means, atol=0.0051)
    personas = segmentation.learned_segment_personas(spark, odd).toPandas().set_index("cluster")["persona"]
    assert personas[means.idxmax()] == "VIP & Loyal" and set(personas.index) == set(sizes.index)


def test_segments_of_the_as_written_matrix(spark, odd, features):
    got = segmentation.customer_segments_as_written(spark, odd).toPandas().set_index(HH).sort_index()
    plain = ["recency", "total_retail_disc", "total_coupon_disc"]
    rest = [c for c in NUMERIC_FEATURES if c not in plain]
    points = pd.concat([features[plain].astype(float), _z(features[rest])], axis=1)
    _assert_settled(points.to_numpy(), got["cluster"].to_numpy())


def test_calendar_segments(spark, odd):
    got = segmentation.calendar_rfm_segments(spark, odd).toPandas().set_index(HH)["segment"].sort_index()
    rfm = jobs.calendar_features_frame(spark, odd).toPandas().set_index(HH).sort_index()
    points = _z(rfm[["frequency", "monetary", "recency", "coupon_uses"]].fillna(0))
    assert list(got.index) == list(rfm.index) and got.nunique() <= 5
    _assert_settled(points.to_numpy(), got.to_numpy())


def test_cluster_sizes_profile_and_breakdown(scored):
    df, rows = scored
    by = rows.groupby("cluster")
    sizes = cluster_report.cluster_sizes(df).toPandas().set_index("cluster")["households"]
    assert sizes.to_dict() == by.size().to_dict()
    profile = cluster_report.cluster_profile(df).toPandas().set_index("cluster")
    for c in ("total_sales", "basket_count", "recency", "total_coupons_redeemed", "discount_ratio"):
        assert np.allclose(profile[f"{c}_mean"].astype(float), by[c].mean().astype(float), atol=0.0051), c
    for c in ("income_desc", "age_desc"):
        for k, values in by[c]:
            counts = values.dropna().value_counts()
            common = min(counts[counts == counts.max()].index, key=str.encode) if len(counts) else "N/A"
            assert profile.loc[k, f"{c}_mode"] == common
    got = {(r.attribute, r.value, r.cluster): (r.households, r.value_total)
           for r in cluster_report.cluster_category_breakdown(df).collect()}
    want = {(a, v, k): (n, int((rows[a] == v).sum())) for a in ("age_desc", "income_desc", "household_size_desc")
            for (k, v), n in rows.groupby(["cluster", a]).size().items()}
    assert got == want


def test_box_statistics_and_outliers(scored):
    df, rows = scored
    stats = cluster_report.cluster_box_stats(df)
    got = {(r.cluster, r.metric): tuple(r)[2:] for r in stats.collect()}
    outliers = {(r[HH], r.metric) for r in cluster_report.cluster_box_outliers(df, stats).collect()}
    far = set()
    for k, part in rows.groupby("cluster"):
        for metric in BOX_METRICS:
            v = part[metric].astype(float)
            v = v[np.isfinite(v)]
            q1, median, q3 = np.quantile(v, [0.25, 0.5, 0.75])
            reach = 1.5 * (q3 - q1)
            low, high = min(v[v >= q1 - reach].min(), q1), max(v[v <= q3 + reach].max(), q3)
            assert np.allclose(got.pop((k, metric)), (len(v), q1, median, q3, low, high)), (k, metric)
            far |= {(h, metric) for h in v[(v < low) | (v > high)].index}
    assert not got and outliers == far


def test_segment_mix_and_report(spark, odd, scored):
    _, rows = scored
    lines = pq.read_table(os.path.join(odd, "transaction_data.parquet")).to_pandas()
    products = pq.read_table(os.path.join(odd, "product.parquet")).to_pandas()
    lines = lines.merge(products[["product_id", "department"]].dropna(), on="product_id")
    lines["cluster"] = lines["household_key"].map(rows["cluster"])
    want = lines.groupby(["cluster", "department"])["sales_value"].sum().astype(float)
    share = want / want.groupby("cluster").transform("sum")
    got = segmentation.segment_mix(spark, odd).toPandas().set_index(["cluster", "department"])
    assert len(got) == len(want)
    assert np.allclose(got.loc[want.index, "sales_value"], want) and np.allclose(got.loc[want.index, "share"], share)
    report = segmentation.segment_report(spark, odd).toPandas().set_index("cluster")
    assert report["households"].to_dict() == rows.groupby("cluster").size().to_dict()
    assert "VIP & Loyal" in set(report["persona"])


def test_approximate_quartiles_are_near_values(spark, odd):
    got = jobs.approx_household_quantiles(spark, odd).toPandas().set_index("metric")
    exact = jobs._metric_table(spark, odd).toPandas()
    for metric, row in got.iterrows():
        v = np.sort(exact[metric].dropna().astype(float))
        for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            below, upto = np.searchsorted(v, row[c], "left"), np.searchsorted(v, row[c], "right")
            assert row[c] in v and below - 1 <= q * len(v) <= upto + 1


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(df["x"])).collect()]
    assert [None if g is None else float(g) for g in got] == [0.12, 0.38, 2.5, -0.12, None]


def test_lines_take_their_tier_without_a_shuffle(spark, monkeypatch, capsys):
    """Sales per product and tier, also where the households are too many to send."""
    bought = spark.createDataFrame([(1, 1, 2), (1, 1, 3), (2, 1, 5), (2, 2, 7), (3, 3, 9), (1, None, 4)],
                                   "household_id long, product_id long, sales_value int")
    tiers = spark.createDataFrame([(1, "VIP"), (2, "new")], "household_id long, segment string")
    expected = [(1, "VIP", 5.0), (1, "new", 5.0), (2, "VIP", 0.0), (2, "new", 7.0), (3, "VIP", 0.0), (3, "new", 0.0)]
    sales = products.product_segment_sales(bought, tiers, ("VIP", "new"))
    sales.explain()
    assert "hashpartitioning(household_id" not in capsys.readouterr().out
    assert sorted(map(tuple, sales.collect())) == expected
    monkeypatch.setattr(session, "SENT_ROWS", -1)
    assert sorted(map(tuple, products.product_segment_sales(bought, tiers, ("VIP", "new")).collect())) == expected

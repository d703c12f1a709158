"""Quantiles, density curves and approximate counts against plain calculations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import os

from basketlens.operators import distributions
from basketlens.operators.quantiles import quantile_columns
from basketlens.plans import jobs


def _check_quantiles(spark, rows: pd.DataFrame) -> None:
    df = spark.createDataFrame(rows)
    got = quantile_columns(df, ["g"], "v", (0.0, 0.25, 0.5, 0.9, 1.0), list("abcde"), partitions=5)
    got = got.toPandas().set_index("g")
    for g, v in rows.groupby("g")["v"]:
        want = np.quantile(v, [0.0, 0.25, 0.5, 0.9, 1.0])
        assert np.allclose(got.loc[g, list("abcde")].astype(float), want, rtol=1e-12), g


def test_exact_quantiles_with_mostly_tied_values(spark):
    rng = np.random.default_rng(1)
    tied = np.where(rng.random(4000) < 0.9, 7.0, rng.normal(7, 5, 4000))
    rows = pd.DataFrame({"g": np.r_[np.repeat("tied", 4000), np.repeat("few", 3), ["one"]],
                         "v": np.r_[tied, [1.0, 2.5, 3.5], [4.0]]})
    _check_quantiles(spark, rows)


def test_tied_values_are_counted_before_they_are_dealt(spark):
    df = spark.range(5000).selectExpr("'x' g", "cast(id % 3 as double) v")
    plan = (df.groupBy("g", "v").count())._jdf.queryExecution().toString()
    assert "partial_count" in plan
    got = quantile_columns(df, ["g"], "v", (0.5,), ["m"]).first()
    assert got["m"] == 1.0


def test_density_curve_equals_the_full_kernel_sum(spark):
    rng = np.random.default_rng(4)
    # One value lies so far out that its kernel and the others' do not meet.
    values = np.r_[rng.gamma(2, 30, 3000).round(2), [90_000.0]]
    df = spark.createDataFrame(pd.DataFrame({"household_id": range(len(values)), "total_sales": values,
                                             "basket_count": rng.integers(1, 9, len(values)),
                                             "avg_basket_size": 5.0}))
    got = distributions.kde_curve(df).toPandas()
    assert set(got["metric"]) == {"total_sales", "basket_count"}  # a constant has no curve
    for metric, bins in (("total_sales", 50), ("basket_count", 40)):
        v = df.select(metric).toPandas()[metric].to_numpy(float)
        h = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min(), v.max(), 200)
        want = np.exp(-0.5 * ((x[:, None] - v) / h) ** 2).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
        mine = got[got["metric"] == metric].sort_values("point")
        assert np.allclose(mine["x"], x, rtol=1e-9)
        assert np.allclose(mine["density"], want, rtol=1e-9, atol=1e-300)
        assert np.allclose(mine["count_scaled"], want * len(v) * (v.max() - v.min()) / bins, rtol=1e-9)


def test_approximate_basket_counts_stay_within_their_error(spark, sf01):
    lines = pq.read_table(os.path.join(sf01, "transaction_data.parquet")).to_pandas()
    want = lines.groupby("household_key")["basket_id"].nunique()
    got = jobs.approx_basket_counts(spark, sf01).toPandas().set_index("household_id")["approx_baskets"]
    error = (got.loc[want.index] / want - 1).abs()
    assert len(got) == len(want) and (error <= 0.05).mean() >= 0.95 and error.max() <= 0.15
    many = spark.range(400_000).selectExpr("id % 8 household_id", "id div 8 basket_id")
    counts = [r.approx_baskets for r in distributions.approx_basket_counts(many).collect()]
    assert np.allclose(counts, 50_000, rtol=0.08)
    one = spark.createDataFrame([(1, 5), (1, 5)], "household_id long, basket_id long")
    assert distributions.approx_basket_counts(one).first().approx_baskets == 1

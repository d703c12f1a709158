"""The behaviour matrix and the validation of a delivery against pandas calculations."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from basketlens import session
from basketlens.operators import validation
from basketlens.operators.behaviour_matrix import MATRIX_COLUMNS, scaled_matrix
from basketlens.plans import etl, jobs
from basketlens.sources.tables import DEMOGRAPHIC_COLUMNS, RAW_TABLES

HH = "household_id"


def test_behaviour_matrix_holds_the_scaled_measures(spark, odd):
    got = jobs.behaviour_feature_matrix(spark, odd).toPandas().set_index(HH).sort_index()
    assert tuple(got.columns) == MATRIX_COLUMNS
    read = lambda job, **names: job(spark, odd).toPandas().set_index(HH).rename(columns=names)
    seasons = read(jobs.seasonality).pivot(columns="quarter", values="share").fillna(0).astype(float)
    raw = pd.concat([
        read(jobs.calendar_rfm_features), jobs.features_frame(spark, odd).toPandas().set_index(HH)["avg_basket_size"],
        read(jobs.coupon_usage_rate)["coupon_usage_rate"],
        read(jobs.discounted_purchase_share, share="discounted_share")["discounted_share"],
        read(jobs.campaign_basket_uplift, uplift="campaign_uplift")["campaign_uplift"],
        read(jobs.category_breadth), read(jobs.purchase_cadence)[["units_per_basket", "mean_gap_days"]],
        seasons.rename(columns={q: f"q{q}_share" for q in range(1, 5)})], axis=1).sort_index()
    numeric = [c for c in MATRIX_COLUMNS if c not in DEMOGRAPHIC_COLUMNS]
    x = raw[numeric].astype(float).fillna(0)
    z = ((x - x.mean()) / x.std(ddof=0).replace(0, np.inf)).fillna(0)
    assert np.allclose(got[numeric], z, atol=1e-9)
    for c in DEMOGRAPHIC_COLUMNS:
        assert got[c].fillna("-").tolist() == raw[c].fillna("-").tolist()


def test_matrix_takes_added_columns_and_names_absent_ones(spark, caplog):
    rows = spark.createDataFrame([(1, 1.0, 5), (2, 3.0, 5), (3, None, 5)], "household_id long, recency double, new int")
    with caplog.at_level("WARNING"):
        got = scaled_matrix(rows, ("recency", "monetary")).toPandas()
    assert "monetary" in caplog.text and list(got.columns) == [HH, "recency", "new"]
    assert np.allclose(got["recency"], [-0.26726124, 1.33630621, -1.06904497]) and (got["new"] == 0).all()


def _expected_status(root: str) -> dict:
    tables = {n: pq.read_table(os.path.join(root, f"{n}.parquet")).to_pandas() for n in RAW_TABLES}
    products = set(tables["product"]["product_id"].dropna())
    campaigns = set(tables["campaign_desc"]["campaign"])
    coupons = set(zip(tables["coupon"]["coupon_upc"], tables["coupon"]["campaign"]))
    out: dict = {}
    for name, df in tables.items():
        repeated = df.duplicated()
        for row, again in zip(df.to_dict("records"), repeated):
            status = "clean"
            if again:
                status = "repeated"
            elif "product_id" in row and row["product_id"] not in products:
                status = "no product"
            elif "campaign" in row and row["campaign"] not in campaigns:
                status = "no campaign"
            elif name == "coupon_redempt" and (row["coupon_upc"], row["campaign"]) not in coupons:
                status = "no coupon"
            out[name, status] = out.get((name, status), 0) + 1
    return out


def test_every_delivered_row_gets_one_status(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {(r.table_name, r.status): r.rows for r in etl.validate_delivery(spark, odd, out).collect()}
    assert got == _expected_status(odd)
    clean = spark.read.parquet(os.path.join(out, "transaction_data", "status=clean"))
    assert clean.count() == got["transaction_data", "clean"] and "status" not in clean.columns


@pytest.mark.parametrize("copies", [2, 1000])
def test_repeats_of_one_row_are_written_in_blocks(spark, monkeypatch, copies):
    monkeypatch.setattr(validation, "COPIES", copies)
    df = spark.createDataFrame([(1, "a")] * 7 + [(2, None)] * 2 + [(3, "c")], "n int, t string")
    counts = validation.row_status(df, df.limit(0), df.limit(0)).groupBy("n", "t", "status").count()
    assert {tuple(r) for r in counts.collect()} == {
        (1, "a", "clean", 1), (1, "a", "repeated", 6), (2, None, "clean", 1), (2, None, "repeated", 1),
        (3, "c", "clean", 1)}


def test_rows_that_occur_once_stay_in_place(spark):
    df = spark.createDataFrame([(i, f"text {i}") for i in range(100)] + [(100, None)] * 3, "n int, t string")
    rows = validation.row_status(df, df.limit(0), df.limit(0)).collect()
    assert [r.n for r in rows[:100]] == list(range(100))
    assert sorted(r.status for r in rows[100:]) == ["clean", "repeated", "repeated"]


def test_status_with_keys_too_many_to_send(spark, odd, monkeypatch):
    monkeypatch.setattr(session, "SENT_ROWS", -1)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {(r.table_name, r.status): r.rows for r in etl.validate_delivery(spark, odd, out).collect()}
    assert got == _expected_status(odd)

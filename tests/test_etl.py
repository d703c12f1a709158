"""The whole processing job and the fallback read."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from basketlens.functions.naming import normalize_name
from basketlens.plans import etl, jobs
from basketlens.sources.tables import DEMOGRAPHIC_COLUMNS, RAW_TABLES
from conftest import data_dir
from frames import assert_same_rows

# Columns of the five derived tables.
DERIVED_COLUMNS = {"basket_fact": 9, "customer_features": 20, "segment_profile": 11,
                   "product_segment_performance": 3, "top_products_by_segment": 3}


@pytest.fixture(scope="module")
def processed(spark):
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shapes = {r.table_name: (r.rows, r.columns)
              for r in etl.process_datasets(spark, root, out).collect()}
    return root, out, shapes


def test_shapes_of_processed_tables_are_the_raw_shapes(processed):
    root, _, shapes = processed
    for name in RAW_TABLES:
        raw = pq.read_metadata(os.path.join(root, f"{name}.parquet"))
        assert shapes[f"{name}_processed"] == (raw.num_rows, raw.num_columns), name


def test_derived_tables_equal_their_queries(spark, processed):
    root, out, shapes = processed
    for name, cols in DERIVED_COLUMNS.items():
        assert shapes[name][1] == cols, name
    pairs = {"basket_fact": jobs.basket_fact, "customer_features": jobs.features_frame,
             "segment_profile": jobs.segment_profile,
             "product_segment_performance": jobs.department_segment_sales,
             "top_products_by_segment": jobs.product_segment_sales}
    for name, query in pairs.items():
        written = spark.read.parquet(os.path.join(out, name))
        assert_same_rows(written, query(spark, root))
        assert shapes[name][0] == written.count()


def test_processed_headers_are_conformed(spark, processed):
    _, out, _ = processed
    lines = spark.read.parquet(os.path.join(out, "transaction_data_processed"))
    assert "household_id" in lines.columns and "household_key" not in lines.columns
    campaigns = spark.read.parquet(os.path.join(out, "campaign_desc_processed"))
    assert "campaign_id" in campaigns.columns


def test_rerun_into_the_same_folder_gives_the_same_tables(spark, processed):
    root, out, shapes = processed
    again = {r.table_name: (r.rows, r.columns)
             for r in etl.process_datasets(spark, root, out).collect()}
    assert again == shapes


def test_missing_used_column_names_table_and_column(spark):
    source = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    product = pq.read_table(os.path.join(source, "product.parquet"))
    pq.write_table(product.drop(["department"]), os.path.join(root, "product.parquet"))
    with pytest.raises(ValueError, match="product.*department"):
        etl.process_datasets(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_messy_headers_and_missing_unused_column(spark, processed):
    source, _, shapes = processed
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if name == "product":
            table = table.drop(["curr_size_of_product"])
        table = table.rename_columns([f" {c.upper().replace('_', ' ')}" for c in table.column_names])
        pq.write_table(table, os.path.join(root, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    again = {r.table_name: (r.rows, r.columns) for r in etl.process_datasets(spark, root, out).collect()}
    rows, columns = shapes["product_processed"]
    assert again == shapes | {"product_processed": (rows, columns - 1)}


def test_csv_gives_the_same_tables(spark, processed):
    source, parquet_out, _ = processed
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.csv(
            os.path.join(root, f"{name}.csv"), header=True)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    etl.process_datasets(spark, root, out, fmt="csv")
    for name in ("basket_fact", "customer_features", "top_products_by_segment"):
        # CSV has no empty texts, only missing ones, so the texts are left out.
        a, b = (spark.read.parquet(os.path.join(o, name)).drop(*DEMOGRAPHIC_COLUMNS) for o in (parquet_out, out))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


@pytest.mark.parametrize("raw, expected", [
    ("  Household Key ", "household_key"), ("SALES-VALUE", "sales_value"),
    ("__coupon__disc__", "coupon_disc"), ("Trans Time (hhmm)", "trans_time_hhmm")])
def test_header_normalisation(raw, expected):
    assert normalize_name(raw) == expected


def test_fallback_read(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = os.path.join(base, "first"), os.path.join(base, "second")
    spark.range(3).write.parquet(os.path.join(second, "t"))
    assert etl.read_processed(spark, "t", first, second).count() == 3
    spark.range(5).write.parquet(os.path.join(first, "t"))
    assert etl.read_processed(spark, "t", first, second).count() == 5
    with pytest.raises(AnalysisException):
        etl.read_processed(spark, "u", first, second)

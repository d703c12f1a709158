"""The whole processing job: raw tables in, processed and analysis tables out.

The eight raw tables are read with their declared types, their headers
normalised and key names conformed, and written back as ``<name>_processed``
with every row. The five analysis tables are then derived from the conformed
tables and written beside them. Derived tables reuse what is already written:
the household features are computed once, and the segment profile and the two
product-by-tier tables take their spend tiers from the written feature table
rather than recomputing the household summary.

Every table is written with overwrite, so running the job again into the same
folder gives the same tables. Row counts are taken from the written files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.naming import conform
from basketlens.operators import baskets, households, products, quality, segments, validation
from basketlens.session import new_run_dir
from basketlens.sources.files import read_with_fallback, write_table
from basketlens.sources.tables import RAW_TABLES, load_table, read_raw, require_columns, table_path

# The derived tables, in the order they are written.
DERIVED_TABLES: tuple[str, ...] = (
    "basket_fact", "customer_features", "segment_profile",
    "product_segment_performance", "top_products_by_segment")

# Conformed columns each raw table must carry for the derived tables.
USED_COLUMNS: dict[str, tuple[str, ...]] = {
    "transaction_data": ("household_id", "basket_id", "day", "product_id", "quantity",
                         "sales_value", "retail_disc", "coupon_disc", "coupon_match_disc"),
    "hh_demographic": ("household_id",) + households.DEMOGRAPHIC_COLUMNS,
    "product": ("product_id", "department"),
    "coupon_redempt": ("household_id",),
}


def processed_name(raw: str) -> str:
    return f"{raw}_processed"


def _write(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = os.path.join(out_dir, name)
    write_table(df, path, mode="overwrite")
    return spark.read.parquet(path)


def process_datasets(spark: SparkSession, root: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw tables (Parquet or CSV) under ``root``, write the eight processed and five
    derived tables under ``out_dir``, and return one row per written table:
    table_name, rows, columns.

    Fails naming the table and column when a column the job uses is missing.
    Prints the households per spend and frequency tier.
    """
    conformed = {name: load_table(spark, root, name, fmt) for name in RAW_TABLES}
    for name, cols in USED_COLUMNS.items():
        require_columns(conformed[name], name, cols)

    written: dict[str, DataFrame] = {}
    for name in RAW_TABLES:
        written[processed_name(name)] = _write(spark, conformed[name], out_dir,
                                               processed_name(name))

    lines = written[processed_name("transaction_data")]
    demo = written[processed_name("hh_demographic")]
    product = written[processed_name("product")]
    redemptions = written[processed_name("coupon_redempt")]

    written["basket_fact"] = _write(spark, baskets.basket_fact(lines), out_dir, "basket_fact")
    features = _write(spark, households.customer_features(lines, demo, redemptions),
                      out_dir, "customer_features")
    written["customer_features"] = features
    written["segment_profile"] = _write(
        spark, households.segment_profile(features, demo), out_dir, "segment_profile")
    tiers = features.select("household_id", "segment")
    written["product_segment_performance"] = _write(
        spark, products.department_segment_sales(lines, tiers, product), out_dir,
        "product_segment_performance")
    written["top_products_by_segment"] = _write(
        spark, products.product_segment_sales(lines, tiers), out_dir,
        "top_products_by_segment")

    for row in segments.segment_counts(features).collect():
        print(f"{row['kind']} {row['label']}: {row['households']} households")

    shapes = [(name, df.count(), len(df.columns)) for name, df in written.items()]
    return spark.createDataFrame(shapes, "table_name string, rows bigint, columns int")


def process_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`process_datasets` into a fresh run folder under the work folder."""
    return process_datasets(spark, root, new_run_dir(spark, "process_datasets"))


def read_processed(spark: SparkSession, name: str, primary: str, fallback: str) -> DataFrame:
    """A processed table from ``<primary>/<name>``, else ``<fallback>/<name>``;
    fails only when both are missing."""
    return read_with_fallback(spark, [os.path.join(primary, name), os.path.join(fallback, name)])


def processed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The purchase lines under ``root``: the processed table if it is there, else the raw
    one with its headers conformed."""
    name = "transaction_data"
    return conform(read_with_fallback(spark, [os.path.join(root, processed_name(name)),
                                              table_path(root, name)]))


def validate_delivery(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check the eight raw tables against each other and set bad rows aside.

    Every row is written once, under ``<table>/status=<status>`` in ``out_dir`` (else a new
    run folder), so the clean rows of a table stand in a folder of their own and each
    rejected row beside its reason. Returns table_name, status and rows.
    """
    out_dir = out_dir or new_run_dir(spark, "validate_delivery")
    raw = {name: read_raw(spark, root, name) for name in RAW_TABLES}
    counts = []
    for name, table in raw.items():
        path = os.path.join(out_dir, name)
        coupons = raw["coupon"] if name == "coupon_redempt" else None
        rows = validation.row_status(table, raw["product"], raw["campaign_desc"], coupons)
        clean = F.col("status") == validation.CLEAN
        # Clean rows have a write of their own, as a write to several folders sorts its rows.
        rows.where(clean).drop("status").write.parquet(os.path.join(path, f"status={validation.CLEAN}"))
        rows.where(~clean).write.mode("append").partitionBy("status").parquet(path)
        counts.append(spark.read.schema(f"{table.columns[0]} string, status string").parquet(path)
                      .groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "status", "rows"))
    return quality.union_all(counts)


def write_with_totals(df: DataFrame, path: str, table: str) -> list[tuple]:
    """Write ``df`` as CSV under ``path`` and return its control totals, one tuple per
    column, taken from the rows while they are written."""
    seen = Observation()
    write_table(df.observe(seen, *quality.total_columns(df)), path, fmt="csv")
    return quality.total_rows(table, df.columns, seen.get)


def process_csv_delivery(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The processing job from CSV files to CSV files, with control totals.

    Reads ``<table>.csv`` under ``root``, writes the thirteen tables of
    :func:`process_datasets` as CSV folders under ``out_dir`` and returns per table and
    column: rows, missing values, the sum of a numeric column and the characters of a
    text column. The totals are written too, as ``control_totals``, so that the
    receiver can hold :func:`quality.control_totals` of the files against them.

    Each raw file is parsed once, into Parquet tables of a run folder, and the CSV
    files are written from those.
    """
    tables = new_run_dir(spark, "process_csv_delivery")
    process_datasets(spark, root, tables, fmt="csv")
    totals = []
    for name in (*map(processed_name, RAW_TABLES), *DERIVED_TABLES):
        totals += write_with_totals(spark.read.parquet(os.path.join(tables, name)),
                                    os.path.join(out_dir, name), name)
    result = spark.createDataFrame(totals, quality.TOTALS_SCHEMA)
    write_table(result, os.path.join(out_dir, "control_totals"), fmt="csv")
    return result

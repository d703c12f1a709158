"""The eight raw retail tables: declared types, loading and conforming.

Tables are read lazily; nothing is scanned until an action runs, so Catalyst can
prune columns and push filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from basketlens.functions.naming import conform_keys, normalize_columns
from basketlens.sources.files import read_csv_typed


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])

# Declared types of the raw tables, with the raw header names the source uses.
_MONEY = DecimalType(18, 2)
RAW_SCHEMAS: dict[str, StructType] = {
    "transaction_data": _struct(
        ("household_key", LongType()), ("basket_id", LongType()), ("day", IntegerType()),
        ("product_id", LongType()), ("quantity", LongType()), ("sales_value", _MONEY),
        ("store_id", LongType()), ("retail_disc", _MONEY), ("trans_time", IntegerType()),
        ("week_no", IntegerType()), ("coupon_disc", _MONEY), ("coupon_match_disc", _MONEY),
        ("trans_ts", TimestampNTZType())),
    "hh_demographic": _struct(
        ("household_key", LongType()), ("age_desc", StringType()),
        ("marital_status_code", StringType()), ("income_desc", StringType()),
        ("homeowner_desc", StringType()), ("hh_comp_desc", StringType()),
        ("household_size_desc", StringType()), ("kid_category_desc", StringType())),
    "product": _struct(
        ("product_id", LongType()), ("manufacturer", LongType()), ("department", StringType()),
        ("brand", StringType()), ("commodity_desc", StringType()),
        ("sub_commodity_desc", StringType()), ("curr_size_of_product", StringType())),
    "coupon_redempt": _struct(
        ("household_key", LongType()), ("day", IntegerType()), ("coupon_upc", LongType()),
        ("campaign", LongType())),
    "campaign_table": _struct(
        ("household_key", LongType()), ("description", StringType()), ("campaign", LongType())),
    "campaign_desc": _struct(
        ("campaign", LongType()), ("description", StringType()), ("start_day", IntegerType()),
        ("end_day", IntegerType())),
    "coupon": _struct(
        ("coupon_upc", LongType()), ("product_id", LongType()), ("campaign", LongType())),
    "causal_data": _struct(
        ("product_id", LongType()), ("store_id", LongType()), ("week_no", IntegerType()),
        ("display", StringType()), ("mailer", StringType())),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The demographic attributes, in the order they follow the household features.
DEMOGRAPHIC_COLUMNS: tuple[str, ...] = (
    "age_desc", "marital_status_code", "income_desc", "homeowner_desc",
    "hh_comp_desc", "household_size_desc", "kid_category_desc")


def raw_schema(name: str) -> StructType:
    """The declared raw schema of a table."""
    return RAW_SCHEMAS[name]


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a raw table under ``root``."""
    return os.path.join(root, f"{name}.{fmt}")


def enforce_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the declared columns that are there to their declared types; keep others as read."""
    casts = {f.name: F.col(f.name).cast(f.dataType) for f in schema.fields
             if f.name in df.columns and df.schema[f.name].dataType != f.dataType}
    return df.withColumns(casts) if casts else df


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with normalised headers and its declared types.

    A column that is missing is left out; jobs name those they need.
    """
    path = table_path(root, name, fmt)
    schema = raw_schema(name)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = read_csv_typed(spark, path, schema)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return enforce_types(normalize_columns(df), schema)


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table and conform its key names."""
    return conform_keys(read_raw(spark, root, name, fmt))


def require_columns(df: DataFrame, table: str, columns) -> None:
    """Fail naming the table and column if a column the job uses is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} lacks column(s) {missing} that the job uses")

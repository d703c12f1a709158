"""Data-quality profiles: missing values, key uniqueness and control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType, StringType


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column: NULLs (and NaN in floating columns) and total rows,
    from a single aggregate over the table."""
    cols = list(df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    return agg.select(F.lit(table).alias("table_name"), F.inline(pairs), F.col("_rows").alias("rows"))


def key_uniqueness(df: DataFrame, table: str, key: str) -> DataFrame:
    """Distinct non-NULL keys over all rows; ratio is NULL for an empty table."""
    counts = df.agg(F.count_distinct(key).alias("distinct_keys"), F.count(F.lit(1)).alias("rows"))
    return counts.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                         "distinct_keys", "rows",
                         F.try_divide(F.col("distinct_keys").cast("double"),
                                      F.col("rows").cast("double")).alias("ratio"))


def total_columns(df: DataFrame) -> list[Column]:
    """Aggregates for the control totals of ``df``: its rows, and per column the missing
    values, the sum of a numeric column and the characters of a text column."""
    out = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        out.append(F.count_if(_missing(df, f.name)).alias(f"missing_{i}"))
        if isinstance(f.dataType, NumericType):
            if isinstance(f.dataType, IntegralType):  # exact, and no overflow on ids
                c = c.cast("decimal(20,0)")
            elif isinstance(f.dataType, (DoubleType, FloatType)):
                c = F.when(~F.isnan(c), c)
            out.append(F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(f"total_{i}"))
        elif isinstance(f.dataType, StringType):
            out.append(F.coalesce(F.sum(F.char_length(c)), F.lit(0)).alias(f"characters_{i}"))
    return out


def total_rows(table: str, columns: list[str], got: dict) -> list[tuple]:
    """The values of :func:`total_columns` as one row per column of ``table``."""
    return [(table, c, got["rows"], got[f"missing_{i}"], got.get(f"total_{i}"),
             got.get(f"characters_{i}")) for i, c in enumerate(columns)]


TOTALS_SCHEMA = ("table_name string, column_name string, rows bigint, missing bigint, "
                 "total double, characters bigint")


def control_totals(df: DataFrame, table: str) -> DataFrame:
    """Control totals of ``df``, one row per column, to compare with those of a delivery."""
    got = df.agg(*total_columns(df)).first().asDict()
    return df.sparkSession.createDataFrame(total_rows(table, df.columns, got), TOTALS_SCHEMA)


def union_all(frames) -> DataFrame:
    """Union frames with the same columns by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)

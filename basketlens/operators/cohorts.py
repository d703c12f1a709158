"""Households by the month of their first purchase, and what became of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import materialize

HH = "household_id"


def cohort_retention(lines: DataFrame, ts: str = "trans_ts") -> DataFrame:
    """Per cohort and calendar month up to the table's last one: the cohort's households,
    those that bought in that month, their share and their sales. Months without a
    purchase have a row too.

    Lines are summed to one row per household and month first, which also gives the
    month of the first purchase, so the lines are read once.
    """
    months = (lines.groupBy(HH, F.trunc(ts, "month").alias("month")).agg(F.sum("sales_value").alias("sales"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy(HH))))
    active = materialize(months.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("sales").alias("sales")))
    last = active.agg(F.max("month")).scalar()
    sizes = active.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active").alias("households"))
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))))
    since = F.months_between("month", "cohort").cast("int")
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", since.alias("months_since"), "households",
        F.coalesce("active", F.lit(0)).alias("active_households"),
        (F.coalesce("active", F.lit(0)) / F.col("households")).alias("retention"),
        F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("sales"))

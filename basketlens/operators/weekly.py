"""Weekly sales: per household with a trailing mean, and per product by in-store promotion.

A household's lines are summed before any join, so one that holds a large share of them
reaches the join as one row per week. A product's lines are dealt out by week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import materialize

TRAILING_WEEKS = 4

# Lines and placements that one task sums.
TASK_ROWS = 1_000_000


def household_week_spend(lines: DataFrame) -> DataFrame:
    """Sales per household and week, from its first week to the last week of all lines,
    with the mean of the last four weeks. Weeks without lines count as 0; weeks before
    the household's first are left out of the mean."""
    sums = materialize(lines.groupBy("household_id", "week_no").agg(F.sum("sales_value").alias("sales")))
    latest = sums.agg(F.max("week_no")).first()[0]
    weeks = (sums.groupBy("household_id").agg(F.min("week_no").alias("first_week"))
             .select("household_id", F.explode(
                 F.sequence("first_week", F.lit(latest).cast("int"))).alias("week_no")))
    recent = (Window.partitionBy("household_id").orderBy("week_no")
              .rowsBetween(1 - TRAILING_WEEKS, Window.currentRow))
    sales = F.coalesce(F.col("sales").cast("double"), F.lit(0.0))
    return (weeks.join(sums, ["household_id", "week_no"], "left")
            .select("household_id", "week_no", sales.alias("sales"))
            .withColumn("trailing_mean", F.avg("sales").over(recent)))


def display_mailer_effect(lines: DataFrame, placements: DataFrame) -> DataFrame:
    """Sales and stores per product and week, with and without a display or mailer
    placement in the store that week. A missing code or '0' means no placement; lines
    without a product are left out.

    Lines and placements of a product and week go to one task, where they are summed
    without a join. The number of tasks follows the rows, so a task's memory does not."""
    key = ["product_id", "store_id", "week_no"]
    placed = lambda code: F.coalesce(F.col(code), F.lit("0")) != "0"
    sold = lines.where("product_id is not null").select(*key, "sales_value", F.lit(False).alias("placed"))
    promoted = (placements.where(placed("display") | placed("mailer")).dropna(subset=key)
                .select(*key, F.lit(None).cast(lines.schema["sales_value"].dataType).alias("sales_value"),
                        F.lit(True).alias("placed")))
    rows = sold.unionByName(promoted)
    in_store = (rows.repartition(rows.count() // TASK_ROWS + 1, "product_id", "week_no").groupBy(*key)
                .agg(F.sum("sales_value").alias("sales"), F.bool_or("placed").alias("promoted"),
                     F.bool_and("placed").alias("unsold"))
                .where(~F.col("unsold")))
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("sales"))).cast("double"), F.lit(0.0))
    with_it, without = F.col("promoted"), ~F.col("promoted")
    return in_store.groupBy("product_id", "week_no").agg(
        total(with_it).alias("promoted_sales"), F.count_if(with_it).alias("promoted_stores"),
        total(without).alias("other_sales"), F.count_if(without).alias("other_stores"))

"""Exact, linearly interpolated quantiles per group without one-task groups.

Equal values are counted first, within each task and then over all, so a value that
most rows share is one row from there on. The counted values are range-partitioned and
sorted by (group, value); the counts per partition give every partition its offset
within its group, and only the partitions holding a target rank are searched. No group
is ever gathered into one task, and only the small offset table is broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import materialize


def _targets(sizes: DataFrame, group: list[str], quantiles) -> DataFrame:
    """Per group and quantile: the 1-based ranks bracketing h = q * (n - 1) and
    the interpolation weight."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    t = sizes.select(*group, "n", F.posexplode(qs).alias("qi", "q"))
    h = F.col("q") * (F.col("n") - 1)
    return t.select(*group, "n", "qi", "q",
                    (F.floor(h) + 1).cast("bigint").alias("lo_rank"),
                    (F.ceil(h) + 1).cast("bigint").alias("hi_rank"),
                    (h - F.floor(h)).alias("frac"))


def exact_quantiles(df: DataFrame, group: list[str], value: str, quantiles,
                    partitions: int | None = None) -> DataFrame:
    """One row per group and quantile index: columns group..., qi, q, n, value.

    ``df`` holds the group columns and a numeric ``value``; NULL values are dropped.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
               .groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_k")))
    parts = materialize(counted.repartitionByRange(partitions, *group, "_v")
                        .sortWithinPartitions(*group, "_v")
                        .withColumn("_pid", F.spark_partition_id()))
    counts = parts.groupBy(*group, "_pid").agg(F.sum("_k").alias("_c"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.select(*group, "_pid", "_c",
                          F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    sizes = counts.groupBy(*group).agg(F.sum("_c").alias("n"))
    targets = _targets(sizes, group, quantiles)
    ranks = (targets.select(*group, "qi", F.col("lo_rank").alias("rank"))
             .unionByName(targets.select(*group, "qi", F.col("hi_rank").alias("rank")))
             .distinct())
    # Which partition holds each target rank, and the rank inside that partition.
    located = (ranks.join(spans, list(group), "inner")
               .where((F.col("rank") > F.col("_off")) & (F.col("rank") <= F.col("_off") + F.col("_c")))
               .select(*group, "_pid", "rank", (F.col("rank") - F.col("_off")).alias("_local")))
    wanted = F.broadcast(located.select(*group, "_pid").distinct())
    running = Window.partitionBy(*group, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    at = F.broadcast(located.withColumnRenamed("_pid", "_part"))
    on = [F.col(f"v.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group] + [
        F.expr("v._pid = r._part AND r._local > v._upto - v._k AND r._local <= v._upto")]
    picked = (parts.join(wanted, [*group, "_pid"], "left_semi")
              .withColumn("_upto", F.sum("_k").over(running)).alias("v")
              .join(at.alias("r"), reduce(and_, on))
              .select(*[F.col(f"v.{g}").alias(g) for g in group], "rank", "_v"))
    lo = picked.select(*group, F.col("rank").alias("lo_rank"), F.col("_v").alias("_lo"))
    hi = picked.select(*group, F.col("rank").alias("hi_rank"), F.col("_v").alias("_hi"))
    out = (targets.join(lo, [*group, "lo_rank"], "inner").join(hi, [*group, "hi_rank"], "inner"))
    return out.select(*group, "qi", "q", "n",
                      (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("frac")).alias("value"))


def quantile_columns(df: DataFrame, group: list[str], value: str, quantiles,
                     names, partitions: int | None = None) -> DataFrame:
    """:func:`exact_quantiles` pivoted to one row per group with one column per name."""
    q = exact_quantiles(df, group, value, quantiles, partitions)
    return q.groupBy(*group).agg(*[F.max(F.when(F.col("qi") == i, F.col("value"))).alias(n)
                                   for i, n in enumerate(names)])

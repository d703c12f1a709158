"""Tier summaries: households per tier, frequency edges, income by tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.tiers import (FREQUENCY_LABELS, SPEND_LABELS, frequency_edges,
                                       tier_from_edges)


def label_counts(df: DataFrame, column: str, labels, kind: str | None = None) -> DataFrame:
    """Rows per label of ``column`` in label order, 0 for an unused label.

    One aggregate with a conditional count per label, unpivoted; NULLs are not
    counted. Columns: [kind,] label, households.
    """
    counts = df.agg(*[F.count_if(F.col(column) == lab).alias(f"_n{i}")
                      for i, lab in enumerate(labels)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("_order"), F.lit(lab).alias("label"),
                              F.col(f"_n{i}").alias("households"))
                     for i, lab in enumerate(labels)])
    out = counts.select(F.inline(rows))
    if kind is not None:
        out = out.withColumn("kind", F.lit(kind))
    return out


def segment_counts(features: DataFrame) -> DataFrame:
    """Households per spend tier and per frequency tier (0 for unused tiers)."""
    spend = label_counts(features, "segment", SPEND_LABELS, "segment")
    freq = label_counts(features, "frequency_segment", FREQUENCY_LABELS, "frequency_segment")
    return spend.unionByName(freq).select("kind", "label", "households")


def frequency_tier_edges(summary: DataFrame) -> DataFrame:
    """The quartile edges of basket_count and households per frequency tier.

    ``summary`` has one row per household with ``basket_count``.
    """
    edges = frequency_edges(summary, "basket_count")
    tiered = summary.select(tier_from_edges(F.col("basket_count"), edges).alias("tier"))
    counts = tiered.agg(*[F.count_if(F.col("tier") == lab).alias(f"_n{i}")
                          for i, lab in enumerate(FREQUENCY_LABELS)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("tier_order"),
                              F.lit(lab).alias("frequency_segment"),
                              edges[i].alias("lower_edge"), edges[i + 1].alias("upper_edge"),
                              F.col(f"_n{i}").alias("households"))
                     for i, lab in enumerate(FREQUENCY_LABELS)])
    return counts.select(F.inline(rows))


def category_by_group(df: DataFrame, attribute: str, group: str,
                      value_name: str | None = None, total_name: str = "value_total") -> DataFrame:
    """Rows per (attribute value, group) with at least one row, NULLs left out,
    plus the value's count over all groups for ordering values commonest first."""
    value_name = value_name or attribute
    counted = (df.where(F.col(attribute).isNotNull() & F.col(group).isNotNull())
               .groupBy(attribute, group).agg(F.count(F.lit(1)).alias("households")))
    w = Window.partitionBy(attribute)
    return (counted.withColumn(total_name, F.sum("households").over(w))
            .withColumnRenamed(attribute, value_name))


def income_segment_breakdown(profile: DataFrame) -> DataFrame:
    """Households with demographics per income band and spend tier."""
    return (category_by_group(profile, "income_desc", "segment", total_name="income_total")
            .select("income_desc", "segment", "households", "income_total"))

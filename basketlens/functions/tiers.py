"""Spend tiers, frequency tiers and their combined label.

Spend tiers are fixed right-closed money bands. Frequency tiers are quartile bins
of a household's basket count whose edges are learned from all households; the
edges are one small aggregate, run once, whose five numbers every row then reads
as literals, so nothing is cross joined and the aggregate is not re-run per use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spend tier edges (money) and labels: (0, 1000], (1000, 2500], (2500, 5000], above.
SPEND_EDGES: tuple[float, ...] = (0, 1000, 2500, 5000)
SPEND_LABELS: tuple[str, ...] = ("Low", "Avg", "High", "VIP")

# Frequency tier quantiles and labels.
FREQUENCY_QUANTILES: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0)
FREQUENCY_LABELS: tuple[str, ...] = ("Rare", "Occasional", "Frequent", "Very Frequent")

# Separator of the combined label and the text a missing tier prints as.
OVERALL_SEPARATOR = " - "
MISSING_TIER_TEXT = "nan"


def spend_segment(total: Column, edges=SPEND_EDGES, labels=SPEND_LABELS) -> Column:
    """Right-closed money bands: labels[i] for edges[i] < total <= edges[i+1],
    the last label above the last edge; NULL at or below the first edge."""
    if len(labels) != len(edges):
        raise ValueError("need one label per lower edge")
    expr = None
    for i, label in enumerate(labels):
        cond = total > F.lit(edges[i])
        if i + 1 < len(edges):
            cond = cond & (total <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def quantile_edges(df: DataFrame, column: str, quantiles=FREQUENCY_QUANTILES) -> DataFrame:
    """One row, one array column ``edges``: the exact, linearly interpolated
    quantiles of ``column`` over all rows of ``df``."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return df.select(F.percentile(F.col(column).cast("double"), qs).alias("edges"))


def frequency_edges(df: DataFrame, column: str = "basket_count",
                    quantiles=FREQUENCY_QUANTILES) -> list[Column]:
    """The quantile edges of ``column`` over all rows of ``df`` as literal columns
    (NULL when ``df`` is empty). The aggregate runs once; its result is a fixed
    handful of numbers, so only they reach the Spark driver."""
    values = quantile_edges(df, column, quantiles).first()["edges"]
    if values is None:
        values = [None] * len(quantiles)
    return [F.lit(v).cast("double") for v in values]


def tier_from_edges(value: Column, edges: Column, labels=FREQUENCY_LABELS) -> Column:
    """Label of the first bin that contains ``value``.

    Bin 0 is [e0, e1]; bin i is (e_i, e_{i+1}]. Where edges repeat, a value goes to
    the lowest bin containing it. Values outside [e0, e_last] or NULL get NULL.
    """
    v = value.cast("double")
    expr = F.when(v.isNull() | (v < edges[0]), F.lit(None).cast("string"))
    for i, label in enumerate(labels):
        expr = expr.when(v <= edges[i + 1], F.lit(label))
    return expr


def overall_segment(spend: Column, frequency: Column) -> Column:
    """``spend - frequency``, a missing tier printed as 'nan'."""
    return F.concat(F.coalesce(spend, F.lit(MISSING_TIER_TEXT)), F.lit(OVERALL_SEPARATOR),
                    F.coalesce(frequency, F.lit(MISSING_TIER_TEXT)))

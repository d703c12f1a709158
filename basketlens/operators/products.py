"""Product analysis by spend tier: enriched lines, department and product sales,
and the top departments of one tier.

Sales per product or department and tier are summed where the lines are, after the
tiers were sent there. Other sales by tier are aggregated to (household, product) before
any join, so the household-tier join and the product join see one row per pair instead
of one per line. Spark broadcasts the product master if its size allows, and otherwise joins it
by a shuffle that adaptive query execution splits where one product (such as fuel)
holds many lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.tiers import SPEND_LABELS
from basketlens.session import sent_if_small

def departments(products: DataFrame) -> DataFrame:
    """(product_id, department) of the products that have a department."""
    return products.select("product_id", "department").where(F.col("department").isNotNull())


def household_product_sales(lines: DataFrame) -> DataFrame:
    """Exact sales per (household, product) over lines with a product id."""
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("household_id", "product_id")
            .agg(F.sum("sales_value").alias("sales")))


def _product_tier_sums(lines: DataFrame, tiers: DataFrame, labels=SPEND_LABELS) -> DataFrame:
    """Exact sales per product id in one column per tier, NULL where a tier bought none.

    Lines take their tier where they are and are summed there, so that only sums are
    shuffled, unless the households are too many to send to every task."""
    tiers = sent_if_small(tiers.select("household_id", "segment"))
    return (lines.where(F.col("product_id").isNotNull()).select("household_id", "product_id", "sales_value")
            .join(tiers, "household_id", "left").groupBy("product_id")
            .agg(*[F.sum(F.when(F.col("segment") == lab, F.col("sales_value"))).alias(f"_t{i}")
                   for i, lab in enumerate(labels)]))


def _filled(c) -> Column:
    return F.coalesce(c, F.lit(0)).cast("double")


def _unpivot_tiers(df: DataFrame, key: str, labels=SPEND_LABELS) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(lab).alias("segment"), F.col(f"_t{i}").alias("sales_value"))
                      for i, lab in enumerate(labels)])
    return (df.select(key, F.inline(pairs)))


def department_segment_sales(lines: DataFrame, tiers: DataFrame,
                             products: DataFrame, labels=SPEND_LABELS) -> DataFrame:
    """Sales per department and spend tier, with 0 for empty pairs.

    Rows are every non-NULL department found on some line crossed with every
    tier; departments are compared as stored.
    """
    sums = [_filled(F.sum(f"_t{i}")).alias(f"_t{i}") for i in range(len(labels))]
    grouped = (_product_tier_sums(lines, tiers, labels).join(departments(products), "product_id")
               .groupBy("department").agg(*sums))
    return _unpivot_tiers(grouped, "department", labels)


def product_segment_sales(lines: DataFrame, tiers: DataFrame,
                          labels=SPEND_LABELS) -> DataFrame:
    """Sales per product id (also ids absent from the master) and spend tier,
    with 0 for empty pairs; not ranked or cut."""
    sums = _product_tier_sums(lines, tiers, labels)
    return _unpivot_tiers(sums.withColumns({f"_t{i}": _filled(F.col(f"_t{i}")) for i in range(len(labels))}),
                          "product_id", labels)


def top_departments(lines: DataFrame, tiers: DataFrame, products: DataFrame,
                    tier: str = "VIP", k: int = 10) -> DataFrame:
    """The ``k`` departments with the most sales from households of ``tier``.

    Ties at the cut go to the smaller department in code-point order; rank 1 is
    the largest. The tier filter reaches the household table before the join.
    """
    chosen = tiers.where(F.col("segment") == tier).select("household_id")
    dept = departments(products)
    sums = (household_product_sales(lines).join(chosen, "household_id", "inner")
            .join(dept, "product_id", "inner")
            .groupBy("department").agg(F.sum("sales").alias("sales")))
    order = [F.col("sales").desc(), F.col("department").asc()]
    top = sums.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "department", F.col("sales").cast("double").alias("sales_value"))


def enriched_lines(lines: DataFrame, tiers: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with its household's spend tier and its product's attributes.

    One output row per line; product columns are NULL for a NULL or unknown
    product id. The household join is a shuffle join that adaptive execution
    splits for a household with many lines.
    """
    prod_cols = [c for c in products.columns if c != "product_id"]
    out = (lines.join(tiers.select("household_id", "segment"), "household_id", "left")
           .join(products, "product_id", "left"))
    return out.select(*lines.columns, "segment", *prod_cols)


def department_coupon_sales(lines: DataFrame, tiers: DataFrame,
                            products: DataFrame, labels=SPEND_LABELS) -> DataFrame:
    """Per department and spend tier, sales of lines bought with a coupon discount
    (``coupon_disc`` not 0) beside sales of the other lines, and the coupon share.

    Rows are every non-NULL department found on some line crossed with every
    tier, with 0 for empty pairs; the share is NULL where the pair has no sales.
    Lines are summed to (household, product) first, so both joins see one row
    per pair.
    """
    with_coupon = F.coalesce(F.col("coupon_disc"), F.lit(0)) != 0
    hp = (lines.where(F.col("product_id").isNotNull())
          .groupBy("household_id", "product_id")
          .agg(F.sum(F.when(with_coupon, F.col("sales_value"))).alias("coupon"),
               F.sum(F.when(~with_coupon, F.col("sales_value"))).alias("other"))
          .join(tiers, "household_id", "left"))
    dept = departments(products)
    sums = hp.join(dept, "product_id", "inner").groupBy("department").agg(*[
        F.coalesce(F.sum(F.when(F.col("segment") == lab, F.col(side))), F.lit(0))
        .cast("double").alias(f"_{side}{i}")
        for i, lab in enumerate(labels) for side in ("coupon", "other")])
    pairs = F.array(*[F.struct(F.lit(lab).alias("segment"),
                               F.col(f"_coupon{i}").alias("coupon_sales"),
                               F.col(f"_other{i}").alias("other_sales"))
                      for i, lab in enumerate(labels)])
    out = sums.select("department", F.inline(pairs))
    total = F.col("coupon_sales") + F.col("other_sales")
    return out.withColumn("coupon_share",
                          F.when(total != 0, F.col("coupon_sales") / total))

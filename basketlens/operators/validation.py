"""Checks of delivered tables against each other, row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens import session

CLEAN = "clean"
REPEATED = "repeated"

# Copies of a row that one task writes.
COPIES = 1_000_000


def _known(df: DataFrame, keys: list[str], master: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``, true where ``master`` has a row with the same keys, else NULL."""
    return df.join(session.sent_if_small(master.select(*keys).distinct().withColumn(flag, F.lit(True))), keys, "left")


def _counted(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` with the number of their ``_copies``.

    Only rows whose hash occurs again are shuffled and compared in full, unless these are
    too many to tell every task."""
    columns = df.columns
    count = F.count(F.lit(1)).alias("_copies")
    marked = df.withColumn("_mark", F.xxhash64(*columns))
    again = session.materialize(marked.groupBy("_mark").agg(count).where("_copies > 1").select("_mark"))
    if again.count() > session.SENT_ROWS:
        return df.groupBy(*columns).agg(count)
    alone, alike = (marked.join(F.broadcast(again), "_mark", how).select(*columns) for how in ("left_anti", "left_semi"))
    return alone.withColumn("_copies", F.lit(1).cast("long")).unionByName(alike.groupBy(*columns).agg(count))


def _copies(counted: DataFrame, columns: list[str]) -> DataFrame:
    """The repeats of each row, all but one. A row with very many is spread over tasks."""
    more = F.col("_copies") - 1
    blocks = (counted.where(more > 0)
              .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((more - 1) / COPIES))))
              .repartition("_block", columns[0]))
    here = F.least(F.lit(COPIES), more - F.col("_block") * COPIES).cast("int")
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), here))).select(*columns)


def row_status(df: DataFrame, products: DataFrame, campaigns: DataFrame,
               coupons: DataFrame | None = None) -> DataFrame:
    """Every row of ``df`` with its ``status``, the first that fits: ``repeated`` for all but
    one of several equal rows, ``no product`` and ``no campaign`` for an id that is missing
    or not in the master table, ``no coupon`` if ``coupons`` are given and none has the
    row's coupon and campaign, else ``clean``."""
    columns = df.columns
    counted = _counted(df)
    checked = counted
    reasons: list[tuple[Column, str]] = []
    for keys, master, reason in ((["product_id"], products, "no product"), (["campaign"], campaigns, "no campaign"),
                                 (["coupon_upc", "campaign"], coupons, "no coupon")):
        if master is not None and set(keys) <= set(columns):
            flag = f"_{reason}"
            checked = _known(checked, keys, master, flag)
            reasons.append((F.col(f"`{flag}`").isNull(), reason))
    status = F.coalesce(*[F.when(absent, F.lit(reason)) for absent, reason in reasons], F.lit(CLEAN))
    return (checked.select(*columns, status.alias("status"))
            .unionByName(_copies(counted, columns).withColumn("status", F.lit(REPEATED))))

"""Calendar RFM: recency, frequency and spend from purchase timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.households import distinct_demographics
from basketlens.sources.tables import DEMOGRAPHIC_COLUMNS

HH = "household_id"

# Output columns of the calendar feature table, in order.
CALENDAR_FEATURE_COLUMNS: tuple[str, ...] = (
    ("household_id", "frequency", "monetary", "recency") + DEMOGRAPHIC_COLUMNS + ("coupon_uses",))


def calendar_rfm(transactions: DataFrame, redemptions: DataFrame, ts: str = "trans_ts",
                 transaction_id: str = "basket_id", amount: str = "sales_value",
                 coupon: str = "coupon_upc") -> DataFrame:
    """One row per household: frequency (distinct transactions), monetary (spend),
    recency in whole days (rounded down) from its last timestamp to one day after the
    table's last timestamp, so at least 1, and coupon_uses (distinct coupons)."""
    per_txn = (transactions.groupBy(HH, transaction_id)
               .agg(F.sum(amount).alias("_amt"), F.max(ts).alias("_last")))
    hh = per_txn.groupBy(HH).agg(F.count(F.lit(1)).alias("frequency"),
                                 F.sum("_amt").cast("double").alias("monetary"),
                                 F.max("_last").alias("_last"))
    latest = transactions.select(F.max(ts)).scalar()
    recency = F.timestamp_diff("DAY", F.col("_last"), latest + F.expr("INTERVAL 1 DAY"))
    coupons = (redemptions.where(F.col(coupon).isNotNull()).select(HH, coupon).distinct()
               .groupBy(HH)
               .agg(F.count(F.lit(1)).alias("_coupons")))
    return (hh.join(coupons, HH, "left")
            .select(HH, "frequency", "monetary", recency.cast("bigint").alias("recency"),
                    F.coalesce(F.col("_coupons"), F.lit(0)).cast("bigint").alias("coupon_uses")))


def calendar_rfm_features(transactions: DataFrame, demographics: DataFrame,
                          redemptions: DataFrame, **names: str) -> DataFrame:
    """:func:`calendar_rfm` beside the demographics of the household; ``names`` are its
    column names."""
    return (calendar_rfm(transactions, redemptions, **names)
            .join(distinct_demographics(demographics), HH, "left")
            .select(*CALENDAR_FEATURE_COLUMNS))

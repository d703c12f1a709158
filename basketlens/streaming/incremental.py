"""Incremental household tables kept up to date from purchase lines read as streams.

Two file streams read the line table:

1. for the basket table, each micro-batch is summed to one row per (household, basket,
   day) and appended; readers add up these partial sums;
2. for the household table, Spark's streaming state keeps the running sums of every
   household and the baskets seen so far, so distinct baskets stay exact. Each
   micro-batch writes all households as they now stand, and readers take the last batch
   alone, whatever came before it.

The customer features are refreshed from the household table, redemption counts and
demographics. Every row may change, because recency follows the latest day and frequency
tiers follow quartiles over all households, so a refresh that changes anything writes
the merged table as a new version.

Redemptions and demographics are kept by their own streams; redemption counts are
added up and the latest demographics of a household hold. The stream checkpoints
record which files were read and keep the state, and a replayed batch counts once, so a
restart after a stop at any point neither loses a line nor counts one twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType)

from basketlens.functions.naming import conform
from basketlens.operators.baskets import BASKET_FACT_COLUMNS, BASKET_KEYS
from basketlens.operators.households import CUSTOMER_FEATURE_COLUMNS, features_from_summary
from basketlens.sources.tables import DEMOGRAPHIC_COLUMNS, raw_schema
from basketlens.streaming.keyed_table import KeyedTable

HH = "household_id"
_SUM = DecimalType(38, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Basket table: basket_fact keys and sums kept exact.
BASKET_SCHEMA = _schema(
    (HH, LongType()), ("basket_id", LongType()), ("day", IntegerType()),
    ("n_items", LongType()), ("qty", LongType()), ("sales", _SUM), ("retail_disc", _SUM),
    ("coupon_disc", _SUM), ("coupon_match_disc", _SUM))

HOUSEHOLD_SCHEMA = _schema(
    (HH, LongType()), ("total_sales_dec", _SUM), ("basket_count", LongType()),
    ("last_day", IntegerType()), ("retail_disc_dec", _SUM), ("coupon_disc_dec", _SUM),
    ("quantity", LongType()))

COUPON_SCHEMA = _schema((HH, LongType()), ("total_coupons_redeemed", LongType()))
DEMOGRAPHIC_SCHEMA = _schema((HH, LongType()), *[(c, StringType()) for c in DEMOGRAPHIC_COLUMNS])


def stream_path(root: str, table: str) -> str:
    """Where a file stream finds a table under ``root``: written as a one-name
    glob so the table may be one file or a folder of files."""
    return os.path.join(root, "{" + f"{table}.parquet" + "}")


def read_stream(spark: SparkSession, path: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A raw table read as a file stream with its declared schema, oldest files
    first, headers conformed."""
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(path))


def partial_baskets(lines: DataFrame) -> DataFrame:
    """One row per (household, basket, day) of a batch of lines: partial sums."""
    return (lines.groupBy(*BASKET_KEYS)
            .agg(F.count("product_id").alias("n_items"),
                 F.sum("quantity").alias("qty"),
                 F.sum("sales_value").alias("sales"),
                 *[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                   for c in ("retail_disc", "coupon_disc", "coupon_match_disc")]))


def household_totals(lines: DataFrame) -> DataFrame:
    """The columns of a household summary as a streaming aggregate over ``lines``. The
    first line of a basket also counts that basket; Spark's state remembers which
    baskets were seen."""
    baskets = (lines.select(HH, "basket_id").dropDuplicates([HH, "basket_id"])
               .select(HH, F.lit(1).alias("new_basket")))
    return (lines.unionByName(baskets, allowMissingColumns=True).groupBy(HH)
            .agg(F.sum("sales_value").alias("total_sales_dec"),
                 F.count("new_basket").alias("basket_count"),
                 F.max("day").alias("last_day"),
                 F.coalesce(F.sum(F.abs("retail_disc")), F.lit(0)).alias("retail_disc_dec"),
                 F.coalesce(F.sum(F.abs("coupon_disc")), F.lit(0)).alias("coupon_disc_dec"),
                 F.sum("quantity").alias("quantity")))


class HouseholdState:
    """The keyed tables of one incremental pipeline under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        table = lambda name, schema, keys: KeyedTable(spark, os.path.join(root, name), schema, keys)
        self.baskets = table("basket_fact", BASKET_SCHEMA, BASKET_KEYS)
        self.households = table("households", HOUSEHOLD_SCHEMA, [HH])
        self.coupons = table("coupon_redemptions", COUPON_SCHEMA, [HH])
        self.demographics = table("demographics", DEMOGRAPHIC_SCHEMA, [HH])
        self.features = table("customer_features", _features_schema(), [HH])

    def checkpoint(self, stream: str) -> str:
        return os.path.join(self.root, "_streams", stream)

    # Batch handlers; each is safe to run again with the same batch id.

    def apply_lines(self, lines: DataFrame, batch_id: int) -> None:
        self.baskets.append(batch_id, partial_baskets(lines))

    def apply_redemptions(self, redemptions: DataFrame, batch_id: int) -> None:
        counts = redemptions.groupBy(HH).agg(F.count(F.lit(1)).alias("total_coupons_redeemed"))
        self.coupons.append(batch_id, counts)

    def apply_demographics(self, demographics: DataFrame, batch_id: int) -> None:
        rows = demographics.select(HH, *DEMOGRAPHIC_COLUMNS).dropDuplicates([HH])
        self.demographics.append(batch_id, rows)

    def refresh_features(self) -> None:
        """Merge the customer feature rows that have changed into the written table."""
        # All of these are read several times, and are as small as the number of households.
        summary = self.households.last_batch().persist()
        fresh = features_from_summary(summary, self.coupons.summed(), self.demographics.latest()
                                      ).select(*CUSTOMER_FEATURE_COLUMNS).persist()
        try:
            if not fresh.subtract(self.features.last_batch()).isEmpty():
                last = self.features.last_version()
                self.features.append(0 if last is None else last + 1, fresh)
        finally:
            fresh.unpersist()
            summary.unpersist()

    # Views of the written tables.

    def basket_fact(self) -> DataFrame:
        return self.baskets.summed().select(
            *BASKET_KEYS, "n_items", "qty",
            *[F.col(c).cast("double").alias(c)
              for c in ("sales", "retail_disc", "coupon_disc", "coupon_match_disc")]
        ).select(*BASKET_FACT_COLUMNS)

    def household_spend(self) -> DataFrame:
        return self.households.last_batch().select(
            HH, F.col("total_sales_dec").cast("double").alias("total_sales"),
            "basket_count", "last_day")

    def customer_features(self) -> DataFrame:
        return self.features.last_batch()


def _features_schema() -> StructType:
    types = {HH: LongType(), "basket_count": LongType(), "recency": LongType(),
             "total_coupons_redeemed": LongType()}
    text = {"segment", "frequency_segment", "overall_segment", *DEMOGRAPHIC_COLUMNS}
    from pyspark.sql.types import DoubleType
    return StructType([StructField(c, types.get(c, StringType() if c in text else DoubleType()),
                                   True) for c in CUSTOMER_FEATURE_COLUMNS])


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
               output: str = "append"):
    """Start ``stream`` into ``handler(batch, batch_id)`` with a checkpoint.

    With ``available_now`` it reads what is there in as many batches as the
    source options allow and returns when done; otherwise it returns the running
    query. With the ``output`` mode complete, a batch is the whole result so far.
    """
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def update_baskets(state: HouseholdState, lines_path: str, files_per_batch: int | None = None,
                   available_now: bool = True):
    """Stream the line files at ``lines_path`` into the basket table."""
    stream = read_stream(state.spark, lines_path, "transaction_data", files_per_batch)
    return run_stream(stream, state.apply_lines, state.checkpoint("lines"), available_now)


def update_households(state: HouseholdState, lines_path: str, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Stream the line files at ``lines_path`` into the household table."""
    totals = household_totals(read_stream(state.spark, lines_path, "transaction_data", files_per_batch))
    return run_stream(totals, lambda df, i: state.households.append(i, df),
                      state.checkpoint("households"), available_now, output="complete")


def update_customer_features(state: HouseholdState, lines_path: str, redemptions_path: str,
                             demographics_path: str, files_per_batch: int | None = None) -> None:
    """Bring redemptions, demographics, households and the customer feature table up to
    date with every file now at the three paths."""
    run_stream(read_stream(state.spark, redemptions_path, "coupon_redempt", files_per_batch),
               state.apply_redemptions, state.checkpoint("coupon_redempt"))
    run_stream(read_stream(state.spark, demographics_path, "hh_demographic", files_per_batch),
               state.apply_demographics, state.checkpoint("hh_demographic"))
    update_households(state, lines_path, files_per_batch)
    state.refresh_features()

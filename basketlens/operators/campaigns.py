"""What campaigns achieved among the households they targeted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import materialize


def promoted_sales(lines: DataFrame, targeted: DataFrame, campaigns: DataFrame,
                   coupons: DataFrame) -> DataFrame:
    """Per campaign, sales and coupon discount of the lines it promoted: those of targeted
    households, on its days, with a product that one of its coupons covers.

    A line meets one row per campaign that promotes its product, however many coupons
    do, and is dropped there unless the day fits. What is left is summed per household
    and campaign before the targeted households are looked up.
    """
    promotions = (coupons.select("campaign_id", "product_id").distinct()
                  .join(campaigns.select("campaign_id", "start_day", "end_day"), "campaign_id")
                  .withColumnRenamed("product_id", "promoted_id"))
    fits = ((F.col("product_id") == F.col("promoted_id"))
            & F.col("day").between(F.col("start_day"), F.col("end_day")))
    return (lines.join(promotions, fits)
            .groupBy("household_id", "campaign_id")
            .agg(F.sum("sales_value").alias("sales"), F.sum(F.abs("coupon_disc")).alias("discount"))
            .join(targeted, ["household_id", "campaign_id"], "left_semi")
            .groupBy("campaign_id").agg(F.sum("sales").alias("sales"), F.sum("discount").alias("discount")))


def campaign_performance(lines: DataFrame, campaigns: DataFrame, campaign_links: DataFrame,
                         coupons: DataFrame, redemptions: DataFrame) -> DataFrame:
    """One row per campaign: households targeted and redeeming, redemptions, and sales and
    coupon discount of its products among targeted households while it ran. A campaign
    without targeted households has a NULL redemption rate; other gaps are 0."""
    pair = ["household_id", "campaign_id"]
    targeted = materialize(campaign_links.select(*pair).distinct())
    used = redemptions.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    reached = targeted.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("targeted"))
    redeeming = (targeted.join(used, pair, "left_semi")
                 .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("redeeming")))
    redeemed = used.groupBy("campaign_id").agg(F.sum("n").alias("redemptions"))
    out = campaigns.select("campaign_id", "description")
    for part in (reached, redeeming, redeemed, promoted_sales(lines, targeted, campaigns, coupons)):
        out = out.join(part, "campaign_id", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    money = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return out.select(
        "campaign_id", "description", count("targeted").alias("targeted_households"),
        count("redeeming").alias("redeeming_households"),
        F.try_divide(count("redeeming"), F.col("targeted")).alias("redemption_rate"),
        count("redemptions").alias("redemptions"), money("sales").alias("promoted_sales"),
        money("discount").alias("coupon_discount"))


def incremental_sales(lines: DataFrame, campaigns: DataFrame, campaign_links: DataFrame) -> DataFrame:
    """What each campaign added: how mean spend of its targeted households changed from the
    equally long period before it, less the change among all other households.

    Lines are summed per household and day first. Sums of all households come from one
    row per day, so only targeted households meet their campaigns; the rest is the
    difference. Means are NULL for a group without households and where the two periods
    are not wholly covered by the days of ``lines``.
    """
    daily = materialize(lines.groupBy("household_id", "day").agg(F.sum("sales_value").alias("sales")))
    known = daily.select("household_id").distinct()
    n, first, last = daily.agg(F.countDistinct("household_id"), F.min("day"), F.max("day")).first()
    span = F.col("end_day") - F.col("start_day") + 1
    covered = (span > 0) & (F.col("start_day") - span >= F.lit(first)) & (F.col("end_day") <= F.lit(last))
    periods = (campaigns.select("campaign_id", "start_day", "end_day", (F.col("start_day") - span).alias("from_day"))
               .where(covered))
    during = F.col("day") >= F.col("start_day")
    sums = lambda who: (F.sum(F.when(~during, F.col("sales"))).alias(f"{who}_sum_before"),
                        F.sum(F.when(during, F.col("sales"))).alias(f"{who}_sum_during"))
    every = (periods.withColumn("day", F.explode(F.sequence("from_day", "end_day")))
             .join(daily.groupBy("day").agg(F.sum("sales").alias("sales")), "day")
             .groupBy("campaign_id").agg(*sums("all")))
    targeted = materialize(campaign_links.select("household_id", "campaign_id").distinct()
                           .join(known, "household_id", "left_semi"))
    reached = (targeted.join(periods, "campaign_id").join(daily, "household_id")
               .where(F.col("day").between(F.col("from_day"), F.col("end_day")))
               .groupBy("campaign_id").agg(*sums("targeted")))
    size = targeted.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("size"))
    held = F.coalesce("size", F.lit(0)).cast("bigint")
    amount = lambda c: F.coalesce(F.col(c), F.lit(0))
    mean = lambda total, count: F.when(covered, F.try_divide(total.cast("double"), count))
    means = {}
    for when in ("before", "during"):
        own = amount(f"targeted_sum_{when}")
        means[f"targeted_{when}"] = mean(own, F.col("targeted_households"))
        means[f"control_{when}"] = mean(amount(f"all_sum_{when}") - own, F.col("control_households"))
    change = lambda who: F.col(f"{who}_during") - F.col(f"{who}_before")
    return (campaigns.join(size, "campaign_id", "left").join(every, "campaign_id", "left")
            .join(reached, "campaign_id", "left")
            .withColumns({"targeted_households": held, "control_households": F.lit(n) - held})
            .withColumns(means)
            .select("campaign_id", "targeted_households", "control_households", "targeted_before",
                    "targeted_during", "control_before", "control_during",
                    (F.col("targeted_households") * (change("targeted") - change("control")))
                    .alias("incremental_sales")))

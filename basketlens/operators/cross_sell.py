"""Which kinds of product are bought together, for cross-sell offers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.session import materialize

# The largest matrix of affinities that goes to every task.
BROADCAST_BYTES = 64 << 20

# Households times commodities that a task scores at once.
BLOCK_CELLS = 1 << 21


def basket_contents(lines: DataFrame, products: DataFrame, kind: str = "commodity_desc") -> DataFrame:
    """Distinct basket contents: the sorted array ``kinds`` of what a basket holds, with
    the number of ``baskets`` that hold exactly this.

    A basket is a household and basket id. Repeated lines add nothing, and lines without
    a known kind only keep their basket in the count. A basket of very many lines is
    reduced in every task that reads some of them, so what is left of it is as long as
    its distinct kinds.
    """
    known = products.where(F.col(kind).isNotNull()).select("product_id", F.col(kind).alias("kind"))
    return (lines.select("household_id", "basket_id", "product_id")
            .join(known, "product_id", "left")
            .groupBy("household_id", "basket_id")
            .agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
            .groupBy("kinds").agg(F.count(F.lit(1)).alias("baskets")))


def cross_sell_pairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every unordered pair of commodities held together by at least one basket, with
    the baskets that hold both and each, and the lift over chance: above 1, the two are
    bought together more often than if baskets were filled independently.

    Pairs are formed once per distinct basket content and summed in each task before
    the shuffle, so the cost follows the variety of baskets and not their number.
    """
    contents = materialize(basket_contents(lines, products))
    total = contents.agg(F.sum("baskets")).scalar()
    single = materialize(contents.select(F.explode("kinds").alias("kind"), "baskets")
                         .groupBy("kind").agg(F.sum("baskets").alias("n")))
    later = F.expr("slice(kinds, at + 2, size(kinds))")
    pairs = (contents.select("kinds", "baskets", F.posexplode("kinds").alias("at", "commodity_a"))
             .select("commodity_a", F.explode(later).alias("commodity_b"), "baskets")
             .groupBy("commodity_a", "commodity_b").agg(F.sum("baskets").alias("baskets")))
    a, b = (single.select(F.col("kind").alias(f"commodity_{x}"), F.col("n").alias(f"baskets_{x}"))
            for x in "ab")
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b") / total
    return (pairs.join(a, "commodity_a").join(b, "commodity_b")
            .select("commodity_a", "commodity_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets") / expected).alias("lift")))


def cross_sell_offers(lines: DataFrame, products: DataFrame, offers: int = 10) -> DataFrame:
    """For each household the commodities it has never bought that go best with what it buys.

    Two commodities' affinity is the cosine of the baskets that hold them. A commodity's
    score is the sum of its affinities with all that the household has bought, to nine
    decimals; equal scores stand in order of the name.

    Affinities grow with the variety of products, not with sales. Up to a size in bytes
    their matrix goes to every task, which multiplies blocks of households by it. Beyond
    it households and affinities are joined by a shuffle.
    """
    pairs = materialize(cross_sell_pairs(lines, products))
    kinds = materialize(pairs.select(F.explode(F.array("commodity_a", "commodity_b")).alias("kind")).distinct())
    known = products.where("commodity_desc is not null").select("product_id", F.col("commodity_desc").alias("kind"))
    bought = lines.select("household_id", "product_id")
    affinity = F.col("baskets") / F.sqrt(F.col("baskets_a").cast("double") * F.col("baskets_b"))
    pairs = pairs.select("commodity_a", "commodity_b", affinity.alias("affinity"))
    if 8 * kinds.count() ** 2 <= BROADCAST_BYTES:
        return _multiplied_offers(bought, known, pairs, sorted(r.kind for r in kinds.collect()), offers)
    return _joined_offers(bought.join(known, "product_id").select("household_id", "kind").distinct(),
                          known, pairs, offers)


def _multiplied_offers(bought: DataFrame, known: DataFrame, pairs: DataFrame, names: list[str],
                       offers: int) -> DataFrame:
    """Offers by the matrix of the affinities between ``names``, the sorted commodities."""
    spark = bought.sparkSession
    places = F.broadcast(spark.createDataFrame(list(enumerate(names)), "at int, kind string"))
    a, b = (places.select(F.col("kind").alias(f"commodity_{x}"), F.col("at").alias(x)) for x in "ab")
    cells = pairs.join(a, "commodity_a").join(b, "commodity_b").select("a", "b", "affinity").toPandas()
    matrix = np.zeros((len(names), len(names)))
    matrix[cells["a"], cells["b"]] = matrix[cells["b"], cells["a"]] = cells["affinity"]
    shared = spark.sparkContext.broadcast((matrix, names))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        affinities, commodities = shared.value[0], pa.array(shared.value[1], pa.string())
        step = max(1, BLOCK_CELLS // max(1, len(commodities)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                households, held = batch.slice(start, step).columns
                has = np.zeros((len(held), len(commodities)))
                has[held.value_parent_indices(), held.flatten()] = 1
                score = np.round(has @ affinities, 9)
                score[has > 0] = 0
                # The sort is stable, so equal scores stay in order of the name.
                top = np.argsort(-score, axis=1, kind="stable")[:, :offers]
                score = np.take_along_axis(score, top, axis=1)
                row, rank = np.nonzero(score > 0)
                yield pa.RecordBatch.from_arrays(
                    [households.take(pa.array(row)), pa.array(rank + 1, pa.int32()),
                     commodities.take(pa.array(top[row, rank])), pa.array(score[row, rank])],
                    ["household_id", "offer_rank", "commodity", "score"])

    held = (bought.join(known.join(places, "kind").select("product_id", "at"), "product_id")
            .groupBy("household_id").agg(F.collect_set("at").alias("held")))
    kind = bought.schema["household_id"].dataType.simpleString()
    return held.mapInArrow(best, f"household_id {kind}, offer_rank int, commodity string, score double")


def _joined_offers(bought: DataFrame, known: DataFrame, pairs: DataFrame, offers: int) -> DataFrame:
    """Offers where the commodities are too many for a matrix: each household meets every
    commodity related to one that it has ``bought``."""
    one_way = lambda a, b: pairs.select(F.col(a).alias("kind"), F.col(b).alias("commodity"), "affinity")
    # A commodity meets itself without an affinity, which marks it as bought.
    same = known.select("kind", F.col("kind").alias("commodity"), F.lit(None).cast("double").alias("affinity")).distinct()
    related = (one_way("commodity_a", "commodity_b").unionByName(one_way("commodity_b", "commodity_a"))
               .unionByName(same))
    score = F.round(F.sum("affinity"), 9)
    best_first = Window.partitionBy("household_id").orderBy(F.desc("score"), "commodity")
    return (bought.join(related, "kind")
            .groupBy("household_id", "commodity")
            .agg(score.alias("score"), F.bool_or(F.col("affinity").isNull()).alias("has"))
            .where(~F.col("has") & (F.col("score") > 0))
            .withColumn("offer_rank", F.row_number().over(best_first))
            .where(F.col("offer_rank") <= offers)
            .select("household_id", "offer_rank", "commodity", "score"))

"""Euclidean K-Means on the household matrix: fits, scoring, elbow curve and personas.

Fitting is MLlib's distributed K-Means (k-means|| start, Lloyd iterations run as
Spark jobs over the cached point vectors). Only the k centroids ever reach the
Spark driver. Scoring is a column expression: every row computes its squared
distance to each centroid with array functions and keeps the smallest, so the
assignment is one projection with no join, no shuffle and no Python per row.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HH = "household_id"

# Lloyd iterations per fit at most; fits stop earlier once no centroid moves.
MAX_ITER = 300

# Independent K-Means fits (seeded starts, elbow values of k) run at once.
CONCURRENT_FITS = 10

# Convergence tolerance of the elbow fits: the usual relative default of 1e-4,
# on z-scored features where it is also absolute.
ELBOW_TOL = 1e-4

# Point vectors per partition of the cached K-Means input.
POINTS_PER_PARTITION = 200_000

# Persona names in the order they are given, and the cluster mean each one ranks
# highest on; clusters left over get the last name.
PERSONA_RULES: tuple[tuple[str, str], ...] = (
    ("VIP & Loyal", "total_sales"), ("At Risk", "recency"),
    ("Loyal Deal-Seeker", "basket_count"), ("Price Sensitive", "discount_ratio"))
DEFAULT_PERSONA = "New/Exploring"


@dataclass(frozen=True)
class Fit:
    """A K-Means solution: centroids in numbering order, matrix column order, and the
    mean and deviation of each feature that was scaled before the fit."""

    centroids: tuple[tuple[float, ...], ...]
    columns: tuple[str, ...]
    moments: dict[str, tuple[float, float]] = field(default_factory=dict)

    def coordinate(self, j: int, i: int) -> Column:
        return F.lit(float(self.centroids[j][i]))


def point_vectors(matrix: DataFrame, columns, id_col: str = HH) -> DataFrame:
    """(id, features) rows for MLlib, cached so that every fit and every Lloyd iteration
    rereads the same points; the caller unpersists them.

    The points are dealt by id into a number of partitions that follows from their
    count alone and sorted there. MLlib draws its starting centroids per partition, so
    the same households and seed give the same fit on any cluster.
    """
    parts = max(1, math.ceil(matrix.count() / POINTS_PER_PARTITION))
    ordered = matrix.select(id_col, *columns).repartition(parts, id_col).sortWithinPartitions(id_col)
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features",
                                handleInvalid="error")
    return assembler.transform(ordered).select(id_col, "features").persist(StorageLevel.MEMORY_AND_DISK)


def fit_kmeans(points: DataFrame, k: int, seed: int, starts: int = 1,
               max_iter: int = MAX_ITER, tol: float = 0.0) -> list[list[float]]:
    """Centroids of the lowest-cost of ``starts`` fits seeded ``seed, seed+1, ...``.

    Each fit iterates until no centroid moves more than ``tol`` or ``max_iter``;
    with the default 0 the centroids are the means of the points nearest to them.
    """
    def one(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=tol, initMode="k-means||",
                       featuresCol="features", predictionCol="_cluster").fit(points)
        return model.summary.trainingCost, i, [list(map(float, c)) for c in model.clusterCenters()]

    # Lowest cost wins; equal costs go to the earlier start.
    _, _, centroids = min(concurrently(one, range(starts)), key=lambda r: (r[0], r[1]))
    return centroids


def concurrently(fn, items, threads: int = CONCURRENT_FITS) -> list:
    """``[fn(x) for x in items]`` with up to ``threads`` calls at once.

    Each call submits its own Spark jobs; running independent fits side by side
    keeps the cluster busy while one fit's small per-iteration jobs wait on the
    scheduler. Results keep the order of ``items``."""
    items = list(items)
    if len(items) <= 1 or threads <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        return list(pool.map(fn, items))


def ordered_fit(centroids, columns, moments=None) -> Fit:
    """Number centroids by ascending lexicographic order of their coordinates."""
    return Fit(tuple(tuple(c) for c in sorted(centroids)), tuple(columns), moments or {})


def nearest(xs, coordinate, k: int) -> Column:
    """struct<d2, cluster> of the nearest of ``k`` centroids to the point ``xs``
    (a list of double columns); ``coordinate(j, i)`` is coordinate ``i`` of
    centroid ``j`` and may be NULL for a centroid that does not exist. Ties go to
    the lower cluster number; NULL when no centroid exists.

    The distances are unrolled into plain arithmetic so the whole assignment stays
    inside generated code."""
    candidates = []
    for j in range(k):
        d2 = None
        for i, x in enumerate(xs):
            t = F.pow(x - coordinate(j, i), 2)
            d2 = t if d2 is None else d2 + t
        candidates.append(F.when(d2.isNotNull(), F.struct(d2.alias("d2"), F.lit(j).alias("cluster"))))
    return candidates[0] if k == 1 else F.least(*candidates)


def assign(matrix: DataFrame, fit: Fit, keep=(HH,)) -> DataFrame:
    """``keep`` columns plus ``cluster`` and squared distance ``d2`` for every row."""
    best = nearest([F.col(c).cast("double") for c in fit.columns], fit.coordinate,
                   len(fit.centroids))
    return (matrix.withColumn("_best", best)
            .select(*keep, F.col("_best.cluster").cast("int").alias("cluster"),
                    F.col("_best.d2").alias("d2")))


def fit_summary(matrix: DataFrame, fit: Fit) -> DataFrame:
    """One row per centroid: cluster, centroid, households nearest to it and
    their summed squared distances (0 and 0.0 for an empty cluster)."""
    spark = matrix.sparkSession
    cents = spark.createDataFrame(
        [(i, list(c)) for i, c in enumerate(fit.centroids)],
        "cluster INT, centroid ARRAY<DOUBLE>")
    stats = (assign(matrix, fit).groupBy("cluster")
             .agg(F.count(F.lit(1)).alias("households"), F.sum("d2").alias("within_ss")))
    return (cents.join(F.broadcast(stats), "cluster", "left")
            .select("cluster", "centroid",
                    F.coalesce("households", F.lit(0)).cast("bigint").alias("households"),
                    F.coalesce("within_ss", F.lit(0.0)).alias("within_ss"))
            .orderBy("cluster"))


def total_sum_of_squares(matrix: DataFrame, columns) -> Column:
    """Sum over columns of n times the population variance: the one-cluster cost."""
    return sum((F.coalesce(F.var_pop(F.col(c).cast("double")), F.lit(0.0))
                * F.count(F.col(c)) for c in columns), F.lit(0.0))


def nearest_d2(point: Column, centroids) -> Column:
    """Squared distance from ``point`` (an array<double> column) to the nearest of
    ``centroids`` (a list of coordinate lists), as one compact array expression
    whose size grows with k, not with k times the number of columns."""
    cents = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centroids])

    def d2(c: Column) -> Column:
        return F.aggregate(F.zip_with(point, c, lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda acc, x: acc + x)
    return F.array_min(F.transform(cents, d2))


def elbow_curve(matrix: DataFrame, columns, ks=range(1, 11), seed: int = 37,
                tol: float = ELBOW_TOL) -> DataFrame:
    """(k, inertia) per k: the cost of a seeded fit recomputed from its centroids;
    k = 1 is the exact one-cluster cost. The fits only chart the cost against k, so
    they stop once no centroid moves more than ``tol``. All costs come from one
    aggregate, a single pass over the matrix."""
    ks = list(ks)
    fit_ks = [k for k in ks if k != 1]
    points = point_vectors(matrix, columns)
    fitted = dict(zip(fit_ks, concurrently(lambda k: fit_kmeans(points, k, seed, tol=tol),
                                           fit_ks)))
    points.unpersist()
    point = F.array(*[F.col(c).cast("double") for c in columns])
    costs = {k: (total_sum_of_squares(matrix, columns) if k == 1 else
                 F.coalesce(F.sum(nearest_d2(point, ordered_fit(fitted[k], columns).centroids)),
                            F.lit(0.0)))
             for k in ks}
    row = F.array(*[F.struct(F.lit(k).cast("int").alias("k"), costs[k].alias("inertia"))
                    for k in ks])
    return matrix.agg(row.alias("_costs")).select(F.inline("_costs")).orderBy("k")


def centroids_from_rows(matrix: DataFrame, columns, n: int, order: str = HH):
    """``coordinate(j, i)`` over the vectors of the ``n`` lowest ``order`` rows,
    numbered 0.. in that order, NULL for a centroid beyond the rows of ``matrix``.
    The rows come from a distributed top-n; at most ``n`` vectors reach the Spark
    driver and return to every row as literals."""
    firsts = (matrix.orderBy(order).limit(n)
              .select(order, *[F.col(c).cast("double") for c in columns]).collect())
    vectors = [list(r)[1:] for r in sorted(firsts, key=lambda r: r[0])]

    def coordinate(j: int, i: int) -> Column:
        value = vectors[j][i] if j < len(vectors) else None
        return F.lit(value).cast("double")
    return coordinate


def name_clusters(means: DataFrame, rules=PERSONA_RULES, default: str = DEFAULT_PERSONA) -> DataFrame:
    """(cluster, persona): each rule's name goes to the unnamed cluster with the
    highest mean of its metric, ties to the lower cluster; the rest get ``default``.

    ``means`` has one row per cluster (at most k rows), so the greedy choice runs
    as one small aggregate: an array of per-cluster structs walked name by name.
    """
    metrics = [m for _, m in rules]
    rows = means.agg(F.collect_list(F.struct("cluster", *metrics)).alias("rows"))
    named = F.array().cast("array<struct<cluster:int,persona:string>>")
    acc = F.col("rows").alias("rows")
    state = rows.select(acc, named.alias("named"))
    for name, metric in rules:
        taken = F.transform(F.col("named"), lambda x: x["cluster"])
        free = F.filter(F.col("rows"), lambda r: ~F.array_contains(taken, r["cluster"]))
        # Highest mean first, then lowest cluster: minimum of (-mean, cluster).
        keyed = F.transform(free, lambda r: F.struct(
            (-F.coalesce(r[metric].cast("double"), F.lit(float("-inf")))).alias("k"),
            r["cluster"].alias("cluster")))
        pick = F.array_min(keyed)
        state = state.withColumn(
            "named", F.when(pick.isNull(), F.col("named")).otherwise(
                F.array_append(F.col("named"), F.struct(pick["cluster"].cast("int").alias("cluster"),
                                                        F.lit(name).alias("persona")))))
    chosen = state.select(F.explode("named").alias("n")).select("n.cluster", "n.persona")
    return (means.select(F.col("cluster").cast("int").alias("cluster"))
            .join(F.broadcast(chosen), "cluster", "left")
            .select("cluster", F.coalesce("persona", F.lit(default)).alias("persona"))
            .orderBy("cluster"))

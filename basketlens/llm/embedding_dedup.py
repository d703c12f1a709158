"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction with a cap around it; two vectors are compared only if they fall
into the same cap. The directions are the combinations of random codewords for blocks of
the vector, so a vector's caps are listed by combining its best codewords block by block,
without looking at all directions. Candidates are verified in double precision.
"""

from __future__ import annotations

from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import block_cells, cut, map_groups, map_rows, read_table
from basketlens.llm.components import components

SIMILARITY = 0.95
# Caps that hold an average vector, and vectors that fall into an average cap.
CAPS_PER_VECTOR = 24
VECTORS_PER_CAP = 8
# A cap with more vectors than this is compared in pairs of blocks, in separate tasks.
BLOCK = 1500

ROWS = "cap long, id long, weight long, unit binary, caps binary"


class ProductCode:
    """Cap directions made of random unit codewords for each block of the dimensions."""

    def __init__(self, dims: int, n_vectors: int, seed: int = 5, first: int = 0):
        self.first = first  # number of the first cap
        share = min(0.02, VECTORS_PER_CAP / max(n_vectors, 1))
        n_caps = CAPS_PER_VECTOR / share
        self.blocks = 1
        while n_caps ** (1 / self.blocks) > 1024 and self.blocks < dims:
            self.blocks += 1
        self.blocks = min(max(self.blocks, 2), dims)
        self.size = max(2, ceil(n_caps ** (1 / self.blocks)))
        # A unit vector's product with a random direction is close to normal.
        self.least = NormalDist().inv_cdf(1 - share) / sqrt(dims) * sqrt(self.blocks)
        random = np.random.default_rng(seed)
        self.words = []
        for part in np.array_split(np.arange(dims), self.blocks):
            words = random.standard_normal((len(part), self.size))
            if len(part) == 1:  # one dimension has only two directions
                words = np.array([[1.0, -1.0]])
            self.words.append((part, words / np.linalg.norm(words, axis=0)))

    def caps(self, unit: np.ndarray) -> np.ndarray:
        """Numbers of all caps that hold the vector, in order."""
        scores = [unit[part] @ words for part, words in self.words]
        rest = np.cumsum([s.max() for s in scores[::-1]])[::-1]
        # In few dimensions no cap may be that close; then the closest ones count.
        least = min(self.least, 0.95 * rest[0])
        codes, sums = np.zeros(1, np.int64), np.zeros(1)
        for i, s in enumerate(scores):
            ahead = rest[i + 1] if i + 1 < len(scores) else 0.0
            both = sums[:, None] + s[None, :]
            row, word = np.nonzero(both >= least - ahead)
            codes, sums = codes[row] * self.size + word, both[row, word]
        return np.sort(codes) + self.first


def _first_shared(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.intersect1d(left, right, assume_unique=True)[0])


def _links(table: pa.Table):
    """Links within one cap, or across two of its blocks: for each vector the weight of its
    partners and the smallest vector it is connected with here. A pair that shares several
    caps counts only in the first of them."""
    if table.num_rows < 2:
        return
    cap = table.column("cap")[0].as_py()
    crossing = table.column("low")[0].as_py() != table.column("high")[0].as_py()
    ids, weight, block = (table.column(c).to_numpy() for c in ("id", "weight", "block"))
    units = np.stack([np.frombuffer(v.as_py()) for v in table.column("unit")])
    near = np.triu(units @ units.T >= SIMILARITY, 1)
    if crossing:
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    if not len(a):
        return
    caps = [np.frombuffer(v.as_py(), np.int64) for v in table.column("caps")]
    first = np.fromiter((_first_shared(caps[i], caps[j]) == cap for i, j in zip(a, b)), bool, len(a))
    a, b = a[first], b[first]
    total = np.zeros(len(ids), np.int64)
    np.add.at(total, a, weight[b])
    np.add.at(total, b, weight[a])
    label = ids.copy()
    while True:  # the smallest id spreads along the links
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        if (label == before).all():
            break
    for i in np.flatnonzero(total):
        yield int(ids[i]), int(label[i]), int(total[i])


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """One row per vector: its links at cosine ``SIMILARITY`` or more, the smallest vec_id
    reachable by links, and whether it is that vector.

    Equal vectors are compared once and count as linked. Vectors that are null, zero, or hold
    null or non-finite components link with nothing. Each length of vector is searched
    among its own. Other columns are ignored.
    """
    usable = F.coalesce(
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keys = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    rows = vectors.select("vec_id", "embedding", usable.alias("usable"))
    classes = cut(rows.where("usable").select("vec_id", "embedding", *keys).groupBy("h1", "h2")
                  .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"),
                       F.first("embedding").alias("embedding")))
    counts = {r["dims"]: r["count"] for r in  # one row per length
              classes.groupBy(F.size("embedding").alias("dims")).count().collect()}
    # Each length has cap numbers of its own.
    order = {dims: i << 40 for i, dims in enumerate(sorted(counts))}

    def start():
        codes: dict[int, ProductCode] = {}

        def rows_of(ids, weights, embeddings):
            for vec_id, weight, values in zip(ids, weights, embeddings):
                unit = np.array(values, np.float64)
                unit /= np.abs(unit).max()
                unit /= np.linalg.norm(unit)
                dims = len(unit)
                if dims not in codes:
                    codes[dims] = ProductCode(dims, counts[dims], first=order[dims])
                caps = codes[dims].caps(unit)
                for cap in caps.tolist():
                    yield cap, vec_id, weight, unit.tobytes(), caps.tobytes()
        return rows_of

    held = map_rows(classes.select("vec_id", "weight", "embedding"), start, ROWS)
    cells = block_cells(held, "cap", F.lit(1), BLOCK)
    links = cut(map_groups(cells, ["cap", "low", "high"], _links, "a long, b long, links long"))
    found = components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    totals = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    known = cut(classes.select("h1", "h2", "vec_id", "weight").join(totals, "vec_id", "left")
                .join(found, "vec_id", "left")
                .select("h1", "h2", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", *[F.when(F.col("usable"), k).alias(n) for k, n in zip(keys, ("h1", "h2"))])
            .join(known, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links among all rows of the ``embeddings`` table."""
    return near_duplicates(read_table(spark, root, "embeddings"))

"""The prefix trie of conversations: which of them begin alike, how far, and what that saves.

A node stands for the conversations that share their first turns. Every conversation is
cut into blocks of a fixed number of turns, and conversations are grouped by the digests
of their successive blocks. Copies and long common beginnings thus cost one row per
block, not one per turn. Only where different blocks follow the same beginning are their
turns compared one by one, to find the turn at which they part; a block without siblings
needs no such work, as all its turns have the same conversations.

A node is named by its smallest conversation and its depth. Sums over subtrees need no
walk through the trie. A conversation adds to each node on its way what it shares
further on, in one row per block.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import cut, table_maker

# Turns of a block.
BLOCK = 4

# What separates words.
WORD = r"[^\x20\x09-\x0D]+"

# Conversation ids written into one row on the way to a digest.
IDS_PER_ROW = 50_000


class Trie(NamedTuple):
    """``nodes`` has one row per node: ``conv_id`` (its smallest conversation), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of its
    subtree) and ``saved_tokens`` (words of its subtree that a cache of shared beginnings
    need not read again), with a key ``node``. ``ends`` has one row per conversation, with
    the ``node`` where it ends."""

    nodes: DataFrame
    ends: DataFrame


# Aggregates that can run on from an earlier result, with the way to join the two.
SUM = (F.sum, lambda a, b: a + b)
XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def running(df: DataFrame, group: str, order: list[str], values: dict[str, tuple]) -> DataFrame:
    """Add running aggregates within each group: per name, :data:`SUM` or :data:`XOR` and the
    column it runs over.

    Rows are dealt by range, so a long group is spread over many tasks. Only groups that
    reach over a border carry something on, which is at most one per partition.
    """
    parts = cut(df.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()))
    sofar = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parts.groupBy(group, "part").agg(*[f(c).alias(n) for n, ((f, _), c) in values.items()])
               .select(group, "part", F.row_number().over(Window.partitionBy(group).orderBy("part")).alias("nth"),
                       *[f(n).over(earlier).alias(f"{n}_before") for n, ((f, _), _) in values.items()])
               .where("nth > 1").drop("nth"))
    return (parts.withColumns({n: f(c).over(sofar) for n, ((f, _), c) in values.items()})
            .join(F.broadcast(carried), [group, "part"], "left")
            .withColumns({n: join(F.col(n), F.coalesce(f"{n}_before", F.lit(0)))
                          for n, ((_, join), _) in values.items()})
            .drop("part", *[f"{n}_before" for n in values]))


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def conversation_blocks(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per conversation and ``block`` of turns, counted from 0: its ``turns`` as
    digests and word counts, ``words`` up to its end, and keys of the conversation up to
    its start and to its end, ``before`` and ``after``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    light = turns.select(
        "conv_id", "turn", _digest(F.char_length(role).cast("string"), F.lit(":"), role, text).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("w"))
    placed = running(light, "conv_id", ["turn", "digest"], {"place": (SUM, F.lit(1))})
    blocks = (placed.groupBy("conv_id", F.floor((F.col("place") - 1) / block).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "w"))).alias("turns"))
              .withColumn("n", F.aggregate("turns", F.lit(0).cast("bigint"), lambda a, t: a + t["w"])))
    # Each block adds hashes of its place and content, two to be safe from collisions.
    content = F.aggregate("turns", F.lit("").cast("binary"), lambda a, t: _digest(a, t["digest"]))
    blocks = blocks.withColumn("content", content).withColumns(
        {f"h{i}": F.xxhash64(F.lit(i), "block", "content") for i in (1, 2)})
    summed = running(blocks, "conv_id", ["block"], {
        "words": (SUM, F.col("n")), "k1": (XOR, F.col("h1")), "k2": (XOR, F.col("h2"))})
    key = lambda a, b: _digest(a.cast("string"), F.lit(","), b.cast("string"))
    start = [F.col(f"k{i}").bitwiseXOR(F.col(f"h{i}")) for i in (1, 2)]
    return summed.select("conv_id", "block", "turns", "words", key(*start).alias("before"),
                         key(F.col("k1"), F.col("k2")).alias("after"))


# The key of a conversation without turns.
ROOT = hashlib.md5(b"0,0").digest()


def _paths(groups: DataFrame, block: int) -> DataFrame:
    """Add ``path``, the node of each turn of a block. Turns of blocks that follow the
    same beginning are told apart by their digests, those of a lone block by place."""
    lone = (groups.groupBy("before").agg(F.min("after").alias("after"), F.max("after").alias("last"))
            .where(F.col("after") == F.col("last")).select("after", F.lit(True).alias("lone")))
    place = F.sequence(F.lit(1), F.size("turns"))
    by_place = F.transform(place, lambda i: _digest(F.col("before"), i.cast("string")))
    by_turn = F.transform(place, lambda i: F.aggregate(
        F.slice("turns", F.lit(1), i), F.col("before"), lambda a, t: _digest(a, t["digest"])))
    inner = F.when(F.col("lone"), by_place).otherwise(by_turn)
    whole = F.concat(F.slice(inner, F.lit(1), F.size("turns") - 1), F.array("after"))
    return (groups.join(lone, "after", "left")
            .withColumn("path", F.when(F.size("turns") == block, whole).otherwise(inner)))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      block: int = BLOCK) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, missing ones first and ties by a digest of role and
    text, so repeated rows are repeated turns. A missing role or text counts as empty, and
    rows without a conversation are left out. ``conversations`` may name further
    conversations (conv_id), which have no turns and end at the root. Without any
    conversation there are no nodes. Other columns are ignored.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    blocks = cut(conversation_blocks(turns, block))
    groups = cut(_paths(blocks.groupBy("before", "after", "block").agg(
        F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("first"), F.first("turns").alias("turns")), block))

    each = groups.select(
        "before", "lone", "convs", "first", "path", F.posexplode("turns").alias("i", "t")).select(
        F.expr("path[i]").alias("node"), F.when(F.col("i") == 0, F.col("before"))
        .otherwise(F.expr("path[i - 1]")).alias("parent"), F.slice("path", F.lit(1), F.col("i") + 1).alias("path"),
        F.col("t.place").alias("depth"), F.col("t.w").alias("w"), "convs", "first", "lone")
    # Blocks that part somewhere share the nodes up to there.
    same = ["parent", "depth"]
    parted = each.where("lone is null").groupBy("node").agg(
        *[F.first(c).alias(c) for c in (*same, "path", "w")], F.sum("convs").alias("convs"),
        F.min("first").alias("first"))
    columns = ["node", *same, "path", "w", "convs", "first"]
    nodes = each.where("lone").select(*columns).unionByName(parted.select(*columns))
    children = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent", "node")
    nodes = cut(nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({
        "saved": (F.col("convs") - 1) * F.col("w"), "leaf": (F.col("n_children") == 0).cast("bigint")}))

    # Of a conversation's words, those of its first turns belong to nodes of smaller ones.
    own = nodes.groupBy(F.col("first").alias("conv_id")).agg(F.sum("w").alias("own"), F.sum("leaf").alias("leaf"))
    whole = blocks.groupBy("conv_id").agg(F.max("words").alias("all"), F.max("block").alias("last"))
    shared = whole.join(own, "conv_id", "left").select(
        "conv_id", "last", (F.col("all") - F.coalesce("own", F.lit(0))).alias("shared"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"))
    further = (blocks.select("conv_id", "block", "words", "after").join(shared, "conv_id")
               .where(F.col("block") < F.col("last")).groupBy("after")
               .agg(F.sum(F.greatest(F.col("shared") - F.col("words"), F.lit(0))).alias("saved"),
                    F.sum("leaf").alias("leaf")))
    sums = (nodes.select(F.explode("path").alias("node"), "saved", "leaf")
            .unionByName(groups.select("after", "path").join(further, "after")
                         .select(F.explode("path").alias("node"), "saved", "leaf"))
            .groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")))

    ends = (blocks.groupBy("conv_id").agg(F.max_by("after", "block").alias("after"))
            .join(groups.select("after", F.element_at("path", -1).alias("node")), "after").drop("after"))
    if conversations is not None:
        without = (conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
                   .join(blocks.select("conv_id").distinct(), "conv_id", "left_anti"))
        ends = ends.unionByName(without.withColumn("node", F.lit(ROOT)))
    ends = cut(ends)

    result = ("node binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
              "n_children bigint, n_leaves bigint, saved_tokens bigint")
    every = ends.agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n")).first()
    under = nodes.agg(F.count_if(F.col("depth") == 1), F.sum("leaf"), F.sum("saved")).first()
    top = [(ROOT, every["first"], 0, None, every["n"], under[0], under[1] or 1, under[2] or 0)]
    above = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    deeper = nodes.where("depth > 1").join(above, "parent").unionByName(
        nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(every["first"]).cast("bigint")))
    below = deeper.join(sums, "node").withColumnsRenamed({"first": "conv_id", "convs": "n_convs"})
    root = turns.sparkSession.createDataFrame(top if every["n"] else [], result)
    return Trie(root.unionByName(below.select(*root.columns)), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node where conversations end, ``ends_sha256``: the SHA-256 of their ids in
    ascending order, joined by commas.

    Ids are dealt by range and joined in each task, many to a row, so the task that
    digests a node with very many of them reads few rows, one after another.
    """
    lists, digests = "node binary, start bigint, ids string", "node binary, ends_sha256 string"
    list_table, digest_table = table_maker(lists), table_maker(digests)

    def join_ids(batches):
        node, ids, rows = None, [], []
        for batch in batches:
            for n, c in zip(*(column.to_pylist() for column in batch.columns)):
                if ids and (n != node or len(ids) == IDS_PER_ROW):
                    rows.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = n
                ids.append(c)
            yield from list_table(rows).to_batches()
            rows = []
        if ids:
            yield from list_table([(node, ids[0], ",".join(map(str, ids)))]).to_batches()

    ordered = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id")
    joined = ordered.mapInArrow(join_ids, lists)

    def digest(batches):
        node, sha = None, None
        for batch in batches:
            done = []
            for n, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if n == node:
                    sha.update(b",")
                else:
                    if sha:
                        done.append((node, sha.hexdigest()))
                    node, sha = n, hashlib.sha256()
                sha.update(ids.encode())
            yield from digest_table(done).to_batches()
        if sha:
            yield from digest_table([(node, sha.hexdigest())]).to_batches()

    return (joined.repartition("node").sortWithinPartitions("node", "start")
            .mapInArrow(digest, digests))

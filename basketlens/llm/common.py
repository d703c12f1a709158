"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlens.session import checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later
    uses neither repeat its work nor depend on the executors that did it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new Parquet table in the shared folder and read back.
    Smaller than a checkpoint for wide rows, and columns can be read alone."""
    path = os.path.join(checkpoint_dir(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_maker(schema: str) -> Callable[[Iterable[tuple]], pa.Table]:
    """A function for tasks that turns rows into an Arrow table of the given Spark schema."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def make(rows):
        columns = list(zip(*rows)) or [()] * len(arrow)
        return pa.table([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return make


def map_rows(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]],
             schema: str) -> DataFrame:
    """Map ``df`` by Arrow batch. Each task calls ``start()`` once, for what it keeps
    between rows, and gets a function that takes the columns as Python lists and
    returns any number of new rows as tuples."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        rows_of = start()
        for batch in batches:
            columns = list(zip(*rows_of(*(c.to_pylist() for c in batch.columns))))
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, keys: list[str], rows_of: Callable[[pa.Table], Iterable[tuple] | dict],
               schema: str) -> DataFrame:
    """Bring the rows of each key together, sorted, and apply ``rows_of`` to each group;
    it returns rows as tuples or a dict of whole columns.

    A task reads its groups one after another and holds one at a time, so many small
    groups cost little; the caller keeps groups small enough for a task's memory.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def result(parts):
        got = rows_of(pa.Table.from_batches(parts))
        if isinstance(got, dict):  # whole columns
            yield pa.RecordBatch.from_arrays(
                [pa.array(got[f.name], type=f.type) for f in arrow], schema=arrow)
            return
        columns = list(zip(*got))
        if columns:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches):
        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False)
                      for k in keys]
            new = np.zeros(batch.num_rows, bool)
            for v in values:
                new[1:] |= v[1:] != v[:-1]
            starts = np.flatnonzero(new).tolist()
            if held and last != tuple(v[0] for v in values):
                yield from result(held)
                held = []
            at = 0
            for start in starts:
                held.append(batch.slice(at, start - at))
                yield from result(held)
                held, at = [], start
            held.append(batch.slice(at))
            last = tuple(v[-1] for v in values)
        if held:
            yield from result(held)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def block_cells(df: DataFrame, key: str, size: Column, limit: int) -> DataFrame:
    """Split groups for pairwise work: a group whose ``size`` adds up to more than ``limit``
    is dealt into blocks by ``id``, and each pair of blocks becomes a cell of its own.
    Adds ``block``, ``low`` and ``high``; ``(key, low, high)`` names the cell."""
    large = cut(df.groupBy(key).agg(F.sum(size).alias("total")).where(F.col("total") > limit)
                .select(key, F.ceil(F.col("total") / limit).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    return (df.join(large, key, "left")
            .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """Total UTF-8 bytes of a text column; it sizes partitions and buckets."""
    total = df.agg(F.sum(F.octet_length(column)).alias("n")).first()["n"]
    return int(total or 0)

"""Parquet tables of keyed rows that streaming jobs append to, batch by batch.

A micro-batch writes only its own rows, into the partition ``batch=<id>``, and
readers merge the batches by key. The stream's checkpoint keeps the progress: a
batch that was cut off is run again with the same id and the same input, and so
appends the same keys again. Readers take each key once per batch, so a replay
neither loses a row nor counts one twice, and nothing written earlier is deleted.

Readers may see part of a batch while its files are being moved into place, and
after a failure at that point until the stream is restarted.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.sources.files import is_missing_path

BATCH = "batch"


class KeyedTable:
    """Rows of ``schema`` under ``path``, at most one per batch and ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, list(keys)
        self.values = [f.name for f in schema.fields if f.name not in self.keys]

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write the rows of one batch; safe to run again with the same batch."""
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
         .write.mode("append").parquet(os.path.join(self.path, f"{BATCH}={batch_id}")))

    def batches(self) -> DataFrame:
        """The rows as written, with their ``batch``; a replay's rows are repeated."""
        schema = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as err:
            if is_missing_path(err):
                return self.spark.createDataFrame([], schema)
            raise

    def last_version(self) -> int | None:
        """The highest batch id with rows, or None for an empty table."""
        return self.batches().agg(F.max(BATCH)).first()[0]

    def summed(self) -> DataFrame:
        """One row per key: the sums of its values over all batches."""
        # Dealt by key once, which serves both the removal of repeats and the sums.
        return (self.batches().repartition(*self.keys).dropDuplicates([BATCH, *self.keys])
                .groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.values])
                .select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]))

    def last_batch(self) -> DataFrame:
        """The rows of the last batch alone, for tables whose batches are each whole."""
        last = self.last_version()
        return (self.batches().where(F.col(BATCH) == F.lit(last))
                .dropDuplicates(self.keys).select(*self.schema.names))

    def latest(self) -> DataFrame:
        """One row per key: its values in the last batch that holds it."""
        return (self.batches().groupBy(*self.keys)
                .agg(F.max_by(F.struct(*self.values), BATCH).alias("last"))
                .select(*self.keys, "last.*").select(*self.schema.names))

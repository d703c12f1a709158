"""Results stay exact when one household holds a third of all purchase lines.

The line table of the odd tables gets extra copies of one household's lines, as new
baskets, until that household holds about a third of the rows; adaptive execution is
told to treat small partitions as skewed so the skew-join split is exercised. Every
job with reference SQL must still equal its DuckDB result.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from basketlens.operators.sql import available
from basketlens.plans import jobs
from basketlens.sources.tables import RAW_TABLES
from conftest import data_dir
from oracle import assert_matches

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed_root():
    source = data_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        if name != "transaction_data":
            shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    lines = pq.read_table(os.path.join(source, "transaction_data.parquet"))
    hot = pc.mode(lines["household_key"])[0]["mode"].as_py()
    own = lines.filter(pc.equal(lines["household_key"], hot))
    copies = max(1, (lines.num_rows // 2) // max(1, own.num_rows))
    offset = pc.max(lines["basket_id"]).as_py() + 1
    extra = []
    for i in range(copies):
        ids = pc.add(own["basket_id"], pa.scalar(offset * (i + 1), pa.int64()))
        extra.append(own.set_column(own.schema.get_field_index("basket_id"), "basket_id", ids))
    skewed = pa.concat_tables([lines, *extra])
    pq.write_table(skewed, os.path.join(root, "transaction_data.parquet"))
    share = pc.sum(pc.equal(skewed["household_key"], hot)).as_py() / skewed.num_rows
    assert share >= 0.3
    return root


@pytest.fixture(scope="module")
def skew_spark(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", available())
def test_matches_reference_with_a_hot_household(skew_spark, skewed_root, name):
    assert_matches(getattr(jobs, name)(skew_spark, skewed_root), skewed_root, name)


def test_spark_splits_the_lines_of_a_hot_household(skew_spark, skewed_root, capsys):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("transaction_data", "product"):
        (skew_spark.read.parquet(os.path.join(skewed_root, f"{name}.parquet")).repartition(8)
         .write.parquet(os.path.join(root, f"{name}.parquet")))
    before = skew_spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    skew_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = jobs.enriched_lines(skew_spark, root)
        lines.collect()
        lines.explain()
    finally:
        skew_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out

"""Streaming and incremental household tables against their batch versions.

The line table is split into several files whose order puts lines of early days
after lines of later days (late lines) and repeats some lines, and the streams
read one file per micro-batch. Runs are stopped after part of the files and
restarted with the rest, and a batch is replayed, to check that no line is lost
or counted twice.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketlens.plans import jobs
from basketlens.streaming.incremental import (HouseholdState, stream_path, update_baskets,
                                              update_customer_features, update_households)
from conftest import data_dir
from frames import assert_same_rows

OTHER_TABLES = ("hh_demographic", "coupon_redempt", "product")


def _write_parts(table: pa.Table, folder: str, parts: int, start: int = 0) -> list[str]:
    """Write ``table`` as ``parts`` files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + start + i, 1_000_000 + start + i))
        paths.append(path)
    return paths


def _late_ordered_lines(source: str) -> pa.Table:
    """The line table sorted by descending day, with its first 50 rows repeated
    at the end, so later files carry earlier days and repeated lines."""
    lines = pq.read_table(os.path.join(source, "transaction_data.parquet"))
    order = pa.compute.sort_indices(lines, sort_keys=[("day", "descending"),
                                                      ("basket_id", "ascending")])
    lines = lines.take(order)
    return pa.concat_tables([lines, lines.slice(0, 50)])


@pytest.fixture(scope="module")
def split_root():
    """A table folder whose line table is a folder of three parts, and a
    staging folder with three more parts that tests add later."""
    source = data_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in OTHER_TABLES:
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    lines = _late_ordered_lines(source)
    half = lines.num_rows // 2
    staging = os.path.join(root, "_later")
    _write_parts(lines.slice(0, half), os.path.join(root, "transaction_data.parquet"), 3)
    _write_parts(lines.slice(half), staging, 3, start=3)
    return root, staging


def _add_rest(root: str, staging: str) -> None:
    folder = os.path.join(root, "transaction_data.parquet")
    for name in sorted(os.listdir(staging)):
        dst = os.path.join(folder, name)
        if not os.path.exists(dst):
            shutil.copy2(os.path.join(staging, name), dst)


def _state(spark) -> HouseholdState:
    return HouseholdState(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_stream_reads_a_folder_of_parts_in_batches(spark, split_root):
    root, staging = split_root
    state = _state(spark)
    # The first run sees three files; the job stops, the rest arrive, a new run
    # resumes from the stream checkpoint.
    update_baskets(state, stream_path(root, "transaction_data"), files_per_batch=1)
    first_batches = state.baskets.last_version()
    assert first_batches == 2
    _add_rest(root, staging)
    update_baskets(HouseholdState(spark, state.root),
                   stream_path(root, "transaction_data"), files_per_batch=1)
    assert state.baskets.last_version() == 5
    assert_same_rows(state.basket_fact(), jobs.basket_fact(spark, root))


def test_household_table_resumes_and_reads_its_last_batch_alone(spark, split_root):
    root, staging = split_root
    state = _state(spark)
    update_households(state, stream_path(root, "transaction_data"), files_per_batch=1)
    first = state.households.last_version()
    _add_rest(root, staging)
    extra = os.path.join(root, "transaction_data.parquet", "part-more.parquet")
    if not os.path.exists(extra):  # a basket that goes on after the restart
        part = os.path.join(root, "transaction_data.parquet", "part-00000.parquet")
        pq.write_table(pq.read_table(part).slice(0, 1), extra)
    update_households(HouseholdState(spark, state.root), stream_path(root, "transaction_data"),
                      files_per_batch=1)
    assert state.households.last_version() > first
    plan = state.household_spend()._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan
    expected = (jobs.features_frame(spark, root)
                .select("household_id", "total_sales", "basket_count"))
    got = state.household_spend().select("household_id", "total_sales", "basket_count")
    assert_same_rows(got, expected)


def test_replayed_batch_is_applied_once(spark):
    root = data_dir("sf0.001")
    state = _state(spark)
    lines = jobs._lines(spark, root)
    state.apply_lines(lines, 0)
    state.apply_lines(lines, 0)  # a replay of the same micro-batch after a failure
    assert_same_rows(state.basket_fact(), jobs.basket_fact(spark, root))


def test_batch_cut_off_while_writing_is_completed_by_its_replay(spark):
    root = data_dir("sf0.001")
    state = _state(spark)
    lines = jobs._lines(spark, root)
    state.apply_lines(lines.where("household_id % 2 = 0"), 0)  # what a cut-off write left
    state.apply_lines(lines, 0)
    assert_same_rows(state.basket_fact(), jobs.basket_fact(spark, root))


def _stored_rows(root: str) -> int:
    return sum(pq.read_metadata(os.path.join(folder, name)).num_rows
               for folder, _, names in os.walk(root) for name in names
               if name.endswith(".parquet"))


def test_a_batch_writes_only_its_own_rows(spark):
    state = _state(spark)
    lines = jobs._lines(spark, data_dir("sf0.001"))
    state.apply_lines(lines, 0)
    before = _stored_rows(state.root)
    state.apply_lines(lines.limit(1), 1)
    assert _stored_rows(state.root) == before + 1


def test_last_day_is_the_latest_day_of_late_lines(spark, split_root):
    root, staging = split_root
    _add_rest(root, staging)
    state = _state(spark)
    update_households(state, stream_path(root, "transaction_data"), files_per_batch=2)
    expected = (jobs._lines(spark, root).groupBy("household_id")
                .agg({"day": "max"}).withColumnRenamed("max(day)", "last_day"))
    assert_same_rows(state.household_spend().select("household_id", "last_day"), expected)


def test_incremental_customer_features_equal_the_batch_table(spark, split_root):
    root, staging = split_root
    _add_rest(root, staging)
    state = _state(spark)
    paths = [stream_path(root, t) for t in ("transaction_data", "coupon_redempt", "hh_demographic")]
    update_customer_features(state, *paths, files_per_batch=2)
    # Running again with nothing new leaves the table as it is.
    update_customer_features(HouseholdState(spark, state.root), *paths)
    assert_same_rows(state.customer_features(), jobs.features_frame(spark, root))


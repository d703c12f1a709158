"""The processing job on CSV files: its control totals against Python's own csv reader."""

from __future__ import annotations

import csv
import glob
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketlens.operators import quality
from basketlens.plans import etl
from basketlens.sources.files import MISSING_TOKENS, read_csv_typed, write_table
from basketlens.sources.tables import RAW_TABLES
from conftest import data_dir
from frames import assert_same_rows


def _write_csv(table: pa.Table, path: str) -> None:
    columns = [["" if v is None else str(v) for v in c.to_pylist()] for c in table.columns]
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(table.column_names)
        out.writerows(zip(*columns))


def _read_csv(folder: str) -> dict[str, list]:
    """All part files of a written table as columns of text or None."""
    rows, header = [], None
    for path in glob.glob(os.path.join(folder, "*.csv")):
        with open(path, newline="", encoding="utf-8") as f:
            header, *more = csv.reader(f)
            rows += more
    return {c: [None if r[i] in MISSING_TOKENS else r[i] for r in rows] for i, c in enumerate(header)}


@pytest.fixture(scope="module")
def delivered(spark):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in RAW_TABLES:
        table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
        if name == "product":  # made-up descriptions with quotes, line breaks and outer spaces
            odd = ['a "b", c', "two\nlines", "  spaces  ", "\r\nstart", '"', "back\\slash", "NA", "Café"]
            rows = [odd[i] if i < len(odd) else v
                    for i, v in enumerate(table["sub_commodity_desc"].to_pylist())]
            at = table.column_names.index("sub_commodity_desc")
            table = table.set_column(at, "sub_commodity_desc", pa.array(rows, pa.string()))
        _write_csv(table, os.path.join(root, f"{name}.csv"))
    totals = etl.process_csv_delivery(spark, root, os.path.join(out, "csv"))
    return root, os.path.join(out, "csv"), totals


def test_totals_equal_those_of_the_written_files(delivered):
    _, out, totals = delivered
    rows = totals.collect()
    assert len({r.table_name for r in rows}) == 13
    for name in {r.table_name for r in rows}:
        files = _read_csv(os.path.join(out, name))
        told = {r.column_name: r for r in rows if r.table_name == name}
        assert list(files) == [r.column_name for r in rows if r.table_name == name]
        for column, values in files.items():
            r, there = told[column], [v for v in values if v is not None]
            assert (r.rows, r.missing) == (len(values), len(values) - len(there)), (name, column)
            if r.total is not None:
                assert math.isclose(r.total, math.fsum(map(float, there)), rel_tol=1e-9, abs_tol=1e-6)
            if r.characters is not None:
                assert r.characters == sum(map(len, there)), (name, column)


def test_raw_values_arrive_unchanged(delivered):
    root, out, _ = delivered
    with open(os.path.join(root, "product.csv"), newline="", encoding="utf-8") as f:
        header, *rows = csv.reader(f)
    sent = sorted([None if v in MISSING_TOKENS else v for v in r] for r in rows if r[0])
    got = _read_csv(os.path.join(out, "product_processed"))
    assert sorted(map(list, zip(*got.values())), key=lambda r: r[0]) == sorted(sent, key=lambda r: r[0])
    stamps = _read_csv(os.path.join(out, "transaction_data_processed"))["trans_ts"]
    source = pq.read_table(os.path.join(data_dir("odd"), "transaction_data.parquet"))["trans_ts"]
    assert sorted(map(float, (t[-2:] for t in stamps))) == sorted(
        float(str(t)[-2:]) for t in source.to_pylist())


def test_control_totals_of_the_files_read_back(spark, delivered):
    _, out, totals = delivered
    typed = spark.createDataFrame([], "campaign_id bigint, description string, start_day int, end_day int")
    back = read_csv_typed(spark, os.path.join(out, "campaign_desc_processed"), typed.schema)
    assert_same_rows(quality.control_totals(back, "campaign_desc_processed"),
                     totals.where("table_name = 'campaign_desc_processed'"))


def test_an_empty_table_has_zero_totals(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    empty = spark.createDataFrame([], "n int, t string, at timestamp_ntz")
    assert etl.write_with_totals(empty, path, "t") == [
        ("t", "n", 0, 0, 0.0, None), ("t", "t", 0, 0, None, 0), ("t", "at", 0, 0, None, None)]
    assert read_csv_typed(spark, path, empty.schema).schema == empty.schema


def test_csv_keeps_quotes_line_breaks_and_spaces(spark):
    texts = ['a"b,c', "x\ny", " sp ", "r\rq", "\r\n", "\\", '\\"', "#", ",", None]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    write_table(table, path, fmt="csv")
    assert_same_rows(read_csv_typed(spark, path, table.schema), table)

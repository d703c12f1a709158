"""CSV sources and sinks: typed reads, missing-value tokens, dates and round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from basketlens.sources.files import read_csv_dates, read_csv_typed, write_table
from basketlens.sources.tables import raw_schema, read_raw
from conftest import data_dir
from frames import assert_same_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_of_a_raw_table(spark):
    root = data_dir("odd")
    table = read_raw(spark, root, "transaction_data")
    path = os.path.join(_scratch(), "transaction_data.csv")
    write_table(table, path, fmt="csv")
    back = read_csv_typed(spark, path, raw_schema("transaction_data"))
    assert back.schema == table.schema
    assert_same_rows(back, table)


def test_missing_value_tokens_become_null(spark):
    path = os.path.join(_scratch(), "demo.csv")
    # Made-up rows for the test.
    with open(path, "w") as f:
        f.write("Household Key,AGE_DESC,income_desc\n1,NA,35-49K\n2,,null\n3,45-54,N/A\n")
    df = read_csv_typed(spark, path, raw_schema("hh_demographic"))
    rows = sorted(tuple(r) for r in df.collect())
    assert df.columns == ["household_key", "age_desc", "income_desc"]
    assert rows == [(1, None, "35-49K"), (2, None, None), (3, "45-54", None)]


def test_date_columns_are_parsed(spark):
    path = os.path.join(_scratch(), "lines.csv")
    # Made-up rows for the test.
    with open(path, "w") as f:
        f.write("household_key,trans_ts\n1,2020-01-02 10:30:00\n2,\n")
    df = read_csv_dates(spark, path, ["trans_ts"], raw_schema("transaction_data"))
    got = dict((r.household_key, r.trans_ts) for r in df.collect())
    assert got == {1: dt.datetime(2020, 1, 2, 10, 30), 2: None}

"""Every job that has a reference SQL definition against a DuckDB run of it,
on sf0.01 and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from basketlens.operators.sql import available
from basketlens.plans import jobs
from oracle import assert_matches

QUERIES = available()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sf001(spark, sf01, name):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_odd(spark, odd, name):
    assert_matches(getattr(jobs, name)(spark, odd), odd, name)

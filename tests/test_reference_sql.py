"""Each query with reference SQL gives the same rows, names and types as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from bistro import jobs
from tests.support import compare

CASES = sorted(jobs.REFERENCE_SQL)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert compare(df, jobs.REFERENCE_SQL[name], sf001) == []


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert compare(df, jobs.REFERENCE_SQL[name], odd) == []

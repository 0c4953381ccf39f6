"""Physical plans of every job: Python evaluation only where Spark SQL has no equivalent, and no
window over all rows of an unbounded input."""

from __future__ import annotations

import inspect
import re

import pytest

from bistro import jobs

FOLDING_JOBS = {"logical_duplicate_titles", "top_duplicate_titles", "audit_titles"}
NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
         if not n.startswith("_") and f.__module__ == jobs.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]]


@pytest.fixture(scope="module")
def smallest(data_root) -> str:
    return str(data_root / "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_job_plan(spark, smallest, name):
    plan = _plan(getattr(jobs, name)(spark, smallest))
    assert "BatchEvalPython" not in plan
    if name not in FOLDING_JOBS:
        assert "ArrowEvalPython" not in plan
    for window in re.findall(r"Window \[[^\n]*", plan):
        if ", [], [" in window or window.rstrip().endswith("[]"):
            assert "GlobalLimit" in plan or "TakeOrderedAndProject" in plan, window

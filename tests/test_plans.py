"""Physical-plan checks: no Cartesian products or nested-loop joins, no Python UDFs, one scan per unpivot."""

from __future__ import annotations

import pytest

from tallyframe.catalog import JOBS
from tallyframe.plans import ledger

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_products_or_python(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


def test_budget_unpivot_scans_once(spark, small_dir):
    plan = _plan(ledger.run_budget_long(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_closed_month_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(ledger.run_income_statement(spark, small_dir))
    assert "LessThan(posting_date," in plan

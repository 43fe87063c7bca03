"""Every job with a plain-SQL statement, run over the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tallyframe.catalog import JOBS
from tallyframe.plans import jobs_with_sql, sql_statement
from tests.compare import assert_same_rows

WITH_SQL = [n for n in JOBS if n in set(jobs_with_sql())]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale-factor folders")
    return path


@pytest.mark.parametrize("name", WITH_SQL)
def test_odd_tables_match_sql(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), sql_statement(name), odd_dir)


@pytest.mark.parametrize("name", [n for n in JOBS if n not in WITH_SQL])
def test_odd_tables_run(spark, odd_dir, name):
    JOBS[name](spark, odd_dir).count()

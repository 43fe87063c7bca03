"""Graph jobs: clusters and work item trees against plain SQL and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyframe.plans import projects, sql_statement
from tests.compare import assert_same_rows


def test_rollup_matches_sql(spark, sf_dir):
    assert_same_rows(projects.run_work_item_hours_rollup(spark, sf_dir), sql_statement("work_item_hours_rollup"),
                     sf_dir)


def test_rollup_handles_cycles_and_dangling_parents(spark):
    # 1 <- 2 <- 3; 4 -> 99 (no such item); 5 <-> 6 form a loop.
    items = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5)],
                                  "work_item_id long, parent_id long")
    hours = [(10, 3, Decimal("2")), (11, 3, Decimal("2")), (11, 3, Decimal("2")), (12, 1, Decimal("1")),
             (13, 5, Decimal("4")), (14, 6, Decimal("8"))]
    entries = spark.createDataFrame(
        [(e, w, dt.datetime(2025, 1, 1), d) for e, w, d in hours],
        "entry_id long, work_item_id long, created_on timestamp_ntz, duration_value decimal(18,6)")
    got = {r.work_item_id: (r.root_id, r.depth, float(r.own_hours), float(r.subtree_hours))
           for r in projects.work_item_hours_rollup(items, entries).collect()}
    assert got[1] == (1, 0, 1.0, 5.0)
    assert got[2] == (1, 1, 0.0, 4.0)
    assert got[3] == (1, 2, 4.0, 4.0)
    assert got[4] == (4, 0, 0.0, 0.0)
    assert got[5] == (6, 1, 4.0, 12.0)
    assert got[6] == (5, 1, 8.0, 12.0)

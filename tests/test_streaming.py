"""Streaming jobs: final tables equal the batch aggregates, also across a stop and restart."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from tallyframe.plans import sql_statement
from tallyframe.sources.tables import load
from tallyframe.streaming import jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", [
    "time_entries_stream_dedup", "ledger_stream_monthly_totals", "deal_stream_won_bookings",
    "application_stream_stage_counts",
])
def test_matches_sql(spark, sf_dir, name):
    df = getattr(jobs, f"run_{name}")(spark, sf_dir)
    assert_same_rows(df, sql_statement(name), sf_dir)


def test_restart_and_late_copies(spark, small_dir, scratch_dir):
    """Feed the ledger in pieces, with copies arriving in later files, stopping between runs."""
    ledger = load(spark, small_dir, "ledger_entries")
    parts = os.path.join(scratch_dir, "parts")
    # Every row once in six files, plus every third row again as a late copy in two more files.
    ledger.repartition(6).write.parquet(os.path.join(parts, "a"))
    ledger.where("entry_id % 3 = 0").repartition(2).write.parquet(os.path.join(parts, "b"))
    files = sorted(glob.glob(os.path.join(parts, "a", "*.parquet"))) + \
        sorted(glob.glob(os.path.join(parts, "b", "*.parquet")))
    source = os.path.join(scratch_dir, "source", "ledger_entries.parquet")
    os.makedirs(source)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    for batch in (files[:3], files[3:7], files[7:]):
        for f in batch:
            shutil.copy(f, os.path.join(source, f"{len(os.listdir(source)):03d}.parquet"))
        stream = jobs.table_stream(spark, os.path.dirname(source), "ledger_entries", files_per_trigger=2)
        got = jobs.ledger_stream_monthly_totals(stream, table, ck)
    expected = jobs.ledger_monthly_totals(ledger.dropDuplicates())
    assert sorted(got.collect()) == sorted(expected.collect())

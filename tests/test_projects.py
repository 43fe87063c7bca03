"""Timesheet staging, star schema and roll-ups against their plain-SQL statements."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import projects
from tallyframe.session import work_dir
from tallyframe.sources.tables import load


def test_risk_scores_match_a_brute_force(spark, sf_dir):
    """z-scores, mean score and rank recomputed in plain Python from the risk inputs."""
    import statistics

    risk = projects.run_project_risk(spark, sf_dir).collect()
    got = {r.project_id: r for r in projects.run_project_risk_scores(spark, sf_dir).collect()}

    def ratio(n, d):
        return None if d is None or n is None or float(d) == 0 else float(n) / float(d)

    shares = {r.project_id: [ratio(r.rework_hours, r.total_hours), ratio(r.admin_hours, r.total_hours),
                             ratio(r.unbilled, r.price), ratio(r.unknown_phase_rows, r.rows)] for r in risk}
    zs = {}
    for i in range(4):
        vals = [v[i] for v in shares.values() if v[i] is not None]
        mean, sd = statistics.fmean(vals), statistics.pstdev(vals)
        for p, v in shares.items():
            zs.setdefault(p, []).append(None if v[i] is None or sd == 0 else (v[i] - mean) / sd)
    scores = {p: (statistics.fmean([x for x in z if x is not None]) if any(x is not None for x in z) else None)
              for p, z in zs.items()}
    for p, s in scores.items():
        if s is None:
            assert got[p].score is None and got[p].rank is None
        else:
            assert abs(got[p].score - s) < 1e-9
            assert got[p].rank == 1 + sum(1 for t in scores.values() if t is not None and t > s + 1e-12)


def test_hours_quantiles_are_within_one_percent_of_exact_ranks(spark, sf_dir):
    import math
    from collections import defaultdict

    got = {r.project_id: r for r in projects.run_approx_hours_quantiles(spark, sf_dir).collect()}
    entries = spark.read.parquet(f"{sf_dir}/time_entries.parquet").dropDuplicates()
    groups = defaultdict(list)
    for r in entries.where("duration_value IS NOT NULL").select("project_id", "duration_value").collect():
        groups[r.project_id].append(float(r.duration_value))
    assert set(groups) == set(got)
    for pid, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[pid].entries == n
        for q, est in [(0.5, got[pid].p50), (0.9, got[pid].p90), (0.99, got[pid].p99)]:
            target = math.ceil(q * n)
            lo = sum(1 for v in vals if v < est) + 1
            hi = sum(1 for v in vals if v <= est)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (pid, q)


def test_a_changed_table_gives_a_new_stage(spark, small_dir, scratch_dir):
    for name in projects.PROJECT_TABLES:
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    before = projects.staged_table(spark, scratch_dir)
    assert projects.staged_table(spark, scratch_dir).inputFiles() == before.inputFiles()
    spark.read.parquet(f"{small_dir}/time_entries.parquet").limit(0).write.parquet(f"{scratch_dir}/none")
    part = next(f for f in os.listdir(f"{scratch_dir}/none") if f.endswith(".parquet"))
    shutil.copyfile(f"{scratch_dir}/none/{part}", f"{scratch_dir}/time_entries.parquet")
    assert projects.staged_table(spark, scratch_dir).count() == 0 < before.count()


def test_staging_keeps_long_texts_of_work_items_once(spark, small_dir):
    """Names and labels of work items are not copied to each of their entries on the way."""
    def used() -> int:
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(work_dir(spark)) for f in files)

    tables = {name: load(spark, small_dir, name) for name in projects.PROJECT_TABLES}
    long = F.concat(*[F.sha2(F.concat("name", F.lit(str(i))), 512) for i in range(30)])
    tables["work_items"] = tables["work_items"].withColumn("name", F.when(F.col("kind") == "Project", F.col("name")).otherwise(long))
    before = used()
    copied = projects.stage_timesheets(*tables.values()).agg(F.sum(F.length("work_item_name"))).first()[0]
    assert copied > 1_000_000 and used() - before < copied / 4


def test_staging_stores_no_whole_entries_on_the_way(spark, small_dir):
    """Comments are made up for the test; they don't compress, so every stored copy of them would show."""
    def used() -> int:
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(work_dir(spark)) for f in files)

    tables = {name: load(spark, small_dir, name) for name in projects.PROJECT_TABLES}
    comment = F.concat(*[F.sha2(F.concat("external_id", F.lit(str(i))), 512) for i in range(10)])
    tables["time_entries"] = tables["time_entries"].withColumn("comment", comment)
    before = used()
    length = projects.stage_timesheets(*tables.values()).agg(F.sum(F.length("comment"))).first()[0]
    assert length > 1_000_000 and used() - before < length / 4


def test_an_entry_on_two_projects_keeps_the_live_customer(spark, small_dir):
    """The same entries again with another project, or with none: still one row for each entry and work item."""
    tables = {name: load(spark, small_dir, name) for name in projects.PROJECT_TABLES}
    once = projects.stage_timesheets(*tables.values())
    entries = tables["time_entries"]
    moved = entries.unionByName(entries.withColumn("project_id", F.lit(None).cast("long"))).unionByName(entries.withColumn("project_id", F.lit(-1).cast("long")))
    staged = projects.stage_timesheets(moved, *list(tables.values())[1:])
    assert staged.count() == once.count() == staged.select("entry_id", "work_item_id").distinct().count()
    assert staged.exceptAll(once).isEmpty()


def test_staging_has_one_row_for_repeated_lookups(spark, small_dir):
    tables = [load(spark, small_dir, name) for name in projects.PROJECT_TABLES]
    once = projects.stage_timesheets(*tables)
    twice = projects.stage_timesheets(*[t.unionByName(t) for t in tables])
    assert once.count() == twice.count() and once.exceptAll(twice).isEmpty()


def test_staging_shuffles_whole_entries_once(spark, small_dir):
    """Copies are dropped where entries meet their attributes, not in a shuffle by entry before."""
    staged = projects.stage_timesheets(*[load(spark, small_dir, name) for name in projects.PROJECT_TABLES])
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(entry_id" not in plan and plan.count("REPARTITION_BY_COL") == 1


def test_pairs_with_many_entries_are_shared_out(spark, small_dir):
    """Entries twice, some without a project: the same rows, however few entries of a pair are kept together."""
    tables = [load(spark, small_dir, name) for name in projects.PROJECT_TABLES]
    entries = tables[0].withColumn("project_id", F.when(F.col("entry_id") % 3 > 0, F.col("project_id")))
    tables[0] = entries.unionByName(entries)
    together, apart = projects.stage_timesheets(*tables), projects.stage_timesheets(*tables, together=2)
    assert together.count() == apart.count() and together.exceptAll(apart).isEmpty()


def test_star_joins_facts_once_for_all_but_people(spark, small_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    stg, dims = projects._star_parts(spark, small_dir)
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        star = projects.timesheet_star(projects.fact_timesheet(stg), dims)
        joins = star._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin")
    finally:
        spark.conf.set(limit, before)
    assert joins == 4 and star.count() == stg.count()

"""Publishing jobs: write report datasets, exports and snapshots, and the restartable nightly run.

Every job writes with overwrite semantics (whole tables, or single partitions
for snapshots), so a rerun after a stop replaces what an interrupted run left
behind instead of appending to it.  Stage completion is recorded in a small
log table next to the outputs; a resumed run skips stages already completed
for the same parameters.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import ledger, projects, recruiting, sales, scorecard
from tallyframe.session import checkpointed, stage_path
from tallyframe.sources.files import (
    current_table, export_csv, preview, read_csv, read_if_there, replace_partitions, replace_table, version)
from tallyframe.sources.tables import ACCOUNT_MAP, load, table_path

DEFAULT_SNAPSHOT_DATE = dt.date(2026, 7, 15)


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "dataset string, rows bigint")


def _param_key(params: dict) -> str:
    return hashlib.sha1(json.dumps(params, sort_keys=True, default=str).encode()).hexdigest()[:16]


# --------------------------------------------------------------------------- star schema

STAR_DATASETS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_currency": projects.dim_currency,
    "dim_customer": projects.dim_customer,
    "dim_project": projects.dim_project,
    "dim_user": projects.dim_user,
    "dim_work_item": projects.dim_work_item,
    "fact_timesheet": projects.fact_timesheet,
    "fact_work_item": projects.fact_work_item,
    "fact_project_totals": projects.fact_project_totals,
}


def publish_star_schema(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write staging once, then five dimensions and three facts read from it; return row counts."""
    staged = projects.stage_timesheets(*projects._project_inputs(spark, tables_dir))
    stg = replace_table(staged, os.path.join(out_dir, "stage_timesheets"))
    counts = [("stage_timesheets", stg.count())]
    for name, build in STAR_DATASETS.items():
        written = replace_table(build(stg), os.path.join(out_dir, name))
        counts.append((name, written.count()))
    return _counts(spark, counts)


# --------------------------------------------------------------------------- exports

def export_reports_csv(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Export each report to its own CSV folder (header, NULL distinct from '') and say how many rows were written."""
    return _counts(spark, [(name, export_csv(df, os.path.join(out_dir, name))) for name, df in reports.items()])


def csv_round_trip(spark: SparkSession, chart: DataFrame, csv_dir: str, table: str) -> DataFrame:
    """Write the chart of accounts as CSV, load it back with its schema into ``table`` and preview it."""
    export_csv(chart, csv_dir)
    loaded = replace_table(read_csv(spark, csv_dir, schema=ACCOUNT_MAP, multi_line=True), table)
    preview(loaded).show(truncate=False)
    return loaded


# --------------------------------------------------------------------------- income statement, kept up to date

def refresh_income_statement(spark: SparkSession, entries: DataFrame, chart: DataFrame, table: str, book_year: int,
                             as_of: dt.date = ledger.DEFAULT_AS_OF) -> DataFrame:
    """Bring the stored income statement up to date after ``book_year`` was exported anew; return what changed.

    The table has a partition for each fiscal year.  The year's postings are read again, later years get new
    comparisons from their stored amounts, and earlier years are not touched.  Where there is no table yet, the
    whole statement is written.  A refresh without changes writes the same rows again.
    """
    stored = read_if_there(spark, table)
    fresh = checkpointed(ledger.refreshed_years(stored, entries, chart, as_of, book_year))
    year = F.col("fiscal_year") == f"FY{book_year}"
    before = fresh.where("false") if stored is None else stored
    changes = checkpointed(ledger.changed_amounts(before.where(year), fresh.where(year)))
    replace_partitions(fresh.repartition("fiscal_year"), table, ["fiscal_year"])
    return changes


# --------------------------------------------------------------------------- snapshots

def customer_health_snapshots(stg: DataFrame, accounts: DataFrame, table: str,
                              snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Add today's customer risk figures as the ``snapshot_date`` partition; return the whole table.

    Only that date's partition is overwritten, so a rerun for the same date
    replaces its rows and other dates stay untouched.
    """
    risk = projects.customer_risk(stg, accounts).select(
        F.lit(snapshot_date).alias("snapshot_date"), "customer_id", "customer_name", "projects",
        "total_hours", "billable_hours", "unbilled")
    replace_partitions(risk, table, ["snapshot_date"])
    spark = stg.sparkSession
    return spark.read.parquet(table).select(
        F.col("snapshot_date").cast("date").alias("snapshot_date"), "customer_id", "customer_name", "projects",
        "total_hours", "billable_hours", "unbilled")


def scorecard_history(deals: DataFrame, lines: DataFrame, feed: DataFrame, deliveries: DataFrame, table: str,
                      refresh_dates: Sequence[dt.date], since: dt.date = scorecard.DEFAULT_SINCE) -> DataFrame:
    """Store the scorecard as known on each refresh date; return all stored dates with their status changes.

    A date's scorecard sees the deals closed and the feed values delivered by
    then.  Each date is a partition of its own, so dates can be refreshed in any
    order and again; all given ones are worked out in one pass.
    """
    cards = scorecard.scorecards_by_date(deals, lines, feed, deliveries, refresh_dates, since)
    columns = [c for c in cards.columns if c != "refresh_date"]
    replace_partitions(cards.repartition("refresh_date"), table, ["refresh_date"])
    stored = deals.sparkSession.read.parquet(table)
    stored = stored.select(F.col("refresh_date").cast("date").alias("refresh_date"), *columns)
    days = [row.refresh_date for row in stored.select("refresh_date").distinct().collect()]
    return scorecard.with_status_changes(stored, days)


# --------------------------------------------------------------------------- restartable runs

class StageLog:
    """Completed stages per parameter set, kept as an append-only Parquet table."""

    def __init__(self, spark: SparkSession, path: str, params: dict):
        self.spark, self.path, self.key = spark, path, _param_key(params)

    def completed(self) -> dict[str, int]:
        log = read_if_there(self.spark, self.path)
        if log is None:
            return {}
        rows = log.where(F.col("run_key") == self.key).groupBy("dataset").agg(F.max("rows").alias("rows")).collect()
        return {r.dataset: r.rows for r in rows}

    def record(self, dataset: str, rows: int) -> None:
        self.spark.createDataFrame([(self.key, dataset, rows)], "run_key string, dataset string, rows bigint") \
            .write.mode("append").parquet(self.path)


def run_stages(spark: SparkSession, stages: dict[str, Callable[[], DataFrame]], out_dir: str,
               params: dict) -> DataFrame:
    """Write each stage to ``out_dir/<name>`` in order, skipping those already completed for ``params``."""
    log = StageLog(spark, os.path.join(out_dir, "_stage_log"), params)
    done = log.completed()
    counts = []
    for name, build in stages.items():
        if name not in done:
            written = replace_table(build(), os.path.join(out_dir, name))
            done[name] = written.count()
            log.record(name, done[name])
        counts.append((name, done[name]))
    return _counts(spark, counts)


def _inputs(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """Version of the named tables, so that a run over changed inputs repeats its stages."""
    return version(spark, [table_path(tables_dir, name) for name in names])


def scorecard_refresh(spark: SparkSession, tables_dir: str, out_dir: str,
                      since: dt.date = scorecard.DEFAULT_SINCE) -> DataFrame:
    """Write bookings, ARR actuals and targets as stages, then the scorecard from them; return the scorecard."""
    deals, lines = load(spark, tables_dir, "deals"), load(spark, tables_dir, "deal_lines")
    feed = load(spark, tables_dir, "metric_feed")

    def stage(name: str) -> DataFrame:
        return current_table(spark, os.path.join(out_dir, name))

    stages = {
        "bookings_actuals": lambda: scorecard.bookings_actuals(deals, lines, since),
        "arr_actuals": lambda: scorecard.arr_actuals(feed),
        "arr_targets": lambda: scorecard.arr_targets(feed),
        "scorecard": lambda: scorecard.scorecard(
            stage("bookings_actuals").unionByName(stage("arr_actuals")), stage("arr_targets")),
    }
    inputs = _inputs(spark, tables_dir, ["deals", "deal_lines", "metric_feed"])
    run_stages(spark, stages, out_dir, {"tables": tables_dir, "inputs": inputs, "since": since, "job": "scorecard_refresh"})
    return stage("scorecard")


def nightly_reporting_run(spark: SparkSession, tables_dir: str, out_dir: str,
                          as_of: dt.date = ledger.DEFAULT_AS_OF,
                          since: dt.date = scorecard.DEFAULT_SINCE) -> DataFrame:
    """Refresh every reporting dataset in order; a rerun after a stop resumes at the first unfinished stage."""
    t = {name: load(spark, tables_dir, name) for name in [
        "ledger_entries", "account_map", "budget_plan", "deals", "deal_lines", "accounts", "job_applications"]}
    star_dir = os.path.join(out_dir, "star")

    def star(name: str) -> DataFrame:
        return current_table(spark, os.path.join(star_dir, name))

    def dims() -> dict[str, DataFrame]:
        return {n: star(n) for n in ["dim_project", "dim_work_item", "dim_customer", "dim_currency", "dim_user"]}

    def publish() -> DataFrame:
        return publish_star_schema(spark, tables_dir, star_dir)

    stages = {
        "income_statement": lambda: ledger.income_statement(t["ledger_entries"], t["account_map"], as_of),
        "dense_income_statement": lambda: ledger.dense_income_statement(t["ledger_entries"], t["account_map"],
                                                                        as_of),
        "budget_with_accounts": lambda: ledger.budget_with_accounts(t["budget_plan"], t["account_map"]),
        "scorecard_refresh": lambda: scorecard_refresh(spark, tables_dir, os.path.join(out_dir, "scorecard_stages"),
                                                       since),
        "publish_star_schema": publish,
        "timesheet_star": lambda: projects.timesheet_star(star("fact_timesheet"), dims()),
        "project_totals": lambda: projects.project_totals(star("fact_timesheet"), dims(),
                                                          star("fact_project_totals"), star("fact_work_item")),
        "project_risk": lambda: projects.project_risk(star("stage_timesheets")),
        "customer_risk": lambda: projects.customer_risk(star("stage_timesheets"), t["accounts"]),
        "opportunity_lines": lambda: sales.opportunity_lines(t["deals"], t["deal_lines"], t["accounts"]),
        "applications_report": lambda: recruiting.applications_report(t["job_applications"]),
    }
    inputs = _inputs(spark, tables_dir, [*t, "metric_feed", "time_entries", "work_items", "staff", "fx_rates"])
    return run_stages(spark, stages, out_dir, {"tables": tables_dir, "inputs": inputs, "as_of": as_of, "since": since,
                                               "job": "nightly_reporting_run"})


# --------------------------------------------------------------------------- table entry points

def _out(spark: SparkSession, job: str, tables_dir: str) -> str:
    return stage_path(spark, job, hashlib.sha1(tables_dir.encode()).hexdigest()[:12])


def run_publish_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_star_schema(spark, tables_dir, _out(spark, "star_schema", tables_dir))


def run_export_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, chart = load(spark, tables_dir, "ledger_entries"), load(spark, tables_dir, "account_map")
    reports = {"income_statement": ledger.income_statement(led, chart),
               "dense_income_statement": ledger.dense_income_statement(led, chart)}
    return export_reports_csv(spark, reports, _out(spark, "csv_exports", tables_dir))


def run_refresh_income_statement(spark: SparkSession, tables_dir: str, as_of: dt.date = ledger.DEFAULT_AS_OF,
                                 book_year: int = 2025) -> DataFrame:
    return refresh_income_statement(spark, load(spark, tables_dir, "ledger_entries"), load(spark, tables_dir, "account_map"),
                                    _out(spark, "income_statement", tables_dir), book_year, as_of)


def run_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _out(spark, "csv_round_trip", tables_dir)
    return csv_round_trip(spark, load(spark, tables_dir, "account_map"), os.path.join(root, "csv"),
                          os.path.join(root, "table"))


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(load(spark, tables_dir, "account_map"))


def run_customer_health_snapshots(spark: SparkSession, tables_dir: str,
                                  snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    return customer_health_snapshots(projects.staged_table(spark, tables_dir), load(spark, tables_dir, "accounts"),
                                     _out(spark, "customer_health", tables_dir), snapshot_date)


def run_scorecard_history(spark: SparkSession, tables_dir: str, since: dt.date = scorecard.DEFAULT_SINCE) -> DataFrame:
    """The scorecard of every date on which feed values were delivered."""
    deliveries = load(spark, tables_dir, "feed_deliveries")
    days = [row.delivered_on for row in deliveries.select("delivered_on").distinct().orderBy("delivered_on").collect()]
    return scorecard_history(load(spark, tables_dir, "deals"), load(spark, tables_dir, "deal_lines"),
                             load(spark, tables_dir, "metric_feed"), deliveries,
                             _out(spark, "scorecard_history", tables_dir), days, since)


def run_scorecard_refresh(spark: SparkSession, tables_dir: str, since: dt.date = scorecard.DEFAULT_SINCE) -> DataFrame:
    return scorecard_refresh(spark, tables_dir, _out(spark, "scorecard_refresh", tables_dir), since)


def run_nightly_reporting_run(spark: SparkSession, tables_dir: str, as_of: dt.date = ledger.DEFAULT_AS_OF,
                              since: dt.date = scorecard.DEFAULT_SINCE) -> DataFrame:
    return nightly_reporting_run(spark, tables_dir, _out(spark, "nightly", tables_dir), as_of, since)

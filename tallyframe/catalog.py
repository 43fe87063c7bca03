"""Every reporting job by name, as a function of (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import customers, ingest, ledger, models, projects, publish, quality, recruiting, sales, scorecard
from tallyframe.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def _collect(module, names: list[str]) -> dict[str, Job]:
    return {n: getattr(module, f"run_{n}") for n in names}


JOBS: dict[str, Job] = {
    **_collect(ledger, [
        "income_statement", "dense_income_statement", "account_month_grid", "budget_long", "budget_with_accounts",
        "budget_vs_actual", "ledger_unmapped_postings", "chart_key_conflicts", "income_by_party",
        "income_statement_for_entities", "top_vendors_by_spend", "approx_distinct_parties_by_month",
        "budget_vs_dense_actual", "ledger_statement_tieout", "income_statement_comparisons"]),
    **_collect(sales, [
        "deal_line_category", "opportunity_lines", "bookings_by_category_fy", "allocation_balance_check",
        "latest_account_case", "deal_value_by_stage", "win_rate_by_owner", "deal_line_integrity",
        "account_name_clusters"]),
    **_collect(recruiting, [
        "applications_report", "latest_offer", "recruiting_funnel", "time_to_hire", "offer_acceptance_by_department",
        "open_openings_by_month", "source_effectiveness"]),
    **_collect(projects, [
        "stage_timesheets", "timesheet_report", "dim_currency", "dim_customer", "dim_project", "dim_user",
        "dim_work_item", "fact_timesheet", "fact_work_item", "fact_project_totals", "timesheet_star",
        "project_totals", "project_risk", "customer_risk", "project_risk_scores", "utilization_by_person_month",
        "project_burn", "late_time_entries", "fx_rate_conflicts", "approx_hours_quantiles",
        "work_item_hours_rollup", "project_margin_by_month"]),
    **_collect(scorecard, [
        "bookings_actuals", "arr_actuals", "arr_targets", "scorecard", "arr_rollforward_check",
        "quarterly_kpi_attainment", "scorecard_benchmark", "metric_feed_versions"]),
    **_collect(customers, ["customer_overview", "services_backlog", "organisation_profitability", "cross_sell_candidates"]),
    **_collect(ingest, ["load_ledger_exports", "ledger_upsert", "load_time_entries"]),
    **_collect(publish, [
        "publish_star_schema", "refresh_income_statement", "export_reports_csv", "csv_round_trip", "preview_rows", "customer_health_snapshots",
        "scorecard_refresh", "scorecard_history", "nightly_reporting_run"]),
    **_collect(quality, ["column_profile", "duplicate_rows_report", "mirrored_columns"]),
    **_collect(streams, ["time_entries_stream_dedup", "ledger_stream_monthly_totals", "deal_stream_won_bookings",
                         "application_stream_stage_counts"]),
    **_collect(models, ["deal_win_model", "bookings_forecast", "chart_mapping_suggestions", "account_churn_model", "revenue_forecast", "time_entry_anomalies"]),
}

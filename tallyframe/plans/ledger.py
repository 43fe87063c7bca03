"""Ledger reporting: income statements, budgets and ledger audits.

Every ledger job starts from the same classification: each posting is mapped to
its chart-of-accounts rows (account number, department, account type), kept when
its posting month is closed, clamped into its book year, grouped into an account
group and signed so revenue is positive and everything else negative.

Plan shape at scale: the chart is a fixed-size lookup; the planner broadcasts
it because its size is under the broadcast threshold (and would fall back to a
sort-merge join above it), so the large posting table is not shuffled for the
mapping; the
monthly aggregate runs map-side first, so a hot account costs one partial row
per task; the comparison windows run on the aggregated months only.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import (
    NO_DEPARTMENT, account_number_of, clamp, date_lit, fiscal_bounds, fiscal_year,
    month_end, month_start, path_level, safe_div, strip_party_code)
from tallyframe.operators.periods import closed_month_end, month_ends_between, row_comparisons
from tallyframe.operators.reshape import densify
from tallyframe.sources.tables import load

DEFAULT_AS_OF = dt.date(2026, 7, 15)
DENSE_START = dt.date(2023, 7, 31)
GRID_START = dt.date(2019, 1, 31)
BUDGET_FY_FIRST = dt.date(2024, 7, 1)
BUDGET_FY_LAST = dt.date(2025, 6, 30)

# Functional lines (lower-cased) rolled up into Operating Expenses.
OPERATING_EXPENSE_LINES = [
    "general & administrative expense",
    "marketing expense",
    "sales expense",
    "research & development expense",
]

DIMENSIONS = [
    "entity", "account_group", "account_subgroup", "account_branch", "account_department",
    "account_subdepartment", "sales_category", "account_name", "account_number",
]


# --------------------------------------------------------------------------- mapping

def map_accounts(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Left join postings to every matching chart row (several matches repeat the posting)."""
    chart_keyed = chart.select(
        F.trim("account_number").alias("_k_number"),
        F.col("department").alias("_k_department"),
        F.col("acct_type").alias("_k_type"),
        F.col("account_number").alias("chart_account_number"),
        F.col("department").alias("chart_department"),
        F.col("account_name").alias("chart_account_name"),
        "functional_line", "account_rollup")
    cond = [
        account_number_of("account") == F.col("_k_number"),
        F.coalesce(F.col("department"), F.lit(NO_DEPARTMENT)) == F.col("_k_department"),
        F.col("account_type") == F.col("_k_type"),
    ]
    return ledger.join(chart_keyed, cond, "left").drop("_k_number", "_k_department", "_k_type")


def account_group(functional_line) -> F.Column:
    """Account group from the functional line (NULL read as 'Blank')."""
    line = F.coalesce(functional_line, F.lit("Blank"))
    low = F.lower(line)
    return (F.when(low == "cost of sales", F.lit("Cost of Sales"))
            .when(low.isin(OPERATING_EXPENSE_LINES), F.lit("Operating Expenses"))
            .when(low.like("%revenue%"), F.lit("Revenue"))
            .otherwise(line))


def in_closed_month(as_of: dt.date) -> Column:
    """Whether a posting's month had closed by ``as_of``.

    Its month end is before as_of's month end exactly when the posting date is
    before as_of's month start - a range the Parquet scan can push down.
    """
    return F.col("posting_date") < date_lit(as_of.replace(day=1))


def classified_postings(ledger: DataFrame, chart: DataFrame, as_of: dt.date) -> DataFrame:
    """Postings of closed months, classified."""
    return classified(ledger.where(in_closed_month(as_of)), chart)


def classified(postings: DataFrame, chart: DataFrame) -> DataFrame:
    """Mapped, clamped and signed postings with the nine report dimensions."""
    lo, hi = fiscal_bounds("book_year")
    mapped = map_accounts(postings, chart)
    group = account_group(F.col("functional_line"))
    return mapped.select(
        F.col("book_year"),
        F.concat(F.lit("FY"), F.col("book_year").cast("string")).alias("fiscal_year"),
        clamp(month_end("posting_date"), lo, hi).alias("month"),
        F.col("subsidiary").alias("entity"),
        group.alias("account_group"),
        F.coalesce("functional_line", F.lit("Blank")).alias("account_subgroup"),
        F.coalesce("account_rollup", F.lit("Blank")).alias("account_branch"),
        F.coalesce("chart_department", F.lit("Blank")).alias("account_department"),
        path_level("department_path", 2).alias("account_subdepartment"),
        path_level("department_path", 3).alias("sales_category"),
        F.col("chart_account_name").alias("account_name"),
        F.col("chart_account_number").cast("string").alias("account_number"),
        F.col("party_name"),
        F.when(group == "Revenue", F.col("amount")).otherwise(-F.col("amount")).alias("signed_amount"),
    )


def month_end_of(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def monthly_signed_amounts(ledger: DataFrame, chart: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (fiscal year, month, nine dimensions) with the signed sum."""
    return (classified_postings(ledger, chart, as_of)
            .groupBy("fiscal_year", "month", *DIMENSIONS)
            .agg(F.sum("signed_amount").alias("amount")))


# --------------------------------------------------------------------------- reports

def income_statement(ledger: DataFrame, chart: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly signed income statement with comparisons by row position.

    Prior month and prior year count rows of the same nine-dimension series,
    so a series with empty months compares with its previous non-empty month.
    """
    amounts = monthly_signed_amounts(ledger, chart, as_of)
    out = row_comparisons(amounts, DIMENSIONS, "month", "amount")
    return out.select("fiscal_year", "month", *DIMENSIONS, "amount",
                      "prior_month_amount", "trailing_3_avg", "prior_year_amount")


def refreshed_years(stored: DataFrame | None, ledger: DataFrame, chart: DataFrame, as_of: dt.date, first_year: int) -> DataFrame:
    """The income statement from ``first_year`` on, after that year's postings changed.

    Only that year's postings are read (all of them where nothing is ``stored``).  Other years keep their stored
    amounts; of these, earlier ones serve the comparisons, and later ones are returned with theirs worked out anew.
    """
    year = f"FY{first_year}"
    if stored is None:
        return income_statement(ledger, chart, as_of)
    amounts = monthly_signed_amounts(ledger.where(F.col("book_year") == first_year), chart, as_of)
    kept = stored.where(F.col("fiscal_year") != year).select(amounts.columns)
    compared = row_comparisons(amounts.unionByName(kept), DIMENSIONS, "month", "amount")
    return compared.where(F.col("fiscal_year") >= year)


def changed_amounts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two income statements whose amount differs or that only one has, with both amounts.  NULL dimensions are values."""
    money, keys = "decimal(28,2)", ["month", *DIMENSIONS]
    sides = before.select(*keys, F.lit(True).alias("_old"), "amount").unionByName(after.select(*keys, F.lit(False).alias("_old"), "amount"))
    old = F.col("_old")
    both = sides.groupBy(*keys).agg(
        F.count_if(old).alias("_before"), F.count_if(~old).alias("_after"),
        F.max(F.when(old, F.col("amount"))).cast(money).alias("previous_amount"), F.max(F.when(~old, F.col("amount"))).cast(money).alias("amount"))
    status = F.when(F.col("_before") == 0, "new").when(F.col("_after") == 0, "gone").otherwise("changed")
    change = F.coalesce("amount", F.lit(0).cast(money)) - F.coalesce("previous_amount", F.lit(0).cast(money))
    return (both.where((F.col("_before") != F.col("_after")) | ~F.col("amount").eqNullSafe(F.col("previous_amount")))
            .select(*keys, status.alias("status"), "previous_amount", "amount", change.cast("decimal(29,2)").alias("change")))


def has_dense_amounts() -> Column:
    """Whether the dense statement carries a tuple's amounts: entity, account name and number are known."""
    return F.col("entity").isNotNull() & F.col("account_name").isNotNull() & F.col("account_number").isNotNull()


def dense_income_statement(ledger: DataFrame, chart: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                           start: dt.date = DENSE_START) -> DataFrame:
    """Every observed dimension tuple on every closed month from ``start``, gaps as 0.

    After the monthly aggregate, each tuple gathers its (month -> amount)
    pairs into a map - at most one entry per month, so bounded by the
    calendar rather than by the data - then explodes the bounded month
    sequence and looks each month up, 0 when absent (no cross join, one scan
    of the postings).  The gather shuffles on the nine dimensions, which is
    also the comparison window's partitioning, so the window adds no shuffle.
    Entity, account name and number match with plain equality, so a tuple with
    one of them NULL never finds its amounts and stays 0 throughout.
    """
    amounts = monthly_signed_amounts(ledger, chart, as_of).drop("fiscal_year")
    dense = densify(amounts, DIMENSIONS, "month", "amount", start, closed_month_end(as_of),
                    matchable=has_dense_amounts(), fill=F.lit(0).cast("decimal(28,2)"))
    out = row_comparisons(dense, DIMENSIONS, "month", "amount")
    return out.select(fiscal_year("month").alias("fiscal_year"), "month", *DIMENSIONS, "amount",
                      "prior_month_amount", "trailing_3_avg", "prior_year_amount")


def account_month_grid(chart: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                       start: dt.date = GRID_START) -> DataFrame:
    """Every chart row (as stored, duplicates kept) on every closed month end since ``start``."""
    months = month_ends_between(start, closed_month_end(as_of))
    return chart.select(F.explode(months).alias("month"), "account_number", "department", "acct_type",
                        "account_name", "functional_line", "account_rollup")


def budget_long(budget: DataFrame) -> DataFrame:
    """Wide budget (one money column ``m_YYYY_MM`` per month) to one row per line and month, NULL cells kept."""
    ids = ["account_type", "account_number", "account_name", "subsidiary", "department"]
    present = [c for c in budget.columns if re.fullmatch(r"m_\d{4}_\d{2}", c)]
    long = budget.unpivot(ids, present, "period", "amount")
    month = F.make_date(F.substr("period", F.lit(3), F.lit(4)).cast("int"),
                        F.substr("period", F.lit(8), F.lit(2)).cast("int"), F.lit(1))
    return long.select(*ids, month.alias("month"), F.col("amount").cast("decimal(18,2)").alias("amount"))


def budget_with_accounts(budget: DataFrame, chart: DataFrame) -> DataFrame:
    """Long budget with functional line and rollup from each matching chart row (keys as stored)."""
    c = chart.select(F.col("acct_type").alias("_t"), F.col("account_number").alias("_n"),
                     F.col("department").alias("_d"), "functional_line", "account_rollup")
    b = budget_long(budget)
    cond = [b.account_type == c._t, b.account_number == c._n, b.department == c._d]
    return b.join(c, cond, "left").drop("_t", "_n", "_d")


def budget_vs_actual(budget: DataFrame, ledger: DataFrame,
                     first: dt.date = BUDGET_FY_FIRST, last: dt.date = BUDGET_FY_LAST) -> DataFrame:
    """Budget against actual ledger amounts per subsidiary, account number, department and month."""
    keys = ["subsidiary", "account_number", "department", "month"]
    plan = (budget_long(budget)
            .groupBy("subsidiary", "account_number", "department", "month")
            .agg(F.sum("amount").alias("budget")))
    actual = (ledger
              .where(F.col("posting_date").between(date_lit(first), date_lit(last))
                     & F.col("subsidiary").isNotNull())
              .select("subsidiary",
                      account_number_of("account").alias("account_number"),
                      F.coalesce("department", F.lit(NO_DEPARTMENT)).alias("department"),
                      month_start("posting_date").alias("month"), "amount")
              .groupBy(*keys).agg(F.sum("amount").alias("actual")))
    joined = plan.join(actual, keys, "full")
    variance = (F.col("actual") - F.col("budget"))
    return joined.select(*keys, F.col("budget").cast("decimal(28,2)").alias("budget"),
                         F.col("actual").cast("decimal(28,2)").alias("actual"),
                         variance.cast("decimal(29,2)").alias("variance"),
                         safe_div(variance, F.col("budget")).alias("variance_pct"))


def usual_department_paths(ledger: DataFrame) -> DataFrame:
    """The path that most postings of each department carry (ties: the least text)."""
    paths = (ledger.where(F.col("department_path").isNotNull() & F.col("department").isNotNull())
             .groupBy("department", "department_path").agg(F.count(F.lit(1)).alias("_n")))
    return paths.groupBy("department").agg(
        F.min_by("department_path", F.struct(-F.col("_n"), "department_path")).alias("department_path"))


def planned_and_booked(budget: DataFrame, ledger: DataFrame, chart: DataFrame, as_of: dt.date) -> DataFrame:
    """Budget lines and monthly ledger amounts in one shape: the nine dimensions, month, and ``budget`` or ``actual``.

    Budget lines are put in the shape of postings, so one set of rules maps,
    groups and signs both sides.  A budget line knows its department but not
    the path above it, which comes from the department's postings.  ``actual``
    is what the dense statement carries.
    """
    lines = budget_long(budget).join(usual_department_paths(ledger), "department", "left").select(
        fiscal_year("month").alias("book_year"), F.col("month").alias("posting_date"), "subsidiary",
        F.lit(None).cast("string").alias("party_name"), "department_path", "department",
        F.trim("account_number").alias("account"), "account_type", F.coalesce("amount", F.lit(0)).alias("amount"))
    planned = classified(lines, chart).select(
        *DIMENSIONS, "month", F.col("signed_amount").alias("budget"), F.lit(None).cast("decimal(28,2)").alias("actual"))
    booked = monthly_signed_amounts(ledger, chart, as_of).select(
        *DIMENSIONS, "month", F.lit(None).cast("decimal(18,2)").alias("budget"),
        F.when(has_dense_amounts(), F.col("amount")).cast("decimal(28,2)").alias("actual"))
    return planned.unionByName(booked)


def budget_vs_dense_actual(budget: DataFrame, ledger: DataFrame, chart: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                           start: dt.date = DENSE_START, first: dt.date = BUDGET_FY_FIRST,
                           last: dt.date = BUDGET_FY_LAST) -> DataFrame:
    """Budget against the dense income statement for every tuple of either, on each month end of the budget year.

    Both sides are summed per tuple and month before they meet; the year's
    months then come from a bounded sequence, as in the dense statement.
    ``actual`` is NULL in months that the dense statement does not reach.
    """
    monthly = planned_and_booked(budget, ledger, chart, as_of).groupBy(*DIMENSIONS, "month").agg(
        F.struct(F.sum("budget").cast("decimal(28,2)").alias("budget"),
                 F.sum("actual").cast("decimal(28,2)").alias("actual")).alias("sums"))
    nothing = F.lit(None).cast("struct<budget:decimal(28,2),actual:decimal(28,2)>")
    dense = densify(monthly, DIMENSIONS, "month", "sums", first, last, fill=nothing)
    reached = F.col("month").between(month_end_of(start), closed_month_end(as_of))
    zero = F.lit(0).cast("decimal(28,2)")
    out = dense.select("month", *DIMENSIONS, F.coalesce("sums.budget", zero).alias("budget"),
                       F.when(reached, F.coalesce("sums.actual", zero)).alias("actual"))
    variance = F.col("actual") - F.col("budget")
    return out.select("*", variance.cast("decimal(29,2)").alias("variance"),
                      safe_div(variance, F.col("budget")).alias("variance_pct")
                      ).orderBy(F.col("month").desc(), "account_number")


COMPARED_DIMENSIONS = ["entity", "account_group", "account_department", "account_number"]


def income_statement_comparisons(budget: DataFrame, ledger: DataFrame, chart: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                                 start: dt.date = DENSE_START, first: dt.date = BUDGET_FY_FIRST, last: dt.date = BUDGET_FY_LAST) -> DataFrame:
    """The dense statement at four dimensions, each month beside its budget, earlier months and their average, a row for each.

    A tuple's months are gathered in one map, bounded by the calendar, from which every comparison is looked up;
    nothing is joined or sorted.  A comparison with a month before ``start`` is NULL, and so is the budget outside
    its year.
    """
    money, zero = "decimal(28,2)", F.lit(0).cast("decimal(28,2)")
    monthly = planned_and_booked(budget, ledger, chart, as_of).groupBy(*COMPARED_DIMENSIONS, "month").agg(
        F.sum("budget").cast(money).alias("budget"), F.sum("actual").cast(money).alias("actual"))
    tuples = monthly.groupBy(*COMPARED_DIMENSIONS).agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("budget", "actual")))).alias("_by"))
    dense = tuples.select("*", F.explode(month_ends_between(start, closed_month_end(as_of))).alias("month"))

    def earlier(months: int) -> Column:
        then = F.last_day(F.add_months("month", -months))
        return F.when(then >= month_end_of(start), F.coalesce(F.element_at("_by", then)["actual"], zero))

    before = [earlier(n) for n in (1, 2, 3)]
    known = sum((b.isNotNull().cast("int") for b in before[1:]), before[0].isNotNull().cast("int"))
    total = sum((F.coalesce(b, zero) for b in before[1:]), F.coalesce(before[0], zero)).cast("decimal(30,2)")
    in_year = F.col("month").between(month_end_of(first), month_end_of(last))
    compared = {
        "Budget": F.when(in_year, F.coalesce(F.element_at("_by", F.col("month"))["budget"], zero)), "Monthly": before[0],
        "Quarterly": before[2], "Annual": earlier(12), "Trailing 3-Month Average": F.round(F.try_divide(total, F.nullif(known, F.lit(0))), 6)}
    rows = dense.select("month", *COMPARED_DIMENSIONS, F.coalesce(F.element_at("_by", F.col("month"))["actual"], zero).cast(money).alias("amount"),
                        F.inline(F.array(*[F.struct(F.lit(n).alias("compare_to"), c.cast("decimal(34,6)").alias("compared")) for n, c in compared.items()])))
    variance = (F.col("amount") - F.col("compared")).cast("decimal(35,6)")
    return rows.select("month", *COMPARED_DIMENSIONS, "compare_to", "amount", "compared", variance.alias("variance"),
                       safe_div(variance, F.col("compared")).alias("variance_pct"))


def ledger_statement_tieout(ledger: DataFrame, chart: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                            start: dt.date = DENSE_START) -> DataFrame:
    """Where ledger amounts drop out of the income statements or count twice, per book year and account type.

    The chart is reduced to its matches per key before it meets the postings,
    so no posting is repeated.  Copies of an entry are found by a first
    aggregate per entry, whose sums the second one adds up.
    """
    matches = chart.groupBy(F.trim("account_number").alias("_number"), F.col("department").alias("_department"),
                            F.col("acct_type").alias("_type")).agg(F.count(F.lit(1)).alias("_matches"))
    found = ledger.join(matches, [
        account_number_of("account") == F.col("_number"),
        F.coalesce(F.col("department"), F.lit(NO_DEPARTMENT)) == F.col("_department"),
        F.col("account_type") == F.col("_type")], "left")
    amount, n = F.coalesce("amount", F.lit(0)), F.col("_matches")
    closed = F.coalesce(in_closed_month(as_of), F.lit(False))
    month = clamp(month_end("posting_date"), *fiscal_bounds("book_year"))
    lost = n.isNull() | F.col("subsidiary").isNull() | ~month.between(month_end_of(start), closed_month_end(as_of))
    parts = found.select(
        "entry_id", "book_year", "account_type", amount.alias("ledger_amount"),
        F.when(closed, 0).otherwise(amount).alias("open_amount"),
        F.when(closed & n.isNotNull(), amount * (n - 1)).otherwise(0).alias("repeated_amount"),
        F.when(closed & lost, amount * F.coalesce(n, F.lit(1))).otherwise(0).alias("lost_amount"))
    sums = ["ledger_amount", "open_amount", "repeated_amount", "lost_amount"]
    per_entry = parts.groupBy("entry_id", "book_year", "account_type").agg(
        F.count(F.lit(1)).alias("entries"), F.first("ledger_amount").alias("_once"), *[F.sum(c).alias(c) for c in sums])
    total = per_entry.groupBy("book_year", "account_type").agg(
        F.sum("entries").alias("entries"), F.sum(F.col("ledger_amount") - F.col("_once")).alias("copied_amount"),
        *[F.sum(c).alias(c) for c in sums])
    total = total.withColumn("statement_amount", F.expr("ledger_amount - open_amount + repeated_amount"))
    total = total.withColumn("dense_amount", F.expr("statement_amount - lost_amount"))
    return total.select("book_year", "account_type", "entries", *[F.col(c).cast("decimal(28,2)").alias(c) for c in [
        "ledger_amount", "copied_amount", "open_amount", "repeated_amount", "statement_amount", "lost_amount",
        "dense_amount"]])


def ledger_unmapped_postings(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Postings that find no chart row, per account text, department and type."""
    keys = chart.select(F.trim("account_number").alias("_k_number"), F.col("department").alias("_k_department"),
                        F.col("acct_type").alias("_k_type")).distinct()
    cond = [
        account_number_of("account") == F.col("_k_number"),
        F.coalesce(F.col("department"), F.lit(NO_DEPARTMENT)) == F.col("_k_department"),
        F.col("account_type") == F.col("_k_type"),
    ]
    unmapped = ledger.join(keys, cond, "left_anti")
    return (unmapped.groupBy("account", "department", "account_type")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount"),
                 F.min("posting_date").alias("first_date"), F.max("posting_date").alias("last_date")))


def chart_key_conflicts(chart: DataFrame) -> DataFrame:
    """Chart keys held by several rows, flagging rows that disagree."""
    attrs = F.struct("functional_line", "account_rollup", "account_name")
    return (chart.groupBy(F.trim("account_number").alias("account_number"), "department", "acct_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("functional_line").alias("distinct_lines"),
                 (F.count_distinct(attrs) > 1).alias("conflicting"))
            .where(F.col("rows") >= 2))


def income_by_party(ledger: DataFrame, chart: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Signed closed-month amounts per fiscal year, cleaned party name and account group."""
    return (classified_postings(ledger, chart, as_of)
            .groupBy("fiscal_year", strip_party_code("party_name").alias("party"), "account_group")
            .agg(F.sum("signed_amount").alias("amount"), F.count(F.lit(1)).alias("entries")))


def income_statement_for_entities(ledger: DataFrame, chart: DataFrame, entities: Iterable[str],
                                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Signed monthly amounts at four-column grain, limited to permitted entities.

    The permitted set is pushed below the aggregate as a plain ``IN`` filter, so
    Parquet row groups of other entities are skipped by the scan.
    """
    allowed = sorted(set(entities))
    if not allowed:
        ledger = ledger.where(F.lit(False))
    else:
        ledger = ledger.where(F.col("subsidiary").isin(allowed))
    return (classified_postings(ledger, chart, as_of)
            .groupBy("month", "entity", "account_group", "account_subgroup")
            .agg(F.sum("signed_amount").alias("amount")))


def top_vendors_by_spend(ledger: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` vendors by spend per book year, from vendor-coded postings.

    The per-year ranking is a top-k, planned as a window group limit: each task
    keeps only its best ``top`` rows per year before the final sort.
    """
    spend = (ledger.where(F.col("party_name").startswith("VEND"))
             .groupBy("book_year", F.substr("party_name", F.lit(11)).alias("vendor"))
             .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("postings")))
    w = Window.partitionBy("book_year").orderBy(F.col("spend").desc_nulls_last(), F.col("vendor").asc_nulls_last())
    return (spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("book_year", F.col("rank").cast("int"), "vendor", "spend", "postings"))


def approx_distinct_parties_by_month(ledger: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct counterparties per subsidiary and posting month.

    Uses mergeable HLL sketches (``hll_sketch_agg``): small sets are kept as
    exact hash lists, so counts below a few hundred come out exact, and larger
    ones carry a relative error of about 1.6% at ``lg_config_k`` = 12.  Each
    task builds partial sketches, so a hot subsidiary costs no more than any
    other group.
    """
    sketch = F.hll_sketch_agg("party_name", lg_config_k)
    return (ledger.groupBy("subsidiary", month_start("posting_date").alias("month"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("parties"),
                 F.count(F.lit(1)).alias("entries")))


# --------------------------------------------------------------------------- table entry points

def _ledger_and_chart(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "ledger_entries"), load(spark, tables_dir, "account_map")


def run_income_statement(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return income_statement(*_ledger_and_chart(spark, tables_dir), as_of)


def run_dense_income_statement(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return dense_income_statement(*_ledger_and_chart(spark, tables_dir), as_of)


def run_account_month_grid(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return account_month_grid(load(spark, tables_dir, "account_map"), as_of)


def run_budget_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budget_long(load(spark, tables_dir, "budget_plan"))


def run_budget_with_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budget_with_accounts(load(spark, tables_dir, "budget_plan"), load(spark, tables_dir, "account_map"))


def run_budget_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budget_vs_actual(load(spark, tables_dir, "budget_plan"), load(spark, tables_dir, "ledger_entries"))


def run_budget_vs_dense_actual(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return budget_vs_dense_actual(load(spark, tables_dir, "budget_plan"), *_ledger_and_chart(spark, tables_dir), as_of)


def run_income_statement_comparisons(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return income_statement_comparisons(load(spark, tables_dir, "budget_plan"), *_ledger_and_chart(spark, tables_dir), as_of)


def run_ledger_statement_tieout(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ledger_statement_tieout(*_ledger_and_chart(spark, tables_dir), as_of)


def run_ledger_unmapped_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_unmapped_postings(*_ledger_and_chart(spark, tables_dir))


def run_chart_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_key_conflicts(load(spark, tables_dir, "account_map"))


def run_income_by_party(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return income_by_party(*_ledger_and_chart(spark, tables_dir), as_of)


# Entities granted to the sample reader of the entity-restricted statement.
SAMPLE_READER_ENTITIES = ["Brightwater Systems Inc.", "Brightwater Systems Ltd (UK)"]


def run_income_statement_for_entities(spark: SparkSession, tables_dir: str,
                                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return income_statement_for_entities(*_ledger_and_chart(spark, tables_dir), SAMPLE_READER_ENTITIES, as_of)


def run_top_vendors_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_vendors_by_spend(load(spark, tables_dir, "ledger_entries"))


def run_approx_distinct_parties_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_parties_by_month(load(spark, tables_dir, "ledger_entries"))

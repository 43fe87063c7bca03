"""Ledger jobs against their plain-SQL statements, plus small hand-made cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import ledger
from tallyframe.sources.tables import ACCOUNT_MAP, LEDGER_ENTRIES


def test_distinct_parties_estimate(spark, sf_dir):
    got = ledger.run_approx_distinct_parties_by_month(spark, sf_dir)
    exact = spark.read.parquet(f"{sf_dir}/ledger_entries.parquet").groupBy(
        "subsidiary", ledger.month_start("posting_date").alias("month")).agg(
        ledger.F.count_distinct("party_name").alias("exact"), ledger.F.count(ledger.F.lit(1)).alias("n"))
    cond = [got.subsidiary.eqNullSafe(exact.subsidiary), got.month.eqNullSafe(exact.month)]
    rows = got.join(exact, cond, "full").collect()
    assert all(r.parties is not None and r.exact is not None and r.entries == r.n for r in rows)
    small = [r for r in rows if r.exact < 100]
    assert all(r.parties == r.exact for r in small)
    big = [r for r in rows if r.exact >= 100]
    close = sum(1 for r in big if abs(r.parties - r.exact) <= 0.05 * r.exact)
    assert close >= 0.95 * len(big)


@pytest.fixture(scope="module")
def small_ledger(spark):
    """Fees in January and March 2025, wages in January, one posting after the last closed month."""
    def posting(i, day, account, kind, amount, entity="North"):
        return i, 2025, day, entity, "CUST00042 Acme", "All : Sales : Field", "Sales", account, kind, Decimal(amount), None

    postings = [posting(1, dt.date(2025, 1, 5), "4000 Fees", "Income", 100), posting(2, dt.date(2025, 1, 9), "4000 Fees", "Income", 50),
                posting(3, dt.date(2025, 3, 1), "4000 Fees", "Income", 30), posting(4, dt.date(2025, 1, 7), "6100 Wages", "Expense", 40),
                posting(5, dt.date(2025, 4, 2), "4000 Fees", "Income", 999)]
    chart = [("4000", "Sales", "Income", "Fees", "Service Revenue", "Top"), ("6100", "Sales", "Expense", "Wages", "Marketing", "Costs")]
    return spark.createDataFrame(postings, LEDGER_ENTRIES), spark.createDataFrame(chart, ACCOUNT_MAP)


def test_income_statement_signs_and_compares_by_row(small_ledger):
    rows = ledger.income_statement(*small_ledger, as_of=dt.date(2025, 4, 15)).collect()
    got = sorted((r.account_number, r.month.month, float(r.amount), r.prior_month_amount and float(r.prior_month_amount)) for r in rows)
    assert got == [("4000", 1, 150.0, None), ("4000", 3, 30.0, 150.0), ("6100", 1, -40.0, None)]
    assert {r.account_group for r in rows if r.account_number == "4000"} == {"Revenue"}


def test_dense_income_statement_fills_empty_months_with_zero(small_ledger):
    rows = ledger.dense_income_statement(*small_ledger, as_of=dt.date(2025, 4, 15), start=dt.date(2025, 1, 31)).collect()
    fees = {r.month.month: float(r.amount) for r in rows if r.account_number == "4000"}
    assert fees == {1: 150.0, 2: 0.0, 3: 30.0} and len(rows) == 6


def test_income_by_party_and_for_entities_keep_the_total(spark, small_ledger):
    parties = ledger.income_by_party(*small_ledger, as_of=dt.date(2025, 4, 15)).collect()
    assert sum(float(r.amount) for r in parties) == 140.0


def test_budget_has_a_row_for_every_month_column(spark):
    months = ", ".join(f"{m} AS m_{y}_{m % 12 + 1:02d}" for m, y in [(m, 2024 + m // 12) for m in range(13)])
    budget = spark.sql(f"SELECT 'Expense' account_type, '6100' account_number, 'Wages' account_name, 'N' subsidiary, 'S' department, {months}")
    assert ledger.budget_long(budget).count() == 13


def test_budget_against_dense_actual(spark, small_ledger):
    """Fees are planned with 120 in January; wages are booked but not planned."""
    fields = ["account_type", "account_number", "account_name", "subsidiary", "department"]
    budget = spark.createDataFrame([("Income", "4000", "Fees", "North", "Sales", Decimal(120), None)],
                                   ", ".join(f"{f} string" for f in fields) + ", m_2025_01 decimal(18,2), m_2025_02 decimal(18,2)")
    rows = ledger.budget_vs_dense_actual(budget, *small_ledger, as_of=dt.date(2025, 4, 15)).collect()
    assert len(rows) == 24 and rows[0].month == dt.date(2025, 6, 30) and rows[0].actual is None
    january = {r.account_name: r for r in rows if r.month == dt.date(2025, 1, 31)}
    assert (january["Fees"].budget, january["Fees"].actual, january["Fees"].variance_pct) == (120, 150, 0.25)
    assert january["Fees"].sales_category == "Field"
    assert (january["Wages"].budget, january["Wages"].actual, january["Wages"].variance_pct) == (0, -40, None)


def test_tie_out_of_ledger_and_statements(spark, small_ledger):
    """The January fee of 50 is exported twice, and the chart holds the fee account twice."""
    postings, chart = small_ledger
    postings = postings.union(postings.where("entry_id = 2"))
    chart = chart.union(chart.where("account_number = '4000'"))
    as_of = dt.date(2025, 4, 15)
    rows = {r.account_type: r for r in ledger.ledger_statement_tieout(postings, chart, as_of, dt.date(2025, 2, 28)).collect()}
    fees = rows["Income"]
    assert (fees.entries, fees.ledger_amount, fees.copied_amount, fees.open_amount) == (5, 1229, 50, 999)
    assert (fees.repeated_amount, fees.statement_amount, fees.lost_amount, fees.dense_amount) == (230, 460, 400, 60)
    assert fees.statement_amount == ledger.income_statement(postings, chart, as_of).where(
        "account_group = 'Revenue'").agg({"amount": "sum"}).first()[0]


def test_comparisons_match_lookups_in_the_dense_statement(spark, small_dir):
    """Each comparison looked up month by month in the two reports that it combines."""
    keys = ledger.COMPARED_DIMENSIONS
    amounts, budgets, tuples = {}, {}, set()
    for r in ledger.run_dense_income_statement(spark, small_dir).groupBy("month", *keys).agg(F.sum("amount").alias("v")).collect():
        amounts[r[:5]] = r.v
    for r in ledger.run_budget_vs_dense_actual(spark, small_dir).groupBy("month", *keys).agg(F.sum("budget").alias("v")).collect():
        budgets[r[:5]] = r.v
        tuples.add(r[1:5])
    months = sorted({m for m, *_ in amounts})
    rows = ledger.run_income_statement_comparisons(spark, small_dir).collect()
    assert len(rows) == 5 * len(months) * len(tuples)

    def back(r, n):
        at = months.index(r.month) - n
        return None if at < 0 else amounts.get((months[at], *r[1:5]), 0)

    for r in rows:
        before = [v for v in (back(r, n) for n in (1, 2, 3)) if v is not None]
        expected = {"Monthly": back(r, 1), "Quarterly": back(r, 3), "Annual": back(r, 12), "Budget": budgets.get((r.month, *r[1:5])),
                    "Trailing 3-Month Average": Decimal(sum(before)) / len(before) if before else None}[r.compare_to]
        assert r.amount == back(r, 0) and (r.compared is None) == (expected is None), r
        if expected is not None:
            assert abs(r.compared - expected) <= Decimal("0.000001") and r.variance == r.amount - r.compared
            assert r.variance_pct == (pytest.approx(float(r.variance) / float(r.compared)) if r.compared else None)

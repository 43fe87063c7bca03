"""Customer overview, aged receivables and monthly project margins on small tables."""

from __future__ import annotations

import datetime as dt

from decimal import Decimal

from tests.compare import assert_same_rows
from tallyframe.plans import customers, ledger, projects, quality, sql_statement


def test_aged_receivables(spark):
    """One invoice half paid and 31 days late, one overpaid, one settled, one after the report date."""
    day = dt.date
    invoices = spark.createDataFrame(
        [(1, 7, 100.0, day(2025, 1, 1), day(2025, 1, 31)), (2, 7, 10.0, day(2025, 1, 1), day(2025, 1, 31)),
         (3, 8, 5.0, day(2025, 1, 1), day(2025, 1, 31)), (4, 7, 99.0, day(2025, 4, 1), day(2025, 5, 1)),
         (5, None, 3.0, day(2025, 3, 1), day(2025, 3, 31))],
        "invoice_id long, customer_id long, amount double, invoiced_on date, due_on date")
    receipts = spark.createDataFrame(
        [(1, 25.0, day(2025, 2, 1)), (1, 25.0, day(2025, 2, 1)), (1, 50.0, day(2025, 4, 1)), (2, 12.0, day(2025, 2, 1)),
         (3, 5.0, day(2025, 2, 1)), (3, 1.0, None)], "invoice_id long, amount double, received_on date")
    names = spark.createDataFrame([(7, "Seven")], "customer_id long, customer_name string")
    rows = {r.customer_id: r for r in customers.receivables_aging(invoices, receipts, names, day(2025, 3, 3)).collect()}
    assert set(rows) == {7, None}
    seven = rows[7]
    assert (seven.customer_name, seven.open_invoices, seven.days_31_60, seven.credit, seven.total) == ("Seven", 1, 50.0, -2.0, 48.0)
    assert rows[None].not_due == 3.0


def test_overview_adds_up_to_its_sources(spark, small_dir):
    rows = {r.account_id: r for r in customers.run_customer_overview(spark, small_dir).collect()}
    accounts = spark.read.parquet(f"{small_dir}/accounts.parquet").where("is_test = 'false'").collect()
    deals = spark.read.parquet(f"{small_dir}/deals.parquet").collect()
    assert set(rows) == {a.account_id for a in accounts}
    for key, row in rows.items():
        won = [d for d in deals if d.account_id == key and d.stage == "Closed Won"]
        assert row.won_deals == len(won) and row.won_amount == sum(d.total_amount or 0 for d in won)
        assert row.last_won_on == max((d.close_date for d in won if d.close_date), default=None)
        assert row.open_deals == sum(d.account_id == key and d.stage not in ("Closed Won", "Closed Lost") for d in deals)


def test_project_margins_add_up_to_project_risk(spark, small_dir):
    margins = projects.run_project_margin_by_month(spark, small_dir).groupBy("project_id").agg(
        {"cost": "sum", "unbilled": "sum", "revenue": "sum"}).collect()
    risk = {r.project_id: r for r in projects.run_project_risk(spark, small_dir).collect()}
    assert len(margins) == len(risk)
    for row in margins:
        whole = risk[row.project_id]
        assert row["sum(cost)"] == (whole.cost or 0) and row["sum(unbilled)"] == (whole.unbilled or 0)
        assert abs((row["sum(revenue)"] or 0) - (whole.revenue or 0)) < 1e-6


def test_mirrored_columns_match_sets(spark, small_dir):
    """Every pair of columns of three tables, compared as Python sets."""
    tables = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ["staff", "deals", "metric_feed"]}
    columns = {(t, f.name): (f.dataType, {r[0] for r in df.select(f.name).collect()} - {None})
               for t, df in tables.items() for f in df.schema.fields}
    expected = {(a, b): (len(x), len(y), len(x & y)) for a, (s, x) in columns.items() for b, (u, y) in columns.items()
                if a < b and s == u and x & y}
    got = {((r.table_a, r.column_a), (r.table_b, r.column_b)): (r.distinct_a, r.distinct_b, r.shared)
           for r in quality.mirrored_columns(tables).collect()}
    assert got == expected


def test_backlog_runs_from_the_first_month_to_the_last_closed_one(spark):
    """Customer 7 buys 100 hours in January and uses 30 in March; customer 8 isn't an account and only uses hours."""
    day, when = dt.date, dt.datetime
    deals = spark.createDataFrame(
        [(7, "Closed Won", day(2025, 1, 9), 60.0), (7, "Closed Won", day(2025, 1, 31), 40.0), (7, "Closed Won", day(2025, 2, 1), None), (7, "Closed Lost", day(2024, 1, 1), 9.0),
         (7, "Closed Won", day(2025, 4, 1), 9.0), (7, "Closed Won", None, 9.0), (None, "Closed Won", day(2025, 1, 9), 9.0)],
        "account_id long, stage string, close_date date, service_hours double")
    staged = spark.createDataFrame([(7, when(2025, 3, 31, 23, 59), 30.0), (8, when(2025, 3, 1), 5.0), (None, when(2025, 3, 1), 5.0), (7, when(2025, 4, 1), 5.0)],
                                   "customer_id long, created_on timestamp_ntz, duration_value double")
    accounts = spark.createDataFrame([(7, "Seven")], "account_id long, account_name string")
    rows = customers.services_backlog(deals, staged, accounts, day(2025, 4, 20)).orderBy("customer_id", "month").collect()
    assert [(r.customer_id, r.account_name, r.month.month, r.sold_hours, r.delivered_hours, r.backlog) for r in rows] == [
        (7, "Seven", 1, 100, 0, 100), (7, "Seven", 2, 0, 0, 100), (7, "Seven", 3, 0, 30, 70), (8, None, 3, 0, 5, -5)]


def test_organisations_gather_parties_deals_and_services(spark):
    """Accounts 1 and 2 share a short name; a party goes to account 4 by its name, not to 3 by its short name."""
    day, when, money = dt.date, dt.datetime, Decimal
    accounts = spark.createDataFrame([(1, "North  House", "NH"), (2, "North Annex", "nh "), (3, "NH East", "North House x"), (4, "North House X", None)],
                                     "account_id long, account_name string, short_name string")
    chart = spark.createDataFrame([("4000", "Fees", "Sales", "Income", "Event Revenue", "R"), ("6000", "Pay", "Sales", "Expense", "Sales expense", "P")],
                                  "account_number string, account_name string, department string, acct_type string, functional_line string, account_rollup string")
    posted = [("4000 Fees", "Income", "CUST00001 north house", 100), ("4000 Fees", "Income", "NORTH HOUSE X", 7), ("4000 Fees", "Income", "nh", 20), ("4000 Fees", "Income", None, 3),
              ("4000 Fees", "Income", "Unknown", 4), ("6000 Pay", "Expense", "nh", 50)]
    entries = spark.createDataFrame(
        [(2025, day(2024, 9, 1), account, kind, "Sales", party, money(amount), "E", None) for account, kind, party, amount in posted],
        "book_year int, posting_date date, account string, account_type string, department string, party_name string, amount decimal(18,2), subsidiary string, department_path string")
    deals = spark.createDataFrame([(2, "Closed Won", day(2024, 7, 1), money(10)), (2, "Closed Won", None, money(10)), (1, "Closed Lost", day(2024, 7, 1), money(10)),
                                   (9, "Closed Won", day(2024, 6, 30), None), (1, "Closed Won", day(2025, 3, 1), money(10))],
                                  "account_id long, stage string, close_date date, total_amount decimal(18,2)")
    staged = spark.createDataFrame([(1, when(2025, 2, 28, 23), money("1.5"), money("0.00000001")), (1, when(2025, 3, 1), money(1), money(1))],
                                   "customer_id long, created_on timestamp_ntz, duration_value decimal(18,6), cost_value decimal(38,8)")
    rows = customers.organisation_profitability(entries, chart, accounts, deals, staged, day(2025, 3, 31)).collect()
    assert {(r.cluster_id, r.fiscal_year): tuple(r)[2:] for r in rows} == {
        (1, 2025): (120, 10, money("1.5"), money("0.00000001"), money("119.99999999")), (4, 2025): (7, 0, 0, 0, 7), (None, 2025): (7, 0, 0, 0, 7), (None, 2024): (0, 0, 0, 0, 0)}


def test_organisation_revenue_adds_up_to_the_ledger(spark, sf_dir):
    years = {r[0]: r[1] for r in customers.run_organisation_profitability(spark, sf_dir).groupBy("fiscal_year").agg({"revenue": "sum"}).collect()}
    parties = ledger.run_income_by_party(spark, sf_dir).where("account_group = 'Revenue'").groupBy("fiscal_year").agg({"amount": "sum"}).collect()
    assert parties and all(years[int(r[0][2:])] == r[1] for r in parties)


def test_products_to_offer_match_sql(spark, sf_dir):
    assert_same_rows(customers.run_cross_sell_candidates(spark, sf_dir), sql_statement("cross_sell_candidates"), sf_dir)


def test_products_to_offer_on_three_customers(spark):
    """Customers 1 and 2 own A and B, 2 also C; customer 3 owns A and is offered B before C.  Deleted lines and test accounts don't count."""
    accounts = spark.createDataFrame([(1, "false"), (2, "false"), (3, "false"), (4, "true"), (5, None)], "account_id long, is_test string")
    deals = spark.createDataFrame([(i, i, "Closed Won") for i in range(1, 6)] + [(6, 3, "Closed Lost"), (7, None, "Closed Won")], "deal_id long, account_id long, stage string")
    lines = [(1, "A", None), (1, "B", "no"), (2, "A", None), (2, "A", None), (2, "B", None), (2, "C", None), (3, "A", None), (3, "B", " Yes"), (4, "D", None), (5, "D", None), (6, "B", None), (7, "A", None)]
    found = customers.cross_sell_candidates(accounts, deals, spark.createDataFrame(lines, "deal_id long, product_name string, deleted string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "C", 0.5, "B", 1, 1), (3, "B", 2 / 3, "A", 2, 1), (3, "C", 1 / 3, "A", 1, 2)]

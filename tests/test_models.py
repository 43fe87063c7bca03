"""Models and review jobs: held-out accuracy, coverage and exact results on built rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyframe.plans import models
from tallyframe.sources.tables import load


@pytest.fixture()
def observed(spark):
    """The session after one of its queries was observed."""
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("rows")).collect()
    assert rows.get["rows"] == 3
    return spark


def test_deals_are_scored_after_an_observed_query(observed, small_dir):
    deals = load(observed, small_dir, "deals")
    assert models.deal_win_model(deals).count() == deals.where("stage NOT IN ('Closed Won', 'Closed Lost')").count()
    assert all(0 <= r.win_probability <= 1 for r in models.deal_win_model(deals).collect())


def test_deal_win_model_beats_chance_on_held_out_deals(spark, data_root):
    deals = load(spark, os.path.join(data_root, "sf0.1"), "deals")
    labelled = models.labelled_deals(deals)
    assert labelled.count() >= 1000
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    scored = models.fit_deal_model(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc >= 0.60


def test_deal_win_model_scores_every_open_deal(spark, sf_dir):
    deals = load(spark, sf_dir, "deals")
    out = models.deal_win_model(deals)
    open_ids = {r.deal_id for r in deals.where(~deals.stage.isin("Closed Won", "Closed Lost")).collect()}
    rows = out.collect()
    assert {r.deal_id for r in rows} == open_ids and len(rows) == len(open_ids)
    assert all(0.0 <= r.win_probability <= 1.0 for r in rows)


def test_forecast_bookings_of_reopened_deals(spark, data_root):
    """A fifth of the closed deals is opened again: the expected number of won ones is near the true one."""
    deals = load(spark, os.path.join(data_root, "sf0.1"), "deals").where(F.col("stage").isin("Closed Won", "Closed Lost"))
    reopened = F.crc32(F.col("deal_id").cast("string")) % 5 == 0
    truly_won = deals.where(reopened & (F.col("stage") == "Closed Won")).count()
    rows = models.bookings_forecast(deals.withColumn("stage", F.when(reopened, "Negotiation").otherwise(F.col("stage")))).collect()
    assert sum(r.expected_deals for r in rows) == pytest.approx(truly_won, rel=0.1)
    assert sum(r.open_deals for r in rows) == deals.where(reopened).count()
    assert all(0 <= r.expected_deals <= r.open_deals for r in rows)


def test_forecast_bookings_without_closed_deals(spark, small_dir):
    deals = load(spark, small_dir, "deals").where("stage NOT LIKE 'Closed%'")
    assert all(r.won_amount == 0 and r.expected_deals == r.open_deals / 2 for r in models.bookings_forecast(deals).collect())
    assert models.bookings_forecast(deals.limit(0)).count() == 0


def test_mappings_of_removed_chart_rows_are_found_again(spark, sf_dir):
    entries, chart = load(spark, sf_dir, "ledger_entries"), load(spark, sf_dir, "account_map")
    key = [F.trim("account_number"), F.col("department"), F.col("acct_type")]
    removed = F.crc32(F.concat_ws("|", *key)) % 5 == 0
    left = chart.where(~removed)
    numbers, departments = ({r[0] for r in left.select(c).distinct().collect()} for c in key[:2])
    true: dict[tuple, set] = {}
    for *k, line in chart.where(removed).select(*key, F.lower("functional_line")).collect():
        true.setdefault(tuple(k), set()).add(line)
    hits = []
    for r in models.chart_mapping_suggestions(entries, left).collect():
        k = (r.account.strip(" ").split(" ")[0], r.department or "- No Department -", r.account_type)
        if k in true and k[0] in numbers and k[1] in departments:
            hits.append((r.functional_line and r.functional_line.lower()) in true[k])
    assert len(hits) > 20 and sum(hits) / len(hits) >= 0.9


def test_mapping_of_a_padded_account_is_the_matching_row(spark):
    """Spaces and case change nothing; an account that shares nothing with the chart has no suggestion."""
    chart = spark.createDataFrame([("a1 ", "Sales", "Expense", "Line one", "Roll"), ("A2", "Sales", "Expense", None, None)],
                                  "account_number string, department string, acct_type string, functional_line string, account_rollup string")
    posted = [(" A1 Pay", "Sales", "Expense"), ("a1 pay", "Other", "Expense"), ("A1 PAY ", "Other", "Expense"), ("zz", None, "None"), (" A2 x", "Sales", "Expense")]
    entries = spark.createDataFrame([(*p, Decimal(1), dt.date(2025, 1, 1)) for p in posted],
                                    "account string, department string, account_type string, amount decimal(18,2), posting_date date")
    found = {r.account: (r.functional_line, r.account_rollup, r.confidence) for r in models.chart_mapping_suggestions(entries, chart).collect()}
    assert found[" A1 Pay"] == ("Line one", "Roll", 1.0) and found[" A2 x"] == (None, None, 1.0) and found["zz"] == (None, None, 0.0)
    assert found["a1 pay"] == found["A1 PAY "] and found["a1 pay"][:2] == ("Line one", "Roll") and 0.5 < found["a1 pay"][2] < 1


def test_churn_model_covers_every_account(spark, sf_dir):
    out = models.run_account_churn_model(spark, sf_dir).collect()
    accounts = load(spark, sf_dir, "accounts").count()
    assert len(out) == accounts
    assert all(0.0 <= r.churn_probability <= 1.0 for r in out)


def test_accounts_are_scored_after_an_observed_query(observed, small_dir):
    out = models.run_account_churn_model(observed, small_dir).collect()
    assert len(out) == load(observed, small_dir, "accounts").count()
    assert all(0 <= r.churn_probability <= 1 for r in out)


def test_forecast_extends_a_linear_trend(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 13)] + [dt.date(2025, m, 1) for m in range(1, 13)]
    rows = [("Revenue", m, Decimal(100 + 10 * i)) for i, m in enumerate(months)]
    dense = spark.createDataFrame(rows, "account_group string, month date, amount decimal(28,2)")
    out = sorted(models.revenue_forecast(dense).collect(), key=lambda r: r.months_ahead)
    assert [r.months_ahead for r in out] == list(range(1, 13))
    assert out[0].month == dt.date(2026, 1, 31)
    for r in out:
        assert r.forecast_amount == pytest.approx(100 + 10 * (23 + r.months_ahead), abs=1e-6)
        assert r.lower == pytest.approx(r.forecast_amount, abs=1e-6)


def test_anomalies_flag_built_cases(spark):
    base = dt.datetime(2025, 3, 3, 9)
    rows = [(i, 7, base + dt.timedelta(days=i), "Hours", Decimal("2.0"), Decimal("100.00"), "USD") for i in range(40)]
    rows += [(100, 7, base + dt.timedelta(days=50), "Hours", Decimal("-1.0"), Decimal("100.00"), "USD"),
             (101, 7, base + dt.timedelta(days=60), "Hours", Decimal("30.0"), Decimal("100.00"), "USD"),
             (102, 8, base, "Hours", Decimal("2.0"), Decimal("100.00"), "USD"),
             (102, 8, base, "Hours", Decimal("2.0"), Decimal("100.00"), "USD")]
    entries = spark.createDataFrame(rows, "entry_id long, created_by long, created_on timestamp_ntz, "
                                          "duration_unit string, duration_value decimal(18,6), "
                                          "billing_rate decimal(18,2), billing_currency string")
    staff = spark.createDataFrame([(7, "Person Seven")], "staff_id long, display_name string")
    got = {r.entry_id: set(r.reasons) for r in models.time_entry_anomalies(entries, staff).collect()}
    assert "non-positive duration" in got[100]
    assert {"unusual duration for person", "too many hours in one day"} <= got[101]
    assert 102 not in got and 5 not in got

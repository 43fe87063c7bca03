"""Scorecard jobs against their plain-SQL statements, plus the worked traffic-light example."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import publish
from tallyframe.sources.tables import DEALS, load


def test_history_keeps_what_each_refresh_knew(spark, scratch_dir):
    """May's value arrives as 90 and is corrected to 100 a month later; refreshing a date again changes nothing."""
    feed = spark.createDataFrame(
        [(1, "kpi_actual", dt.date(2025, 5, 1), "Seats", 100.0), (2, "kpi_target_monthly", dt.date(2025, 5, 1), "Seats", 100.0)],
        "feed_row_id long, source string, month date, metric string, value double").selectExpr(
        "*", "cast(null as string) movement_type", "cast(null as string) product_group", "cast(null as string) product_type")
    first, second = dt.date(2025, 6, 8), dt.date(2025, 7, 8)
    deliveries = spark.createDataFrame([(1, first, 1, 80.0), (2, first, 1, 90.0), (3, first, 2, 100.0), (4, second, 1, 100.0)],
                                       "delivery_id long, delivered_on date, feed_row_id long, value double")
    deals = spark.createDataFrame([], DEALS)
    lines = spark.createDataFrame([], "deal_id long, total_price_net double, solution_family string, solution string")
    for days in [[second], [first], [second]]:
        rows = publish.scorecard_history(deals, lines, feed, deliveries, f"{scratch_dir}/history", days).orderBy("refresh_date").collect()
    assert [(r.actual, r.status, r.previous_refresh_status, r.status_changed) for r in rows] == [
        (90.0, "Red", None, None), (100.0, "Green", "Red", True)]

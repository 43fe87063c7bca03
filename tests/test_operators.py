"""Reusable operators on built rows: allocation, row numbering with a hot group, ranking, medians, spines."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators.allocation import allocate
from tallyframe.operators.periods import month_ends_between
from tallyframe.operators.quantiles import exact_median
from tallyframe.operators.ranking import rank_desc, row_number_in_group


def test_allocate_spreads_and_adds_back(spark):
    rows = [(1, 90.0), (1, 90.0), (1, 90.0), (2, 0.0), (2, 0.0), (3, 50.0), (None, 10.0)]
    df = spark.createDataFrame(rows, "k long, total double")
    out = {(r.k, r.total_spread) for r in allocate(df, ["k"], ["total"]).collect()}
    assert out == {(1, 30.0), (2, None), (3, 50.0), (None, None)}
    kept = {(r.k, r.total_spread) for r in allocate(df, ["k"], ["total"], zero_as_null=False).collect()}
    assert (2, 0.0) in kept


def test_row_numbers_match_a_window_with_a_hot_group(spark):
    # One key holds most rows, others are small; NULL keys and NULL order values are included.
    rows = [(1, i % 97) for i in range(3000)] + [(k, i) for k in range(2, 40) for i in range(5)]
    rows += [(None, 3), (None, None), (5, None)]
    df = spark.createDataFrame(rows, "k long, v long").withColumn("id", F.monotonically_increasing_id())
    got = row_number_in_group(df, ["k"], ["v", "id"], "rn", partitions=8)
    w = Window.partitionBy("k").orderBy(F.col("v").asc_nulls_last(), F.col("id").asc_nulls_last())
    want = df.withColumn("rn", F.row_number().over(w))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_rank_desc_shares_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, 5.0), (4, None), (5, 1.0)], "id long, s double")
    got = {r.id: r.rank for r in rank_desc(df, "s", "rank").collect()}
    assert got == {2: 1, 1: 2, 3: 2, 5: 4, 4: None}


def test_exact_median_even_and_odd(spark):
    rows = [("a", float(v)) for v in [5, 1, 3]] + [("b", float(v)) for v in [4, 1, 3, 2]] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": statistics.median([5, 1, 3]), "b": statistics.median([4, 1, 3, 2])}


def test_month_spine_is_bounded_and_ordered(spark):
    got = spark.range(1).select(F.explode(month_ends_between(dt.date(2024, 11, 15), dt.date(2025, 2, 3)))).collect()
    assert [r[0] for r in got] == [dt.date(2024, 11, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 31),
                                   dt.date(2025, 2, 28)]
    empty = spark.range(1).select(F.explode(month_ends_between(dt.date(2025, 3, 1), dt.date(2025, 1, 1)))).count()
    assert empty == 0


def test_row_numbers_of_a_stored_table_with_a_hot_key(spark, scratch_dir):
    """Too many rows for the range boundaries to come from all of them."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tallyframe.operators.ranking import row_number_in_group

    rows = spark.range(400_000).selectExpr("id", "IF(id % 3 = 0, 0, id % 500) AS k", "hash(id) AS v", "repeat(cast(id AS string), 5) AS more")
    rows.write.mode("overwrite").parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    plain = stored.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("v", "id"))).select("id", "n")
    got = row_number_in_group(stored, ["k"], ["v", "id"], "n").select("id", "n")
    assert got.count() == 400_000 and got.exceptAll(plain).isEmpty()

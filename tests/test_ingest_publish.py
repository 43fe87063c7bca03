"""Ingest, upsert, exports, snapshots and restartable runs: results, reruns and round trips."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.plans import ingest, publish, quality
from tallyframe.sources.files import current_table, export_csv, read_csv, read_exports, replace_table
from tallyframe.sources.tables import ACCOUNT_MAP, LEDGER_ENTRIES, load


def test_reruns_do_not_double(spark, sf_dir):
    first = publish.run_nightly_reporting_run(spark, sf_dir).collect()
    again = publish.run_nightly_reporting_run(spark, sf_dir).collect()
    assert sorted(first) == sorted(again)
    snap1 = publish.run_customer_health_snapshots(spark, sf_dir).count()
    snap2 = publish.run_customer_health_snapshots(spark, sf_dir).count()
    assert snap1 == snap2


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch_dir):
    table, advised = os.path.join(scratch_dir, "table"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 40_000, numPartitions=8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set(advised, "200KB")
    try:
        ingest.merge_batch(spark, rows, table, "id", os.path.join(scratch_dir, "work"))
    finally:
        spark.conf.unset(advised)
    stored = spark.read.parquet(table)
    assert stored.select("_bucket").distinct().count() == 1 and stored.select("id", "text").exceptAll(rows).isEmpty()
    assert stored.count() == 40_000 and len(stored.inputFiles()) > 4


def _ledger_rows(spark, rows):
    return spark.createDataFrame(rows, LEDGER_ENTRIES)


def test_upsert_replaces_and_is_idempotent(spark, scratch_dir):
    d = dt.date(2025, 1, 5)
    base = [(1, 2024, d, "S", "p", "a : b", "b", "6100 Wages", "Expense", Decimal("10.00"), "m"),
            (2, 2024, d, "S", "p", "a : b", "b", "6100 Wages", "Expense", Decimal("20.00"), "m")]
    # Entry 2 is re-sent in the next year's batch with a corrected amount; entry 3 is new.
    later = [(2, 2025, d, "S", "p", "a : b", "b", "6100 Wages", "Expense", Decimal("25.00"), "m"),
             (3, 2025, d, "S", "p", "a : b", "b", "6100 Wages", "Expense", Decimal("30.00"), "m")]
    table, work = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "w")
    out = ingest.ledger_upsert(spark, _ledger_rows(spark, base + later), table, work)
    amounts = {r.entry_id: r.amount for r in out.collect()}
    assert amounts == {1: Decimal("10.00"), 2: Decimal("25.00"), 3: Decimal("30.00")}
    ingest.merge_batch(spark, _ledger_rows(spark, later), table, "entry_id", os.path.join(work, "again"))
    assert sorted(spark.read.parquet(table).select("entry_id", "amount").collect()) == \
        sorted((k, v) for k, v in amounts.items())


def test_upsert_over_several_buckets_writes_only_what_changed(spark, scratch_dir):
    def batch(ids, memo, party):
        return _ledger_rows(spark, [(i, 2024, dt.date(2024, 1, 5), "S", party, None, None, "6100 Wages", "Expense", Decimal(i), memo) for i in ids])

    def files():
        return {os.path.join(folder, f) for folder, _, found in os.walk(table) for f in found if f.endswith(".parquet")}

    table, work = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "w")
    ingest.merge_batch(spark, batch(range(100), "m", None), table, "entry_id", work, rows_in_bucket=20)
    first = files()
    ingest.merge_batch(spark, batch(range(50, 120), "m", None), table, "entry_id", work)
    assert first < files()
    ingest.merge_batch(spark, batch([7], None, "m"), table, "entry_id", work)  # the text moved to another column
    rows = {r.entry_id: (r.party_name, r.memo) for r in spark.read.parquet(table).collect()}
    assert spark.read.parquet(table).count() == 120 and len(first & files()) == len(first) - 1
    assert rows == {i: ("m", None) if i == 7 else (None, "m") for i in range(120)}


def test_quarantine_reasons_in_order(spark, scratch_dir):
    d = dt.date(2025, 1, 5)
    rows = [(1, 2025, None, "S", None, None, None, "6100 Wages", "Expense", None, None),
            (2, 2025, d, "S", None, None, None, "6100 Wages", "Expense", None, None),
            (3, 2025, d, "S", None, None, None, " 6100 Wages", "Expense", Decimal("1.00"), None),
            (4, 2025, d, "S", None, None, None, "61O0 Wages", "Expense", Decimal("1.00"), None),
            (5, 2025, d, "S", None, None, None, "6100 Wages", "Expense", Decimal("1.00"), None),
            (5, 2025, d, "S", None, None, None, "6100 Wages", "Expense", Decimal("1.00"), None)]
    src = os.path.join(scratch_dir, "src")
    _ledger_rows(spark, rows).write.parquet(src)
    out = ingest.load_ledger_exports(spark, src, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q"))
    assert [r.entry_id for r in out.collect()] == [5]
    reasons = {r.entry_id: r.reason for r in current_table(spark, os.path.join(scratch_dir, "q")).collect()}
    assert reasons == {1: "missing posting_date", 2: "missing amount", 3: "bad account number",
                       4: "bad account number"}


def test_csv_keeps_nulls_empties_spaces_and_quotes(spark, scratch_dir):
    rows = [(" 6400 ", "- No Department -", "Expense", 'Rent, "HQ"', None, ""),
            ("6100", "Sales", "Expense", "Wages\\n", "", None)]
    df = spark.createDataFrame(rows, ACCOUNT_MAP)
    path = os.path.join(scratch_dir, "csv")
    export_csv(df, path)
    assert sorted(read_csv(spark, path, schema=ACCOUNT_MAP).collect()) == sorted(df.collect())


def test_column_profile_matches_brute_force(spark, small_dir):
    df = load(spark, small_dir, "deals")
    prof = {r.column_name: r for r in quality.column_profile(df, "deals").collect()}
    pdf = df.toPandas()
    for c in df.columns:
        col = pdf[c]
        assert prof[c].rows == len(pdf)
        assert prof[c].nulls == int(col.isna().sum()), c
        assert prof[c].distinct_values == col.dropna().astype(str).nunique(), c
        if col.dtype == object and all(isinstance(v, str) for v in col.dropna()):
            assert prof[c].blanks == int(col.dropna().map(lambda v: v.strip(" ") == "").sum()), c


def test_changed_batch_is_applied_again(spark, scratch_dir):
    row = (1, 2024, dt.date(2024, 1, 5), "S", "p", "a : b", "b", "6100 Wages", "Expense")
    table, work = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "w")
    for amount in ("10.00", "12.00"):
        out = ingest.ledger_upsert(spark, _ledger_rows(spark, [(*row, Decimal(amount), "m")]), table, work)
        assert [r.amount for r in out.collect()] == [Decimal(amount)]


def test_scorecard_refresh_sees_changed_inputs(spark, small_dir, scratch_dir):
    for name in ("deals", "deal_lines", "metric_feed"):
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    out = os.path.join(scratch_dir, "out")
    before = publish.scorecard_refresh(spark, scratch_dir, out).where("metric = 'ARR'").selectExpr("sum(actual)").first()[0]
    feed = load(spark, small_dir, "metric_feed")
    doubled = os.path.join(scratch_dir, "doubled")
    feed.withColumn("value", (feed["value"] * 2).cast("decimal(18,6)")).coalesce(1).write.parquet(doubled)
    part = next(f for f in os.listdir(doubled) if f.endswith(".parquet"))
    shutil.copyfile(os.path.join(doubled, part), os.path.join(scratch_dir, "metric_feed.parquet"))
    after = publish.scorecard_refresh(spark, scratch_dir, out).where("metric = 'ARR'").selectExpr("sum(actual)").first()[0]
    assert after == pytest.approx(2 * before)


def test_csv_exports_count_values_with_line_breaks(spark, scratch_dir):
    report = spark.createDataFrame([("two\nlines", 1), (None, 2)], "a string, b int")
    counts = publish.export_reports_csv(spark, {"r": report, "none": report.where("false"), "never": spark.createDataFrame([], report.schema)}, scratch_dir)
    assert {r.dataset: r.rows for r in counts.collect()} == {"r": 2, "none": 0, "never": 0}


def test_column_profile_tells_microseconds_apart(spark):
    df = spark.sql("SELECT explode(array(timestamp_ntz'2025-01-01 00:00:00.000100', timestamp_ntz'2025-01-01 00:00:00.000200')) t") \
        .selectExpr("t", "array(t) AS nested")
    assert [r.distinct_values for r in quality.column_profile(df, "x").collect()] == [2, 2]


def test_correcting_a_year_twice_keeps_rows_added_between(spark, scratch_dir):
    def rows(year, ids, amount):
        return [(i, year, dt.date(year, 1, 5), "S", None, None, None, "6100 Wages", "Expense", Decimal(amount), None) for i in ids]

    table, work = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "w")
    first, more = rows(2024, range(60), 1), rows(2025, range(100, 160), 1)
    for ledger in (first, first[1:] + rows(2024, [0], 2), first[1:] + rows(2024, [0], 2) + more, first[1:] + rows(2024, [0], 3) + more):
        out = ingest.ledger_upsert(spark, _ledger_rows(spark, ledger), table, work, rows_in_bucket=20)
        assert sorted((r.entry_id, r.amount) for r in out.collect()) == sorted((r[0], r[9]) for r in ledger)


def test_a_replaced_table_holds_the_new_rows_only(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 2024), (2, 2025)], "id int, year int")
    assert current_table(spark, scratch_dir) is None
    assert replace_table(rows, scratch_dir, ["year"]).count() == 2
    assert replace_table(rows.where("year = 2025"), scratch_dir, ["year"]).count() == 1
    assert [tuple(r) for r in current_table(spark, scratch_dir).select("id", "year").collect()] == [(2, 2025)]


def test_a_write_that_stops_leaves_the_old_table(spark, scratch_dir):
    old = replace_table(spark.range(5), scratch_dir)
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(spark.range(100).selectExpr("if(id = 99, raise_error('stopped on purpose'), id) AS id"), scratch_dir)
    assert current_table(spark, scratch_dir).count() == 5
    replace_table(old.selectExpr("id + 1 AS id"), scratch_dir)  # a table can be replaced by what is read from it
    assert sorted(r.id for r in current_table(spark, scratch_dir).collect()) == [1, 2, 3, 4, 5] and old.count() == 5


def test_yearly_files_with_other_columns_and_bad_records(spark, scratch_dir):
    """Made-up exports: the second year's columns stand in another order, with one more and without the memo."""
    os.mkdir(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/sales_2024.csv", "w", encoding="utf-8") as file:
        file.write('entry_id,posting_date,subsidiary,party_name,department_path,department,account,account_type,amount,memo\n'
                   '1,2024-01-05, S ,"a ""b"", c",,"",6100 Wages,Expense,1.50,"two\nlines é"\n'
                   '2,2024-01-05,S,p,,,6100 Wages,Expense,pending,"m"\n3,2024-01-05,S\n')
    with open(f"{scratch_dir}/in/sales_2025.csv", "w", encoding="utf-8") as file:
        file.write("amount,entry_id,extra,posting_date\n2.00,4,x,2025-02-01\n,5,,\n")
    rows = ingest.load_yearly_exports(spark, f"{scratch_dir}/in", f"{scratch_dir}/table").orderBy("entry_id").collect()
    assert [tuple(r) for r in rows] == [
        ("sales_2024", "FY2024", 1, dt.date(2024, 1, 5), " S ", 'a "b", c', None, "", "6100 Wages", "Expense", Decimal("1.50"), "two\nlines é"),
        ("sales_2025", "FY2025", 4, dt.date(2025, 2, 1), *[None] * 6, Decimal("2.00"), None), ("sales_2025", "FY2025", 5, *[None] * 9)]
    bad = ingest.malformed_exports(spark, f"{scratch_dir}/table").collect()
    assert sorted(tuple(r) for r in bad) == [("sales_2024", '2,2024-01-05,S,p,,,6100 Wages,Expense,pending,"m"'), ("sales_2024", "3,2024-01-05,S")]


@pytest.mark.parametrize("newline", ["\n", "\r\n", "\r"])
def test_a_file_is_shared_out_at_any_byte(spark, scratch_dir, newline):
    """Made-up records with line breaks, stray quotes and an empty line; splits of a few bytes begin inside all of them."""
    records = ['id,"long\nname"', '1,"two\nlines, ""q"""', '2,a"b', "", '3,"stray"x', "x,bad", '4,""', "5,", '6,"a\n\n\n"",""\n,"', "7,é\"", '8,"é,\n"']
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8", newline="") as file:
        file.write("".join(r.replace("\n", newline) + newline for r in records))
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("long\nname", T.StringType())])
    expected = [(1, 'two\nlines, "q"', None), (2, 'a"b', None), (3, '"stray"x', None), (None, "bad", "x,bad"), (4, "", None), (5, None, None),
                (6, 'a\n\n\n","\n,', None), (7, 'é"', None), (8, "é,\n", None)]
    size = "spark.sql.files.maxPartitionBytes"
    try:
        for most in (7, 16, 31, 1000):
            spark.conf.set(size, str(most))
            rows = read_exports(spark, scratch_dir, schema)
            assert {tuple(r)[1:] for r in rows.collect()} == set(expected)
            assert rows.count() == len(expected) and (most == 1000 or rows.rdd.getNumPartitions() > 3)
    finally:
        spark.conf.unset(size)


def test_a_refresh_reads_one_year_and_leaves_earlier_ones(spark, scratch_dir):
    chart = spark.createDataFrame([("6100", "- No Department -", "Expense", "Wages", "Sales Expense", "R")], ACCOUNT_MAP)

    def entries(amounts):
        return _ledger_rows(spark, [(i, y, dt.date(y, 3, 5), "S", None, None, None, "6100 Wages", "Expense", a and Decimal(a), None) for i, (y, a) in enumerate(amounts)])

    def files(year):
        folder = f"{scratch_dir}/fiscal_year=FY{year}"
        return {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}

    def stored():
        return sorted((r.fiscal_year, r.amount, r.prior_month_amount) for r in spark.read.parquet(scratch_dir).collect())

    chart_and_table = chart, scratch_dir
    before = [(2024, 1), (2025, 10), (2026, 100)]
    assert publish.refresh_income_statement(spark, entries(before), *chart_and_table, 2025).count() == 1
    untouched = files(2024)
    after = [(2024, 7), (2025, 20), (2026, 700)]  # only 2025 is refreshed
    for expected in ([("changed", -10, -20, -10)], []):
        changes = publish.refresh_income_statement(spark, entries(after), *chart_and_table, 2025).collect()
        assert [(r.status, r.previous_amount, r.amount, r.change) for r in changes] == expected
        assert stored() == [("FY2024", -1, None), ("FY2025", -20, -1), ("FY2026", -100, -20)]
    assert files(2024) == untouched

"""Data-quality reports over raw tables: column profiles and repeated rows or keys.

Both reports are aggregates that Spark combines map-side: the profile counts
NULLs and blanks of every column in one pass and counts distinct values from
(column, value) pairs that are de-duplicated before the shuffle; the duplicate
report groups identical rows once and derives key statistics from those groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.columns import safe_div
from tallyframe.sources.tables import load

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

PROFILED_TABLES = ["ledger_entries", "time_entries", "deals", "work_items"]

# Tables known to be re-exported, with the key that should be unique.
REEXPORTED_TABLES = [("ledger_entries", "entry_id"), ("time_entries", "entry_id"), ("deal_lines", "line_id")]


RAW_TABLES = ["ledger_entries", "account_map", "budget_plan", "metric_feed", "feed_deliveries", "accounts", "deals",
              "deal_lines", "staff", "work_items", "time_entries", "fx_rates", "job_applications"]


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: NULLs, blanks, exact distinct values and whether it is mostly empty."""
    fields = df.schema.fields
    text = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[(F.count_if(F.trim(F.col(f.name)) == "") if f.name in text else F.lit(0).cast("bigint")).alias(f"b_{i}")
          for i, f in enumerate(fields)]).first()
    # Distinct values from (column, value text) pairs; nested values compare as their JSON text.
    def as_text(f: T.StructField) -> Column:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(F.col(f.name), {"timestampFormat": MICROSECONDS, "timestampNTZFormat": MICROSECONDS})
        return F.col(f.name).cast("string")

    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), as_text(f).alias("v"),
                 F.col(f.name).isNull().alias("null")) for i, f in enumerate(fields)])).alias("p"))
    distinct = (pairs.where(~F.col("p.null")).select("p.c", "p.v").distinct()
                .groupBy("c").agg(F.count(F.lit(1)).alias("distinct_values")))
    rows = counts["_rows"]
    base = df.sparkSession.createDataFrame(
        [(i, f.name, rows, counts[f"n_{i}"], counts[f"b_{i}"]) for i, f in enumerate(fields)],
        "c int, column_name string, rows bigint, nulls bigint, blanks bigint")
    out = base.join(distinct, "c", "left")
    share = F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double"))
    empty = F.try_divide((F.col("nulls") + F.col("blanks")).cast("double"), F.col("rows").cast("double")) > 0.9
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "blanks",
                      F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                      share.alias("null_share"), F.coalesce(empty, F.lit(False)).alias("mostly_empty"))


def duplicate_rows(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct rows, repeated keys, extra rows and keys whose rows differ, for one table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = groups.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    totals = per_key.agg(
        F.sum("_rows").alias("rows"), F.sum("_variants").alias("distinct_rows"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_keys"))
    return totals.select(
        F.lit(table_name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.col("repeated_keys").cast("bigint"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("extra_rows"),
        F.col("conflicting_keys").cast("bigint"))


def duplicate_rows_report(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    parts = [duplicate_rows(df, name, key) for name, df, key in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mirrored_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Pairs of equally typed columns, within and across ``tables``, that share values, and how far they overlap.

    Each distinct value gets one bit per column that holds it (a partial
    aggregate with one shuffle).  Values held by the same columns are then
    counted together, so pairs are only formed between columns, never between
    rows.  List, map and struct columns are left out.
    """
    nested = (T.ArrayType, T.MapType, T.StructType)
    columns = sorted((name, f.name, f.dataType.simpleString()) for name, df in tables.items()
                     for f in df.schema.fields if not isinstance(f.dataType, nested))
    number = {(table, column): i for i, (table, column, _) in enumerate(columns)}
    words = range(len(columns) // 63 + 1)
    cells = None
    for name, df in tables.items():
        held = [F.struct(F.lit(number[t, c]).alias("i"), F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value"))
                for t, c, kind in columns if t == name]
        part = df.select(F.explode(F.array(*held)).alias("cell")).select("cell.*").where(F.col("value").isNotNull())
        cells = part if cells is None else cells.unionByName(part)
    bit = F.expr("shiftleft(1L, i % 63)")
    holders = cells.groupBy("kind", "value").agg(*[
        F.bit_or(F.when(F.floor(F.col("i") / 63) == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in words])
    sets = holders.groupBy(*[f"w{w}" for w in words]).agg(F.count(F.lit(1)).alias("n"))
    members = F.array_compact(F.array(*[
        F.when(F.col(f"w{i // 63}").bitwiseAND(F.lit(1 << i % 63)) != 0, F.lit(i)) for i in range(len(columns))]))
    pairs = (sets.select("n", members.alias("m")).select("n", "m", F.explode("m").alias("a"))
             .select("n", "a", F.explode(F.filter("m", lambda b: b >= F.col("a"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("shared")))
    distinct = pairs.where(F.col("a") == F.col("b")).select(F.col("a").alias("i"), F.col("shared").alias("distinct"))
    names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c, _ in columns])
    out = pairs.where(F.col("a") < F.col("b"))
    for side in ["a", "b"]:
        out = out.join(distinct.select(F.col("i").alias(side), F.col("distinct").alias(f"distinct_{side}")), side)
        out = out.withColumn(f"_{side}", F.element_at(names, F.col(side) + 1))
    return out.select(
        F.col("_a.table").alias("table_a"), F.col("_a.column").alias("column_a"), F.col("_b.table").alias("table_b"),
        F.col("_b.column").alias("column_b"), "distinct_a", "distinct_b", "shared",
        safe_div(F.col("shared"), F.col("distinct_a") + F.col("distinct_b") - F.col("shared")).alias("overlap"))


# --------------------------------------------------------------------------- table entry points

def run_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [column_profile(load(spark, tables_dir, t), t) for t in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rows_report([(t, load(spark, tables_dir, t), k) for t, k in REEXPORTED_TABLES])


def run_mirrored_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mirrored_columns({t: load(spark, tables_dir, t) for t in RAW_TABLES})

"""Loading the raw reporting tables, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)


def _fields(*specs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in specs])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

LEDGER_ENTRIES = _fields(
    ("entry_id", L), ("book_year", I), ("posting_date", D), ("subsidiary", S),
    ("party_name", S), ("department_path", S), ("department", S), ("account", S),
    ("account_type", S), ("amount", MONEY), ("memo", S))

ACCOUNT_MAP = _fields(
    ("account_number", S), ("department", S), ("acct_type", S), ("account_name", S),
    ("functional_line", S), ("account_rollup", S))

TIME_ENTRIES = _fields(
    ("entry_id", L), ("external_id", S), ("work_item_id", L), ("project_id", L),
    ("created_by", L), ("approved_by", L), ("reported_by", L), ("created_on", TS),
    ("duration_unit", S), ("duration_value", RATE), ("regular_hours", S), ("charged", S),
    ("comment", S), ("billing_rate", MONEY), ("billing_currency", S), ("cost_value", MONEY),
    ("price_value", MONEY))

BUDGET_MONTHS = [f"m_{y}_{m:02d}" for y, m in
                 [(2024, 7), (2024, 8), (2024, 9), (2024, 10), (2024, 11), (2024, 12),
                  (2025, 1), (2025, 2), (2025, 3), (2025, 4), (2025, 5), (2025, 6)]]

BUDGET_PLAN = _fields(
    ("account_type", S), ("account_number", S), ("account_name", S), ("subsidiary", S),
    ("department", S), *[(c, MONEY) for c in BUDGET_MONTHS])

DEALS = _fields(
    ("deal_id", L), ("deal_full_id", S), ("account_id", L), ("account_short_name", S),
    ("name", S), ("close_date", D), ("created_at", TS), ("stage", S), ("order_type", S),
    ("record_type", S), ("subscription_term", I), ("beds", I), ("quote_beds", I),
    ("service_hours", RATE), ("total_amount", MONEY), ("current_arr", MONEY),
    ("total_revenue", MONEY), ("services_net", MONEY), ("software_net", MONEY),
    ("full_ramp_value", MONEY), ("currency", S), ("owner_name", S), ("region", S),
    ("lost_reason", S))

# Declared schemas by table name; tables without an entry keep their file schema.
SCHEMAS: dict[str, T.StructType] = {
    "ledger_entries": LEDGER_ENTRIES,
    "account_map": ACCOUNT_MAP,
    "time_entries": TIME_ENTRIES,
    "budget_plan": BUDGET_PLAN,
    "deals": DEALS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str, declared: bool = False) -> DataFrame:
    """Scan one raw table.

    With ``declared=True`` the table is read with its declared schema, so a file
    whose columns drifted fails loudly (or is cast by the reader) instead of
    silently changing the types of every downstream job.
    """
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))

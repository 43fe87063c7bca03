"""Result comparison between Spark frames and DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "ledger_entries", "account_map", "budget_plan", "metric_feed", "accounts", "deals", "deal_lines",
    "staff", "work_items", "time_entries", "fx_rates", "job_applications", "feed_deliveries",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, str) else (x is None, "str", x) for x in row)


def normalise(rows, places: int = 4):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, sql: str, tables_dir: str, places: int = 4, rel: float = 1e-6):
    """Multiset equality of a Spark frame and a DuckDB statement, column by column, in order."""
    expected_cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected_cols], \
        (spark_df.columns, expected_cols)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, b = normalise(got, places), normalise(expected, places)
    if a == b:
        return
    mismatches = 0
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=10 ** -places * 2):
                    mismatches += 1
                    break
            elif u != v:
                mismatches += 1
                break
        if mismatches:
            raise AssertionError(f"first differing row:\nspark:  {x}\nduckdb: {y}")

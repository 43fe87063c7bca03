"""Column-level helpers shared by the reporting jobs.

All helpers return JVM-side ``Column`` expressions so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "z - No Data"
NO_DEPARTMENT = "- No Department -"

# Spellings that count as true in free-text flag columns (after trim and lower-case).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truthy(c: str | Column) -> Column:
    """Free-text flag to boolean; anything unrecognised, NULL included, is false."""
    return F.coalesce(F.lower(F.trim(col(c))).isin(TRUE_WORDS), F.lit(False))


def clean_label(c: str | Column, default: str = MISSING) -> Column:
    """Drop a leading ``/Type/`` prefix from an enumeration id; NULL gets the missing label."""
    return F.coalesce(F.regexp_replace(col(c), r"^/[^/]*/", ""), F.lit(default))


def hash_key(c: str | Column) -> Column:
    """Hex MD5 surrogate key of the value's text; NULL stays NULL."""
    return F.md5(col(c).cast("string"))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b as double, NULL when b is 0 or NULL."""
    return F.try_divide(col(a).cast("double"), F.nullif(col(b).cast("double"), F.lit(0.0)))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def month_end(d: str | Column) -> Column:
    return F.last_day(col(d))


def month_index(d: str | Column) -> Column:
    """Months since year 0, so calendar offsets become integer range frames."""
    return F.year(col(d)) * 12 + F.month(col(d))


def fiscal_year(d: str | Column, start_month: int = 7) -> Column:
    """Fiscal year of a date: months from ``start_month`` on belong to the next year."""
    return (F.year(col(d)) + F.when(F.month(col(d)) >= start_month, 1).otherwise(0)).cast("int")


def fiscal_bounds(year: str | Column) -> tuple[Column, Column]:
    """First and last month end of fiscal year Y: 31 July Y-1 and 30 June Y."""
    y = col(year).cast("int")
    return (F.last_day(F.make_date(y - 1, F.lit(7), F.lit(1))),
            F.last_day(F.make_date(y, F.lit(6), F.lit(1))))


def clamp(value: str | Column, lo: Column, hi: Column) -> Column:
    """Move a value into [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    v = col(value)
    return F.when(v > hi, hi).when(v < lo, lo).otherwise(v)


def account_number_of(account: str | Column) -> Column:
    """Text before the first space of a 'number name' account label ('' when it starts with a space)."""
    return F.split_part(col(account), F.lit(" "), F.lit(1))


def path_level(path: str | Column, level: int, sep: str = " : ", default: str = "N/A") -> Column:
    """Level ``level`` of a delimited hierarchy path; missing or empty gives ``default``."""
    part = F.split_part(col(path), F.lit(sep), F.lit(level))
    return F.coalesce(F.nullif(part, F.lit("")), F.lit(default))


def strip_party_code(name: str | Column) -> Column:
    """Drop the 10-character CUST/VEND code in front of a party name (case-sensitive)."""
    n = col(name)
    return F.when(F.left(n, F.lit(4)).isin("CUST", "VEND"),
                  F.coalesce(F.substr(n, F.lit(11)), F.lit(""))).otherwise(n)


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def ts_lit(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")

"""Period operators: month spines, calendar offsets and row-position comparisons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import date_lit, month_index


def month_ends_between(first: dt.date | Column, last: dt.date | Column) -> Column:
    """Array of month ends from ``first``'s month through ``last``'s month (empty when reversed).

    Used with ``explode`` to give every row its own copy of a bounded calendar,
    which needs no join and no broadcast.
    """
    a = F.trunc(date_lit(first) if isinstance(first, dt.date) else first, "month")
    b = F.trunc(date_lit(last) if isinstance(last, dt.date) else last, "month")
    starts = F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    return F.transform(starts, lambda d: F.last_day(d))


def closed_month_end(as_of: dt.date) -> dt.date:
    """Last month end strictly before ``as_of``'s month end."""
    first = as_of.replace(day=1)
    return first - dt.timedelta(days=1)


def row_comparisons(df: DataFrame, keys: Sequence[str], month: str, value: str,
                    prefix: str = "") -> DataFrame:
    """Prior row, 12 rows back and mean of up to 3 preceding rows, by row position."""
    w = Window.partitionBy(*keys).orderBy(month)
    return df.select(
        "*",
        F.lag(value, 1).over(w).alias(f"{prefix}prior_month_amount"),
        F.avg(F.col(value).cast("double")).over(w.rowsBetween(-3, -1)).alias(f"{prefix}trailing_3_avg"),
        F.lag(value, 12).over(w).alias(f"{prefix}prior_year_amount"),
    )


def calendar_offset(df: DataFrame, keys: Sequence[str], month: str, value: str | Column,
                    months_back: int, alias: str) -> DataFrame:
    """Value of the row exactly ``months_back`` calendar months earlier (NULL when that month is absent).

    A range frame over a month index reads the same key's row of that month, so
    missing months give NULL instead of the previous row as ``lag`` would.
    Rows must be unique per (keys, month).
    """
    w = (Window.partitionBy(*keys).orderBy(month_index(month))
         .rangeBetween(-months_back, -months_back))
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(alias, F.max(v).over(w))

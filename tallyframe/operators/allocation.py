"""Spreading header amounts evenly over the rows that share a key.

Header values (a deal's total, a project's budget) repeat on every line of the
header; reports divide them by the number of surviving lines so that summing
the lines gives the header back.  The line count is a partial aggregate joined
back on the key - a key holding a third of all rows is one pre-aggregated row
per task, and AQE can split the skewed join - rather than a window count that
would send the whole key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import count_per_key


def allocate(df: DataFrame, keys: Sequence[str], cols: Sequence[str], suffix: str = "_spread",
             zero_as_null: bool = True, rows_name: str = "_rows", lines: DataFrame | None = None) -> DataFrame:
    """Add ``<col><suffix>`` = col / rows sharing ``keys`` (as double), plus the row count ``rows_name``.

    With ``zero_as_null`` a header value of 0 spreads as NULL; a NULL key never
    matches its count, so its spread is NULL.  Where ``df`` holds headers apart from
    their many lines, ``lines`` are the rows to count.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    counts = count_per_key((df if lines is None else lines).where(has_key), keys, rows_name)
    cond = [df[k] == counts[k] for k in keys]
    out = df.join(counts, cond, "left").select(df["*"], counts[rows_name])
    for c in cols:
        value = F.nullif(F.col(c), F.lit(0)) if zero_as_null else F.col(c)
        out = out.withColumn(f"{c}{suffix}", F.try_divide(value.cast("double"), F.col(rows_name).cast("double")))
    return out

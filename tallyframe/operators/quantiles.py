"""Exact medians without gathering a group in one place.

Spark's exact ``percentile``/``median`` aggregates buffer every value of a
group in one task.  Here values are numbered within their group with the
skew-safe ``row_number_in_group`` and the one or two middle rows are kept; the
only aggregate left is over at most two rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import count_per_key
from tallyframe.operators.ranking import row_number_in_group


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Median of non-NULL ``value`` per group: the middle value, or the mean of the two middle ones."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    counts = count_per_key(vals, keys, "_n")
    numbered = row_number_in_group(vals, keys, ["_v"], "_pos")
    cond = [numbered[k].eqNullSafe(counts[k]) for k in keys]
    joined = numbered.join(counts, cond, "inner").select(*[numbered[k] for k in keys], "_v", "_pos", "_n")
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    middle = joined.where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return middle.groupBy(*keys).agg(F.avg("_v").alias(name))

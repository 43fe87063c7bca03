"""Join helpers: one row or one count per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as ``max_by`` over a struct, a partial aggregate: each map task
    keeps one candidate per key before the shuffle, so a key that holds a third
    of all rows costs no more than any other key.  Order ties resolve to one of
    the tied rows; add a unique column to ``order`` for a deterministic pick.
    """
    value_cols = list(value_cols) if value_cols is not None else [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order_struct).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in value_cols])


def collapse_min(df: DataFrame, key: str) -> DataFrame:
    """One row per key taking, per column independently, the least value.

    Values of one output row may come from different input rows; this keeps
    a star-schema lookup from fanning out fact rows (a partial aggregate).
    """
    return df.groupBy(key).agg(*[F.min(c).alias(c) for c in df.columns if c != key])


def count_per_key(df: DataFrame, keys: Sequence[str], name: str = "_rows",
                  non_null: str | None = None) -> DataFrame:
    """Row count per key as a small frame to join back.

    Preferred over ``count().over(Window.partitionBy(key))`` for keys that can
    be hot: the count is a partial aggregate, and joining it back lets AQE split
    a skewed partition, which it cannot do for a window.
    """
    agg = F.count(non_null).alias(name) if non_null else F.count(F.lit(1)).alias(name)
    return df.groupBy(*keys).agg(agg)

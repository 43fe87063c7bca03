"""Row numbering within groups that may be very large.

``row_number().over(partitionBy(key))`` sends every row of a key to one task,
so a key holding a third of all rows becomes a straggler that also has to sort
and buffer all of them.  ``row_number_in_group`` splits such groups instead:

1. range-partition on (group keys, order keys) - a hot group spans several
   partitions because its order values differ;
2. number rows within each (partition, group) piece;
3. store the numbered rows, count the pieces and turn the counts into running offsets per group - a
   window over one row per piece, tiny next to the data;
4. add each piece's offset to its local numbers.

Every step is a DataFrame operation; no group is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpointed


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]


def row_number_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str,
                        partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... per group of ``keys`` in ``order`` (NULLs last); ties get distinct numbers."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _order_cols(order)
    sort_cols = [F.col(k).asc_nulls_last() for k in keys] + order_cols
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_piece", F.spark_partition_id())
    local = F.row_number().over(Window.partitionBy("_piece", *keys).orderBy(*order_cols))
    # Range boundaries are sampled anew each time the plan runs: both uses below need the same stored pieces.
    numbered = checkpointed(ranged.withColumn("_local", local))
    pieces = numbered.groupBy("_piece", *keys).agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("_piece").alias("_o_piece"), *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    cond = [F.col("_piece") == F.col("_o_piece")] + [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    out = numbered.join(offsets, cond, "inner")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_piece", "_local", "_o_piece", "_offset", *[f"_o_{k}" for k in keys]))


def rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: 1 for the greatest ``value``; ties share the lowest number; NULL values get NULL.

    Row numbers come from the distributed ``row_number_in_group`` over the
    whole frame, then each tied value takes its least row number.
    """
    scored = df.where(F.col(value).isNotNull())
    numbered = row_number_in_group(scored, [], [F.col(value).desc()], "_rn")
    firsts = numbered.groupBy(F.col(value).alias("_v")).agg(F.min("_rn").alias(name))
    ranked = numbered.join(firsts, numbered[value] == firsts["_v"], "inner").drop("_v", "_rn")
    unranked = df.where(F.col(value).isNull()).withColumn(name, F.lit(None).cast("int"))
    return ranked.unionByName(unranked)

"""Numbering and picking rows without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpointed


def stored_pieces(df: DataFrame) -> DataFrame:
    """``df`` written once below the shared work folder, with the partition of each row as ``_piece``."""
    return checkpointed(df.withColumn("_piece", F.spark_partition_id()))


def number_rows(stored: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, ... without gaps within each group of the non-null ``keys``.

    ``stored`` comes from ``stored_pieces``.  Rows are numbered within each (piece, group) and moved on by
    the size of the group's earlier pieces, so a group that holds most rows is spread like any other.  Within
    a piece the numbers follow ``order``; rows that tie in all of it are interchangeable.
    """
    local = F.row_number().over(Window.partitionBy("_piece", *keys).orderBy(*order))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("_piece", *keys).agg(F.count(F.lit(1)).alias("_size"))
    moved = sizes.select("_piece", *keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_moved"))
    numbered = stored.withColumn("_local", local).join(moved, ["_piece", *keys])
    return numbered.withColumn(name, F.col("_moved") + F.col("_local") - 1).drop("_piece", "_local", "_moved")


def rows_named(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``doc_id`` and ``text_hash`` (xxhash64 of the text), with their
    columns unchanged.  Of rows that repeat both, one is returned."""
    names = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    packed = packed_rows(docs).join(names, (F.col("hash") == F.col("kept_hash")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    nth = F.row_number().over(Window.partitionBy("hash", "id").orderBy(F.lit(1)))
    return packed.withColumn("nth", nth).where("nth = 1").select("row.*")


def packed_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one value ``row``, whatever its columns are called, with ``id`` and ``hash`` of its text."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))

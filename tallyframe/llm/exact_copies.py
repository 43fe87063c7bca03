"""Exact duplicates: texts that are equal once white space is deleted.

Rows meet by a 128-bit digest of the squeezed text.  Only digests that several rows share are looked at
again: their texts are grouped byte by byte, and a digest that turns out to hold different texts is split by
the text's SHA-256.  All steps are partial aggregates and joins on narrow rows, so a text with millions of
copies costs one row for each task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.numbering import rows_named
from tallyframe.session import checkpointed
from tallyframe.sources.tables import load

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def squeezed(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), saying which copy of its text stays.

    Of equal texts the row with the most characters stays, then the one with the smallest ``doc_id`` (NULL
    first); of rows that repeat both, any one.  NULL counts as the empty text, and empty texts equal each other.
    Returns doc_id, keep_id (``doc_id`` of the row that stays), group_size, kept, text_sha256, text_hash.
    """
    text = squeezed(F.col("text"))
    rows = checkpointed(docs.select(
        "doc_id", digest(text).alias("digest"), F.sha2(text, 256).alias("text_sha256"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("_chars"), F.monotonically_increasing_id().alias("_row"),
        F.xxhash64("text").alias("text_hash")))
    shared = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("digest")
    texts = (docs.select(digest(text).alias("digest"), text.alias("_text"))
             .join(shared, "digest", "left_semi").groupBy("digest", "_text").agg(F.lit(1).alias("_one")))
    collided = (texts.groupBy("digest").agg(F.count(F.lit(1)).alias("_texts")).where("_texts > 1")
                .select("digest", F.lit(True).alias("_collided")))
    rows = (rows.join(collided, "digest", "left")
            .withColumn("_apart", F.when(F.col("_collided"), F.col("text_sha256")).otherwise("")))
    best = rows.groupBy("digest", "_apart").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("_chars")).alias("c"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))).alias("_best"))
    return rows.join(best, ["digest", "_apart"]).select(
        "doc_id", F.col("_best.id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_best.row")).alias("kept"),
        "text_sha256", "text_hash")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``copy_groups`` keeps, one for each text, with their columns unchanged."""
    return rows_named(docs, copy_groups(docs).where("kept"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy groups of the whole ``documents`` table."""
    return copy_groups(load(spark, tables_dir, "documents")).drop("text_hash")

"""Training text from raw documents: quality, exact and near copies, personal data, token sequences.

Each stage is a function of (session, documents, tables folder).  ``run`` writes the result of each stage as
Parquet below the shared work folder and reads it back for the next, so that a lost executor costs no more than
the stage it was in.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.exact_copies import without_copies
from tallyframe.llm.near_copies import without_near_copies
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.private_data import with_surrogates
from tallyframe.llm.quality import good_documents
from tallyframe.session import stage_path
from tallyframe.sources.tables import load


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, load(spark, tables_dir, "labels"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return without_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def no_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and the length of the new text."""
    return with_surrogates(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def token_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document goes in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_text),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("personal data", no_private_data),
    ("packing", token_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs, folder = load(spark, tables_dir, "documents"), stage_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Ingesting raw exports: declared schemas, quarantine of invalid rows, de-duplication and upserts.

Exports overlap (re-sent rows are identical copies), so every load drops exact
repeats, and the ledger table is maintained by merging batches on the entry id,
which makes re-applying a batch harmless.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.columns import account_number_of
from tallyframe.session import checkpointed, stage_path
from tallyframe.sources.files import current_table, read_exports, read_if_there, replace_partitions, replace_table
from tallyframe.sources.tables import LEDGER_ENTRIES, TIME_ENTRIES, load, table_path

LEDGER_COLUMNS = [f.name for f in LEDGER_ENTRIES.fields]
TIME_ENTRY_COLUMNS = [f.name for f in TIME_ENTRIES.fields]


def ledger_rules() -> list[tuple[str, Column]]:
    """Ledger validity tests, in the order a rejected row reports them."""
    return [
        ("missing posting_date", F.col("posting_date").isNull()),
        ("missing amount", F.col("amount").isNull()),
        ("missing account_type", F.col("account_type").isNull()),
        ("bad account number", ~F.coalesce(account_number_of("account").rlike("^[0-9]+$"), F.lit(False))),
    ]


def time_entry_rules() -> list[tuple[str, Column]]:
    """Timesheet validity tests, in reporting order."""
    return [
        ("no work item or project", F.col("work_item_id").isNull() & F.col("project_id").isNull()),
        ("missing or negative duration", F.col("duration_value").isNull() | (F.col("duration_value") < 0)),
        ("missing created_on", F.col("created_on").isNull()),
    ]


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failed rule, NULL when the row passes every rule."""
    expr = F.lit(None).cast("string")
    for reason, failed in reversed(rules):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", first_failure(rules))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def load_ledger_exports(spark: SparkSession, source_path: str, table: str, quarantine: str) -> DataFrame:
    """Read ledger exports with the declared schema, quarantine invalid rows, write the table by book year.

    Both outputs are replaced as a whole on every run: reruns never append, and years that are gone from the source go.
    """
    raw = spark.read.schema(LEDGER_ENTRIES).parquet(source_path)
    valid, invalid = split_valid(raw, ledger_rules())
    replace_table(invalid, quarantine)
    return replace_table(valid.dropDuplicates(), table, partition_by=["book_year"]).select(*LEDGER_COLUMNS)


EXPORT_FIELDS = T.StructType([f for f in LEDGER_ENTRIES if f.name != "book_year"])


def load_yearly_exports(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load a folder of yearly ledger exports, one CSV file a year, and return the well-formed records.

    Every row carries the name of its file and the fiscal year that the name ends in.  Files may have other columns
    or another order than the rest, and a new year's file needs nothing but to be there.  Malformed records are kept
    in the same table, apart from the others, and can be read with ``malformed_exports``.
    """
    rows = read_exports(spark, folder, EXPORT_FIELDS).withColumn(
        "outcome", F.when(F.col("malformed").isNull(), "loaded").otherwise("quarantined"))
    stored = replace_table(rows, table, partition_by=["outcome"])
    return stored.where("outcome = 'loaded'").select(
        "source_table", F.concat(F.lit("FY"), F.right("source_table", F.lit(4))).alias("fiscal_year"), *EXPORT_FIELDS.names)


def malformed_exports(spark: SparkSession, table: str) -> DataFrame:
    """Records that ``load_yearly_exports`` could not read: the name of their file and their original text."""
    return current_table(spark, table).where("outcome = 'quarantined'").select("source_table", "malformed")


def load_time_entries(spark: SparkSession, source_path: str, table: str, quarantine: str) -> DataFrame:
    """Read timesheet rows with the declared schema, quarantine unusable rows, write the cleaned table."""
    raw = spark.read.schema(TIME_ENTRIES).parquet(source_path)
    valid, invalid = split_valid(raw, time_entry_rules())
    replace_table(invalid, quarantine)
    return replace_table(valid.dropDuplicates(), table).select(*TIME_ENTRY_COLUMNS)


# --------------------------------------------------------------------------- upsert by entry id

ROWS_IN_BUCKET = 5_000_000


def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a whole row.  Which values are NULL counts too, as the hash of a column list skips those."""
    return F.xxhash64(*[F.col(c).isNull() for c in columns], *columns)


def _bucket(key: str, buckets: int) -> Column:
    return F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, key: str, work: str,
                rows_in_bucket: int = ROWS_IN_BUCKET) -> None:
    """Upsert ``batch`` into the Parquet table at ``table`` by ``key``.

    The table is partitioned by a hash bucket of the key, in as many buckets as the first batch fills.  Rows that
    the table holds already are left out, and rows with a new key are appended, so only buckets with a changed row
    are rebuilt: in a scratch folder first, a new one for each merge, then swapped in with a dynamic partition
    overwrite, since a table cannot be overwritten by a query that reads it.  A batch applied again, or after a
    stop half way, adds just what is missing.
    """
    incoming, current = batch.dropDuplicates([key]), read_if_there(spark, table)
    stored = current.select("_bucket").first() if current is not None else None
    if stored is None:
        buckets = batch.count() // rows_in_bucket + 1
        _by_bucket(incoming.withColumn("_bucket", _bucket(key, buckets))).parquet(table)
        return
    content = row_hash(batch.columns)
    known = current.select(key, content.alias("_known"))
    news = checkpointed(incoming.withColumn("_content", content).join(known, key, "left")
                        .where("_known IS NULL OR _known != _content")
                        .withColumn("_bucket", _bucket(key, int(stored[0].split("-of-")[1]))))
    changed = news.where("_known IS NOT NULL").select(*current.columns)
    touched = [r[0] for r in changed.select("_bucket").distinct().collect()]
    if touched:
        kept = current.where(F.col("_bucket").isin(touched)).join(changed.select(key), key, "left_anti")
        staged = os.path.join(work, f"merge-{uuid.uuid4().hex}")
        _by_bucket(kept.unionByName(changed)).parquet(staged)
        replace_partitions(spark.read.parquet(staged), table, ["_bucket"])
    _by_bucket(news.where("_known IS NULL").select(*current.columns)).mode("append").parquet(table)


def _by_bucket(df: DataFrame) -> DataFrameWriter:
    """Writer of ``df`` by bucket.  A bucket that has grown large is shared out among several tasks, each with a file of its own."""
    return df.hint("rebalance", F.col("_bucket")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_bucket")


def _completed(spark: SparkSession, log_path: str) -> set[str]:
    log = read_if_there(spark, log_path)
    return {r.batch for r in log.select("batch").distinct().collect()} if log is not None else set()


def ledger_upsert(spark: SparkSession, ledger: DataFrame, table: str, work: str,
                  years: Sequence[int] | None = None, rows_in_bucket: int = ROWS_IN_BUCKET) -> DataFrame:
    """Apply yearly ledger batches in order, merging each by entry id; resume skips applied batches.

    A small log of applied batches, each with a hash of its rows, sits next to the table, so that a changed batch
    is applied again; a stop between the merge and the log entry only means that the batch is merged again, which
    leaves the table unchanged.
    """
    log_path = os.path.join(work, "applied_batches")
    content = ledger.groupBy("book_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_hash(ledger.columns).cast("decimal(38)")).alias("hash"))
    batches = {r.book_year: f"book_year={r.book_year} rows={r.rows} hash={r.hash}" for r in content.collect()}
    done = _completed(spark, log_path)
    for year in sorted(y for y in batches if y is not None) if years is None else years:
        if year not in batches or batches[year] in done:
            continue
        merge_batch(spark, ledger.where(F.col("book_year") == year), table, "entry_id",
                    os.path.join(work, f"book_year={year}"), rows_in_bucket)
        spark.createDataFrame([(batches[year],)], "batch string").write.mode("append").parquet(log_path)
    return spark.read.parquet(table).select(*LEDGER_COLUMNS)


# --------------------------------------------------------------------------- table entry points

def run_load_ledger_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_ledger_exports(spark, table_path(tables_dir, "ledger_entries"),
                               stage_path(spark, "ledger", "table"), stage_path(spark, "ledger", "quarantine"))


def run_load_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_time_entries(spark, table_path(tables_dir, "time_entries"),
                             stage_path(spark, "time_entries", "table"),
                             stage_path(spark, "time_entries", "quarantine"))


def run_ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stage_path(spark, "ledger_upsert", _run_id(tables_dir))
    return ledger_upsert(spark, load(spark, tables_dir, "ledger_entries"), os.path.join(root, "table"),
                         os.path.join(root, "work"))


def _run_id(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]

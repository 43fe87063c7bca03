"""Structured Streaming jobs over the raw tables as they arrive.

Sources are the table folders read as file streams: every new Parquet file is
new input, in any order and any batching.  Re-sent rows are identical copies,
so each stream first de-duplicates on its key with ``dropDuplicates`` - state
kept in the state store for as long as the query lives, because a copy may
arrive arbitrarily late and must still be recognised.  The state store is
RocksDB so that state larger than memory spills to local disk and is
checkpointed incrementally.

Two sink shapes:

* **append without duplicates** - the de-duplicated rows go to a Parquet file
  sink, which commits each micro-batch exactly once through the checkpoint;
* **update keyed by group** - changed aggregate rows of each micro-batch are
  written by ``foreachBatch`` into a partition named after the batch id
  (replaced if that batch is re-run after a failure), and readers take the
  row of the latest batch per key.  Restarting from the checkpoint resumes
  with the same state, so nothing is lost or counted twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.columns import account_number_of, month_start
from tallyframe.session import stage_path
from tallyframe.sources.files import replace_partitions
from tallyframe.sources.tables import SCHEMAS, table_path

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_COLUMN = "_batch_id"


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` (one file or a folder of them)."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema or SCHEMAS.get(name) or spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A plain path has to be a folder; a pattern may match a single file as well.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_until_caught_up(writer) -> None:
    """Process everything available now (in as many micro-batches as the source allows), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def dedup_to_table(stream: DataFrame, key: str, table: str, checkpoint: str) -> None:
    """Append each key's first row to a Parquet table, exactly once per micro-batch."""
    use_rocksdb_state(stream.sparkSession)
    writer = (stream.dropDuplicates([key]).writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def keyed_updates_to_table(aggregated: DataFrame, table: str, checkpoint: str) -> None:
    """Write the changed rows of each micro-batch into the table partition of that batch."""
    use_rocksdb_state(aggregated.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn(BATCH_COLUMN, F.lit(batch_id)), table, [BATCH_COLUMN])

    writer = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    run_until_caught_up(writer)


def latest_per_group(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every group: its row from the latest batch that changed it."""
    df = spark.read.parquet(table)
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --------------------------------------------------------------------------- the four streams

TIME_ENTRY_STAGING_COLUMNS = ["entry_id", "external_id", "work_item_id", "project_id", "created_by", "created_on",
                              "duration_value", "billing_currency", "price_value"]


def time_entries_stream_dedup(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Staging table of time entries, each entry id once, all columns unchanged."""
    dedup_to_table(stream, "entry_id", table, checkpoint)
    return stream.sparkSession.read.parquet(table)


def ledger_monthly_totals(stream: DataFrame) -> DataFrame:
    keys: list[Column] = [F.col("book_year"), account_number_of("account").alias("account_number"),
                          month_start("posting_date").alias("month")]
    return (stream.dropDuplicates(["entry_id"]).groupBy(*keys)
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries")))


def ledger_stream_monthly_totals(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Running totals per book year, account number and posting month; late postings update their month."""
    keyed_updates_to_table(ledger_monthly_totals(stream), table, checkpoint)
    return latest_per_group(stream.sparkSession, table, ["book_year", "account_number", "month"])


def won_bookings(stream: DataFrame) -> DataFrame:
    won = stream.where(F.col("stage") == "Closed Won").dropDuplicates(["deal_id"])
    return (won.groupBy(month_start("close_date").alias("month"), "record_type")
            .agg(F.count(F.lit(1)).alias("deals"), F.sum("total_amount").alias("total_amount"),
                 F.sum("software_net").alias("software_net")))


def deal_stream_won_bookings(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Running won bookings per close month and record type."""
    keyed_updates_to_table(won_bookings(stream), table, checkpoint)
    return latest_per_group(stream.sparkSession, table, ["month", "record_type"])


def stage_counts(stream: DataFrame) -> DataFrame:
    apps = stream.dropDuplicates(["application_id"])
    return (apps.groupBy(F.col("job.job_id").alias("job_id"), F.col("current_stage_name").alias("stage"))
            .agg(F.count(F.lit(1)).alias("applications"), F.max("applied_at").alias("latest_applied_at")))


def application_stream_stage_counts(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Live count of applications per job and current stage."""
    keyed_updates_to_table(stage_counts(stream), table, checkpoint)
    return latest_per_group(stream.sparkSession, table, ["job_id", "stage"])


# --------------------------------------------------------------------------- table entry points

def _paths(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    root = stage_path(spark, "streams", job, hashlib.sha1(tables_dir.encode()).hexdigest()[:12])
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def run_time_entries_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ck = _paths(spark, "time_entries_dedup", tables_dir)
    out = time_entries_stream_dedup(table_stream(spark, tables_dir, "time_entries"), table, ck)
    return out.select(*TIME_ENTRY_STAGING_COLUMNS)


def run_ledger_stream_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ck = _paths(spark, "ledger_monthly_totals", tables_dir)
    return ledger_stream_monthly_totals(table_stream(spark, tables_dir, "ledger_entries"), table, ck)


def run_deal_stream_won_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ck = _paths(spark, "won_bookings", tables_dir)
    return deal_stream_won_bookings(table_stream(spark, tables_dir, "deals"), table, ck)


def run_application_stream_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ck = _paths(spark, "application_stage_counts", tables_dir)
    return application_stream_stage_counts(table_stream(spark, tables_dir, "job_applications"), table, ck)

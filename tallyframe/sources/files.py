"""File sinks and sources: CSV import/export and replaced tables.

A table that is replaced as a whole is kept in versions: each write goes to a folder of its own, and a small log
beside them names the current one.  The log is written last, so a write that stops half way leaves the earlier
version in place, and readers of it are never disturbed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import COMPRESSION
from tallyframe.sources.csv_records import csv_records

# CSV settings used for every export and import: a header row, RFC-4180 quote
# doubling, no trimming of leading or trailing spaces (padded codes must
# survive), NULL written as an unquoted empty field and '' as a quoted one.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# Reading mirrors that: an unquoted empty field comes back as NULL and a quoted
# '' as the empty string.  The parser hands an unquoted empty field over as the
# configured null text, so that text is set to a NUL character, which never
# occurs in written values; literal text such as NULL or \N stays text.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header into folder ``path``, replacing an earlier export; returns the rows counted on the way."""
    written = Observation()
    counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return written.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a CSV folder written by ``export_csv`` (or any RFC-4180 file with a header).

    With a declared ``schema`` no inference pass runs; ``multi_line`` is only
    needed when quoted values contain line breaks, since it stops files from
    being split across tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_exports(spark: SparkSession, folder: str, schema: T.StructType, malformed: str = "malformed") -> DataFrame:
    """All CSV files of ``folder``, whose columns may differ, with the columns of ``schema`` matched by name.

    A column that a file lacks is NULL, and one that ``schema`` doesn't know is passed over.  ``source_table`` is the
    name of a row's file without its extension.  A record that doesn't fit the schema has its original text in
    ``malformed``, which is NULL for all others.  Values may hold line breaks, and large files are read by many tasks.

    Which records are malformed shows only where all their columns are read: store the result before picking some.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path").collect()
    types, alike = {f.name: f.dataType for f in schema}, {}
    for (path,) in files:
        header = tuple(spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(path).columns)
        line = spark.read.option("lineSep", "\n").text(path).first()
        first = line.value.find("\r") if line else -1
        newline = "\n" if first < 0 else "\r\n" if first == len(line.value) - 1 else "\r"
        alike.setdefault((header, newline), []).append(path)
    parts, options = [], {**CSV_READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": malformed}
    for (header, newline), paths in alike.items():
        fields = [T.StructField(c, types.get(c, T.StringType())) for c in header] + [T.StructField(malformed, T.StringType())]
        rows = csv_records(spark, paths, newline).select("file", F.from_csv("record", T.StructType(fields).toDDL(), options).alias("_row")).select("file", "_row.*")
        kept = [F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        parts.append(rows.select(F.regexp_replace("file", r"\.[^.]*$", "").alias("source_table"), *kept, malformed))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("source_table", T.StringType()), *schema, T.StructField(malformed, T.StringType())]))
    return reduce(DataFrame.unionByName, parts)


VERSION_LOG = "_versions"


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the current version of the Parquet table at ``path`` and return it as stored.

    Earlier versions stay for those who still read them; a table's owner decides when to delete their folders.
    """
    spark, folder = df.sparkSession, f"version-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(os.path.join(path, folder), compression=COMPRESSION)
    log = read_if_there(spark, os.path.join(path, VERSION_LOG))
    last = log.agg(F.max("number")).first()[0] if log is not None else None
    spark.createDataFrame([((last or 0) + 1, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(
        os.path.join(path, VERSION_LOG))
    return spark.read.parquet(os.path.join(path, folder))


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, or None where none has been finished."""
    log = read_if_there(spark, os.path.join(path, VERSION_LOG))
    if log is None:
        return None
    return spark.read.parquet(os.path.join(path, log.agg(F.max_by("folder", F.struct("number", "folder"))).first()[0]))


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions of the table stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where no table has been written; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def version(spark: SparkSession, paths: Sequence[str]) -> str:
    """A text that changes when a file of the tables at ``paths`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38)"))).first()
    return f"{found[0]}-{found[1]}"


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows for a quick look (which rows is not defined)."""
    return df.limit(n)

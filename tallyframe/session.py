"""Spark session settings and the shared work folder for written stages."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: AQE re-plans joins and coalesces partitions at
# runtime, skewed sort-merge joins are split, timestamps are zone-free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyframe",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


RUN_TAG_CONF = "spark.tallyframe.run"
# Of written tables: hashed keys and texts take about a third less than with Spark's default.
COMPRESSION = "zstd"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written stages.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster that setting must name shared storage; when it is unset in a
    local-mode session a fresh scratch folder is created and registered as the
    context's checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not ctx_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if ctx_dir:
        return ctx_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for this cluster")
    chosen = tempfile.mkdtemp(prefix="tallyframe-work-")
    log.warning("spark.checkpoint.dir unset in local mode; using %s", chosen)
    spark.sparkContext.setCheckpointDir(chosen)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def stage_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named stage below the shared work folder.

    An optional run tag (session setting ``spark.tallyframe.run``) keeps the
    outputs of separate runs apart inside the same work folder.
    """
    tag = spark.conf.get(RUN_TAG_CONF, None)
    return os.path.join(work_dir(spark), *([f"run={tag}"] if tag else []), *parts)


def checkpointed(df):
    """Materialise ``df`` as a reliable checkpoint below the shared work folder and cut its lineage.

    Used where a plan would otherwise recompute an expensive subtree for
    several consumers (or for a sampling pass); after a lost executor the
    stored files are re-read instead of recomputing the joins.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` as a Parquet table of its own below the shared work folder.

    Serves the same ends as ``checkpointed`` for large tables: it takes a fraction of the disk, and a later step reads
    only the columns that it needs.
    """
    spark = df.sparkSession
    path = stage_path(spark, "stored", uuid.uuid4().hex)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)

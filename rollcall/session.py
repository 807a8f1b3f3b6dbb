"""Session settings the operators rely on, and where jobs may write."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every rollcall job expects: UTC day and hour boundaries, strict
# JSON (duplicate keys rejected by try_parse_json), adaptive execution with
# skew-join splitting.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "rollcall",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings rollcall needs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    # Skip capturing the Python call site of every Column call: the decoders
    # build large expression trees and the capture dominates their build time.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    # Checkpoints written by the reports are removed once no DataFrame uses them.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings rollcall relies on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so it must be a
    location every executor sees (HDFS, S3, a shared mount). Where it is unset,
    a local session, whose executors are threads of one process, gets a new
    temporary folder; a cluster session gets an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running jobs that write tables or checkpoints")
        root = tempfile.mkdtemp(prefix="rollcall-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/rollcall/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint of ``df`` under ``spark.checkpoint.dir``.

    Cuts the lineage of iterative and multi-branch plans so a lost executor
    recomputes from stored rows, not from the raw input.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)

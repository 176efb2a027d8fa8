"""Spark session defaults for running the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes, and ANSI mode
# stays on (the jobs use try_ functions and guards instead of relying on nulls
# from errors).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "promolens", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings (plus `conf`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    On a cluster this must be set to shared storage.  Only when it is unset (a
    local session, as in tests) a fresh folder is made and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="promolens-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder for job outputs."""
    import uuid

    return os.path.join(checkpoint_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex}")


def materialize(df):
    """Checkpoint `df` to the shared checkpoint folder and return the stored copy.

    Used for small derived tables (such as the per-file layout table) that
    several branches of a plan read: the branches then scan the stored rows
    instead of repeating the expressions that built them, and the lineage is
    cut in reliable storage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

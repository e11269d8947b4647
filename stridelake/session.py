"""Spark session helpers.

All operators compute UTC days from epoch microseconds, so they do not depend on the
session time zone; the builder still pins it to UTC so displayed timestamps agree.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "stridelake", driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC, Arrow, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.variant.allowDuplicateKeys", "true")  # the last of repeated JSON keys counts
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    A local session without the setting gets a fresh temporary folder, which it keeps. On a cluster
    the setting is required, since executors on other machines cannot see a local folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or context.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    if not context.master.startswith("local[") and context.master != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stridelake-ckpt-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """The name of a new folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Python UDFs are pickled by module reference, so executors must be able to import
    `stridelake`. The package folder is zipped and distributed with addPyFile, which is
    Spark's own file distribution and works the same on a cluster.
    """
    import shutil

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="stridelake-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "stridelake"), "zip", os.path.dirname(pkg_dir), os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df):
    """Checkpoint `df` into the shared checkpoint folder and return the lineage-free copy.

    Used for small intermediate tables that several branches of a plan read (for example the
    one-row-per-window feature table), so the expensive upstream runs once and a lost
    executor re-reads the checkpoint instead of recomputing the signal path.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df):
    """Write `df` as a table in the shared checkpoint folder and return a reader of it.

    This cuts lineage: a lost executor rereads the files instead of repeating the work, and
    later steps read only the columns they use. Zstandard keeps staged texts and samples small.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

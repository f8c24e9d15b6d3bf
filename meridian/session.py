"""Session helpers: a local session for tests and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "meridian") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(spark):
        # Local sessions (tests, benchmarks) get a private scratch folder per run.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder: under the shared folder that ``spark.checkpoint.dir`` names.

    A local session without that setting gets a private scratch folder. A cluster session
    without it stops here, since executors could not read each other's files.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        found = checkpoint_dir(spark)
        if not found and not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(found or tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    return context.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's checkpoint folder for tables that a job writes between steps."""
    return "/".join([ensure_checkpoint_dir(spark).rstrip("/"), *parts])


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for results that later sessions find again: beside the sessions' checkpoint folders.

    Spark adds a folder of the session's own to the checkpoint folder it is given; results
    lie outside it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return "/".join([root.rstrip("/"), "meridian", *parts])

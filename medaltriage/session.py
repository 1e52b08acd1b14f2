"""Session construction and the shared folder that jobs write into."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "medaltriage", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at run time, skew joins are
    split, and the session clock is UTC so calendar days match the data's UTC times.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and write their tables below it.  Where the setting is absent and
    Spark runs in local mode (tests, a laptop), a fresh local folder is created and
    registered as the checkpoint folder; on a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="medaltriage-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/medaltriage-runs/{job}-{uuid.uuid4().hex[:12]}"


def utc_now() -> dt.datetime:
    """The run time as a UTC wall-clock value with microseconds, no zone attached."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


"""Session defaults, shared work folder and table paths."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK: dict[str, str] = {}


def build_session(app_name: str = "batchflow", master: str | None = None, **conf: str) -> SparkSession:
    """Session with the settings every job here relies on (UTC, AQE, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Sized for large inputs: AQE starts from many shuffle partitions and
    # coalesces them to ~256 MB; scans split files into ~256 MB tasks.
    defaults = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        # Interim copies and load appends of one run are submitted from a
        # small thread pool; FAIR scheduling lets those jobs share executors.
        "spark.scheduler.mode": "FAIR",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the jobs depend on: UTC text parsing and AQE."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the session's spark.checkpoint.dir.

    Only a local session without that setting gets a fresh temporary folder;
    a cluster session must name a shared folder.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORK:
        path = tempfile.mkdtemp(prefix="batchflow-")
        spark.sparkContext.setCheckpointDir(os.path.join(path, "_checkpoints"))
        _LOCAL_WORK[app] = path
    return _LOCAL_WORK[app]


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

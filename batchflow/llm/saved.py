"""Intermediate tables kept in the shared work folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchflow.session import run_dir

#: Spark then removes a statement's shuffle files when it ends instead of when their last reference is collected.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a new folder of the shared work folder and read it back.

    Later steps read the table only, so that what was shuffled for it is of no more use and leaves the executors' disks.
    """
    spark = df.sparkSession
    path, before = run_dir(spark, name), spark.conf.get(TIDY, "false")
    spark.conf.set(TIDY, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(TIDY, before)
    return spark.read.schema(df.schema).parquet(path)

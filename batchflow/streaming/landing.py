"""Landed event files -> staged table, as a drain-what-is-available stream.

The landing folder is read as a file stream with a declared schema; each
record gets its batch id (``standardize``); records without one go to a
rejects folder. Both outputs use Spark's file sink, whose commit log makes
them exactly-once across stops and restarts from the same checkpoint.
``trigger(availableNow=True)`` processes everything present and stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.batchid import reject_reason, standardize
from batchflow.plans.tables import FileSystem

LANDING_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ["evnt_id", "pol_nbr", "evnt_type_cd", "evnt_dt", "trans_eff_ts", "prem_amt", "pty_id", "agent_cd",
      "evnt_desc", "attrs_json", "src_file"]]
    + [T.StructField("ingest_ts", T.TimestampType())]
    + [T.StructField(n, T.StringType()) for n in ["year", "month", "day", "hour"]]
)

PART_COLUMNS = ["year", "month", "day", "hour"]


def staged_rows(landing: DataFrame, load_type: str = "incr") -> DataFrame:
    """Landing rows that get a batch id: payload columns plus src_batch_date, src_batch_id."""
    std = standardize(landing, load_type, keep_temp=False)
    payload = [c for c in landing.columns if c not in PART_COLUMNS]
    return std.filter(F.col("src_batch_id").isNotNull()).select(*payload, "src_batch_date", "src_batch_id")


def rejected_rows(landing: DataFrame, load_type: str = "incr") -> DataFrame:
    """Landing rows without a batch id, with the reason."""
    keep = ["evnt_id", "src_file", "ingest_ts", "year", "month", "day", "hour"]
    return landing.select(*keep, reject_reason(load_type).alias("reason")).filter(F.col("reason").isNotNull())


@dataclass
class StreamTarget:
    """Output and checkpoint folders of one landing stream."""

    staged: str
    rejects: str
    checkpoint: str


def table_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file name pattern under which a stream finds a table, stored as a folder of files or as one file."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return (path, None) if FileSystem(spark).is_dir(path) else (data_dir, f"{name}.parquet")


def read_landing_stream(spark: SparkSession, landing_dir: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None, schema: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """New landed files as a stream; `schema` may name columns that older files lack."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start(spark: SparkSession, landing_dir: str, target: StreamTarget, glob: str | None = None,
          max_files_per_trigger: int | None = None, load_type: str = "incr", schema: T.StructType = LANDING_SCHEMA):
    """Start the staged and rejects streams (available-now trigger); returns both queries."""
    stream = read_landing_stream(spark, landing_dir, glob, max_files_per_trigger, schema)
    staged = (
        staged_rows(stream, load_type).writeStream.format("parquet")
        .option("checkpointLocation", f"{target.checkpoint}/staged")
        .option("path", target.staged).outputMode("append").trigger(availableNow=True).start()
    )
    rejects = (
        rejected_rows(stream, load_type).writeStream.format("parquet")
        .option("checkpointLocation", f"{target.checkpoint}/rejects")
        .option("path", target.rejects).outputMode("append").trigger(availableNow=True).start()
    )
    return staged, rejects


def drain(spark: SparkSession, landing_dir: str, target: StreamTarget, glob: str | None = None,
          load_type: str = "incr", schema: T.StructType = LANDING_SCHEMA) -> None:
    """Process every landed file not yet in the checkpoint, then stop."""
    for q in start(spark, landing_dir, target, glob, load_type=load_type, schema=schema):
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def read_staged(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The staged table as committed by the file sink (its commit log filters partial output)."""
    if not FileSystem(spark).exists(target.staged):
        schema = staged_rows(spark.createDataFrame([], LANDING_SCHEMA)).schema
        return spark.createDataFrame([], schema)
    return spark.read.option("mergeSchema", "true").parquet(target.staged)


def read_rejects(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return spark.read.parquet(target.rejects)


@dataclass
class GrowingTable:
    """Landed rows kept by micro-batch, staged and rejected ones apart, with whatever columns their files had."""

    folder: str
    checkpoint: str

    def _rows(self, spark: SparkSession, rejected: bool) -> DataFrame:
        if not FileSystem(spark).exists(self.folder):
            rows = _judged(spark.createDataFrame([], LANDING_SCHEMA), "incr")
        else:
            rows = spark.read.option("mergeSchema", "true").parquet(self.folder).drop("batch")
        last = ["src_batch_date", "src_batch_id"]
        known = [name for name in LANDING_SCHEMA.fieldNames() if name in rows.columns]
        new = [name for name in rows.columns if name not in (*known, *last, "reason", "rejected")]
        return rows.where(F.col("rejected") == rejected).select(*known, *new, *last, "reason")

    def staged(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, False).drop(*PART_COLUMNS, "reason")

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, True).drop("src_batch_date", "src_batch_id")


def _judged(landing: DataFrame, load_type: str) -> DataFrame:
    """Landing rows with their batch id or the reason why they have none."""
    std = standardize(landing.withColumn("reason", reject_reason(load_type)), load_type, keep_temp=False)
    return std.withColumn("rejected", F.col("src_batch_id").isNull())


def drain_growing(spark: SparkSession, landing_dir: str, table: GrowingTable, glob: str | None = None,
                  load_type: str = "incr") -> None:
    """Take every landed file not yet in the checkpoint into `table`; a column that only newer files have joins it.

    The files are read once for staged and rejected rows. Each micro-batch is written to a folder of its own number, so
    that one which is repeated after a stop replaces what it had written.
    """
    reader = spark.read.option("mergeSchema", "true")
    columns = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(landing_dir).schema

    def write(batch: DataFrame, number: int) -> None:
        _judged(batch, load_type).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "rejected").parquet(f"{table.folder}/batch={number}")

    stream = read_landing_stream(spark, landing_dir, glob, schema=columns)
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", table.checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


def reload_target(root: str, version: int) -> StreamTarget:
    """Folders of reload `version`: new output and a fresh checkpoint, so no old progress is reused."""
    base = f"{root}/v{version:06d}"
    return StreamTarget(staged=f"{base}/staged", rejects=f"{base}/rejects", checkpoint=f"{base}/_checkpoint")

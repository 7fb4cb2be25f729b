"""Table layout jobs for Parquet folder tables: clustering, compaction, schema evolution, rollback."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.plans.tables import FileSystem, SnapshotTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


def clustered_writer(df: DataFrame, keys: list[str], files: int):
    """Writer that lays rows out by `keys`: range-partitioned and sorted, so each file covers a narrow key range.

    Parquet row-group min/max statistics then let filters on the keys skip
    most files. No keys gives a plain write (layout dropped).
    """
    if not keys:
        return df.write
    return df.repartitionByRange(files, *keys).sortWithinPartitions(*keys).write


def partitioned_writer(df: DataFrame, partition_col: str, files_per_value: int):
    """Writer for a ``partitionBy(partition_col)`` write with about `files_per_value` files per partition value.

    Without a repartition every task writes one file per value it holds
    (tasks x values small files). Hashing rows on (value, hash of the row
    mod files_per_value) gives each value that many groups, so a hot value
    (a month holding a third of the rows) is still written by several
    tasks, and a small one by one. The hash is deterministic, so a retried
    task after a lost executor sends every row to the same group again.
    """
    hashable = [F.col(f.name) for f in df.schema.fields
                if f.name != partition_col and not isinstance(f.dataType, T.MapType)]
    salt = F.pmod(F.xxhash64(*hashable), F.lit(max(1, files_per_value))) if hashable else F.lit(0)
    return df.repartition(F.col(partition_col), salt).write.partitionBy(partition_col)


def cluster_table(table: SnapshotTable, df: DataFrame, keys: list[str], files: int) -> str:
    """Rewrite `df` into a new version of `table` laid out by `keys`; keys are recorded with the table.

    Keys may be recorded before the first rows, by creating the table; the rows given are written all the same.
    """
    props = table.properties()
    path = table.write(df, lambda d: clustered_writer(d, keys, files))
    props["clustering_keys"] = list(keys)
    table.write_properties(props)
    return path


def files_for_bytes(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def folder_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def compact_partition(spark: SparkSession, table_path: str, partition: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite the files of one partition folder (``col=value``) into size-targeted files.

    The new files are written to a staging folder and swapped in; the
    replaced files are kept under ``_replaced/`` (hidden from readers) for
    recovery. Other partitions are untouched. Returns the new number of
    data files.
    """
    fs = FileSystem(spark)
    token = uuid.uuid4().hex[:8]
    part_path = f"{table_path}/{partition}"
    files = files_for_bytes(folder_bytes(spark, part_path), target_bytes)
    staging = f"{table_path}/_staging/compact-{token}"
    spark.read.parquet(part_path).coalesce(files).write.mode("overwrite").parquet(staging)
    fs.mkdirs(f"{table_path}/_replaced")
    fs.rename(part_path, f"{table_path}/_replaced/{partition}-{token}")
    fs.rename(staging, part_path)
    return len(fs.data_files(part_path))


def append_with_evolution(df: DataFrame, path: str) -> None:
    """Append `df` to a folder table; new columns are allowed, a changed type for an existing name is an error."""
    spark = df.sparkSession
    fs = FileSystem(spark)
    if fs.exists(path):
        current = {f.name.lower(): f.dataType for f in spark.read.option("mergeSchema", "true").parquet(path).schema}
        clashes = [f.name for f in df.schema.fields if f.name.lower() in current and current[f.name.lower()] != f.dataType]
        if clashes:
            raise ValueError(f"append changes the type of existing columns: {clashes}")
    df.write.mode("append").parquet(path)


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder table with the union of all appended schemas (older rows get nulls)."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def rollback_window(table: SnapshotTable, current: DataFrame, lo: int, hi: int) -> str:
    """Write a new version of `table` without the rows of window [lo, hi]."""
    return table.write(current.filter(~F.col("src_batch_id").between(lo, hi) | F.col("src_batch_id").isNull()))


def rollback_window_by_month(spark: SparkSession, table_path: str, lo: int, hi: int,
                             month_col: str = "batch_month") -> list[str]:
    """Remove the rows of window [lo, hi] from a table partitioned by batch month (``src_batch_id // 10000``).

    Only the months the window overlaps are rewritten (staged, then swapped
    in; replaced files kept under ``_replaced/``). Returns the rewritten
    partition folders.
    """
    fs = FileSystem(spark)
    token = uuid.uuid4().hex[:8]
    months = [m for m in range(lo // 10000, hi // 10000 + 1) if 1 <= m % 100 <= 12]
    present = [m for m in months if fs.exists(f"{table_path}/{partition_folder(month_col, m)}")]
    if not present:
        return []
    table = spark.read.parquet(table_path)
    kept = table.filter(F.col(month_col).isin(present) & ~F.col("src_batch_id").between(lo, hi))
    staging = f"{table_path}/_staging/rollback-{token}"
    per_value = files_for_bytes(
        sum(folder_bytes(spark, f"{table_path}/{partition_folder(month_col, m)}") for m in present) // len(present))
    partitioned_writer(kept, month_col, per_value).mode("overwrite").parquet(staging)
    fs.mkdirs(f"{table_path}/_replaced/rollback-{token}")
    folders = []
    for m in present:
        name = partition_folder(month_col, m)
        folders.append(name)
        fs.rename(f"{table_path}/{name}", f"{table_path}/_replaced/rollback-{token}/{name}")
        if fs.exists(f"{staging}/{name}"):
            fs.rename(f"{staging}/{name}", f"{table_path}/{name}")
    return folders


def partition_folder(column: str, value) -> str:
    return f"{column}={value}"


def upsert_partitions(spark: SparkSession, table_path: str, source: DataFrame, keys: list[str],
                      partition_col: str) -> list[str]:
    """Copy-on-write upsert that rewrites only the partitions it changes.

    `table_path` is a folder table partitioned by `partition_col` (a date or
    integer column, for example the batch day). Affected partitions are
    those holding a target row whose key is in `source` plus those receiving
    source rows; their new contents (kept rows + source rows) are written to
    a staging folder, then each affected partition folder is swapped in,
    the replaced files kept under ``_replaced/``. Every other partition is
    untouched, so an upsert of one batch window costs the size of the few
    partitions it touches, not of the table. Returns the affected partition
    folder names. Source keys must be unique and non-null (see
    ``upsert.assert_upsertable``).
    """
    from batchflow.operators.upsert import assert_upsertable

    fs = FileSystem(spark)
    token = uuid.uuid4().hex[:8]
    target = spark.read.parquet(table_path)
    # Materialize the (window-sized) source once: every later step reads the
    # copy instead of recomputing its plan, and the lineage is cut.
    source_copy = f"{table_path}/_staging/upsert-{token}-source"
    source.select(*target.columns).write.mode("overwrite").parquet(source_copy)
    src = spark.read.parquet(source_copy)
    assert_upsertable(src, keys)
    # Keys are unique (checked above) and semi/anti joins ignore repeats, so
    # no distinct: a small key set broadcasts straight from the scan.
    src_keys = src.select(*keys)
    held_copy = f"{table_path}/_staging/upsert-{token}-held"
    target.join(src_keys, keys, "left_semi").groupBy(*keys, partition_col).agg(F.count("*").alias("_held")).write.parquet(held_copy)
    held = spark.read.parquet(held_copy)
    affected = sorted({r[0] for r in held.select(partition_col).union(src.select(partition_col)).distinct().collect()}, key=str)
    if not affected:
        return []
    kept = target.filter(F.col(partition_col).isin(affected)).join(src_keys, keys, "left_anti").select(*target.columns)
    copies = held.groupBy(*keys).agg(F.sum("_held").cast("int").alias("_held"))
    replacing = src.join(copies, keys, "left").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_held", F.lit(1))))).select(*target.columns)
    staging = f"{table_path}/_staging/upsert-{token}"
    rewritten = sum(folder_bytes(spark, f"{table_path}/{partition_folder(partition_col, v)}") for v in affected
                    if fs.exists(f"{table_path}/{partition_folder(partition_col, v)}"))
    per_value = files_for_bytes((rewritten + folder_bytes(spark, source_copy)) // len(affected))
    partitioned_writer(kept.unionByName(replacing), partition_col, per_value).mode("overwrite").parquet(staging)
    fs.mkdirs(f"{table_path}/_replaced/upsert-{token}")
    folders = []
    for value in affected:
        name = partition_folder(partition_col, value)
        folders.append(name)
        if fs.exists(f"{table_path}/{name}"):
            fs.rename(f"{table_path}/{name}", f"{table_path}/_replaced/upsert-{token}/{name}")
        if fs.exists(f"{staging}/{name}"):
            fs.rename(f"{staging}/{name}", f"{table_path}/{name}")
    return folders

"""Folder tables on Parquet: exactly-once appends, versioned rewrites, layout jobs.

Plain Parquet has no transaction log, so two small conventions make writes
safe to retry after a lost executor or a stopped run:

* ``AppendTable`` — every append belongs to a named run (for example the
  load batch id) and lands in its own ``load_run=<id>`` folder. Data is
  written to a staging folder first and swapped in with a rename, so a
  failed or stopped attempt leaves nothing visible and a rerun of the same
  id replaces, never doubles, its rows.
* ``SnapshotTable`` — a table that is rewritten as a whole (the control
  table, an upserted or rolled-back table) gets a new ``v<nnnnnn>`` folder per
  write; readers take the newest complete version, so a table is never
  overwritten while it is being read.

File-system calls go through Hadoop's FileSystem API so they work on any
shared store the cluster uses.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_COLUMN = "load_run"
# Runs whose id starts so hold records that arrived after their batches had been loaded.
LATE_RUN = "late_"


class FileSystem:
    """Minimal Hadoop FileSystem access through the JVM gateway."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and self._fs(path).getFileStatus(self._path(path)).isDirectory()

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def delete(self, path: str) -> None:
        fs = self._fs(path)
        if fs.exists(self._path(path)):
            fs.delete(self._path(path), True)

    def rename(self, src: str, dst: str) -> None:
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs(path).listStatus(self._path(path)) if s.isDirectory())

    def data_files(self, path: str) -> list[str]:
        """Names of data files directly in `path` (hidden and marker files excluded)."""
        if not self.exists(path):
            return []
        names = [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path)) if s.isFile()]
        return sorted(n for n in names if not n.startswith(("_", ".")))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


class AppendTable:
    """A folder table whose appends are idempotent per run id.

    `base_paths` are read-only Parquet locations holding rows written before
    this table took over (for example an extract of an existing load table);
    they are part of every read and never modified.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 base_paths: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_paths = list(base_paths or [])
        self.fs = FileSystem(spark)
        self._schema = schema
        # Runs appended through this object, with the folder of the attempt each has replaced.
        self._replaced: dict[str, str | None] = {}

    @property
    def schema(self) -> T.StructType:
        if self._schema is None:
            self._schema = self.read().schema
        return self._schema

    def run_ids(self) -> list[str]:
        prefix = f"{RUN_COLUMN}="
        return [d[len(prefix):] for d in self.fs.list_dirs(self.path) if d.startswith(prefix)]

    def read(self) -> DataFrame:
        """All committed rows: base locations plus every run folder, columns in table order."""
        parts: list[DataFrame] = []
        for base in self.base_paths:
            parts.append(self.spark.read.parquet(base))
        runs = [f"{self.path}/{RUN_COLUMN}={r}" for r in self.run_ids()]
        if runs:
            reader = self.spark.read.option("basePath", self.path).option("mergeSchema", "true")
            if self._schema is not None:
                reader = reader.schema(T.StructType(self._schema.fields + [T.StructField(RUN_COLUMN, T.StringType())]))
            parts.append(reader.parquet(*runs).drop(RUN_COLUMN))
        if not parts:
            if self._schema is None:
                raise FileNotFoundError(f"table {self.path} has no data and no declared schema")
            return self.spark.createDataFrame([], self._schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        if self._schema is not None:
            out = out.select(*[F.col(f.name).cast(f.dataType) if f.name in out.columns
                               else F.lit(None).cast(f.dataType).alias(f.name) for f in self._schema.fields],
                             *[c for c in out.columns if c not in self._schema.fieldNames()])
        return out

    def append(self, df: DataFrame, run_id: str) -> int:
        """Write `df` as the rows of run `run_id`, replacing an earlier attempt of that run.

        Returns the number of rows written (read from the committed files,
        so it never re-runs the input plan).
        """
        token = uuid.uuid4().hex[:8]
        staging = f"{self.path}/_staging/{run_id}-{token}"
        df.write.mode("overwrite").parquet(staging)
        final = f"{self.path}/{RUN_COLUMN}={run_id}"
        earlier = None
        if self.fs.exists(final):
            # Keep the earlier attempt's files, hidden from readers, instead of deleting them.
            self.fs.mkdirs(f"{self.path}/_replaced")
            earlier = f"{self.path}/_replaced/{run_id}-{token}"
            self.fs.rename(final, earlier)
        self._replaced.setdefault(run_id, earlier)
        self.fs.rename(staging, final)
        return self.spark.read.parquet(final).count()

    def retract(self, run_id: str) -> bool:
        """Take back the rows of one run (rollback of its batch): its folder moves under ``_replaced/``."""
        final = f"{self.path}/{RUN_COLUMN}={run_id}"
        if not self.fs.exists(final):
            return False
        self.fs.mkdirs(f"{self.path}/_replaced")
        self.fs.rename(final, f"{self.path}/_replaced/{run_id}-{uuid.uuid4().hex[:8]}")
        return True

    def undo(self, run_id: str) -> None:
        """Leave the rows of one run as they were before this object appended to it; nothing if it hasn't."""
        if run_id in self._replaced:
            self.retract(run_id)
            if earlier := self._replaced.pop(run_id):
                self.fs.rename(earlier, f"{self.path}/{RUN_COLUMN}={run_id}")

    def undo_all(self) -> None:
        """Leave the table as it was before this object changed any run."""
        for run_id in list(self._replaced):
            self.undo(run_id)

    def run_rows(self, run_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{RUN_COLUMN}={run_id}")

    def replace_window(self, run_id: str, lo: int, hi: int) -> None:
        """Take the rows of batches `lo` to `hi` out of all other runs, after `run_id` has loaded these batches anew.

        A batch may have come in before under another run id, as part of a catch-up or on its own. Records that
        arrived late stay: no run over staged rows brings them again.
        """
        others = [f"{self.path}/{RUN_COLUMN}={r}" for r in self.run_ids() if r != run_id and not r.startswith(LATE_RUN)]
        if not others:
            return
        inside = F.col("src_batch_id").between(lo, hi)
        held = self.spark.read.option("basePath", self.path).schema(f"src_batch_id int, {RUN_COLUMN} string").parquet(*others)
        for row in held.where(inside).select(RUN_COLUMN).distinct().collect():
            self.append(self.run_rows(row[0]).where(~F.coalesce(inside, F.lit(False))), row[0])


class SnapshotTable:
    """A folder table rewritten as a whole; each write is a new complete version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = FileSystem(spark)

    def _version_dirs(self) -> list[str]:
        return [d for d in self.fs.list_dirs(self.path) if d.startswith("v") and d[1:].isdigit()]

    def versions(self) -> list[int]:
        """Complete versions (those with a success marker), oldest first."""
        return sorted(int(d[1:]) for d in self._version_dirs() if self.fs.exists(f"{self.path}/{d}/_SUCCESS"))

    def _latest_complete(self) -> str | None:
        # Newest first: normally the first folder checked is complete, so a
        # table with a long version history still costs one listing.
        for d in sorted(self._version_dirs(), key=lambda name: int(name[1:]), reverse=True):
            if self.fs.exists(f"{self.path}/{d}/_SUCCESS"):
                return f"{self.path}/{d}"
        return None

    def exists(self) -> bool:
        return self._latest_complete() is not None

    def current_path(self) -> str:
        latest = self._latest_complete()
        if latest is None:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        return latest

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())

    def write(self, df: DataFrame, layout=None) -> str:
        """Write `df` as the next version (optionally through `layout(df) -> writer`)."""
        started = [int(d[1:]) for d in self._version_dirs()]
        nxt = (max(started) + 1) if started else 1
        target = f"{self.path}/v{nxt:06d}"
        writer = layout(df) if layout else df.write
        writer.mode("overwrite").parquet(target)
        return target

    def write_properties(self, props: dict) -> None:
        self.fs.write_text(f"{self.path}/_properties.json", json.dumps(props, sort_keys=True))

    def properties(self) -> dict:
        text = self.fs.read_text(f"{self.path}/_properties.json")
        return json.loads(text) if text else {}


def create_table(spark: SparkSession, path: str, schema: T.StructType, clustering_keys: list[str] | None = None,
                 properties: dict | None = None) -> SnapshotTable:
    """Create an empty folder table with a declared schema, clustering keys and properties.

    An existing table is left as it is (creation is idempotent); its
    recorded properties are updated.
    """
    table = SnapshotTable(spark, path)
    if not table.exists():
        table.write(spark.createDataFrame([], schema))
    props = table.properties()
    props.update(properties or {})
    props["clustering_keys"] = list(clustering_keys or [])
    table.write_properties(props)
    return table


WRITE_MODES = ("append", "overwrite")


def write_table(df: DataFrame, path: str, mode: str = "append", merge_schema: bool = False,
                partition_by: list[str] | None = None) -> None:
    """Write `df` to a folder table in `mode` (append or overwrite); any other mode is an error.

    With ``merge_schema`` an append may add columns (read the table back
    with ``mergeSchema``); without it the appended schema must equal the
    table's. Overwrite replaces rows and schema.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    spark = df.sparkSession
    if mode == "append" and not merge_schema and FileSystem(spark).exists(path):
        current = spark.read.parquet(path).schema
        if [(f.name.lower(), f.dataType) for f in current] != [(f.name.lower(), f.dataType) for f in df.schema]:
            raise ValueError("appended schema differs from the table's; pass merge_schema=True to add columns")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

"""Tables that the catalog knows by name and that every load, repair and upsert changes in whole steps.

A named table is partitioned by a group of its rows, such as their batch month, and within a group by piece: the rows
that one step has written. A step writes its pieces to folders of their own first, unseen by readers. It then notes in
the table's properties which pieces come and which go, in one statement, and only then changes the catalog's
partitions. A step that stops before the note has changed nothing; one that stops after it is completed by whoever
opens the table next. Replaced files stay where they are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.operators.layout import TARGET_FILE_BYTES, files_for_bytes, folder_bytes
from batchflow.operators.upsert import assert_upsertable
from batchflow.operators.validate import describe_differences, schema_differences
from batchflow.plans.tables import FileSystem

GROUP, PIECE = "row_group", "piece"
#: Rows by the month of their batch id (yyyyMMddHH).
BATCH_MONTH = "cast(src_batch_id div 10000 as int)"


def sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class NamedTable:
    """A table `schema.name` of the session's catalog."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._complete()

    @classmethod
    def create(cls, spark: SparkSession, name: str, columns: T.StructType, location: str, keys: list[str],
               group: str = BATCH_MONTH) -> NamedTable:
        """Create an empty table with clustering keys, and its schema if need be; an existing table stays as it is.

        `group` is a SQL expression of the columns that gives every row its group, an int.
        """
        fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
        properties = {"group": group, "clustering_keys": json.dumps(keys)}
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0] or 'default'}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}, {GROUP} int, {PIECE} string) USING parquet"
                  f" PARTITIONED BY ({GROUP}, {PIECE}) LOCATION {sql_text(location)}"
                  f" TBLPROPERTIES ({', '.join(f'{sql_text(k)} = {sql_text(v)}' for k, v in properties.items())})")
        return cls(spark, name)

    def properties(self) -> dict[str, str]:
        return {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    @property
    def keys(self) -> list[str]:
        return json.loads(self.properties()["clustering_keys"])

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(GROUP, PIECE)

    def pieces(self) -> dict[tuple[int, str], str]:
        """(group, piece) -> folder of everything the table consists of."""
        found = {}
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            group, piece = (part.partition("=")[2] for part in row[0].split("/"))
            found[int(group), piece] = self._folder(int(group), piece)
        return found

    def _folder(self, group: int, piece: str) -> str:
        return f"{self.location}/{piece}/{GROUP}={group}"

    @property
    def location(self) -> str:
        if not hasattr(self, "_location"):
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
            self._location = next(row["data_type"] for row in rows if row["col_name"] == "Location").rstrip("/")
        return self._location

    # ---- steps

    def append(self, rows: DataFrame) -> None:
        """Add `rows`. Columns and types must be the table's; the order of columns doesn't matter."""
        if differences := schema_differences(rows.schema, self.read().schema):
            raise ValueError(f"rows don't fit {self.name}: {describe_differences(differences)}")
        self._replace([], rows)

    def compact(self) -> list[int]:
        """Rewrite every group that has several pieces into files of a good size, laid out by the clustering keys."""
        counts: dict[int, int] = {}
        for group, _ in self.pieces():
            counts[group] = counts.get(group, 0) + 1
        groups = sorted(group for group, count in counts.items() if count > 1)
        if groups:
            self._replace(groups, self._rows(groups))
        return groups

    def recluster(self, keys: list[str]) -> bool:
        """Lay all rows out by other clustering keys; nothing is rewritten if the table has these keys."""
        if keys == self.keys:
            return False
        groups = sorted({group for group, _ in self.pieces()})
        self._replace(groups, self._rows(groups), keys)
        return True

    def roll_back(self, low: int, high: int) -> None:
        """Take back the rows of the batches from `low` to `high`."""
        inside = F.coalesce(F.col("src_batch_id").between(low, high), F.lit(False))
        groups = [row[0] for row in self.spark.table(self.name).where(inside).select(GROUP).distinct().collect()]
        self._replace(groups, self._rows(groups).where(~inside))

    def upsert(self, source: DataFrame, keys: list[str]) -> None:
        """Replace every row whose key `source` holds by the source's row, and add the source's other rows.

        Rows that repeat a key are each replaced. Keys must be unique in the source and not null.
        """
        folder = f"{self.location}/_sources/{uuid.uuid4().hex[:12]}"
        source.select(self.read().columns).write.parquet(f"{folder}/rows")
        source = self.spark.read.parquet(f"{folder}/rows")
        assert_upsertable(source, keys)
        held = self.spark.table(self.name).join(source.select(*keys), keys, "left_semi")
        held.groupBy(*keys, GROUP).agg(F.count("*").alias("_held")).write.parquet(f"{folder}/held")
        held = self.spark.read.parquet(f"{folder}/held")
        # A group that source rows only come into gets a piece more; it isn't rewritten.
        groups = [row[0] for row in held.select(GROUP).distinct().collect()]
        copies = held.groupBy(*keys).agg(F.sum("_held").cast("int").alias("_held"))
        replacing = source.join(copies, keys, "left").withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_held", F.lit(1))))).select(source.columns)
        others = self._rows(groups).join(source.select(*keys), keys, "left_anti").select(source.columns)
        self._replace(groups, others.union(replacing))

    def exchange(self, source: DataFrame, keys: list[str]) -> None:
        """Put the rows of `source` in the place of all rows that share a key with them. A key may have many rows."""
        folder = f"{self.location}/_sources/{uuid.uuid4().hex[:12]}"
        source.select(self.read().columns).write.parquet(folder)
        source = self.spark.read.parquet(folder)
        held = self.spark.table(self.name).join(source.select(*keys), keys, "left_semi").select(GROUP).distinct()
        groups = [row[0] for row in held.collect()]
        others = self._rows(groups).join(source.select(*keys), keys, "left_anti").select(source.columns)
        self._replace(groups, others.union(source))

    # ---- how a step is written

    def _rows(self, groups: list[int]) -> DataFrame:
        return self.spark.table(self.name).where(F.col(GROUP).isin(groups)).drop(GROUP, PIECE)

    def _replace(self, groups: list[int], rows: DataFrame, keys: list[str] | None = None) -> None:
        """Put `rows` in the place of all rows of `groups`, as one step."""
        gone = [list(place) for place in self.pieces() if place[0] in groups]
        layout = self.keys if keys is None else keys
        piece = f"p{uuid.uuid4().hex[:12]}"
        folder = f"{self.location}/{piece}"
        size = sum(folder_bytes(self.spark, self._folder(*place)) for place in gone)
        grouped = rows.select(self.read().columns).withColumn(
            GROUP, F.coalesce(F.expr(self.properties()["group"]), F.lit(0)))
        if gone:
            # Rewritten rows get files of a good size, each with a narrow range of keys.
            grouped = grouped.repartitionByRange(files_for_bytes(size, TARGET_FILE_BYTES), GROUP, *layout)
        grouped.sortWithinPartitions(GROUP, *layout).write.partitionBy(GROUP).parquet(folder)
        new = [[int(name.partition("=")[2]), piece] for name in FileSystem(self.spark).list_dirs(folder) if "=" in name]
        self._note({"new": new, "gone": gone, "keys": layout})
        self._complete()

    def _note(self, step: dict) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('step' = {sql_text(json.dumps(step))})")

    def _complete(self) -> None:
        """Carry out the step that the properties tell of, if any. Doing so twice changes nothing more."""
        note = self.properties().get("step")
        if not note:
            return
        step = json.loads(note)

        def partition(place: list) -> str:
            return f"PARTITION ({GROUP} = {place[0]}, {PIECE} = '{place[1]}')"

        if step["new"]:
            added = " ".join(f"{partition(place)} LOCATION {sql_text(self._folder(*place))}" for place in step["new"])
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {added}")
        if step["gone"]:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(partition, step['gone']))}")
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES"
                       f" ('clustering_keys' = {sql_text(json.dumps(step['keys']))}, 'step' = '')")

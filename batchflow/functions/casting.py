"""Mapping-driven typing of staged entities.

A cast mapping names, per source and table, the target type of each column
(column names and type names compare ignoring case). All columns are typed in
one ``select`` so the plan stays a single projection; unmapped columns pass
through and the column order is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions import parsing

_INTEGER_TYPES = {"int", "integer", "bigint", "long", "smallint", "short", "tinyint", "byte"}
_FLOAT_TYPES = {"double", "float", "real"}


def normalize_mapping(mapping: dict[str, str]) -> dict[str, str]:
    """Lower-case both column names and type names of a mapping."""
    return {str(k).lower(): str(v).strip().lower() for k, v in mapping.items()}


def typed_column(col: Column, source_type: T.DataType, type_name: str) -> Column:
    """Expression that types one column by a mapped type name."""
    is_text = isinstance(source_type, T.StringType)
    if type_name == "string":
        return parsing.trim_spaces(col) if is_text else col.cast("string")
    if type_name == "date":
        if is_text:
            return parsing.parse_date(col)
        return col if isinstance(source_type, T.DateType) else F.to_date(col)
    if type_name == "timestamp":
        return parsing.parse_timestamp(col) if is_text else col.try_cast("timestamp")
    if type_name in _INTEGER_TYPES:
        return parsing.parse_integer(col, type_name) if is_text else col.try_cast(type_name)
    if type_name in _FLOAT_TYPES:
        return parsing.parse_float(col, type_name) if is_text else col.try_cast(type_name)
    if type_name.startswith("decimal"):
        return parsing.parse_decimal(col, type_name) if is_text else col.try_cast(type_name)
    return col.try_cast(type_name)


def cast_by_mapping(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Type every mapped column of `df`; names, order and unmapped columns are kept.

    Keys that name no column of `df` are ignored.
    """
    types = normalize_mapping(mapping)
    cols = []
    for field in df.schema.fields:
        type_name = types.get(field.name.lower())
        src = F.col(f"`{field.name}`")
        cols.append(src if type_name is None else typed_column(src, field.dataType, type_name).alias(field.name))
    return df.select(*cols)


def mapping_for(cast_mapping: DataFrame, source: str, table: str) -> dict[str, str]:
    """The column -> type map of one (source, table) row of the cast-mapping config.

    The config is a small fixed table; rows equal in (source, table) are
    copies, so any one of them is the mapping. A missing row is an error.
    """
    rows = (
        cast_mapping.filter((F.col("source_name") == F.lit(source)) & (F.col("table_name") == F.lit(table)))
        .select("omg_mapping")
        .limit(1)
        .collect()
    )
    if not rows:
        raise KeyError(f"no cast mapping for source {source!r}, table {table!r}")
    return dict(rows[0]["omg_mapping"])


def source_mappings(cast_mapping: DataFrame, source: str) -> dict[str, dict[str, str]]:
    """All table mappings of one source in one small collect: table name -> column -> type."""
    rows = cast_mapping.filter(F.col("source_name") == F.lit(source)).select("table_name", "omg_mapping").collect()
    out: dict[str, dict[str, str]] = {}
    for r in rows:
        out.setdefault(r["table_name"], dict(r["omg_mapping"]))
    return out


def cast_losses(df: DataFrame, mapping: dict[str, str], id_cols: list[str]) -> DataFrame:
    """Values that casting turned from non-null into null, one row per (row, column).

    Output: `id_cols`, column_name (lower case), raw_value (stored text),
    target_type (mapped type name, lower case). Built as one projection and a
    ``stack``-style explode of an array of structs, so it stays a narrow,
    codegen-friendly stage with no shuffle.
    """
    types = normalize_mapping(mapping)
    mapped = [(f.name, f.dataType, types[f.name.lower()]) for f in df.schema.fields if f.name.lower() in types]
    if not mapped:
        return df.select(*id_cols, F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("string").alias("raw_value"),
                         F.lit(None).cast("string").alias("target_type")).limit(0)
    checks = [
        F.when(
            F.col(f"`{name}`").isNotNull() & typed_column(F.col(f"`{name}`"), dtype, tname).isNull(),
            F.struct(
                F.lit(name.lower()).alias("column_name"),
                F.col(f"`{name}`").cast("string").alias("raw_value"),
                F.lit(tname).alias("target_type"),
            ),
        )
        for name, dtype, tname in mapped
    ]
    lost = df.select(*id_cols, F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_lost"))
    return lost.select(*id_cols, F.explode("_lost").alias("_l")).select(*id_cols, "_l.*")

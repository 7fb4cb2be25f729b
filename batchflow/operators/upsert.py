"""Upsert (matched -> replace, unmatched -> insert) for Parquet tables.

Parquet has no MERGE, so the upsert is a pure function of two DataFrames:
target rows whose key is not in the source, plus all source rows. The caller
writes the result as a new version of the table. The key check runs first
because a null or repeated source key makes a MERGE ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_problems(source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that block an upsert: (problem, key..., rows).

    problem ``null_key`` (one row, keys null, rows = rows with a null key
    part) and ``duplicate_key`` (one row per key on more than one row).
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    flagged = source.select(*keys, any_null.alias("_null"))
    per_key = flagged.groupBy(*keys, "_null").agg(F.count(F.lit(1)).alias("rows"))
    nulls = (
        per_key.filter("_null")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows").isNotNull())
        .select(F.lit("null_key").alias("problem"), *[F.lit(None).cast(source.schema[k].dataType).alias(k) for k in keys],
                F.col("rows").cast("bigint").alias("rows"))
    )
    dups = per_key.filter(~F.col("_null") & (F.col("rows") > 1)).select(
        F.lit("duplicate_key").alias("problem"), *keys, F.col("rows").cast("bigint").alias("rows")
    )
    return nulls.unionByName(dups)


def assert_upsertable(source: DataFrame, keys: list[str]) -> None:
    """Raise if the source has a null or repeated key."""
    problems = key_problems(source, keys).limit(5).collect()
    if problems:
        raise ValueError(f"upsert source has key problems: {[r.asDict() for r in problems]}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Target rows without a matching source key, plus every source row (columns of the target).

    All target rows sharing a matched key are replaced; unmatched target
    rows, repeats included, are kept as they are. Applying the same upsert
    twice gives the same table as once.
    """
    if check:
        assert_upsertable(source, keys)
    src = source.select(*target.columns)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    # Target rows with a null key never match; they bypass the shuffle of the anti-join.
    kept = target.filter(~has_null).join(src.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(target.filter(has_null)).unionByName(src)

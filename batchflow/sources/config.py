"""Configuration tables: entity resolution, code sets, run flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.session import run_dir


def resolve_entities(config: DataFrame, source: str, domains: list[str]) -> DataFrame:
    """Distinct (role, entity_name) a source and set of domains needs.

    Every element of driving_entity_list gives role ``driving``, every element
    of source_entity_list role ``source``; a table in both lists appears once
    per role. Domains without a config row add nothing.
    """
    rows = config.filter((F.col("source_name") == F.lit(source)) & F.col("domain").isin(list(domains)))
    driving = rows.select(F.lit("driving").alias("role"), F.explode("driving_entity_list").alias("entity_name"))
    sources = rows.select(F.lit("source").alias("role"), F.explode("source_entity_list").alias("entity_name"))
    return driving.unionByName(sources).filter(F.col("entity_name").isNotNull()).distinct()


def entity_lists(config: DataFrame, source: str, domains: list[str]) -> tuple[list[str], list[str]]:
    """Driving and source entity names as sorted Python lists (config-sized, never data-sized)."""
    rows = (
        config.filter((F.col("source_name") == F.lit(source)) & F.col("domain").isin(list(domains)))
        .select("driving_entity_list", "source_entity_list")
        .collect()
    )
    driving = sorted({e for r in rows for e in (r["driving_entity_list"] or []) if e is not None})
    sources = {e for r in rows for e in (r["source_entity_list"] or []) if e is not None}
    return driving, sorted(sources - set(driving))


BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast only if it holds at most `max_rows` rows (checked with a limited count).

    Larger inputs are returned unmarked, so the join falls back to a
    shuffle join chosen by the optimizer instead of exhausting executors.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def code_set(code_values: DataFrame, name: str) -> DataFrame:
    """(raw_value, code) of one code set, one row per raw value.

    Rows equal in (code_set, raw_value) are copies, so keeping one per raw
    value can never multiply the rows a lookup joins to.
    """
    return (
        code_values.filter(F.col("code_set") == F.lit(name))
        .select("raw_value", "code")
        .dropDuplicates(["raw_value"])
    )


def current_flag(run_flag: DataFrame) -> DataFrame:
    """The flag row in force (latest set_ts) mapped to whether the balance check runs.

    One row: bnr_flag as stored, bnr_check ``Yes`` only for exactly
    ``ENABLED``. An empty flag table gives bnr_flag null and bnr_check ``No``.
    """
    latest = run_flag.agg(F.max_by("bnr_flag", "set_ts").alias("bnr_flag"))
    return latest.select(
        "bnr_flag",
        F.when(F.col("bnr_flag") == F.lit("ENABLED"), F.lit("Yes")).otherwise(F.lit("No")).alias("bnr_check"),
    )


def latest_per_key(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    """One row per key: the row with the greatest `order_desc` values; exact copies count once.

    Built as ``max(struct(order..., rest...))`` per key rather than a window:
    the aggregate is combined map-side before the shuffle, so a hot key (one
    policy holding a large share of rows) reaches the reducer as one partial
    row per input partition instead of all its rows. Ties on the order
    columns are broken by the remaining columns, so the result is stable.
    """
    others = [c for c in df.columns if c not in keys and c not in order_desc]
    packed = F.struct(*[F.col(f"`{c}`") for c in order_desc + others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_best.`{c}`").alias(c) for c in df.columns])


def left_join_on_key(left: DataFrame, key: Column, right: DataFrame, right_key: str) -> DataFrame:
    """Left join of `left` to `right` on ``key == right[right_key]``, with null-key rows kept out of the shuffle.

    Rows whose key is null can never match, but a shuffle join would still
    send all of them to one reducer. They bypass the join and get null
    right-side columns; `right` must hold one row per key.

    `right` is stored first. Were it still to be made distinct within the
    join, Spark could not split the rows of a hot key over several tasks.
    """
    keyed = left.withColumn("_join_key", key)
    with_key = keyed.filter(F.col("_join_key").isNotNull())
    without = keyed.filter(F.col("_join_key").isNull())
    for field in right.schema.fields:
        without = without.withColumn(field.name, F.lit(None).cast(field.dataType))
    stored = run_dir(left.sparkSession, "join-keys")
    right.write.parquet(stored)
    right = left.sparkSession.read.schema(right.schema).parquet(stored)
    joined = with_key.join(right, with_key["_join_key"] == right[right_key], "left")
    return joined.unionByName(without).drop("_join_key")

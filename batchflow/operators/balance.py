"""Balance control between layers and staging-quality reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BALANCE_SCHEMA = (
    "src_batch_id int, stage_rows bigint, stage_prem decimal(38,2), load_rows bigint, "
    "load_prem decimal(38,2), row_diff bigint, prem_diff decimal(38,2)"
)


def _per_batch(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("src_batch_id").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.sum("prem_amt").cast("decimal(38,2)").alias(f"{prefix}_prem"),
    )


def layer_balance(left: DataFrame, right: DataFrame, left_name: str = "stage", right_name: str = "load") -> DataFrame:
    """Per src_batch_id: row counts and exact premium totals of two layers and their differences.

    Both sides are reduced to one row per batch first (partial aggregation),
    so the full outer join only moves per-batch totals.
    """
    a = _per_batch(left, left_name)
    b = _per_batch(right, right_name)
    joined = a.join(b, "src_batch_id", "full_outer")
    zero = F.lit(0).cast("decimal(38,2)")
    lr, lp = F.coalesce(F.col(f"{left_name}_rows"), F.lit(0)), F.coalesce(F.col(f"{left_name}_prem"), zero)
    rr, rp = F.coalesce(F.col(f"{right_name}_rows"), F.lit(0)), F.coalesce(F.col(f"{right_name}_prem"), zero)
    return joined.select(
        F.col("src_batch_id").cast("int").alias("src_batch_id"),
        lr.cast("bigint").alias(f"{left_name}_rows"),
        lp.cast("decimal(38,2)").alias(f"{left_name}_prem"),
        rr.cast("bigint").alias(f"{right_name}_rows"),
        rp.cast("decimal(38,2)").alias(f"{right_name}_prem"),
        (lr - rr).cast("bigint").alias("row_diff"),
        (lp - rp).cast("decimal(38,2)").alias("prem_diff"),
    )


def late_event_report(typed: DataFrame, late_days: int = 30) -> DataFrame:
    """Per staging day: rows, dated rows, late rows (> late_days before the day), future rows, max lag."""
    lag = F.datediff("src_batch_date", "evnt_dt")
    return typed.groupBy("src_batch_date").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count("evnt_dt").alias("dated_rows"),
        F.count(F.when(lag > F.lit(late_days), 1)).alias("late_rows"),
        F.count(F.when(F.col("evnt_dt") > F.col("src_batch_date"), 1)).alias("future_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def approx_policies_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per staging day: approximate distinct policy numbers (HyperLogLog++) and exact row count.

    HLL sketches merge map-side, so a day with billions of rows shuffles a
    few kilobytes instead of its distinct keys.
    """
    return events.groupBy("src_batch_date").agg(
        F.approx_count_distinct("pol_nbr", rsd).cast("bigint").alias("policies"),
        F.count(F.lit(1)).alias("rows"),
    )


def event_corrections(typed: DataFrame) -> DataFrame:
    """Events staged in more than one version: first and last batch, amount, type, and the change.

    Exact repeated rows count once. Versions are ordered by (src_batch_id,
    prem_amt, evnt_type_cd), a null amount or type lowest, so the first and
    last picks are stable; the reduction is a per-event aggregate combined
    map-side.
    """
    rows = typed.filter(F.col("evnt_id").isNotNull()).select("evnt_id", "src_batch_id", "prem_amt", "evnt_type_cd").distinct()
    v = F.struct("src_batch_id", "prem_amt", "evnt_type_cd")
    agg = rows.groupBy("evnt_id").agg(F.count(F.lit(1)).alias("versions"), F.min(v).alias("_f"), F.max(v).alias("_l"))
    return agg.filter(F.col("versions") > 1).select(
        "evnt_id",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("_f.src_batch_id").alias("first_batch_id"),
        F.col("_l.src_batch_id").alias("last_batch_id"),
        F.col("_f.prem_amt").alias("first_prem_amt"),
        F.col("_l.prem_amt").alias("last_prem_amt"),
        (F.col("_l.prem_amt") - F.col("_f.prem_amt")).cast("decimal(19,2)").alias("prem_change"),
        (~F.col("_f.evnt_type_cd").eqNullSafe(F.col("_l.evnt_type_cd"))).alias("type_changed"),
    )


def staging_gap_days(staged: DataFrame) -> DataFrame:
    """Calendar days between the first and last incremental staging day with no incremental rows.

    History batches (hour 99) are left out. The day range is generated with
    ``sequence`` (one row per calendar day, bounded by the span of the data)
    and anti-joined with the days present.
    """
    incr = staged.filter((F.col("src_batch_id") % 100) != 99).select(
        F.to_date((F.col("src_batch_id") / 100).cast("int").cast("string"), "yyyyMMdd").alias("day"))
    present = incr.distinct()
    span = incr.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("gap_date"))
    return days.join(present, days["gap_date"] == present["day"], "left_anti")


def duplicate_rows_per_day(staged: DataFrame) -> DataFrame:
    """Per staging day: rows, distinct rows and surplus copies of exactly repeated rows."""
    per_row = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("src_batch_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("surplus_copies"),
    )


def premium_by_lob_month(loaded: DataFrame, master: DataFrame) -> DataFrame:
    """Per batch month and line-of-business code: loaded events, premium total and distinct policies.

    Events are first reduced to one row per (policy, month) — combined
    map-side, so a policy holding a large share of all events shrinks to a
    few partial rows before any shuffle — and only then joined to the policy
    master (one row per policy). Policies without a master row count under
    ``UNK``.
    """
    per_policy = loaded.groupBy("pol_nbr", (F.col("src_batch_id") / 10000).cast("int").alias("batch_month")).agg(
        F.count(F.lit(1)).alias("_events"), F.sum("prem_amt").alias("_prem"))
    lob = master.select("pol_nbr", "lob_code")
    joined = per_policy.join(lob, "pol_nbr", "left").withColumn("lob_code", F.coalesce("lob_code", F.lit("UNK")))
    return joined.groupBy("batch_month", "lob_code").agg(
        F.sum("_events").cast("bigint").alias("events"),
        F.coalesce(F.sum("_prem"), F.lit(0)).cast("decimal(38,2)").alias("premium"),
        # One row per (policy, month) already, so a plain count is the distinct count.
        F.count("pol_nbr").cast("bigint").alias("policies"),
    )


def layer_differences(staged: DataFrame, loaded: DataFrame, key: str, columns: list[str], loaded_order: list[str]) -> DataFrame:
    """One row per `key` that is missing on one side or whose newest rows differ in one of `columns`.

    The newest row has the greatest src_batch_id, on the loaded side then the greatest `loaded_order`, then the greatest
    `columns`. Both sides are reduced together by key, so that rows are dealt out once, combined before. Returns the
    key, kind, changed_columns (joined by commas), stage_batch_id and load_batch_id; null keys are left out.
    """
    newest = F.struct("src_batch_id", *columns)
    newest_loaded = F.struct("src_batch_id", *loaded_order, *columns)
    sides = staged.select(key, newest.alias("_s"), F.lit(None).cast(
        loaded.select(newest_loaded.alias("x")).schema["x"].dataType).alias("_l")).union(
        loaded.select(key, F.lit(None).cast(staged.select(newest.alias("x")).schema["x"].dataType), newest_loaded))
    found = sides.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("_s").alias("_s"), F.max("_l").alias("_l"))
    changed = F.concat_ws(",", *(F.when(~F.col(f"_s.{c}").eqNullSafe(F.col(f"_l.{c}")), F.lit(c)) for c in columns))
    kind = F.when(F.col("_l").isNull(), "missing_in_load").when(F.col("_s").isNull(), "missing_in_stage").when(
        changed != "", "changed")
    return found.withColumn("kind", kind).where("kind is not null").select(
        key, "kind", F.when(F.col("kind") == "changed", changed).alias("changed_columns"),
        F.col("_s.src_batch_id").alias("stage_batch_id"), F.col("_l.src_batch_id").alias("load_batch_id"))


def keys_by_layer(layers: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """(layer, keys): the number of distinct keys without a null part that each layer holds.

    Every layer is a bit; the bits of a key are put together in one pass over all layers.
    """
    marked = reduce(DataFrame.union, (df.select(*keys, F.lit(1 << n).alias("_bits")) for n, df in enumerate(layers.values())))
    held = marked.dropna(subset=keys).groupBy(*keys).agg(F.bit_or("_bits").alias("_bits"))
    counts = held.agg(*(F.count_if(F.col("_bits").bitwiseAND(1 << n) != 0).alias(name) for n, name in enumerate(layers)))
    return counts.select(F.inline(F.array(*(F.struct(F.lit(name).alias("layer"), F.col(name).alias("keys")) for name in layers))))

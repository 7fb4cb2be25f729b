"""Validation before a write: schema gate, row rules, reject split, key checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from batchflow.functions.parsing import trim_spaces
from batchflow.sources.config import bounded_broadcast, code_set, left_join_on_key

DIFF_SCHEMA = "kind string, column_name string, required_type string, actual_type string"


def schema_differences(candidate: T.StructType, target: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """(kind, column_name, required_type, actual_type) for every difference; empty means the gate passes.

    Names compare ignoring case; types compare exactly (precision, scale and
    array element nullability count); column nullability is ignored.
    """
    cand = {f.name.lower(): f.dataType for f in candidate.fields}
    targ = {f.name.lower(): f.dataType for f in target.fields}
    out: list[tuple[str, str, str | None, str | None]] = []
    for name, dtype in cand.items():
        if name not in targ:
            out.append(("extra", name, None, dtype.simpleString()))
    for name, dtype in targ.items():
        if name not in cand:
            out.append(("missing", name, dtype.simpleString(), None))
        elif cand[name] != dtype:
            out.append(("type", name, dtype.simpleString(), cand[name].simpleString()))
    return out


def schema_diff(spark: SparkSession, candidate: T.StructType, target: T.StructType) -> DataFrame:
    """Schema differences as a DataFrame (kind, column_name, required_type, actual_type)."""
    return spark.createDataFrame(schema_differences(candidate, target), DIFF_SCHEMA)


def describe_differences(diffs: list[tuple[str, str, str | None, str | None]]) -> str | None:
    """One line naming each differing column, or None when there is none."""
    if not diffs:
        return None
    parts = []
    for kind, name, required, actual in diffs:
        if kind == "extra":
            parts.append(f"extra column {name} ({actual})")
        elif kind == "missing":
            parts.append(f"missing column {name} ({required})")
        else:
            parts.append(f"column {name} has type {actual}, table needs {required}")
    return "; ".join(parts)


# Row rules of typed event rows, in the order reasons are reported.
EVENT_RULES = [
    "not_null_evnt_id",
    "unique_evnt_id",
    "not_null_pol_nbr",
    "known_policy",
    "amount_cast",
    "known_event_type",
]


def event_rule_flags(typed: DataFrame, raw_amount: Column | str, policies: DataFrame,
                     code_values: DataFrame) -> DataFrame:
    """Add one boolean column per rule in EVENT_RULES (true = the row breaks it).

    `typed` holds typed event rows plus the stored amount text in
    `raw_amount`; `policies` holds the known (trimmed) policy numbers in
    column ``pol_nbr``. Known policies and event codes are joined as
    distinct keys, so no rule can multiply rows.
    """
    known_pol = policies.select(trim_spaces("pol_nbr").alias("_known_pol")).distinct()
    known_types = code_set(code_values, "evnt_type").select(F.col("raw_value").alias("_known_type"))
    amount_raw = F.col(raw_amount) if isinstance(raw_amount, str) else raw_amount
    # Repeat counts per evnt_id; null ids stay out of the window's shuffle.
    ids = typed.filter(F.col("evnt_id").isNotNull())
    counted = ids.withColumn("_id_rows", F.count(F.lit(1)).over(Window.partitionBy("evnt_id"))).unionByName(
        typed.filter(F.col("evnt_id").isNull()).withColumn("_id_rows", F.lit(None).cast("long"))
    )
    with_pol = left_join_on_key(counted, F.col("pol_nbr"), known_pol, "_known_pol")
    joined = with_pol.join(
        bounded_broadcast(known_types), trim_spaces(with_pol["evnt_type_cd"]) == known_types["_known_type"], "left"
    )
    flags = {
        "not_null_evnt_id": F.col("evnt_id").isNull(),
        "unique_evnt_id": F.col("evnt_id").isNotNull() & (F.col("_id_rows") > 1),
        "not_null_pol_nbr": F.col("pol_nbr").isNull(),
        "known_policy": F.col("pol_nbr").isNotNull() & F.col("_known_pol").isNull(),
        "amount_cast": amount_raw.isNotNull() & F.col("prem_amt").isNull(),
        "known_event_type": F.col("_known_type").isNull(),
    }
    base = [c for c in joined.columns if c not in ("_id_rows", "_known_pol", "_known_type")]
    return joined.select(*base, *[flags[r].alias(f"_rule_{r}") for r in EVENT_RULES])


def rules_summary(flagged: DataFrame) -> DataFrame:
    """Per rule: failed_rows and checked_rows (all rows), every rule listed even when zero."""
    agg = flagged.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        *[F.sum(F.col(f"_rule_{r}").cast("long")).alias(r) for r in EVENT_RULES],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).alias("failed_rows"))
                  for r in EVENT_RULES])
    )
    return agg.select(stacked.alias("_r"), "checked_rows").select(
        "_r.rule", F.col("_r.failed_rows").cast("bigint").alias("failed_rows"),
        F.col("checked_rows").cast("bigint").alias("checked_rows"),
    )


def reasons_column() -> Column:
    """Comma-joined names of the broken rules, in EVENT_RULES order (empty text: none)."""
    return F.concat_ws(",", *[F.when(F.col(f"_rule_{r}"), F.lit(r)) for r in EVENT_RULES])


def split_rejects(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, rejected rows with `reasons`); every row lands in exactly one of them."""
    rule_cols = [f"_rule_{r}" for r in EVENT_RULES]
    with_reasons = flagged.withColumn("reasons", reasons_column())
    passing = with_reasons.filter(F.col("reasons") == F.lit("")).drop("reasons", *rule_cols)
    rejected = with_reasons.filter(F.col("reasons") != F.lit("")).drop(*rule_cols)
    return passing, rejected


def account_number_problems(policies: DataFrame) -> DataFrame:
    """Policy rows whose trimmed account number is missing or not AC + ten ASCII digits."""
    acct = trim_spaces("cust_acct_nbr")
    problem = F.when(acct.isNull() | (acct == F.lit("")), F.lit("missing")).when(
        ~acct.rlike(r"^AC[0-9]{10}\z"), F.lit("malformed")
    )
    return policies.select("pol_nbr", "pol_ver", "src_batch_id", "cust_acct_nbr", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def orphan_policies(events: DataFrame, policies: DataFrame) -> DataFrame:
    """Trimmed event policy numbers with no staged policy version, with counts and batch range.

    Events are aggregated per policy number before the anti-join, so a hot
    policy is combined map-side and only one row per number is shuffled.
    """
    per_pol = (
        events.select(trim_spaces("pol_nbr").alias("pol_nbr"), "src_batch_id")
        .filter(F.col("pol_nbr").isNotNull())
        .groupBy("pol_nbr")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("src_batch_id").alias("first_batch_id"),
            F.max("src_batch_id").alias("last_batch_id"),
        )
    )
    known = policies.select(trim_spaces("pol_nbr").alias("pol_nbr")).filter(F.col("pol_nbr").isNotNull()).distinct()
    return per_pol.join(known, "pol_nbr", "left_anti")

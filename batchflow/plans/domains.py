"""Domain mapping: typed staged entities -> load-layer rows.

A domain is a registry of output tables, each built by a function of the
typed entity DataFrames of one batch window. SQL text is accepted too (run
with the entities bound as DataFrame parameters), so teams can keep mapping
logic in SQL while the plan stays one Catalyst query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from batchflow.functions.parsing import trim_spaces
from batchflow.operators.lookup import code_lookup
from batchflow.sources.config import left_join_on_key

EVENT_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("evnt_id", T.StringType()),
        T.StructField("pol_nbr", T.StringType()),
        T.StructField("evnt_type_cd", T.StringType()),
        T.StructField("evnt_dt", T.DateType()),
        T.StructField("trans_eff_ts", T.TimestampType()),
        T.StructField("prem_amt", T.DecimalType(18, 2)),
        T.StructField("pty_id", T.LongType()),
        T.StructField("agent_cd", T.StringType()),
        T.StructField("evnt_desc", T.StringType()),
        T.StructField("src_batch_id", T.IntegerType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
)

POLICY_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("pol_nbr", T.StringType()),
        T.StructField("pol_ver", T.IntegerType()),
        T.StructField("lob_code", T.StringType()),
        T.StructField("pol_status_code", T.StringType()),
        T.StructField("pol_eff_dt", T.DateType()),
        T.StructField("pol_exp_dt", T.DateType()),
        T.StructField("insured_nm", T.StringType()),
        T.StructField("annual_prem", T.DecimalType(18, 2)),
        T.StructField("cust_acct_nbr", T.StringType()),
        T.StructField("state_cd", T.StringType()),
        T.StructField("src_batch_id", T.IntegerType()),
    ]
)

PRODUCT_LINE_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("pol_nbr", T.StringType()),
        T.StructField("prdct_ln_code", T.StringType()),
        T.StructField("cov_seq", T.IntegerType()),
        T.StructField("cov_limit_amt", T.DecimalType(18, 2)),
        T.StructField("deductible_amt", T.DecimalType(18, 2)),
        T.StructField("prdct_eff_dt", T.DateType()),
        T.StructField("src_batch_id", T.IntegerType()),
    ]
)

RISK_LOCATION_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("pol_nbr", T.StringType()),
        T.StructField("loc_seq", T.IntegerType()),
        T.StructField("addr_line1", T.StringType()),
        T.StructField("addr_line2", T.StringType()),
        T.StructField("city_nm", T.StringType()),
        T.StructField("state_cd", T.StringType()),
        T.StructField("postal_cd", T.StringType()),
        T.StructField("country_cd", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("src_batch_id", T.IntegerType()),
    ]
)

PARTY_ROLE_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("pty_id", T.LongType()),
        T.StructField("pol_nbr", T.StringType()),
        T.StructField("role_code", T.StringType()),
        T.StructField("pty_nm", T.StringType()),
        T.StructField("birth_dt", T.DateType()),
        T.StructField("email_addr", T.StringType()),
        T.StructField("policy_known", T.BooleanType()),
        T.StructField("src_batch_id", T.IntegerType()),
    ]
)


def _ts(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp")


def event_rows(events: DataFrame, code_values: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Event load rows: typed events with non-null evnt_id and pol_nbr, standard event code, run time."""
    kept = events.filter(F.col("evnt_id").isNotNull() & F.col("pol_nbr").isNotNull())
    coded = code_lookup(kept, code_values, "evnt_type", "evnt_type_cd", "_evnt_code")
    return coded.select(
        "evnt_id", "pol_nbr", F.col("_evnt_code").alias("evnt_type_cd"), "evnt_dt", "trans_eff_ts", "prem_amt",
        "pty_id", "agent_cd", "evnt_desc", "src_batch_id", _ts(run_ts).alias("load_ts"),
    )


def policy_rows(policies: DataFrame, code_values: DataFrame) -> DataFrame:
    """Policy load rows: typed versions with standard line-of-business and status codes."""
    coded = code_lookup(policies, code_values, "lob", "lob_cd", "lob_code")
    coded = code_lookup(coded, code_values, "pol_status", "pol_status_cd", "pol_status_code")
    return coded.select(*POLICY_LOAD_SCHEMA.fieldNames())


def window_policies(policies: DataFrame) -> DataFrame:
    """Trimmed policy numbers of the window's policy versions, as often as they occur."""
    return policies.select(trim_spaces("pol_nbr").alias("_pol")).filter(F.col("_pol").isNotNull())


def _of_policies(rows: DataFrame, policies: DataFrame) -> DataFrame:
    # A semi-join needs no distinct keys, and without that step Spark can split the rows of a hot policy.
    keys = window_policies(policies)
    return rows.join(keys, trim_spaces(rows["pol_nbr"]) == keys["_pol"], "left_semi")


def product_line_rows(policies: DataFrame, product_lines: DataFrame, code_values: DataFrame) -> DataFrame:
    """Product lines (lookback, typed) of the window's policies, with the standard product code."""
    rows = _of_policies(product_lines, policies)
    coded = code_lookup(rows, code_values, "prdct_ln", "prdct_ln_cd", "prdct_ln_code")
    return coded.select(*PRODUCT_LINE_LOAD_SCHEMA.fieldNames())


def risk_location_rows(policies: DataFrame, locations: DataFrame) -> DataFrame:
    """Risk locations (lookback, typed) of the window's policies, addresses as typed."""
    return _of_policies(locations, policies).select(*RISK_LOCATION_LOAD_SCHEMA.fieldNames())


def party_role_rows(roles: DataFrame, policies: DataFrame, code_values: DataFrame) -> DataFrame:
    """Party roles of the window with the standard role code and whether the policy is known."""
    keys = window_policies(policies).distinct().withColumn("_known", F.lit(True))
    coded = code_lookup(roles, code_values, "role", "role_cd", "role_code")
    joined = left_join_on_key(coded, trim_spaces(coded["pol_nbr"]), keys, "_pol")
    return joined.select(
        "pty_id", "pol_nbr", "role_code", "pty_nm", "birth_dt", "email_addr",
        F.coalesce(F.col("_known"), F.lit(False)).alias("policy_known"), "src_batch_id",
    )


def party_name_rows(roles: DataFrame) -> DataFrame:
    """Refined party names: one row per (party, normalized name) of the window.

    Whitespace runs (tabs, new lines, repeated spaces) collapse to one
    space; "last, first" becomes "first last"; name_key is the upper-case
    form used to match spellings that differ only in case. Accents and
    non-Latin script are kept as given.
    """
    clean = F.regexp_replace(F.col("pty_nm"), r"\s+", " ")
    clean = F.trim(clean)
    has_comma = clean.rlike(r"^[^,]+,[^,]+$")
    last = F.when(has_comma, F.trim(F.split(clean, ",").getItem(0)))
    first = F.when(has_comma, F.trim(F.split(clean, ",").getItem(1)))
    full = F.when(has_comma, F.concat_ws(" ", first, last)).otherwise(clean)
    named = roles.filter(F.col("pty_nm").isNotNull() & (F.trim(F.col("pty_nm")) != F.lit(""))).select(
        "pty_id", full.alias("full_nm"), first.alias("first_nm"), last.alias("last_nm"), "src_batch_id", "pol_nbr",
    )
    return named.groupBy("pty_id", F.upper("full_nm").alias("name_key")).agg(
        F.max_by("full_nm", "src_batch_id").alias("full_nm"),
        F.max_by("first_nm", "src_batch_id").alias("first_nm"),
        F.max_by("last_nm", "src_batch_id").alias("last_nm"),
        F.countDistinct(trim_spaces("pol_nbr")).alias("policies"),
        F.min("src_batch_id").alias("first_batch_id"),
        F.max("src_batch_id").alias("last_batch_id"),
    )


def asof_latest(left: DataFrame, right: DataFrame, key: str, time_col: str, value_cols: list[str],
                order_cols: list[str]) -> DataFrame:
    """For each left row, the right row with the same key and the greatest (time, order...) at or before its time.

    Spark has no as-of join, and joining every left row to every earlier
    right row of its key emits all pairs inside a hot key. Instead both
    sides are reduced to one row per (key, time): right rows to their best
    version per batch, left rows to their distinct (key, time). A window per
    key over these few rows (bounded by the number of distinct batches, not
    by data volume) carries the latest version forward; left rows then pick
    it up with an equi-join on (key, time), where AQE splits a skewed key.
    Adds `value_cols` (null when no right row qualifies).
    """
    fields = [time_col] + order_cols + [c for c in value_cols if c not in order_cols and c != time_col]
    packed = F.struct(*[F.col(c) for c in fields])
    versions = right.groupBy(key, time_col).agg(F.max(packed).alias("_v")).withColumn("_kind", F.lit(0))
    probes = left.select(key, time_col).distinct().withColumn(
        "_v", F.lit(None).cast(versions.schema["_v"].dataType)
    ).withColumn("_kind", F.lit(1))
    w = Window.partitionBy(key).orderBy(F.col(time_col), F.col("_kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = versions.unionByName(probes).withColumn("_best", F.last("_v", ignorenulls=True).over(w))
    found = carried.filter(F.col("_kind") == 1).select(key, time_col, *[F.col(f"_best.{c}").alias(c) for c in value_cols])
    return left.join(found, [key, time_col], "left")


def event_policy_context(events: DataFrame, policies: DataFrame, code_values: DataFrame) -> DataFrame:
    """Each event with the policy version in force at its batch (largest (src_batch_id, pol_ver) <= event batch)."""
    coded = policy_rows(policies, code_values).select("pol_nbr", "pol_ver", "lob_code", "pol_status_code",
                                                       "src_batch_id").dropDuplicates()
    ev = events.select("evnt_id", "src_batch_id", "pol_nbr")
    right = coded.withColumn("_t", F.col("src_batch_id"))
    left = ev.withColumn("_t", F.col("src_batch_id"))
    out = asof_latest(left, right.drop("src_batch_id"), "pol_nbr", "_t", ["pol_ver", "lob_code", "pol_status_code"],
                      ["pol_ver"])
    return out.select("evnt_id", "src_batch_id", "pol_nbr", "pol_ver", "lob_code", "pol_status_code")


DomainFn = Callable[[dict[str, DataFrame], DataFrame, dt.datetime], DataFrame]


def _event_domain(entities: dict[str, DataFrame], code_values: DataFrame, run_ts: dt.datetime) -> dict[str, DataFrame]:
    return {"pol_evnt_load": event_rows(entities["pol_evnt_stg"], code_values, run_ts)}


def _policy_domain(entities: dict[str, DataFrame], code_values: DataFrame, run_ts: dt.datetime) -> dict[str, DataFrame]:
    window_pol = entities["pol_stg"]
    return {
        "pol_load": policy_rows(window_pol, code_values),
        "pol_prdct_ln_load": product_line_rows(window_pol, entities["pol_prdct_ln_stg"], code_values),
        "pol_risk_geo_loc_load": risk_location_rows(window_pol, entities["pol_risk_geo_loc_stg"]),
    }


def _party_domain(entities: dict[str, DataFrame], code_values: DataFrame, run_ts: dt.datetime) -> dict[str, DataFrame]:
    return {"pol_pty_role_load": party_role_rows(entities["pty_role_stg"], entities["pol_stg"], code_values)}


def _coverage_domain(entities: dict[str, DataFrame], code_values: DataFrame, run_ts: dt.datetime) -> dict[str, DataFrame]:
    # The coverage domain drives on product lines: the window's product lines,
    # coded, for policies with a version in the lookback.
    lines = entities["pol_prdct_ln_stg"]
    coded = code_lookup(lines, code_values, "prdct_ln", "prdct_ln_cd", "prdct_ln_code")
    known = window_policies(entities["pol_stg"])
    rows = coded.join(known, trim_spaces(coded["pol_nbr"]) == known["_pol"], "left_semi")
    return {"pol_cov_load": rows.select(*PRODUCT_LINE_LOAD_SCHEMA.fieldNames())}


# Output tables of each domain and their declared target schemas.
DOMAINS: dict[str, Callable[..., dict[str, DataFrame]]] = {
    "event": _event_domain,
    "policy": _policy_domain,
    "party": _party_domain,
    "coverage": _coverage_domain,
}

# Load tables each domain writes.
DOMAIN_TABLES: dict[str, list[str]] = {
    "event": ["pol_evnt_load"],
    "policy": ["pol_load", "pol_prdct_ln_load", "pol_risk_geo_loc_load"],
    "party": ["pol_pty_role_load"],
    "coverage": ["pol_cov_load"],
}

# Load tables whose rows all belong to the window of the run that loads them. The others also hold older rows of its policies.
WINDOW_TABLES = {"pol_evnt_load", "pol_load", "pol_pty_role_load", "pol_cov_load"}

# Clustering keys of each load table: the columns reads filter on.
CLUSTERING_KEYS: dict[str, list[str]] = {
    "pol_evnt_load": ["pol_nbr", "src_batch_id"],
    "pol_load": ["pol_nbr"],
    "pol_prdct_ln_load": ["pol_nbr"],
    "pol_risk_geo_loc_load": ["pol_nbr"],
    "pol_pty_role_load": ["pty_id"],
    "pol_cov_load": ["pol_nbr"],
}

TARGET_SCHEMAS: dict[str, T.StructType] = {
    "pol_evnt_load": EVENT_LOAD_SCHEMA,
    "pol_load": POLICY_LOAD_SCHEMA,
    "pol_prdct_ln_load": PRODUCT_LINE_LOAD_SCHEMA,
    "pol_risk_geo_loc_load": RISK_LOCATION_LOAD_SCHEMA,
    "pol_pty_role_load": PARTY_ROLE_LOAD_SCHEMA,
    "pol_cov_load": PRODUCT_LINE_LOAD_SCHEMA,
}


class SqlMapping:
    """A domain given as SQL text per output table.

    In the text, typed entities and the code table are referenced as
    ``{pol_evnt_stg}``, ``{code_values}`` and so on, and the run time as the
    named parameter ``:run_ts``. Spark binds the DataFrames directly, so no
    temporary view outlives the statement and Catalyst plans the SQL
    together with the scans feeding it.
    """

    def __init__(self, queries: dict[str, str]):
        self.queries = dict(queries)

    def __call__(self, entities: dict[str, DataFrame], code_values: DataFrame,
                 run_ts: dt.datetime) -> dict[str, DataFrame]:
        spark = code_values.sparkSession
        frames = dict(entities, code_values=code_values)
        return {table: spark.sql(text, args={"run_ts": run_ts}, **frames) for table, text in self.queries.items()}


# The event domain written as SQL: same rows as ``event_rows``.
EVENT_LOAD_SQL = """
SELECT e.evnt_id, e.pol_nbr, COALESCE(c.code, 'UNK') AS evnt_type_cd, e.evnt_dt, e.trans_eff_ts, e.prem_amt,
       e.pty_id, e.agent_cd, e.evnt_desc, e.src_batch_id, CAST(:run_ts AS TIMESTAMP) AS load_ts
FROM {pol_evnt_stg} e
LEFT JOIN (SELECT raw_value, min(code) AS code FROM {code_values} WHERE code_set = 'evnt_type' GROUP BY raw_value) c
  ON trim(e.evnt_type_cd) = c.raw_value
WHERE e.evnt_id IS NOT NULL AND e.pol_nbr IS NOT NULL
"""

SQL_DOMAINS: dict[str, SqlMapping] = {"event": SqlMapping({"pol_evnt_load": EVENT_LOAD_SQL})}

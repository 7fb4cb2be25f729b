"""Jobs over a folder of extract tables: one function per job, each (spark, data_dir) -> DataFrame.

Each job reads the tables it needs from `data_dir` (``<name>.parquet``), runs
the library operators with the job's parameters and returns the result
DataFrame. Jobs that write (loads, upserts, control updates, streams) write
under a fresh run folder inside the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
import json
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow import session as S
from batchflow.functions.batchid import standardize
from batchflow.functions.casting import cast_by_mapping, cast_losses, mapping_for
from batchflow.functions.parsing import parse_date, parse_timestamp, trim_spaces
from batchflow.operators import balance, flatten, layout, lookup, persons, upsert, validate
from batchflow.plans import control as ctl
from batchflow.plans import domains, history, late_arrivals, layers, pipeline, portfolio, privacy, sql_domains
from batchflow.plans.named import NamedTable
from batchflow.plans.tables import AppendTable, FileSystem, SnapshotTable, create_table
from batchflow.sources import config, scan
from batchflow.streaming import landing

# Job parameters: the source system, and the batch window [lo, hi] the
# window-scoped jobs (scans, domain rows, rules, upserts) work on.
SOURCE = "pas1"
WINDOW = (2024030400, 2024031023)
EVENT_ID_COLS = ["evnt_id", "src_batch_id"]
ALL_DOMAINS = ["event", "policy", "party", "coverage", "unknown"]


def _prep(spark: SparkSession) -> SparkSession:
    return S.prepare(spark)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return S.read_table(spark, data_dir, name)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _new_run_id() -> str:
    """A run id that no other run has, not even one of the same second; ids sort by time."""
    return f"{_now():%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}"


def _typed(spark: SparkSession, data_dir: str, table: str, staged: DataFrame | None = None) -> DataFrame:
    staged = _t(spark, data_dir, table) if staged is None else staged
    return cast_by_mapping(staged, mapping_for(_t(spark, data_dir, "cast_mapping"), SOURCE, table))


def _window_events(spark, data_dir, lo=WINDOW[0], hi=WINDOW[1]) -> DataFrame:
    return _typed(spark, data_dir, "pol_evnt_stg", scan.range_scan(_t(spark, data_dir, "pol_evnt_stg"), lo, hi))


def _lookback_policies(spark, data_dir, lo=WINDOW[0], hi=WINDOW[1]) -> DataFrame:
    return _typed(spark, data_dir, "pol_stg", scan.lookback_scan(_t(spark, data_dir, "pol_stg"), lo, hi, "incr"))


def _warehouse(spark: SparkSession, data_dir: str, name: str) -> pipeline.Warehouse:
    """A fresh warehouse seeded from the extracts: control copied, event load rows as read-only base."""
    root = S.run_dir(spark, name)
    wh = pipeline.Warehouse(spark, root, {"pol_evnt_load": [f"{data_dir.rstrip('/')}/pol_evnt_load.parquet"]})
    wh.control.write(_t(spark, data_dir, "batch_control").coalesce(1))
    return wh


def _staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["pol_evnt_stg", "pol_stg", "pol_prdct_ln_stg", "pol_risk_geo_loc_stg", "pty_role_stg"]
    return {n: _t(spark, data_dir, n) for n in names}


def _empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- standardize


def _landing_std(spark, data_dir, load_type):
    out = standardize(_t(_prep(spark), data_dir, "pol_evnt_landing"), load_type)
    return out.select("evnt_id", "src_file", "ingest_ts", "year", "month", "day", "hour", "temp_batch_date",
                      "temp_hour", "src_batch_date", "src_batch_id")


def standardize_incr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch date and hourly batch id of each landed event record."""
    return _landing_std(spark, data_dir, "incr")


def standardize_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch date and history batch id (hour 99) of each landed event record."""
    return _landing_std(spark, data_dir, "hist")


def standardize_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records that get no incremental batch id, with the reason."""
    return landing.rejected_rows(_t(_prep(spark), data_dir, "pol_evnt_landing"), "incr")


# ---------------------------------------------------------------- scans and typing


def entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving and source entities of source pas1 over all domains."""
    return config.resolve_entities(_t(_prep(spark), data_dir, "source_target_config"), SOURCE, ALL_DOMAINS)


def batch_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving event rows of the demo window, unchanged."""
    return scan.range_scan(_t(_prep(spark), data_dir, "pol_evnt_stg"), *WINDOW)


def lookback_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy versions from Jan 1 two years before the window start to the window end."""
    return scan.lookback_scan(_t(_prep(spark), data_dir, "pol_stg"), *WINDOW, "incr")


def typed_cast_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events typed by their cast mapping."""
    return _typed(_prep(spark), data_dir, "pol_evnt_stg")


def typed_cast_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged policy versions typed by their cast mapping."""
    return _typed(_prep(spark), data_dir, "pol_stg")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event date text parsed by the first matching layout."""
    ev = _t(_prep(spark), data_dir, "pol_evnt_stg")
    return ev.select("evnt_id", "src_batch_id", F.col("evnt_dt").alias("evnt_dt_raw"),
                     parse_date("evnt_dt").alias("evnt_dt"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction time text parsed by the first matching layout, time of day kept."""
    ev = _t(_prep(spark), data_dir, "pol_evnt_stg")
    return ev.select("evnt_id", "src_batch_id", F.col("trans_eff_ts").alias("trans_eff_ts_raw"),
                     parse_timestamp("trans_eff_ts").alias("trans_eff_ts"))


def cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event values that typing turned into null."""
    spark = _prep(spark)
    mapping = mapping_for(_t(spark, data_dir, "cast_mapping"), SOURCE, "pol_evnt_stg")
    return cast_losses(_t(spark, data_dir, "pol_evnt_stg"), mapping, EVENT_ID_COLS)


# ---------------------------------------------------------------- batch control


def _control(spark, data_dir):
    return _t(_prep(spark), data_dir, "batch_control")


def select_hist_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next history batch to load."""
    return ctl.select_hist(_control(spark, data_dir)).select(*ctl.SELECTED_COLUMNS)


def select_incr_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next incremental batch to load."""
    return ctl.select_incr(_control(spark, data_dir)).select(*ctl.SELECTED_COLUMNS)


def select_catchup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished incremental batches inserted in May and June 2024."""
    return ctl.select_catchup(_control(spark, data_dir), "N", 2024, [5, 6]).select(*ctl.SELECTED_COLUMNS)


def batch_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """[lo, hi] and batch count for each load type."""
    c = _control(spark, data_dir)
    parts = [
        ("hist", ctl.select_hist(c)),
        ("incr", ctl.select_incr(c)),
        ("catchup", ctl.select_catchup(c, "N", 2024, [5, 6])),
    ]
    out = None
    for name, sel in parts:
        w = ctl.batch_window(sel).select(F.lit(name).alias("load_type"), "*")
        out = w if out is None else out.unionByName(w)
    return out


def control_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control table after recording the staged load 20240701_incr."""
    spark = _prep(spark)
    new = ctl.new_control_row(
        spark, SOURCE, ("Y", "N", "N"), "20240701_incr", dt.datetime(2024, 7, 2, 1, 0, tzinfo=dt.timezone.utc),
        [2024070100, 2024070123], _now(),
    )
    return ctl.control_upsert(_control(spark, data_dir), new)


def control_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control table after a stage-to-load failure of the catch-up batches."""
    c = _control(spark, data_dir)
    ids = [r["load_batch_id"] for r in ctl.select_catchup(c, "N", 2024, [5, 6]).select("load_batch_id").collect()]
    return ctl.control_update(c, sorted(set(ids)), "stage_to_load", "failure", _now())


def flag_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag state machine per workflow and outcome."""
    return ctl.flag_transitions(_prep(spark))


def drain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order of the first nine incremental batches a drain takes."""
    return ctl.drain_order(_control(spark, data_dir))


def no_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving event rows per control row's window and data / no-data outcome."""
    spark = _prep(spark)
    counted = scan.window_row_counts(_t(spark, data_dir, "batch_control"), _t(spark, data_dir, "pol_evnt_stg"))
    return counted.select(
        "source", "load_batch_id", "stage_load_ts", F.col("lo").cast("int"), F.col("hi").cast("int"),
        "driving_rows", F.when(F.col("driving_rows") == 0, F.lit("no_data")).otherwise(F.lit("data")).alias("outcome"),
    )


def read_run_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance-check flag in force."""
    return config.current_flag(_t(_prep(spark), data_dir, "run_flag"))


def flag_toggle(spark: SparkSession, data_dir: str, value: str = "DISABLED", set_by: str = "batchflow") -> DataFrame:
    """Append a flag row later than every existing one; returns the whole flag table."""
    spark = _prep(spark)
    flags = _t(spark, data_dir, "run_flag")
    set_ts = F.greatest(F.current_timestamp(), F.coalesce(F.max("set_ts") + F.expr("INTERVAL 1 SECOND"),
                                                          F.current_timestamp()))
    row = flags.agg(set_ts.alias("set_ts")).select("set_ts", F.lit(value).alias("bnr_flag"),
                                                     F.lit(set_by).alias("set_by"))
    table = AppendTable(spark, S.run_dir(spark, "run_flag"), flags.schema,
                        [f"{data_dir.rstrip('/')}/run_flag.parquet"])
    table.append(row, _new_run_id())
    return table.read()


# ---------------------------------------------------------------- per-key reductions


def first_last_event_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last staged event of each policy by (batch id, event id)."""
    ev = _t(_prep(spark), data_dir, "pol_evnt_stg").filter(F.col("pol_nbr").isNotNull() & F.col("evnt_id").isNotNull())
    k = F.struct("src_batch_id", "evnt_id")
    agg = ev.groupBy("pol_nbr").agg(F.min(k).alias("_f"), F.max(k).alias("_l"), F.count(F.lit(1)).alias("events"))
    return agg.select("pol_nbr", F.col("_f.evnt_id").alias("first_evnt_id"), F.col("_f.src_batch_id").alias("first_batch_id"),
                      F.col("_l.evnt_id").alias("last_evnt_id"), F.col("_l.src_batch_id").alias("last_batch_id"), "events")


def latest_event_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest staged version of each event id."""
    ev = _t(_prep(spark), data_dir, "pol_evnt_stg").filter(F.col("evnt_id").isNotNull())
    return config.latest_per_key(ev, ["evnt_id"], ["src_batch_id"])


def master_policy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest typed version of each policy number."""
    typed = _typed(_prep(spark), data_dir, "pol_stg")
    return config.latest_per_key(typed, ["pol_nbr"], ["src_batch_id", "pol_ver"])


def landing_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest arrival of each landed event id, with the number of copies."""
    rows = _t(_prep(spark), data_dir, "pol_evnt_landing").filter(F.col("evnt_id").isNotNull())
    best = F.struct("ingest_ts", "src_file", "prem_amt", "evnt_type_cd")
    agg = rows.groupBy("evnt_id").agg(F.max(best).alias("_b"), F.count(F.lit(1)).alias("copies"))
    return agg.select("evnt_id", "_b.ingest_ts", "_b.src_file", "_b.prem_amt", "_b.evnt_type_cd", "copies")


# ---------------------------------------------------------------- codes


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard event type code of every staged event."""
    spark = _prep(spark)
    ev = _t(spark, data_dir, "pol_evnt_stg").select("evnt_id", "src_batch_id", trim_spaces("evnt_type_cd").alias("evnt_type_cd"))
    return lookup.code_lookup(ev, _t(spark, data_dir, "code_values"), "evnt_type", "evnt_type_cd", "evnt_type_code")


def build_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """City code table from staged risk locations."""
    return lookup.build_code_table(_t(_prep(spark), data_dir, "pol_risk_geo_loc_stg"), "city_nm", "city")


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged raw codes with no code-table entry."""
    spark = _prep(spark)

    def t(name: str) -> DataFrame:
        return _t(spark, data_dir, name)

    pairs = [
        ("evnt_type", t("pol_evnt_stg"), "evnt_type_cd"),
        ("lob", t("pol_stg"), "lob_cd"),
        ("pol_status", t("pol_stg"), "pol_status_cd"),
        ("role", t("pty_role_stg"), "role_cd"),
        ("prdct_ln", t("pol_prdct_ln_stg"), "prdct_ln_cd"),
    ]
    return lookup.unmapped_codes(pairs, t("code_values"))


# ---------------------------------------------------------------- domains


def _codes(spark, data_dir):
    return _t(spark, data_dir, "code_values")


def domain_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event load rows of the demo window."""
    spark = _prep(spark)
    return domains.event_rows(_window_events(spark, data_dir), _codes(spark, data_dir), _now())


def _window_policies(spark, data_dir, lo=WINDOW[0], hi=WINDOW[1]):
    return _typed(spark, data_dir, "pol_stg", scan.range_scan(_t(spark, data_dir, "pol_stg"), lo, hi))


def _lookback_typed(spark, data_dir, table, lo=WINDOW[0], hi=WINDOW[1]):
    return _typed(spark, data_dir, table, scan.lookback_scan(_t(spark, data_dir, table), lo, hi, "incr"))


def domain_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy load rows of the demo window."""
    spark = _prep(spark)
    return domains.policy_rows(_window_policies(spark, data_dir), _codes(spark, data_dir))


def domain_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-line load rows of the window's policies."""
    spark = _prep(spark)
    return domains.product_line_rows(_window_policies(spark, data_dir),
                                     _lookback_typed(spark, data_dir, "pol_prdct_ln_stg"), _codes(spark, data_dir))


def domain_risk_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-location load rows of the window's policies."""
    spark = _prep(spark)
    return domains.risk_location_rows(_window_policies(spark, data_dir),
                                      _lookback_typed(spark, data_dir, "pol_risk_geo_loc_stg"))


def domain_party_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party-role load rows of the demo window."""
    spark = _prep(spark)
    roles = _typed(spark, data_dir, "pty_role_stg", scan.range_scan(_t(spark, data_dir, "pty_role_stg"), *WINDOW))
    return domains.party_role_rows(roles, _lookback_policies(spark, data_dir), _codes(spark, data_dir))


def domain_party_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined party names of the demo window."""
    spark = _prep(spark)
    roles = _typed(spark, data_dir, "pty_role_stg", scan.range_scan(_t(spark, data_dir, "pty_role_stg"), *WINDOW))
    return domains.party_name_rows(roles)


def event_policy_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window event with the policy version in force at its batch."""
    spark = _prep(spark)
    events = domains.event_rows(_window_events(spark, data_dir), _codes(spark, data_dir), _now())
    return domains.event_policy_context(events, _lookback_policies(spark, data_dir), _codes(spark, data_dir))


# ---------------------------------------------------------------- validation


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema differences between typed staged events and the event load table."""
    spark = _prep(spark)
    return validate.schema_diff(spark, _typed(spark, data_dir, "pol_evnt_stg").schema,
                                _t(spark, data_dir, "pol_evnt_load").schema)


def _flagged_window(spark, data_dir):
    raw = scan.range_scan(_t(spark, data_dir, "pol_evnt_stg"), *WINDOW).withColumn("_raw_prem_amt", F.col("prem_amt"))
    typed = _typed(spark, data_dir, "pol_evnt_stg", raw)
    policies = scan.lookback_scan(_t(spark, data_dir, "pol_stg"), *WINDOW, "incr")
    return validate.event_rule_flags(typed, "_raw_prem_amt", policies, _codes(spark, data_dir))


def row_rules_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the window breaking each row rule."""
    return validate.rules_summary(_flagged_window(_prep(spark), data_dir))


def reject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rows split by the row rules: the passing ones are loaded, the others quarantined and returned."""
    spark = _prep(spark)
    wh = pipeline.Warehouse(spark, S.run_dir(spark, "reject_split"))
    run_id = "{}_{}".format(*WINDOW)
    # The flagged rows are kept, so that both outputs come from one evaluation of the rules.
    flagged_path = f"{wh.root}/flagged"
    _flagged_window(spark, data_dir).write.parquet(flagged_path)
    passing, rejected = validate.split_rejects(spark.read.parquet(flagged_path))
    loaded = domains.event_rows(passing, _codes(spark, data_dir), _now())
    wh.load_table("pol_evnt_load").append(loaded, run_id)
    quarantine = wh.quarantine("pol_evnt_stg")
    quarantine.append(rejected, run_id)
    return quarantine.run_rows(run_id).select("evnt_id", "pol_nbr", "src_batch_id", "reasons")


def account_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy versions with a missing or malformed account number."""
    return validate.account_number_problems(_t(_prep(spark), data_dir, "pol_stg"))


def orphan_event_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event policy numbers with no staged policy version."""
    spark = _prep(spark)
    return validate.orphan_policies(_t(spark, data_dir, "pol_evnt_stg"), _t(spark, data_dir, "pol_stg"))


def upsert_key_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated event ids of the window, which would block an upsert."""
    return upsert.key_problems(scan.range_scan(_t(_prep(spark), data_dir, "pol_evnt_stg"), *WINDOW), ["evnt_id"])


# ---------------------------------------------------------------- balance and reports


BALANCE_WINDOW = (2024010100, 2024033123)


def layer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged vs loaded events per batch of Q1 2024: counts, premium totals, differences."""
    spark = _prep(spark)
    stage = _window_events(spark, data_dir, *BALANCE_WINDOW).filter(
        F.col("evnt_id").isNotNull() & F.col("pol_nbr").isNotNull())
    load = scan.range_scan(_t(spark, data_dir, "pol_evnt_load"), *BALANCE_WINDOW)
    return balance.layer_balance(stage, load)


def gated_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer balance when the flag in force enables it, else no rows."""
    spark = _prep(spark)
    enabled = config.current_flag(_t(spark, data_dir, "run_flag")).first()["bnr_check"] == "Yes"
    out = layer_balance(spark, data_dir)
    return out if enabled else out.limit(0)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging day: late (over 30 days) and future-dated events."""
    return balance.late_event_report(_typed(_prep(spark), data_dir, "pol_evnt_stg"), 30)


def approx_distinct_policies_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct policies and exact rows per staging day."""
    return balance.approx_policies_per_day(_t(_prep(spark), data_dir, "pol_evnt_stg"))


# ---------------------------------------------------------------- JSON attributes


def flatten_event_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON attributes as typed columns."""
    return flatten.flatten_attrs(_t(_prep(spark), data_dir, "pol_evnt_landing"), ["evnt_id", "ingest_ts"])


def explode_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed JSON flag; records without flags keep one row."""
    return flatten.explode_flags(_t(_prep(spark), data_dir, "pol_evnt_landing"), ["evnt_id", "ingest_ts"])


# ---------------------------------------------------------------- sinks and upserts


def _upsert_source(spark, data_dir, run_ts):
    rows = domains.event_rows(_window_events(spark, data_dir), _codes(spark, data_dir), run_ts)
    return config.latest_per_key(rows, ["evnt_id"], ["src_batch_id"])


def _monthly_load_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Copy the event load extract into a folder table partitioned by batch month; returns its path."""
    path = f"{S.run_dir(spark, name)}/table"
    with_month = _t(spark, data_dir, "pol_evnt_load").withColumn("batch_month", _batch_month())
    with_month.write.partitionBy("batch_month").mode("overwrite").parquet(path)
    return path


def _batch_month():
    return (F.col("src_batch_id") / 10000).cast("int")


def _batch_day():
    return F.to_date((F.col("src_batch_id") / 100).cast("int").cast("string"), "yyyyMMdd")


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event load table after upserting the newest window version of each event.

    The load table is kept by batch month; only the months holding replaced
    events or receiving new ones are rewritten.
    """
    spark = _prep(spark)
    source = _upsert_source(spark, data_dir, _now()).withColumn("batch_month", _batch_month())
    path = _monthly_load_table(spark, data_dir, "pol_evnt_load")
    layout.upsert_partitions(spark, path, source, ["evnt_id"], "batch_month")
    return spark.read.parquet(path).drop("batch_month")


def upsert_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event load table after upserting only window events it does not hold yet."""
    spark = _prep(spark)
    target = _t(spark, data_dir, "pol_evnt_load")
    source = _upsert_source(spark, data_dir, _now()).join(target.select("evnt_id"), "evnt_id", "left_anti")
    path = _monthly_load_table(spark, data_dir, "pol_evnt_load")
    layout.upsert_partitions(spark, path, source.withColumn("batch_month", _batch_month()), ["evnt_id"], "batch_month")
    return spark.read.parquet(path).drop("batch_month")


def refine_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined event layer: one current row per event id after the window's upsert.

    The refined table is kept by batch month; the upsert rewrites only the
    months holding replaced events or receiving new ones.
    """
    spark = _prep(spark)
    start = config.latest_per_key(_t(spark, data_dir, "pol_evnt_load"), ["evnt_id"], ["src_batch_id", "load_ts"])
    path = f"{S.run_dir(spark, 'pol_evnt_refined')}/table"
    start.withColumn("batch_month", _batch_month()).write.partitionBy("batch_month").mode("overwrite").parquet(path)
    source = _upsert_source(spark, data_dir, _now()).withColumn("batch_month", _batch_month())
    layout.upsert_partitions(spark, path, source, ["evnt_id"], "batch_month")
    return spark.read.parquet(path).drop("batch_month")


def gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate two candidate outputs on the event load schema; append the passing one; one status row each."""
    spark = _prep(spark)
    rows = domains.event_rows(_window_events(spark, data_dir), _codes(spark, data_dir), _now())
    target_schema = _t(spark, data_dir, "pol_evnt_load").schema
    candidates = {"pol_evnt_load": rows, "pol_evnt_load_dbl": rows.withColumn("prem_amt", F.col("prem_amt").cast("double"))}
    root = S.run_dir(spark, "gated_load")
    statuses = []
    for name, df in candidates.items():
        diffs = validate.schema_differences(df.schema, target_schema)
        if diffs:
            statuses.append((name, "fail", 0, validate.describe_differences(diffs)))
            continue
        n = AppendTable(spark, f"{root}/{name}", target_schema).append(df, "gated")
        statuses.append((name, "success", n, None))
    return spark.createDataFrame(statuses, "table_name string, status string, rows_appended bigint, error string")


def append_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two appends, the second with one more column, read back with the merged schema."""
    spark = _prep(spark)
    codes, run_ts = _codes(spark, data_dir), _now()
    path = f"{S.run_dir(spark, 'append_evolve')}/pol_evnt_load"
    first = domains.event_rows(_window_events(spark, data_dir, 2024030400, 2024030423), codes, run_ts)
    layout.append_with_evolution(first, path)
    second = _event_rows_with(_window_events(spark, data_dir, 2024030500, 2024030523), codes, run_ts, "src_sys_cd")
    layout.append_with_evolution(second, path)
    return layout.read_evolved(spark, path).select(*domains.EVENT_LOAD_SCHEMA.fieldNames(), "src_sys_cd")


def _event_rows_with(events: DataFrame, codes: DataFrame, run_ts: dt.datetime, extra: str) -> DataFrame:
    kept = events.filter(F.col("evnt_id").isNotNull() & F.col("pol_nbr").isNotNull())
    coded = lookup.code_lookup(kept, codes, "evnt_type", "evnt_type_cd", "_evnt_code")
    return coded.select(
        "evnt_id", "pol_nbr", F.col("_evnt_code").alias("evnt_type_cd"), "evnt_dt", "trans_eff_ts", "prem_amt",
        "pty_id", "agent_cd", "evnt_desc", "src_batch_id", F.lit(run_ts).cast("timestamp").alias("load_ts"), extra,
    )


def overwrite_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """A folder table overwritten with rows of another schema."""
    spark = _prep(spark)
    path = f"{S.run_dir(spark, 'overwrite_schema')}/events"
    _window_events(spark, data_dir, 2024030400, 2024030423).write.mode("overwrite").parquet(path)
    second = _window_events(spark, data_dir, 2024030500, 2024030523).select("evnt_id", "pol_nbr", "src_batch_id")
    second.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def interim_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed entities of the event domain written under a window-named folder; the driving copy read back."""
    spark = _prep(spark)
    lo, hi = WINDOW
    wh = pipeline.Warehouse(spark, S.run_dir(spark, "interim"))
    driving, sources = config.entity_lists(_t(spark, data_dir, "source_target_config"), SOURCE, ["event"])
    scanned = pipeline.scan_entities(_staged(spark, data_dir), driving, sources, lo, hi, "incr")
    cm = _t(spark, data_dir, "cast_mapping")
    typed = {n: pipeline.typed_entity(df, cm, SOURCE, n) for n, df in scanned.items()}
    copies = pipeline.materialize(spark, typed, wh.interim_dir(SOURCE, lo, hi))
    return copies["pol_evnt_stg"]


def clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event load table rewritten clustered by (pol_nbr, src_batch_id)."""
    spark = _prep(spark)
    table = SnapshotTable(spark, S.run_dir(spark, "pol_evnt_load_clustered"))
    src = _t(spark, data_dir, "pol_evnt_load")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout.cluster_table(table, src, ["pol_nbr", "src_batch_id"], files)
    return table.read()


def compact_files(spark: SparkSession, data_dir: str, day: str = "2024-03-05") -> DataFrame:
    """Event load table written as many small files per day; one day compacted."""
    spark = _prep(spark)
    path = f"{S.run_dir(spark, 'pol_evnt_load_daily')}/table"
    src = _t(spark, data_dir, "pol_evnt_load").withColumn("batch_day", _batch_day())
    # Several small files per day: rows of a day spread over four writers, which a fixed number keeps apart.
    salt = F.pmod(F.xxhash64("evnt_id", "load_ts", "prem_amt"), F.lit(4))
    src.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch_day", salt).write.partitionBy("batch_day").mode("overwrite").parquet(path)
    part = f"batch_day={day}"
    if FileSystem(spark).exists(f"{path}/{part}"):
        layout.compact_partition(spark, path, part)
    return spark.read.parquet(path).drop("batch_day")


def rollback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event load table with the demo window's rows removed and its interim copy dropped.

    The table is kept by batch month, so only the months the window overlaps
    are rewritten.
    """
    spark = _prep(spark)
    lo, hi = WINDOW
    wh = pipeline.Warehouse(spark, S.run_dir(spark, "rollback"))
    pipeline.materialize(spark, {"pol_evnt_stg": _window_events(spark, data_dir)}, wh.interim_dir(SOURCE, lo, hi))
    path = _monthly_load_table(spark, data_dir, "pol_evnt_load")
    layout.rollback_window_by_month(spark, path, lo, hi)
    pipeline.drop_interim(wh, SOURCE, lo, hi)
    return spark.read.parquet(path).drop("batch_month")


# ---------------------------------------------------------------- layer runs


def _stage_to_load(spark, data_dir, domain, load_type, name, year=None, months=None, wh=None, on_step=None,
                   run_ts=None):
    spark = _prep(spark)
    wh = wh or _warehouse(spark, data_dir, name)
    result = pipeline.stage_to_load(
        wh, _staged(spark, data_dir), _t(spark, data_dir, "source_target_config"),
        _t(spark, data_dir, "cast_mapping"), _codes(spark, data_dir), SOURCE, domain, load_type,
        run_ts or _now(), "N", year, months, on_step,
    )
    return wh, result


def _appended_events(spark, result) -> DataFrame:
    df = result.appended.get("pol_evnt_load")
    if df is None:
        return _empty(spark, domains.EVENT_LOAD_SCHEMA)
    return df.select(*domains.EVENT_LOAD_SCHEMA.fieldNames())


def _status_frame(spark, result) -> DataFrame:
    rows = [(s["table_name"], s["status"], int(s["rows_appended"])) for s in result.statuses]
    return spark.createDataFrame(rows, "table_name string, status string, rows_appended bigint")


def stage_to_load_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental event stage-to-load run; returns the rows it appended."""
    _, result = _stage_to_load(spark, data_dir, "event", "incr", "stage_to_load_event")
    return _appended_events(spark, result)


def history_load_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """History event stage-to-load run (no lookback); returns the rows it appended."""
    _, result = _stage_to_load(spark, data_dir, "event", "hist", "history_load_event")
    return _appended_events(spark, result)


def catchup_load_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up event stage-to-load over unfinished May/June 2024 batches; returns the appended rows."""
    _, result = _stage_to_load(spark, data_dir, "event", "catchup", "catchup_load_event", 2024, [5, 6])
    return _appended_events(spark, result)


def stage_to_load_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy-domain stage-to-load run; one status row per output table."""
    _, result = _stage_to_load(spark, data_dir, "policy", "incr", "stage_to_load_policy")
    return _status_frame(spark, result)


def stage_to_load_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party-domain stage-to-load run; one status row per output table."""
    _, result = _stage_to_load(spark, data_dir, "party", "incr", "stage_to_load_party")
    return _status_frame(spark, result)


def stage_to_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-domain stage-to-load run; one status row per output table with the batch outcome."""
    _, result = _stage_to_load(spark, data_dir, "coverage", "incr", "stage_to_load_coverage")
    return _status_frame(spark, result).withColumn("outcome", F.lit(result.outcome)).withColumn(
        "load_batch_id", F.lit(result.load_batch_ids[0] if result.load_batch_ids else None))


def stage_to_load_all_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event, policy and party stage-to-load in series on one incremental batch, with one outcome.

    This is how the layered job runs the stage-to-load layer: one selection,
    one window, the entities of all three domains scanned and materialized
    once, and a single outcome written back for the batch.
    """
    _, result = _stage_to_load(spark, data_dir, ["event", "policy", "party"], "incr", "stage_to_load_all_domains")
    return _status_frame(spark, result).withColumn("outcome", F.lit(result.outcome)).withColumn(
        "load_batch_id", F.lit(result.load_batch_ids[0] if result.load_batch_ids else None))


def drain_batches(spark: SparkSession, data_dir: str, passes: int = 9) -> DataFrame:
    """Up to nine incremental event runs in a row, each on the control table the previous one left."""
    spark = _prep(spark)
    wh = _warehouse(spark, data_dir, "drain_batches")
    rows = []
    for n in range(1, passes + 1):
        chosen = ctl.select_incr(wh.control.read()).select("load_batch_id", "stage_load_ts").first()
        if chosen is None:
            break
        _, result = _stage_to_load(spark, data_dir, "event", "incr", "drain", wh=wh)
        appended = sum(int(s["rows_appended"]) for s in result.statuses)
        rows.append((n, chosen["load_batch_id"], chosen["stage_load_ts"], result.outcome, appended))
    return spark.createDataFrame(
        rows, "pass int, load_batch_id string, stage_load_ts timestamp, outcome string, rows_appended bigint")


def rerun_failed_batch(spark: SparkSession, data_dir: str, stop_after: str = "append") -> DataFrame:
    """A run stopped after `stop_after`, then staged again and rerun; the window's load rows afterwards."""
    spark = _prep(spark)
    wh = _warehouse(spark, data_dir, "rerun_failed_batch")

    def stop(step: str) -> None:
        if step == stop_after:
            raise pipeline.RunStopped(f"run stopped after {step}")

    chosen = ctl.select_incr(wh.control.read()).first()
    if chosen is None:
        return _empty(spark, domains.EVENT_LOAD_SCHEMA)
    try:
        _stage_to_load(spark, data_dir, "event", "incr", "rerun", wh=wh, on_step=stop)
    except pipeline.RunStopped:
        pass
    pipeline.set_stage_flag(wh, chosen["load_batch_id"], "Y")
    _, result = _stage_to_load(spark, data_dir, "event", "incr", "rerun", wh=wh)
    return scan.range_scan(wh.load_table("pol_evnt_load").read(), result.lo, result.hi)


def audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step row counts of one incremental event run over the demo window, appended to an audit table."""
    spark = _prep(spark)
    lo, hi = WINDOW
    staged = _staged(spark, data_dir)
    cm, codes, run_ts = _t(spark, data_dir, "cast_mapping"), _codes(spark, data_dir), _now()
    root = S.run_dir(spark, "audit")
    wh = pipeline.Warehouse(spark, root, {"pol_evnt_load": [f"{data_dir.rstrip('/')}/pol_evnt_load.parquet"]})
    driving, sources = config.entity_lists(_t(spark, data_dir, "source_target_config"), SOURCE, ["event"])
    scanned = pipeline.scan_entities(staged, driving, sources, lo, hi, "incr")
    typed = {n: pipeline.typed_entity(df, cm, SOURCE, n) for n, df in scanned.items()}
    copies = pipeline.materialize(spark, typed, wh.interim_dir(SOURCE, lo, hi))
    steps = []
    for name in driving + sources:
        n_in, n_out = staged[name].count(), copies[name].count()
        steps.append(("scan", name, n_in, n_out))
        steps.append(("cast", name, n_out, n_out))
    raw = scanned["pol_evnt_stg"].withColumn("_raw_prem_amt", F.col("prem_amt"))
    flagged = validate.event_rule_flags(pipeline.typed_entity(raw, cm, SOURCE, "pol_evnt_stg"), "_raw_prem_amt",
                                        scanned["pol_stg"], codes)
    passing, rejected = validate.split_rejects(flagged)
    wh.quarantine("pol_evnt_stg").append(rejected, f"{lo}_{hi}")
    n_pass = passing.count()
    steps.append(("rules", "pol_evnt_stg", copies["pol_evnt_stg"].count(), n_pass))
    n_app = wh.load_table("pol_evnt_load").append(domains.event_rows(copies["pol_evnt_stg"], codes, run_ts), f"{lo}_{hi}")
    # Rows that break other rules are loaded as well; only those without a key aren't.
    n_keyed = copies["pol_evnt_stg"].filter(F.col("evnt_id").isNotNull() & F.col("pol_nbr").isNotNull()).count()
    steps.append(("write", "pol_evnt_load", n_keyed, n_app))
    frame = spark.createDataFrame([(s, t, int(i), int(o), "success") for s, t, i, o in steps],
                                  "step string, table_name string, rows_in bigint, rows_out bigint, status string")
    audit = wh.audit()
    audit.append(frame.withColumn("run_ts", F.lit(run_ts).cast("timestamp")), _new_run_id())
    return audit.read().drop("run_ts")


def raw_to_stage_events(spark: SparkSession, data_dir: str, load_batch_id: str = "20240701_incr",
                        stage_time: dt.datetime | None = None) -> DataFrame:
    """Landed records standardized and appended to the staged event table, with a control entry."""
    spark = _prep(spark)
    stage_time = stage_time or dt.datetime(2024, 7, 2, 1, 0, tzinfo=dt.timezone.utc)
    wh = _warehouse(spark, data_dir, "raw_to_stage")
    raw = _t(spark, data_dir, "pol_evnt_landing")
    staged_table = AppendTable(spark, f"{wh.root}/pol_evnt_stg")
    staged_table.append(landing.staged_rows(raw, "incr"), load_batch_id)
    AppendTable(spark, f"{wh.root}/rejects/pol_evnt_landing").append(landing.rejected_rows(raw, "incr"), load_batch_id)
    appended = staged_table.run_rows(load_batch_id)
    bounds = appended.agg(F.min("src_batch_id"), F.max("src_batch_id")).first()
    if bounds[0] is not None:
        new = ctl.new_control_row(spark, SOURCE, ("Y", "N", "N"), load_batch_id, stage_time,
                                  [bounds[0], bounds[1]], _now())
        wh.control.write(ctl.control_upsert(wh.control.read(), new).coalesce(1))
    return appended


def _landing_arrivals(spark, data_dir, root, parts: int = 4) -> list[str]:
    """Split the landing extract into `parts` arrival folders, whole source files together (a copy of its rows)."""
    raw = _t(spark, data_dir, "pol_evnt_landing")
    tagged = raw.withColumn("arrival", F.pmod(F.xxhash64("src_file"), F.lit(parts)) + 1)
    tagged.write.partitionBy("arrival").mode("overwrite").parquet(f"{root}/split")
    out = []
    for i in range(1, parts + 1):
        path = f"{root}/landing/arrival_{i:03d}"
        if FileSystem(spark).exists(f"{root}/split/arrival={i}"):
            spark.read.parquet(f"{root}/split/arrival={i}").write.mode("overwrite").parquet(path)
            out.append(path)
    return out


def stream_ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the landed event file as a stream into the staged table; a second drain adds nothing."""
    spark = _prep(spark)
    root = S.run_dir(spark, "stream_ingest")
    source, glob = landing.table_source(spark, data_dir, "pol_evnt_landing")
    target = landing.StreamTarget(f"{root}/staged", f"{root}/rejects", f"{root}/_checkpoint")
    landing.drain(spark, source, target, glob)
    landing.drain(spark, source, target, glob)
    return landing.read_staged(spark, target)


def stream_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged table rebuilt from all landed files with a fresh checkpoint (new output version)."""
    spark = _prep(spark)
    root = S.run_dir(spark, "stream_reload")
    source, glob = landing.table_source(spark, data_dir, "pol_evnt_landing")
    first = landing.reload_target(root, 1)
    landing.drain(spark, source, first, glob)
    second = landing.reload_target(root, 2)
    landing.drain(spark, source, second, glob)
    FileSystem(spark).delete(f"{root}/v000001")
    return landing.read_staged(spark, second)


def stream_restart_checkpoint(spark: SparkSession, data_dir: str, arrivals: int = 4) -> DataFrame:
    """Landing stream stopped after each micro-batch and restarted from its checkpoint until drained."""
    spark = _prep(spark)
    root = S.run_dir(spark, "stream_restart")
    paths = _landing_arrivals(spark, data_dir, root, arrivals)
    target = landing.StreamTarget(f"{root}/staged", f"{root}/rejects", f"{root}/_checkpoint")
    landing_dir = f"{root}/landing/*"
    for _ in range(len(paths) + 2):
        queries = landing.start(spark, landing_dir, target, max_files_per_trigger=1)
        for q in queries:
            deadline = time.time() + 120
            while q.isActive and q.lastProgress is None and time.time() < deadline:
                time.sleep(0.2)
            q.stop()
    landing.drain(spark, landing_dir, target)
    return landing.read_staged(spark, target)


def create_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the load tables of every domain configured for pas1, before their first append."""
    spark = _prep(spark)
    cfg = _t(spark, data_dir, "source_target_config")
    configured = sorted({r["domain"] for r in cfg.filter(F.col("source_name") == SOURCE).select("domain").collect()})
    root = S.run_dir(spark, "load_tables")
    rows = []
    for domain in configured:
        for name in domains.DOMAIN_TABLES.get(domain, []):
            schema = domains.TARGET_SCHEMAS[name]
            keys = domains.CLUSTERING_KEYS.get(name, [])
            props = {"layer": "load", "domain": domain, "source": SOURCE}
            table = create_table(spark, f"{root}/{name}", schema, keys, props)
            rows.append((domain, name, table.current_path(), ",".join(f"{f.name} {f.dataType.simpleString()}" for f in schema),
                         ",".join(keys), json.dumps(table.properties(), sort_keys=True)))
    return spark.createDataFrame(rows, "domain string, table_name string, location string, columns string, "
                                       "clustering_keys string, properties string")


def load_to_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage -> load of all domains for the next incremental batch, then its load -> transform run; step rows."""
    spark = _prep(spark)
    wh = _warehouse(spark, data_dir, "load_to_transform")
    run_ts = _now()
    _stage_to_load(spark, data_dir, ["event", "policy", "party"], "incr", "l2t", wh=wh, run_ts=run_ts)
    result = layers.load_to_transform(wh, _t(spark, data_dir, "pol_stg"), _t(spark, data_dir, "cast_mapping"),
                                      _codes(spark, data_dir), _t(spark, data_dir, "run_flag"), SOURCE, run_ts)
    return layers.steps_frame(spark, result)


def transform_to_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage -> load -> transform -> refine of the next incremental batch; refine step rows."""
    spark = _prep(spark)
    wh = _warehouse(spark, data_dir, "transform_to_refine")
    run_ts = _now()
    _stage_to_load(spark, data_dir, ["event", "policy", "party"], "incr", "t2r", wh=wh, run_ts=run_ts)
    layers.load_to_transform(wh, _t(spark, data_dir, "pol_stg"), _t(spark, data_dir, "cast_mapping"),
                             _codes(spark, data_dir), _t(spark, data_dir, "run_flag"), SOURCE, run_ts)
    result = layers.transform_to_refine(wh, _t(spark, data_dir, "run_flag"), run_ts)
    return layers.steps_frame(spark, result)


def event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events with more than one version (corrections), with their first and last amount and type."""
    return balance.event_corrections(_typed(_prep(spark), data_dir, "pol_evnt_stg"))


def staging_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without incremental staged events between the first and last incremental day."""
    return balance.staging_gap_days(_t(_prep(spark), data_dir, "pol_evnt_stg"))


def duplicate_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated staged event rows per staging day."""
    return balance.duplicate_rows_per_day(_t(_prep(spark), data_dir, "pol_evnt_stg"))


def premium_by_lob_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded events, premium and policies per batch month and line of business (latest policy version)."""
    spark = _prep(spark)
    master = config.latest_per_key(_typed(spark, data_dir, "pol_stg"), ["pol_nbr"], ["src_batch_id", "pol_ver"])
    master = lookup.code_lookup(master, _codes(spark, data_dir), "lob", "lob_cd", "lob_code")
    return balance.premium_by_lob_month(_t(spark, data_dir, "pol_evnt_load"), master)


# ---------------------------------------------------------------- named tables


def _catalog_schema(name: str) -> str:
    """A catalog schema that no other run has."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def load_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """One named event load table through its life: created, appended to, compacted, laid out anew, rolled back, upserted."""
    spark = _prep(spark)
    schema = _catalog_schema("upkeep")
    spark.sql(f"CREATE SCHEMA {schema}")
    for name in ("pol_evnt_stg", "code_values"):
        spark.catalog.createTable(f"{schema}.{name}", f"{data_dir.rstrip('/')}/{name}.parquet", "parquet")
    staged, codes = spark.table(f"{schema}.pol_evnt_stg"), spark.table(f"{schema}.code_values")

    def batches(lo: int, hi: int) -> DataFrame:
        return domains.event_rows(_typed(spark, data_dir, "pol_evnt_stg", scan.range_scan(staged, lo, hi)), codes, _now())

    table = NamedTable.create(spark, f"{schema}.pol_evnt_load", domains.EVENT_LOAD_SCHEMA,
                              f"{S.run_dir(spark, 'upkeep')}/pol_evnt_load", ["pol_nbr", "src_batch_id"])
    first, second = (2024030400, 2024030623), (2024030700, 2024030923)
    for window in (first, second):
        table.append(batches(*window))
        table.compact()
    table.recluster(["src_batch_id"])
    table.roll_back(*second)
    table.upsert(config.latest_per_key(batches(*second), ["evnt_id"], ["src_batch_id"]), ["evnt_id"])
    return table.read()


def refine_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined policies with history: every version with the batches between which it was in force."""
    spark = _prep(spark)
    rows = domains.policy_rows(_typed(spark, data_dir, "pol_stg"), _codes(spark, data_dir))
    refined = history.PolicyHistory(spark, _catalog_schema("refined"), S.run_dir(spark, "refined"))
    # History first, then all incremental batches, which close the rows they replace.
    for batches in (F.col("src_batch_id") % 100 == 99, F.col("src_batch_id") % 100 != 99):
        refined.apply(rows.where(batches))
    return refined.history.read()


# A domain given by SQL texts: events, premium and parties of each policy and event type.
ACTIVITY_COLUMNS = "pol_nbr string, evnt_type_cd string, events bigint, prem_amt decimal(28,2), parties bigint"
ACTIVITY_SQL = """
WITH coded AS (SELECT pol_nbr, event_type_code(evnt_type_cd) AS evnt_type_cd, prem_amt
               FROM pol_evnt_stg_view WHERE pol_nbr IS NOT NULL),
     activity AS (SELECT pol_nbr, evnt_type_cd, count(*) AS events, CAST(sum(prem_amt) AS DECIMAL(28, 2)) AS prem_amt
                  FROM coded GROUP BY pol_nbr, evnt_type_cd),
     party AS (SELECT pol_nbr, count(DISTINCT pty_id) AS parties FROM pty_role_stg_view GROUP BY pol_nbr)
SELECT a.pol_nbr, a.evnt_type_cd, a.events, a.prem_amt, coalesce(p.parties, 0) AS parties
FROM activity a LEFT JOIN party p ON a.pol_nbr = p.pol_nbr
"""


def _load_sql_domain(spark, data_dir, texts: dict[str, str], columns: dict[str, T.StructType]):
    lo, hi = WINDOW
    wh = pipeline.Warehouse(spark, S.run_dir(spark, "sql_domain"))
    driving, sources = config.entity_lists(_t(spark, data_dir, "source_target_config"), SOURCE, ["event"])
    scanned = pipeline.scan_entities(_staged(spark, data_dir), driving, sources, lo, hi, "incr")
    typed = {name: _typed(spark, data_dir, name, df) for name, df in scanned.items()}
    entities = pipeline.materialize(spark, typed, wh.interim_dir(SOURCE, lo, hi))
    return wh, sql_domains.load_domain(wh, entities, _codes(spark, data_dir), texts, columns, f"{lo}_{hi}")


def sql_domain_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy activity of the demo window, loaded by a registered SQL text; returns the rows it appended."""
    spark = _prep(spark)
    columns = _empty(spark, ACTIVITY_COLUMNS).schema
    wh, _ = _load_sql_domain(spark, data_dir, {"POL_ACTV": ACTIVITY_SQL}, {"POL_ACTV": columns})
    return sql_domains.load_table(wh, "POL_ACTV", columns).read()


# ---------------------------------------------------------------- what control and layers miss


def _staged_ids(spark, data_dir) -> DataFrame:
    """Rows of every staged table by batch id."""
    counts = [df.groupBy(F.lit(name).alias("table_name"), "src_batch_id").agg(F.count("*").alias("rows"))
              for name, df in _staged(spark, data_dir).items()]
    return reduce(DataFrame.union, counts)


def control_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows by batch id that batch control would never load, or would load more than once."""
    covered = ctl.windows_covering(_control(spark, data_dir), _staged_ids(spark, data_dir))
    problem = F.when(F.col("batches") == 0, "never_loaded").otherwise("loaded_twice")
    return covered.where("batches <> 1").select("table_name", "src_batch_id", problem.alias("problem"), "batches", "rows")


def control_first_fill(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """A new control table with one entry per staged day and kind; each further run leaves the same entries."""
    spark = _prep(spark)
    control = SnapshotTable(spark, f"{S.run_dir(spark, 'first_fill')}/batch_control")
    staged_at = dt.datetime(2024, 7, 2, 1, 0, tzinfo=dt.timezone.utc)
    for _ in range(runs):
        entries = ctl.first_fill(_staged_ids(spark, data_dir), SOURCE, staged_at, _now())
        control.write((ctl.control_upsert(control.read(), entries) if control.exists() else entries).coalesce(1))
    return control.read()


def event_layer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that staging and the load layer don't have alike, with the columns that differ."""
    spark = _prep(spark)
    staged = domains.event_rows(_typed(spark, data_dir, "pol_evnt_stg"), _codes(spark, data_dir), _now())
    columns = [name for name in domains.EVENT_LOAD_SCHEMA.fieldNames() if name not in ("evnt_id", "src_batch_id", "load_ts")]
    return balance.layer_differences(staged, _t(spark, data_dir, "pol_evnt_load"), "evnt_id", columns, ["load_ts"])


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One batch taken through all layers from empty tables; the business keys that each layer then holds."""
    spark = _prep(spark)
    wh, run_ts = pipeline.Warehouse(spark, S.run_dir(spark, "transaction_count")), _now()
    wh.control.write(ctl.new_control_row(spark, SOURCE, ("Y", "N", "N"), "20240310_incr", run_ts, list(WINDOW), run_ts))
    _stage_to_load(spark, data_dir, ["event", "policy", "party"], "incr", "transaction_count", wh=wh, run_ts=run_ts)
    flag = _t(spark, data_dir, "run_flag")
    layers.load_to_transform(wh, _t(spark, data_dir, "pol_stg"), _t(spark, data_dir, "cast_mapping"),
                             _codes(spark, data_dir), flag, SOURCE, run_ts)
    result = layers.transform_to_refine(wh, flag, run_ts, compare_keys=True)
    return layers.key_counts(wh).run_rows(result.load_batch_id) if result.load_batch_id else layers.count_keys(wh)


def late_arrivals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events that came after their batch had been loaded, appended to the event load table; the rows appended."""
    spark = _prep(spark)
    wh = _warehouse(spark, data_dir, "late_arrivals")
    mapping = mapping_for(_t(spark, data_dir, "cast_mapping"), SOURCE, "pol_evnt_stg")
    return late_arrivals.load_late_arrivals(wh, _t(spark, data_dir, "pol_evnt_landing"), mapping, _codes(spark, data_dir),
                                            SOURCE, _now())


# ---------------------------------------------------------------- parties and the book of business


def party_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party ids that belong to one person by shared e-mail addresses, phone numbers and tax references."""
    spark = _prep(spark)
    return persons.persons(_t(spark, data_dir, "pty_ident_stg"), _t(spark, data_dir, "pty_role_stg"), S.run_dir(spark, "persons"))


def erase_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tables stored without the personal data of parties who asked for it; rows and erased rows of each."""
    spark = _prep(spark)
    tables = {name: _t(spark, data_dir, name) for name in privacy.PERSONAL}
    return privacy.erase(tables, _t(spark, data_dir, "pty_erase_request"), S.run_dir(spark, "erasure"))[1]


def policy_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy as one nested record: current version, coverages, locations, parties and event totals."""
    spark = _prep(spark)
    codes = _codes(spark, data_dir)
    roles = lookup.code_lookup(_typed(spark, data_dir, "pty_role_stg"), codes, "role", "role_cd", "role_code")
    return portfolio.policy_records(
        portfolio.current_policies(_typed(spark, data_dir, "pol_stg"), codes),
        portfolio.current_coverages(_typed(spark, data_dir, "pol_prdct_ln_stg"), codes),
        portfolio.current_locations(_typed(spark, data_dir, "pol_risk_geo_loc_stg")), roles,
        portfolio.event_totals(domains.event_rows(_typed(spark, data_dir, "pol_evnt_stg"), codes, _now())))


def earned_premium_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium earned and policies in force by month and line of business."""
    spark = _prep(spark)
    return portfolio.earned_premium(domains.policy_rows(_typed(spark, data_dir, "pol_stg"), _codes(spark, data_dir)))


def exposure_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every insured location, the policies within five kilometres and the sum of their limits."""
    spark = _prep(spark)
    insured = portfolio.insured_locations(
        portfolio.current_locations(_typed(spark, data_dir, "pol_risk_geo_loc_stg")),
        portfolio.current_coverages(_typed(spark, data_dir, "pol_prdct_ln_stg"), _codes(spark, data_dir)),
        _typed(spark, data_dir, "pol_stg"))
    return portfolio.accumulated(pipeline.materialize(spark, {"insured": insured}, S.run_dir(spark, "exposure"))["insured"])

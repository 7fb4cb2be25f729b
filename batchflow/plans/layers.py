"""Load -> transform and transform -> refine runs.

load -> transform (batches whose transformation flag is M): check account
numbers, load the policy master (latest version per policy), transform each
load table's window rows (exact copies dropped; events enriched from the
master), optionally balance load against transform, write the outcome.

transform -> refine (transformation flag Y, refine N): upsert the window's
rows of the six transformed tables into their refined tables by key,
optionally balance, write the outcome.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.functions.casting import cast_by_mapping, mapping_for
from batchflow.operators.balance import keys_by_layer, layer_balance
from batchflow.operators.lookup import code_lookup
from batchflow.operators.validate import account_number_problems
from batchflow.plans import control as ctl
from batchflow.plans.domains import party_name_rows
from batchflow.plans.pipeline import Warehouse, write_outcome
from batchflow.operators.layout import upsert_partitions
from batchflow.plans.tables import LATE_RUN, AppendTable, FileSystem
from batchflow.sources.config import current_flag, latest_per_key
from batchflow.sources.scan import range_scan

# Load table -> transformed table written by load -> transform.
TRANSFORMS = {
    "pol_evnt_load": "pol_evnt_trans",
    "pol_load": "pol_trans",
    "pol_prdct_ln_load": "pol_prdct_ln_trans",
    "pol_risk_geo_loc_load": "pol_risk_geo_loc_trans",
    "pol_pty_role_load": "pol_pty_role_trans",
}

# Refined tables and the policy master are kept by batch month (of the row's
# version); an upsert rewrites only the months holding replaced keys and the
# month receiving the new versions.
MONTH_COLUMN = "batch_month"

# Transformed table -> (refined table, key columns, version order columns).
REFINES = {
    "pol_evnt_trans": ("POL_EVNT", ["evnt_id"], ["src_batch_id", "load_ts"]),
    "pol_trans": ("POL", ["pol_nbr"], ["src_batch_id", "pol_ver"]),
    "pol_prdct_ln_trans": ("POL_PRDCT_LN", ["pol_nbr", "prdct_ln_code", "cov_seq"], ["src_batch_id"]),
    "pol_risk_geo_loc_trans": ("POL_RISK_GEO_LOC", ["pol_nbr", "loc_seq"], ["src_batch_id"]),
    "pol_pty_role_trans": ("POL_PTY_ROLE", ["pty_id", "pol_nbr", "role_code"], ["src_batch_id"]),
    "pol_pty_role_nm_trans": ("POL_PTY_ROLE_NM", ["pty_id", "name_key"], ["last_batch_id"]),
}


@dataclass
class LayerResult:
    workflow: str
    outcome: str | None = None
    load_batch_id: str | None = None
    lo: int = 0
    hi: int = 0
    steps: list[tuple[str, str, int, str]] = field(default_factory=list)


def _select(wh: Warehouse, workflow: str) -> tuple[str | None, int, int]:
    wanted = ctl.SELECTS_TRANSFORMATION_FLAG[workflow]
    chosen = ctl.select_incr(wh.control.read(), wanted)
    row = chosen.select("load_batch_id").first()
    if row is None:
        return None, 0, 0
    lo, hi, _ = ctl.window_values(chosen)
    return row["load_batch_id"], lo, hi


def _balance_enabled(run_flag: DataFrame) -> bool:
    return current_flag(run_flag).first()["bnr_check"] == "Yes"


def loaded_rows(table: AppendTable, batch: str, lo: int, hi: int) -> DataFrame:
    """What the load of `batch` appended: all of it, so that rows from before the window (a policy's older product
    lines and locations) go on with it, and what arrived late for its window. A batch loaded by a run over several
    batches, or before runs were kept apart, is known by its window only."""
    runs = table.run_ids()
    if batch not in runs:
        return range_scan(table.read(), lo, hi)
    late = (range_scan(table.run_rows(run), lo, hi) for run in runs if run.startswith(LATE_RUN))
    return reduce(DataFrame.unionByName, late, table.run_rows(batch))


def load_to_transform(wh: Warehouse, staged_policies: DataFrame, cast_mapping: DataFrame, code_values: DataFrame,
                      run_flag: DataFrame, source: str, run_ts: dt.datetime) -> LayerResult:
    """One load -> transform run for the oldest loaded, untransformed incremental batch."""
    spark = wh.spark
    result = LayerResult("load_to_transform")
    batch, lo, hi = _select(wh, "load_to_transform")
    if batch is None:
        return result
    result.load_batch_id, result.lo, result.hi = batch, lo, hi
    try:
        policies = range_scan(staged_policies, 0, hi)
        problems = account_number_problems(range_scan(staged_policies, lo, hi))
        n_bad = AppendTable(spark, f"{wh.root}/checks/account_numbers").append(problems, batch)
        result.steps.append(("account_check", "pol_stg", n_bad, "success"))

        master_path = f"{wh.root}/pol_master"
        mapping = mapping_for(cast_mapping, source, "pol_stg")
        if FileSystem(spark).exists(master_path):
            # Incremental: only the versions staged in this window compete with the stored rows.
            versions = cast_by_mapping(range_scan(staged_policies, lo, hi), mapping)
        else:
            versions = cast_by_mapping(policies, mapping)
        newest = latest_per_key(versions.filter(F.col("pol_nbr").isNotNull()), ["pol_nbr"], ["src_batch_id", "pol_ver"])
        newest = code_lookup(newest, code_values, "lob", "lob_cd", "lob_code")
        newest = code_lookup(newest, code_values, "pol_status", "pol_status_cd", "pol_status_code")
        n_master = _upsert_by_month(spark, master_path, newest, ["pol_nbr"], ["src_batch_id", "pol_ver"])
        master = spark.read.parquet(master_path).drop(MONTH_COLUMN) if n_master else newest.limit(0)
        result.steps.append(("master_load", "pol_master", n_master, "success"))

        window_rows = {}
        for load_name, trans_name in TRANSFORMS.items():
            table = wh.load_table(load_name)
            if not table.run_ids() and not table.base_paths:
                continue
            window_rows[load_name] = loaded_rows(table, batch, lo, hi).dropDuplicates()
        if not window_rows or all(df.limit(1).count() == 0 for df in window_rows.values()):
            result.outcome = "no_data"
        else:
            for load_name, rows in window_rows.items():
                trans_name = TRANSFORMS[load_name]
                if load_name == "pol_evnt_load":
                    attrs = master.select("pol_nbr", "lob_code", "pol_status_code")
                    rows = rows.join(attrs, "pol_nbr", "left").withColumn("policy_known", F.col("lob_code").isNotNull())
                n = AppendTable(spark, f"{wh.root}/{trans_name}").append(rows, batch)
                result.steps.append(("transform", trans_name, n, "success"))
                if load_name == "pol_pty_role_load":
                    names = party_name_rows(rows)
                    n = AppendTable(spark, f"{wh.root}/pol_pty_role_nm_trans").append(names, batch)
                    result.steps.append(("transform", "pol_pty_role_nm_trans", n, "success"))
            if _balance_enabled(run_flag) and "pol_evnt_load" in window_rows:
                trans = AppendTable(spark, f"{wh.root}/pol_evnt_trans").run_rows(batch)
                diff = layer_balance(window_rows["pol_evnt_load"], trans, "stage", "load")
                off = diff.filter((F.col("row_diff") != 0) | (F.col("prem_diff") != 0)).count()
                AppendTable(spark, f"{wh.root}/balance/load_trans").append(diff, batch)
                result.steps.append(("balance", "pol_evnt_trans", off, "success" if off == 0 else "fail"))
            failed = any(s[3] == "fail" for s in result.steps)
            result.outcome = "failure" if failed else "success"
    except Exception:
        result.outcome = "failure"
        write_outcome(wh, [batch], "load_to_transform", "failure", run_ts)
        raise
    write_outcome(wh, [batch], "load_to_transform", result.outcome, run_ts)
    return result


def key_counts(wh: Warehouse) -> AppendTable:
    """The stored key counts of each refine run that compared them."""
    return AppendTable(wh.spark, f"{wh.root}/balance/transaction_count")


def count_keys(wh: Warehouse) -> DataFrame:
    """(table_name, layer, keys): distinct business keys in the stored load, transformed and refined tables."""
    counts = []
    for load_name, trans_name in TRANSFORMS.items():
        refined_name, keys, _ = REFINES[trans_name]
        loaded = wh.load_table(load_name).read()
        trans = AppendTable(wh.spark, f"{wh.root}/{trans_name}", loaded.select(*keys).schema)
        refined = read_refined(wh.spark, wh, refined_name)
        layers = {"load": loaded, "trans": trans.read(), "refine": loaded.limit(0) if refined is None else refined}
        counts.append(keys_by_layer(layers, keys).select(F.lit(load_name.removesuffix("_load")).alias("table_name"), "*"))
    return reduce(DataFrame.union, counts)


def transform_to_refine(wh: Warehouse, run_flag: DataFrame, run_ts: dt.datetime, compare_keys: bool = False) -> LayerResult:
    """One refine run: upsert the window's transformed rows of six tables into their refined tables.

    Rows with a null key part are quarantined. With `compare_keys`, the run fails unless all layers then hold equally
    many keys; this is for tables that such runs alone have filled. The counts go to the table balance/transaction_count.
    """
    spark = wh.spark
    result = LayerResult("transform_to_refine")
    batch, lo, hi = _select(wh, "transform_to_refine")
    if batch is None:
        return result
    result.load_batch_id, result.lo, result.hi = batch, lo, hi
    try:
        for trans_name, (refined_name, keys, order) in REFINES.items():
            trans = AppendTable(spark, f"{wh.root}/{trans_name}")
            if batch not in trans.run_ids():
                continue
            rows = trans.run_rows(batch)
            wh.quarantine(trans_name).append(rows.where(reduce(Column.__or__, (F.col(k).isNull() for k in keys))), batch)
            source = latest_per_key(rows.dropna(subset=keys), keys, order)
            n = _upsert_by_month(spark, f"{wh.root}/refined/{refined_name}", source, keys, order)
            result.steps.append(("refine", refined_name, n, "success"))
        if _balance_enabled(run_flag):
            evnt = AppendTable(spark, f"{wh.root}/pol_evnt_trans")
            refined_path = f"{wh.root}/refined/POL_EVNT"
            if batch in evnt.run_ids() and FileSystem(spark).exists(refined_path):
                trans_rows = latest_per_key(evnt.run_rows(batch), ["evnt_id"], ["src_batch_id", "load_ts"])
                ref_rows = range_scan(read_refined(spark, wh, "POL_EVNT"), lo, hi)
                diff = layer_balance(trans_rows, ref_rows, "stage", "load")
                off = diff.filter((F.col("row_diff") != 0) | (F.col("prem_diff") != 0)).count()
                result.steps.append(("balance", "POL_EVNT", off, "success" if off == 0 else "fail"))
        if compare_keys:
            counts = key_counts(wh)
            counts.append(count_keys(wh).coalesce(1), batch)
            unequal = counts.run_rows(batch).groupBy("table_name").agg(F.count_distinct("keys").alias("n")).where("n > 1").count()
            result.steps.append(("keys", "transaction_count", unequal, "success" if unequal == 0 else "fail"))
        result.outcome = "failure" if any(s[3] == "fail" for s in result.steps) else "success"
    except Exception:
        result.outcome = "failure"
        write_outcome(wh, [batch], "transform_to_refine", "failure", run_ts)
        raise
    write_outcome(wh, [batch], "transform_to_refine", result.outcome, run_ts)
    return result


def _upsert_by_month(spark, path: str, source: DataFrame, keys: list[str], order: list[str]) -> int:
    """Upsert `source` (one row per key) into a month-partitioned folder table; returns its row count.

    A stored row wins over a source row with the same key only if it is a
    later version (by `order`), so runs over older windows (catch-up) never
    roll a table back. Only touched months are rewritten.
    """
    month = (F.col(order[0]) / 10000).cast("int")
    if not FileSystem(spark).exists(path):
        if source.limit(1).count() == 0:
            return 0
        source.withColumn(MONTH_COLUMN, month).write.partitionBy(MONTH_COLUMN).mode("overwrite").parquet(path)
        return spark.read.parquet(path).count()
    stored = spark.read.parquet(path).drop(MONTH_COLUMN)
    same_keys = stored.join(source.select(*keys).distinct(), keys, "left_semi")
    winners = latest_per_key(same_keys.unionByName(source.select(*stored.columns)), keys, order)
    upsert_partitions(spark, path, winners.withColumn(MONTH_COLUMN, month), keys, MONTH_COLUMN)
    return spark.read.parquet(path).count()


def read_refined(spark, wh: Warehouse, name: str) -> DataFrame | None:
    """Current rows of a refined table (None while it has never received a row)."""
    path = f"{wh.root}/refined/{name}"
    if not FileSystem(spark).exists(path):
        return None
    return spark.read.parquet(path).drop(MONTH_COLUMN)


def steps_frame(spark, result: LayerResult) -> DataFrame:
    rows = [(result.workflow, result.load_batch_id, step, table, int(n), status, result.outcome)
            for step, table, n, status in result.steps]
    schema = ("workflow string, load_batch_id string, step string, table_name string, rows bigint, "
              "status string, outcome string")
    return spark.createDataFrame(rows, schema)

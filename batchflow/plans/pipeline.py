"""Layer runs: stage -> load for a domain, with control selection and write-back.

One run: pick the batch(es) from batch control, derive [lo, hi], resolve the
domain's entities, scan and type each one, materialize the typed copies under
a window-named folder (this cuts the lineage and is the hand-over to the
domain step), check for data, map the domain, gate every output on its
target schema, append the passing outputs idempotently, and write the
outcome back to batch control. Only control-sized values (ids, lo, hi,
counts, statuses) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions.casting import cast_by_mapping, mapping_for, source_mappings
from batchflow.plans import control as ctl
from batchflow.plans.domains import DOMAIN_TABLES, DOMAINS, TARGET_SCHEMAS, WINDOW_TABLES
from batchflow.plans.tables import AppendTable, FileSystem, SnapshotTable
from batchflow.operators.validate import describe_differences, schema_differences
from batchflow.sources.config import entity_lists
from batchflow.sources.scan import lookback_scan, range_scan

log = logging.getLogger(__name__)

INTERIM_WRITERS = 5
LOOKBACK_SUFFIX = "__lookback"


class RunStopped(RuntimeError):
    """Raised by a step hook to stop a run (the run records a failure)."""


@dataclass
class Warehouse:
    """Where a pipeline keeps its tables: one shared root folder.

    `load_bases` maps a load table name to read-only Parquet locations of
    rows it held before this root took over (see ``AppendTable``).
    """

    spark: SparkSession
    root: str
    load_bases: dict[str, list[str]] = field(default_factory=dict)

    @property
    def control(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/batch_control")

    def load_table(self, name: str) -> AppendTable:
        schema = TARGET_SCHEMAS.get(name)
        return AppendTable(self.spark, f"{self.root}/{name}", schema, self.load_bases.get(name))

    def quarantine(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/quarantine/{name}")

    def audit(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/audit")

    def interim_dir(self, source: str, lo: int, hi: int) -> str:
        return f"{self.root}/interim/{source}_{lo}_{hi}"


@dataclass
class RunResult:
    load_type: str
    outcome: str | None = None
    load_batch_ids: list[str] = field(default_factory=list)
    lo: int = 0
    hi: int = 0
    run_id: str | None = None
    statuses: list[dict] = field(default_factory=list)
    appended: dict[str, DataFrame] = field(default_factory=dict)


def typed_entity(staged: DataFrame, cast_mapping: DataFrame, source: str, table: str) -> DataFrame:
    return cast_by_mapping(staged, mapping_for(cast_mapping, source, table))


def materialize(spark: SparkSession, frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each frame to `<folder>/<name>` (replacing an earlier copy) and read it back.

    Writes run concurrently from a small driver thread pool so independent
    entities share the cluster; errors surface from every write.
    """

    def write(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = item
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=INTERIM_WRITERS) as pool:
        futures = [pool.submit(write, item) for item in frames.items()]
        return dict(f.result() for f in futures)


def scan_entities(staged: dict[str, DataFrame], driving: list[str], sources: list[str], lo: int, hi: int,
                  load_type: str) -> dict[str, DataFrame]:
    """Driving entities over [lo, hi]; source entities over the lookback range (history: [lo, hi])."""
    out = {name: range_scan(staged[name], lo, hi) for name in driving}
    for name in sources:
        out[name] = lookback_scan(staged[name], lo, hi, load_type)
    return out


def null_key_rejects(events: DataFrame) -> DataFrame:
    """Window event rows that cannot be loaded (null evnt_id or pol_nbr), with the reasons."""
    reasons = F.concat_ws(
        ",", F.when(F.col("evnt_id").isNull(), F.lit("not_null_evnt_id")),
        F.when(F.col("pol_nbr").isNull(), F.lit("not_null_pol_nbr")),
    )
    return events.filter(F.col("evnt_id").isNull() | F.col("pol_nbr").isNull()).withColumn("reasons", reasons)


def stage_to_load(
    wh: Warehouse,
    staged: dict[str, DataFrame],
    source_config: DataFrame,
    cast_mapping: DataFrame,
    code_values: DataFrame,
    source: str,
    domain: str | list[str],
    load_type: str,
    run_ts: dt.datetime,
    wanted_flag: str = "N",
    year: int | None = None,
    months: list[int] | None = None,
    on_step: Callable[[str], None] | None = None,
    registry: dict | None = None,
) -> RunResult:
    """One stage -> load run of `domain` (or several domains in series) for the batch(es) batch control selects.

    `on_step(name)` is called at every step boundary (select, scan,
    materialize, check, map, gate, append, control); raising from it stops
    the run, which then records outcome failure. `registry` maps domain
    names to mapping functions or ``SqlMapping``s (default: ``DOMAINS``).
    """
    spark = wh.spark
    targets: list[AppendTable] = []
    domain_list = [domain] if isinstance(domain, str) else list(domain)
    hook = on_step or (lambda step: None)
    result = RunResult(load_type=load_type)
    control = wh.control.read()
    selected = ctl.select_batches(control, load_type, wanted_flag, year, months)
    ids, lo, hi = ctl.selection_summary(selected)
    if not ids:
        return result
    result.load_batch_ids, result.lo, result.hi = ids, lo, hi
    result.run_id = ids[0] if load_type != "catchup" else f"catchup_{lo}_{hi}"
    try:
        hook("select")
        roles = {name: entity_lists(source_config, source, [name]) for name in domain_list}
        driving = sorted({e for d, _ in roles.values() for e in d})
        lookback = sorted({e for _, src in roles.values() for e in src})
        scanned = {name: range_scan(staged[name], lo, hi) for name in driving}
        for name in lookback:
            scanned[f"{name}{LOOKBACK_SUFFIX}"] = lookback_scan(staged[name], lo, hi, load_type)
        hook("scan")
        mappings = source_mappings(cast_mapping, source)
        typed = {key: cast_by_mapping(df, mappings[key.removesuffix(LOOKBACK_SUFFIX)]) for key, df in scanned.items()}
        interim = materialize(spark, typed, wh.interim_dir(source, lo, hi))
        hook("materialize")
        if all(interim[name].limit(1).count() == 0 for name in driving):
            result.outcome = "no_data"
            for name in domain_list:
                for table_name in DOMAIN_TABLES.get(name, []):
                    result.statuses.append({"table_name": table_name, "status": "success", "rows_appended": 0,
                                            "error": None})
        else:
            hook("check")
            if "pol_evnt_stg" in driving:
                rejects = null_key_rejects(interim["pol_evnt_stg"])
                if rejects.limit(1).count():
                    wh.quarantine("pol_evnt_stg").append(rejects, result.run_id)
            outputs = {}
            for name in domain_list:
                drv, src = roles[name]
                view = {e: interim[f"{e}{LOOKBACK_SUFFIX}"] for e in src}
                view.update({e: interim[e] for e in drv})
                outputs.update((registry or DOMAINS)[name](view, code_values, run_ts))
            hook("map")
            gated = []
            for table_name, out in outputs.items():
                target = wh.load_table(table_name)
                diffs = schema_differences(out.schema, target.schema)
                gated.append((table_name, out, target, diffs))
                targets.append(target)
            hook("gate")
            def append(item):
                table_name, out, target, diffs = item
                if diffs:
                    return {"table_name": table_name, "status": "fail", "rows_appended": 0,
                            "error": describe_differences(diffs)}, None
                n = target.append(out.select(*target.schema.fieldNames()), result.run_id)
                if table_name in WINDOW_TABLES:
                    target.replace_window(result.run_id, lo, hi)
                return {"table_name": table_name, "status": "success", "rows_appended": n, "error": None}, target

            # Independent outputs are appended concurrently; each append is
            # its own Spark job and commits (or not) on its own.
            with ThreadPoolExecutor(max_workers=INTERIM_WRITERS) as pool:
                for status, target in [f.result() for f in [pool.submit(append, g) for g in gated]]:
                    result.statuses.append(status)
                    if target is not None:
                        result.appended[status["table_name"]] = target.run_rows(result.run_id)
            hook("append")
            failed = any(s["status"] == "fail" for s in result.statuses)
            result.outcome = "failure" if failed else "success"
    except Exception:
        log.exception("stage to load run of %s for %s failed", domain_list, ids)
        # What some outputs have appended already goes too: the batch may be loaded again under another run id.
        # Rows of earlier runs of this batch come back.
        for target in targets:
            target.undo_all()
        result.outcome = "failure"
        write_outcome(wh, ids, "stage_to_load", "failure", run_ts)
        raise
    write_outcome(wh, ids, "stage_to_load", result.outcome, run_ts)
    hook("control")
    return result


def write_outcome(wh: Warehouse, load_batch_ids: list[str], workflow: str, outcome: str,
                  run_ts: dt.datetime) -> None:
    """Write a run outcome to batch control as a new table version."""
    control = wh.control.read()
    wh.control.write(ctl.control_update(control, load_batch_ids, workflow, outcome, run_ts).coalesce(1))


def set_stage_flag(wh: Warehouse, load_batch_id: str, flag: str = "Y") -> None:
    """Staging marks a batch staged again (used before rerunning a failed batch)."""
    control = wh.control.read()
    updated = control.withColumn(
        "stage_completion_flag",
        F.when(F.col("load_batch_id") == F.lit(load_batch_id), F.lit(flag)).otherwise(F.col("stage_completion_flag")),
    )
    wh.control.write(updated.coalesce(1))


def drop_interim(wh: Warehouse, source: str, lo: int, hi: int) -> None:
    """Remove the interim copies this library wrote for one window (after a rollback of that window)."""
    FileSystem(wh.spark).delete(wh.interim_dir(source, lo, hi))


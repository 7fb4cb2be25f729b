import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchflow import jobs
from batchflow.plans import layers
from batchflow.streaming import landing


def test_refine_is_idempotent_and_marks_batch_done(spark, sf01):
    wh = jobs._warehouse(spark, sf01, "test_refine")
    run_ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    _, loaded = jobs._stage_to_load(spark, sf01, ["event", "policy", "party"], "incr", "x", wh=wh, run_ts=run_ts)
    flags = jobs._t(spark, sf01, "run_flag")
    t = layers.load_to_transform(wh, jobs._t(spark, sf01, "pol_stg"), jobs._t(spark, sf01, "cast_mapping"),
                                 jobs._codes(spark, sf01), flags, jobs.SOURCE, run_ts)
    assert t.outcome == "success" and t.load_batch_id == loaded.load_batch_ids[0]
    r = layers.transform_to_refine(wh, flags, run_ts)
    assert r.outcome == "success"
    refined = layers.read_refined(spark, wh, "POL_EVNT")
    assert refined.count() == refined.select("evnt_id").distinct().count()
    row = wh.control.read().filter(F.col("load_batch_id") == r.load_batch_id).select(
        "stage_completion_flag", "transformation_completion_flag", "refine_completion_flag").distinct().collect()
    assert [tuple(x) for x in row] == [("Y", "Y", "Y")]
    # The refined batch is finished, so a second run never takes it again.
    assert layers.transform_to_refine(wh, flags, run_ts).load_batch_id != r.load_batch_id


def test_policy_run_statuses_match_domain_rows(spark, sf01):
    statuses = {r.table_name: r.rows_appended for r in jobs.stage_to_load_policy(spark, sf01).collect()}
    assert set(statuses) == {"pol_load", "pol_prdct_ln_load", "pol_risk_geo_loc_load"}
    lo, hi, _ = jobs.ctl.window_values(jobs.ctl.select_incr(jobs._t(spark, sf01, "batch_control")))
    window = jobs._window_policies(spark, sf01, lo, hi)
    codes = jobs._codes(spark, sf01)
    assert statuses["pol_load"] == jobs.domains.policy_rows(window, codes).count()
    lines = jobs._lookback_typed(spark, sf01, "pol_prdct_ln_stg", lo, hi)
    assert statuses["pol_prdct_ln_load"] == jobs.domains.product_line_rows(window, lines, codes).count()


def test_gated_load_passes_exact_schema_and_fails_double(spark, sf01):
    got = {r.table_name: (r.status, r.rows_appended, r.error) for r in jobs.gated_load(spark, sf01).collect()}
    assert got["pol_evnt_load"][0] == "success" and got["pol_evnt_load"][1] == jobs.domain_event(spark, sf01).count()
    assert got["pol_evnt_load_dbl"][:2] == ("fail", 0) and "prem_amt" in got["pol_evnt_load_dbl"][2]


def test_schema_gate_lists_expected_differences(spark, sf01):
    got = sorted(tuple(r) for r in jobs.schema_gate(spark, sf01).collect())
    assert got == [("extra", "src_batch_date", None, "date"), ("extra", "src_sys_cd", None, "string"),
                   ("missing", "load_ts", "timestamp", None)]


def test_approx_policies_within_five_percent(spark, sf01):
    approx = {r.src_batch_date: (r.policies, r.rows) for r in jobs.approx_distinct_policies_per_batch(spark, sf01).collect()}
    exact = jobs._t(spark, sf01, "pol_evnt_stg").groupBy("src_batch_date").agg(
        F.countDistinct("pol_nbr").alias("p"), F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        policies, rows = approx[r.src_batch_date]
        assert rows == r.n
        assert abs(policies - r.p) <= 0.05 * r.p


def test_flag_toggle_appends_and_takes_effect(spark, sf01):
    table = jobs.flag_toggle(spark, sf01, "ENABLED", "tester")
    old = jobs._t(spark, sf01, "run_flag")
    assert table.count() == old.count() + 1
    latest = table.orderBy(F.col("set_ts").desc()).first()
    assert (latest.bnr_flag, latest.set_by) == ("ENABLED", "tester")
    assert latest.set_ts > old.agg(F.max("set_ts")).first()[0]


def test_raw_to_stage_round_trip(spark, sf01):
    staged = jobs.raw_to_stage_events(spark, sf01)
    expected = landing.staged_rows(jobs._t(spark, sf01, "pol_evnt_landing"))
    assert staged.count() == expected.count()
    assert staged.exceptAll(expected.select(*staged.columns)).count() == 0


def test_audit_counts_are_consistent(spark, sf01):
    rows = {(r.step, r.table_name): (r.rows_in, r.rows_out) for r in jobs.audit_rows(spark, sf01).collect()}
    scan_in, scan_out = rows[("scan", "pol_evnt_stg")]
    assert scan_in == jobs._t(spark, sf01, "pol_evnt_stg").count()
    assert scan_out == jobs.batch_range_scan(spark, sf01).count()
    assert rows[("rules", "pol_evnt_stg")][0] == scan_out
    assert rows[("write", "pol_evnt_load")][1] == jobs.domain_event(spark, sf01).count()


def test_create_load_tables_declares_schemas(spark, sf01):
    out = {r.table_name: r for r in jobs.create_load_tables(spark, sf01).collect()}
    assert {"pol_evnt_load", "pol_load", "pol_pty_role_load"} <= set(out)
    loaded = spark.read.parquet(out["pol_evnt_load"].location)
    assert loaded.count() == 0 and loaded.schema.fieldNames() == jobs.domains.EVENT_LOAD_SCHEMA.fieldNames()


def test_month_upsert_never_rolls_back_a_newer_version(spark, tmp_path):
    from batchflow.plans.layers import _upsert_by_month

    path = str(tmp_path / "refined")
    # Made-up policy versions: P1 newer in March, P2 only in January.
    first = spark.createDataFrame([("P1", 2024030100, "new"), ("P2", 2024010100, "b")], "k string, src_batch_id int, v string")
    assert _upsert_by_month(spark, path, first, ["k"], ["src_batch_id"]) == 2
    older = spark.createDataFrame([("P1", 2024020100, "old"), ("P3", 2024020100, "c")], "k string, src_batch_id int, v string")
    assert _upsert_by_month(spark, path, older, ["k"], ["src_batch_id"]) == 3
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "src_batch_id", "v").collect())
    assert got == [("P1", 2024030100, "new"), ("P2", 2024010100, "b"), ("P3", 2024020100, "c")]
    empty_path = str(tmp_path / "never")
    assert _upsert_by_month(spark, empty_path, first.limit(0), ["k"], ["src_batch_id"]) == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_domains_run_matches_single_domain_runs(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = jobs.stage_to_load_all_domains(spark, data_dir).collect()
    got = {r.table_name: (r.status, r.rows_appended) for r in rows}
    single = {}
    for frame in (jobs.stage_to_load_policy(spark, data_dir), jobs.stage_to_load_party(spark, data_dir)):
        single.update({r.table_name: (r.status, r.rows_appended) for r in frame.collect()})
    single["pol_evnt_load"] = ("success", jobs.stage_to_load_event(spark, data_dir).count())
    assert got == single
    assert {r.outcome for r in rows} == {"success"} and len({r.load_batch_id for r in rows}) == 1

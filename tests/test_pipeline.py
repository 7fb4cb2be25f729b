"""Stage-to-load runs against brute-force expectations on the smallest extract."""

import pytest
from pyspark.sql import functions as F

from batchflow import jobs
from batchflow.plans import control as ctl
from batchflow.plans import pipeline


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


EVENT_COLS = ["evnt_id", "pol_nbr", "evnt_type_cd", "evnt_dt", "trans_eff_ts", "prem_amt", "pty_id", "agent_cd",
              "evnt_desc", "src_batch_id"]


def test_stage_to_load_event_appends_domain_rows_and_marks_batch(spark, sf01):
    wh, result = jobs._stage_to_load(spark, sf01, "event", "incr", "test_stage")
    assert result.outcome == "success"
    expected = jobs.domains.event_rows(jobs._window_events(spark, sf01, result.lo, result.hi),
                                       jobs._codes(spark, sf01), jobs._now())
    assert _rows(result.appended["pol_evnt_load"], EVENT_COLS) == _rows(expected, EVENT_COLS)
    assert result.appended["pol_evnt_load"].select("load_ts").distinct().count() == 1
    flags = wh.control.read().filter(F.col("load_batch_id") == result.load_batch_ids[0]).select(
        "stage_completion_flag", "transformation_completion_flag", "refine_completion_flag").distinct().collect()
    assert [tuple(r) for r in flags] == [("Y", "M", "N")]
    window = jobs._window_events(spark, sf01, result.lo, result.hi)
    null_keys = window.filter(F.col("evnt_id").isNull() | F.col("pol_nbr").isNull()).count()
    quarantine = wh.quarantine("pol_evnt_stg")
    if null_keys:
        quarantined = quarantine.read()
        assert quarantined.count() == null_keys
        assert quarantined.filter(F.col("evnt_id").isNotNull() & F.col("pol_nbr").isNotNull()).count() == 0
    else:
        assert quarantine.run_ids() == []


@pytest.mark.parametrize("stop_after", ["scan", "materialize", "map", "append"])
def test_rerun_after_stop_loads_window_once(spark, sf001, stop_after):
    rerun = jobs.rerun_failed_batch(spark, sf001, stop_after)
    control = jobs._t(spark, sf001, "batch_control")
    lo, hi, _ = ctl.window_values(ctl.select_incr(control))
    before = jobs.scan.range_scan(jobs._t(spark, sf001, "pol_evnt_load"), lo, hi)
    clean = jobs.domains.event_rows(jobs._window_events(spark, sf001, lo, hi), jobs._codes(spark, sf001), jobs._now())
    assert _rows(rerun, EVENT_COLS) == sorted(_rows(before, EVENT_COLS) + _rows(clean, EVENT_COLS), key=repr)


def test_batch_of_a_finished_catchup_is_loaded_once_when_run_again(spark, sf001):
    wh, caught_up = jobs._stage_to_load(spark, sf001, "event", "catchup", "catchup_then_rerun", 2024, [5, 6])
    assert len(caught_up.load_batch_ids) > 1
    before = _rows(wh.load_table("pol_evnt_load").read(), EVENT_COLS)
    batch = F.col("load_batch_id") == sorted(caught_up.load_batch_ids)[0]
    again = wh.control.read().withColumn("stage_completion_flag", F.lit("Y")).withColumn(
        "transformation_completion_flag", F.when(batch, "N").otherwise("Y")).withColumn("refine_completion_flag", F.lit("N"))
    wh.control.write(again)

    def stop(step):
        if step == "append":
            raise pipeline.RunStopped("run stopped after its appends")

    with pytest.raises(pipeline.RunStopped):
        jobs._stage_to_load(spark, sf001, "event", "incr", "rerun", wh=wh, on_step=stop)
    assert wh.load_table("pol_evnt_load").run_ids() == [caught_up.run_id]
    assert _rows(wh.load_table("pol_evnt_load").read(), EVENT_COLS) == before

    wh.control.write(again)
    _, result = jobs._stage_to_load(spark, sf001, "event", "incr", "rerun", wh=wh)
    assert result.outcome == "success" and result.run_id != caught_up.run_id
    assert result.appended["pol_evnt_load"].count() > 0
    assert _rows(wh.load_table("pol_evnt_load").read(), EVENT_COLS) == before


def test_drain_follows_drain_order(spark, sf001):
    passes = jobs.drain_batches(spark, sf001)
    order = jobs.drain_order(spark, sf001)
    assert [r.load_batch_id for r in passes.orderBy("pass").collect()] == \
        [r.load_batch_id for r in order.orderBy("rank").collect()]


def test_no_batch_means_no_write(spark, sf001):
    wh = jobs._warehouse(spark, sf001, "test_nobatch")
    done = wh.control.read().withColumn("transformation_completion_flag", F.lit("Y"))
    wh.control.write(done)
    _, result = jobs._stage_to_load(spark, sf001, "event", "incr", "x", wh=wh)
    assert result.outcome is None and not result.appended


def test_sql_mapping_equals_dataframe_mapping(spark, sf01):
    import datetime as dt

    run_ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    _, by_frames = jobs._stage_to_load(spark, sf01, "event", "incr", "frames", run_ts=run_ts)
    wh = jobs._warehouse(spark, sf01, "sql_mapping")
    by_sql = pipeline.stage_to_load(
        wh, jobs._staged(spark, sf01), jobs._t(spark, sf01, "source_target_config"), jobs._t(spark, sf01, "cast_mapping"),
        jobs._codes(spark, sf01), jobs.SOURCE, "event", "incr", run_ts, registry=jobs.domains.SQL_DOMAINS)
    cols = EVENT_COLS + ["load_ts"]
    assert _rows(by_sql.appended["pol_evnt_load"], cols) == _rows(by_frames.appended["pol_evnt_load"], cols)
    assert spark.catalog.listTables() == [] or all(not t.isTemporary for t in spark.catalog.listTables())

"""Events that land after their batch was loaded, and key counts over all layers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchflow import jobs
from batchflow.functions.casting import mapping_for
from batchflow.operators.balance import keys_by_layer
from batchflow.plans import control as ctl
from batchflow.plans import late_arrivals, layers, pipeline
from batchflow.streaming.landing import staged_rows

RUN_TIME = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc)


def _late_one_by_one(rows, control):
    """Every row against every control row."""
    for row in rows:
        covering = [c for c in control if c.source == "pas1" and (ids := [i for i in c.min_max_src_batch_id or [] if i is not None])
                    and min(ids) <= row.src_batch_id <= max(ids)]
        if covering and all(c.transformation_completion_flag in ("M", "Y") and c.stage_load_ts and c.stage_load_ts < row.ingest_ts
                            for c in covering):
            yield row


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    wh = pipeline.Warehouse(spark, str(tmp_path_factory.mktemp("late")))
    wh.control.write(spark.read.parquet(f"{sf001}/batch_control.parquet"))
    landed = spark.read.parquet(f"{sf001}/pol_evnt_landing.parquet")
    before = wh.control.read().collect()

    def run():
        return late_arrivals.load_late_arrivals(
            wh, landed, mapping_for(spark.read.parquet(f"{sf001}/cast_mapping.parquet"), "pas1", "pol_evnt_stg"),
            spark.read.parquet(f"{sf001}/code_values.parquet"), "pas1", RUN_TIME).collect()

    return wh, landed, before, run(), run


def test_late_rows_are_loaded_once(loaded):
    wh, landed, control, appended, run = loaded
    late = list(_late_one_by_one(staged_rows(landed).collect(), control))
    keyed = [r for r in late if r.evnt_id is not None and r.pol_nbr is not None]
    assert keyed
    assert sorted((r.evnt_id.strip(" "), r.src_batch_id) for r in keyed) == sorted((r.evnt_id, r.src_batch_id) for r in appended)
    assert wh.quarantine("pol_evnt_landing").read().count() == len(late) - len(keyed)
    assert run() == []
    assert wh.load_table("pol_evnt_load").read().count() == len(keyed)


def test_batches_of_late_rows_are_transformed_again(loaded):
    wh, _, before, appended, _ = loaded
    ids = {r.src_batch_id for r in appended}

    def key(r):
        return r.source, r.load_batch_id, r.stage_load_ts, r.min_max_src_batch_id, r.insert_timestamp

    def flags(r):
        return r.stage_completion_flag, r.transformation_completion_flag, r.refine_completion_flag

    def reopened(r):
        window = [i for i in r.min_max_src_batch_id or [] if i is not None]
        return r.source == "pas1" and window and any(min(window) <= i <= max(window) for i in ids)

    expected = sorted(repr((key(r), ("Y", "M", "N") if reopened(r) else flags(r))) for r in before)
    assert expected == sorted(repr((key(r), flags(r))) for r in wh.control.read().collect())


def test_a_stopped_run_is_done_again_under_its_number(spark, loaded):
    wh, _, _, appended, run = loaded
    memory = late_arrivals.AppendTable(spark, f"{wh.root}/late_arrivals")
    assert memory.run_ids() == ["late_000001"]
    memory.retract("late_000001")  # as if it had stopped before it was remembered
    run()
    assert wh.load_table("pol_evnt_load").read().count() == len(appended)


def _landed(spark, rows):
    return spark.createDataFrame(rows, "evnt_id string, src_file string, src_batch_id int, ingest_ts timestamp")


def test_taken_arrivals_stay_out_also_with_missing_values(spark):
    day = dt.datetime(2024, 7, 1)
    rows = [("a", "f", 1, day), ("a", "f", 1, day), ("b", None, 1, day), ("c", "f", None, None), ("d", "g", 1, day), (None, None, 2, day)]
    taken = _landed(spark, [rows[0], rows[1], rows[2], rows[3]]).select(late_arrivals.ARRIVAL)
    left = late_arrivals.not_taken(_landed(spark, rows + rows[4:]), taken).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, 2 * rows[4:]))
    assert late_arrivals.not_taken(_landed(spark, rows), taken.limit(0)).count() == len(rows)


def test_only_late_rows_are_shuffled(spark, sf001, tmp_path):
    _landed(spark, [("a", "f", 2024031001, RUN_TIME)]).write.parquet(f"{tmp_path}/landed")
    landed = spark.read.parquet(f"{tmp_path}/landed")
    late = late_arrivals.late_rows(landed, spark.read.parquet(f"{sf001}/batch_control.parquet"))
    plan = late_arrivals.not_taken(late, landed)._jdf.queryExecution().optimizedPlan().toString()
    # The join with earlier arrivals comes last, so it stands above the one that finds late rows.
    assert plan.index("Join LeftOuter") < plan.index("Join Inner")
    assert "Join Inner" in next(line for line in plan.splitlines() if "rightHint=(strategy=broadcast)" in line)


def test_keys_by_layer(spark):
    def rows(*keys):
        return spark.createDataFrame(keys, "a string, b int")

    counts = keys_by_layer({"x": rows(("p", 1), ("p", 1), ("q", None)), "y": rows(("p", 1), ("r", 2)),
                            "z": rows(("p", 1)).limit(0)}, ["a", "b"])
    assert {r.layer: r["keys"] for r in counts.collect()} == {"x": 1, "y": 2, "z": 0}


def test_a_lost_key_fails_the_run(spark, sf001, tmp_path):
    wh = pipeline.Warehouse(spark, str(tmp_path))
    wh.control.write(ctl.new_control_row(spark, "pas1", ("Y", "N", "N"), "20240310_incr", RUN_TIME, list(jobs.WINDOW), RUN_TIME))
    tables = {p: spark.read.parquet(f"{sf001}/{p}.parquet") for p in (
        "source_target_config", "cast_mapping", "code_values", "run_flag", "pol_evnt_stg", "pol_stg", "pol_prdct_ln_stg",
        "pol_risk_geo_loc_stg", "pty_role_stg")}
    pipeline.stage_to_load(wh, tables, tables["source_target_config"], tables["cast_mapping"], tables["code_values"], "pas1",
                           ["event", "policy", "party"], "incr", RUN_TIME)
    layers.load_to_transform(wh, tables["pol_stg"], tables["cast_mapping"], tables["code_values"], tables["run_flag"], "pas1", RUN_TIME)
    trans = layers.AppendTable(spark, f"{wh.root}/pol_evnt_trans")
    kept = trans.run_rows("20240310_incr")
    lost = kept.agg(F.min("evnt_id")).first()[0]
    trans.append(kept.where(F.col("evnt_id") != lost), "20240310_incr")
    result = layers.transform_to_refine(wh, tables["run_flag"], RUN_TIME, compare_keys=True)
    assert result.outcome == "failure"
    counts = {r.layer: r["keys"] for r in layers.count_keys(wh).where("table_name = 'pol_evnt'").collect()}
    assert counts["load"] == counts["trans"] + 1 == counts["refine"] + 1
    assert wh.control.read().first().refine_completion_flag != "Y"


def test_equal_keys_complete_the_batch(spark, sf001):
    counts = jobs.transaction_count(spark, sf001).collect()
    by_table = {}
    for r in counts:
        by_table.setdefault(r.table_name, set()).add(r["keys"])
    assert len(counts) == 15 and all(len(found) == 1 for found in by_table.values())

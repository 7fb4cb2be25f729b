"""Domains given by SQL texts, policy history in any order of batches, first control entries, growing streams."""

import datetime as dt
import itertools
import uuid

import pytest
from pyspark.sql import functions as F

from batchflow import jobs
from batchflow.plans import control as ctl
from batchflow.plans import domains, history, pipeline, sql_domains
from batchflow.plans.tables import AppendTable
from batchflow.streaming import landing


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_a_failing_text_leaves_the_others_loaded(spark, tmp_path):
    events = spark.createDataFrame([("P1", " NB "), ("P2", "??"), ("P2", None)], "pol_nbr string, code string")
    codes = spark.createDataFrame([("evnt_type", "NB", "E01"), ("lob", "NB", "L1")], "code_set string, raw_value string, code string")
    good = "SELECT pol_nbr, event_type_code(code) AS code FROM ev_view"
    texts = {"A": "SELECT nothing FROM ev_view", "B": good, "C": good, "D": "SELECT pol_nbr, raise_error('late') AS code FROM ev_view"}
    columns = {name: events.schema for name in "ABD"} | {"C": codes.schema}
    wh = pipeline.Warehouse(spark, str(tmp_path))
    for _ in range(2):
        found = sql_domains.load_domain(wh, {"ev": events}, codes, texts, columns, "run")
        assert [(s["table_name"], s["status"], s["rows_appended"]) for s in found] == [
            ("A_LOAD", "fail", 0), ("B_LOAD", "success", 3), ("C_LOAD", "fail", 0), ("D_LOAD", "fail", 0)]
        assert all(s["error"] for s in found if s["status"] == "fail")
    assert rows(sql_domains.load_table(wh, "B", columns["B"]).read()) == [("P1", "E01"), ("P2", "UNK"), ("P2", "UNK")]
    assert rows(sql_domains.load_table(wh, "D", columns["D"]).read()) == []
    assert not any(table.isTemporary for table in spark.catalog.listTables())


def test_sql_domain_equals_the_same_sums_by_frames(spark, sf01):
    events = jobs._window_events(spark, sf01).where("pol_nbr is not null")
    coded = jobs.lookup.code_lookup(events, jobs._codes(spark, sf01), "evnt_type", "evnt_type_cd", "c")
    parties = jobs._lookback_typed(spark, sf01, "pty_role_stg").groupBy("pol_nbr").agg(F.countDistinct("pty_id").alias("p"))
    expected = coded.groupBy("pol_nbr", "c").agg(F.count("*"), F.sum("prem_amt").cast("decimal(28,2)")).join(
        parties, "pol_nbr", "left").fillna(0, ["p"])
    assert rows(jobs.sql_domain_load(spark, sf01)) == rows(expected)


def test_history_is_the_same_whatever_the_order_of_batches(spark, tmp_path):
    def state(policy, batch, version, code):
        return (policy, version, code, "S1", None, None, "name", None, None, None, batch)

    batches = [[state("A", 1, 1, "L1"), state("A", 1, 1, "L1"), state("B", 1, 1, "L1"), state("B", 1, None, "L9")],
               [state("A", 2, 1, "L2"), state("C", 2, 1, "L1")], [state("A", 3, 1, "L1"), state("B", 3, 1, "L1")]]
    found = []
    for order in ((0, 1, 2), (2, 0, 1, 1)):
        table = history.PolicyHistory(spark, f"h_{uuid.uuid4().hex[:8]}", f"{tmp_path}/{order}".replace(" ", ""))
        for n in order:
            table.apply(spark.createDataFrame(batches[n], domains.POLICY_LOAD_SCHEMA))
        found.append(rows(table.history.read().select(
            "pol_nbr", "pol_ver", "lob_code", "valid_from_batch_id", "valid_to_batch_id", "is_current")))
    assert found[0] == found[1] == sorted([
        ("A", 1, "L1", 1, 2, False), ("A", 1, "L2", 2, 3, False), ("A", 1, "L1", 3, None, True),
        ("B", None, "L9", 1, 1, False), ("B", 1, "L1", 1, None, True), ("C", 1, "L1", 2, None, True)], key=repr)


def test_first_control_entries_take_every_staged_id_once(spark, sf001):
    control = jobs.control_first_fill(spark, sf001, runs=2)
    assert control.schema == ctl.CONTROL_SCHEMA
    assert control.count() == control.select("load_batch_id").distinct().count()
    covered = ctl.windows_covering(control, jobs._staged_ids(spark, sf001))
    assert covered.count() == jobs._staged_ids(spark, sf001).count() and covered.where("batches <> 1").isEmpty()


def test_new_columns_join_the_staged_table(spark, sf001, tmp_path):
    raw = jobs._t(spark, sf001, "pol_evnt_landing").withColumn("extra", F.lit("x"))
    early = F.col("ingest_ts") < F.lit(dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    table = landing.GrowingTable(f"{tmp_path}/staged", f"{tmp_path}/_checkpoint")
    for name, lot in (("a", raw.where(early).drop("extra")), ("b", raw.where(~early))):
        lot.write.parquet(f"{tmp_path}/landing/{name}")
        for _ in range(2):
            landing.drain_growing(spark, f"{tmp_path}/landing/*", table)
    wanted = landing.staged_rows(raw.withColumn("extra", F.when(~early, F.col("extra"))))
    assert rows(table.staged(spark).select(wanted.columns)) == rows(wanted)
    assert table.rejects(spark).count() == landing.rejected_rows(raw).count()


@pytest.mark.parametrize("appended", [False, True])
def test_a_failed_rerun_leaves_the_rows_of_the_good_run(spark, tmp_path, appended):
    AppendTable(spark, str(tmp_path)).append(spark.range(3), "batch")
    attempt = AppendTable(spark, str(tmp_path))
    if appended:
        attempt.append(spark.range(9), "batch")
    attempt.undo("batch")
    assert AppendTable(spark, str(tmp_path)).read().count() == 3

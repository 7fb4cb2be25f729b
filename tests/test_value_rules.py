"""Edges of the value rules, and rows that must not get lost on their way through the layers."""

import json

import pytest
from pyspark.sql import functions as F

from batchflow import jobs
from batchflow.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from batchflow.operators import layout, lookup, validate
from batchflow.plans.tables import AppendTable, SnapshotTable
from batchflow.plans import layers
from batchflow.streaming import landing


def test_text_ending_in_a_new_line_is_no_value(spark):
    row = spark.range(1).select(
        parse_decimal(F.lit("12.5\n")), parse_integer(F.lit("7\n")), parse_timestamp(F.lit("2024-01-02\n")),
        parse_decimal(F.lit(" 12.5 "))).first()
    assert [str(v) for v in row] == ["None", "None", "None", "12.50"]
    policy = spark.createDataFrame([("P1", "1", 2024010100, "AC0123456789\n"), ("P2", "1", 2024010100, "AC0123456789")],
                                   "pol_nbr string, pol_ver string, src_batch_id int, cust_acct_nbr string")
    assert [r.pol_nbr for r in validate.account_number_problems(policy).collect()] == ["P1"]


def test_codes_stay_distinct_beyond_their_width(spark):
    values = spark.range(10_050).select(F.format_string("city %05d", "id").alias("city"))
    codes = [r.code for r in lookup.build_code_table(values, "city", "city").orderBy("raw_value").collect()]
    assert codes[0] == "0001" and codes[-1] == "10050" and len(set(codes)) == 10_050


def test_rows_given_to_a_table_with_known_keys_are_written(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    one = spark.createDataFrame([(1, "x")], "a int, b string")
    layout.cluster_table(table, one.limit(0), ["a"], 1)
    layout.cluster_table(table, one, ["a"], 1)
    assert [tuple(r) for r in table.read().collect()] == [(1, "x")]


def test_lookback_rows_of_a_batch_go_on_to_transform(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "lines"))
    rows = [("P1", 2022010100), ("P1", 2024030401)]  # the first is from before the window
    table.append(spark.createDataFrame(rows, "pol_nbr string, src_batch_id int"), "20240304_incr")
    loaded = layers.loaded_rows(table, "20240304_incr", 2024030400, 2024030423)
    assert sorted(map(tuple, loaded.collect())) == rows
    assert layers.loaded_rows(table, "other", 2024030400, 2024030423).count() == 1


@pytest.mark.parametrize("as_folder", [True, False])
def test_landed_files_and_folders_stream_alike(spark, sf001, tmp_path, as_folder):
    source = jobs._t(spark, sf001, "pol_evnt_landing").limit(300)
    path = f"{tmp_path}/pol_evnt_landing.parquet"
    if as_folder:
        source.repartition(3).write.parquet(path)
    else:
        source.coalesce(1).toPandas().to_parquet(path, coerce_timestamps="us")
    found = landing.table_source(spark, str(tmp_path), "pol_evnt_landing")
    target = landing.StreamTarget(*(f"{tmp_path}/out/{x}" for x in ("staged", "rejects", "checkpoint")))
    landing.drain(spark, found[0], target, found[1])
    n = landing.read_staged(spark, target).count() + landing.read_rejects(spark, target).count()
    assert n == 300


def test_rejects_are_quarantined_and_the_rest_loaded(spark, sf001):
    window = jobs._flagged_window(spark, sf001)
    rejected = jobs.reject_split(spark, sf001)
    root = rejected.inputFiles()[0].split("/quarantine/")[0]
    loaded = spark.read.parquet(f"{root}/pol_evnt_load")
    assert rejected.where("reasons = ''").count() == 0
    assert rejected.count() + loaded.count() == window.count()
    assert rejected.count() and loaded.count()

import pytest
from pyspark.sql import functions as F

from batchflow import jobs
from batchflow.operators import layout
from batchflow.streaming import landing


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_ingest_equals_batch_standardize(spark, sf001):
    streamed = jobs.stream_ingest_landing(spark, sf001)
    batch = landing.staged_rows(jobs._t(spark, sf001, "pol_evnt_landing"))
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_stream_restart_equals_uninterrupted(spark, sf001):
    restarted = jobs.stream_restart_checkpoint(spark, sf001)
    batch = landing.staged_rows(jobs._t(spark, sf001, "pol_evnt_landing"))
    assert _rows(restarted.select(*batch.columns)) == _rows(batch)


def test_full_reload_twice_same(spark, sf001):
    assert _rows(jobs.stream_full_reload(spark, sf001)) == _rows(jobs.stream_full_reload(spark, sf001))


def test_compaction_keeps_rows(spark, sf001):
    assert _rows(jobs.compact_files(spark, sf001)) == _rows(jobs._t(spark, sf001, "pol_evnt_load"))


def test_clustered_layout_keeps_rows(spark, sf001):
    assert _rows(jobs.clustered_layout(spark, sf001)) == _rows(jobs._t(spark, sf001, "pol_evnt_load"))


def test_append_with_changed_type_is_an_error(spark, tmp_path):
    path = str(tmp_path / "t")
    layout.append_with_evolution(spark.createDataFrame([(1,)], "a int"), path)
    layout.append_with_evolution(spark.createDataFrame([(2, "x")], "a int, b string"), path)
    assert layout.read_evolved(spark, path).count() == 2
    with pytest.raises(ValueError):
        layout.append_with_evolution(spark.createDataFrame([("y",)], "a string"), path)


def test_rollback_then_reload_restores_window_once(spark, sf001):
    rolled = jobs.rollback_window(spark, sf001)
    lo, hi = jobs.WINDOW
    assert rolled.filter(F.col("src_batch_id").between(lo, hi)).count() == 0
    load = jobs._t(spark, sf001, "pol_evnt_load")
    assert rolled.count() == load.filter(~F.col("src_batch_id").between(lo, hi)).count()


def test_write_table_modes(spark, tmp_path):
    from batchflow.plans.tables import write_table

    path = str(tmp_path / "w")
    write_table(spark.createDataFrame([(1,)], "a int"), path)
    write_table(spark.createDataFrame([(2,)], "a int"), path)
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([(3, "x")], "a int, b string"), path)
    write_table(spark.createDataFrame([(3, "x")], "a int, b string"), path, merge_schema=True)
    assert spark.read.option("mergeSchema", "true").parquet(path).count() == 3
    write_table(spark.createDataFrame([("z",)], "c string"), path, mode="overwrite")
    assert spark.read.parquet(path).columns == ["c"]
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([(1,)], "a int"), path, mode="upsert")


def test_config_tables_from_declared_schemas(spark, tmp_path, sf001):
    from batchflow.plans.control import CONFIG_SCHEMAS
    from batchflow.plans.tables import create_table

    for name, schema in CONFIG_SCHEMAS.items():
        table = create_table(spark, str(tmp_path / name), schema)
        assert table.read().count() == 0
        given = jobs._t(spark, sf001, name).schema
        assert [(f.name, f.dataType) for f in given] == [(f.name, f.dataType) for f in schema]


def test_retract_takes_back_one_run(spark, tmp_path):
    from batchflow.plans.tables import AppendTable

    table = AppendTable(spark, str(tmp_path / "a"))
    table.append(spark.createDataFrame([(1,)], "x int"), "b1")
    table.append(spark.createDataFrame([(2,), (3,)], "x int"), "b2")
    assert table.retract("b2") and not table.retract("b2")
    assert sorted(r.x for r in table.read().collect()) == [1]


def test_stream_writes_rejects_apart(spark, sf001, tmp_path):
    target = landing.StreamTarget(str(tmp_path / "staged"), str(tmp_path / "rejects"), str(tmp_path / "ckpt"))
    landing.drain(spark, sf001, target, glob="pol_evnt_landing.parquet")
    rejects = landing.read_rejects(spark, target)
    expected = landing.rejected_rows(jobs._t(spark, sf001, "pol_evnt_landing"))
    assert _rows(rejects.select(*expected.columns)) == _rows(expected)
    staged = landing.read_staged(spark, target)
    total = jobs._t(spark, sf001, "pol_evnt_landing").count()
    assert staged.count() + rejects.count() == total


def test_partitioned_writer_bounds_files_per_value(spark, tmp_path):
    # Made-up rows: month 202401 is hot (most rows), keys repeat or are null, and a map column rides along.
    rows = [(202401, f"E{i % 50}" if i % 7 else None, {"k": str(i)}, i) for i in range(3000)]
    rows += [(202402, "E1", {}, 1), (202402, "E1", {}, 1), (202403, None, None, None)]
    df = spark.createDataFrame(rows, "batch_month int, evnt_id string, attrs map<string,string>, n int")
    path = str(tmp_path / "parts")
    # AQE would merge these tiny groups into one task; turned off so the hash groups show as files.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        layout.partitioned_writer(df.repartition(8), "batch_month", 3).mode("overwrite").parquet(path)
    finally:
        spark.conf.set(setting, before)
    back = spark.read.parquet(path).select(*df.columns)
    key = lambda r: (r.batch_month, r.evnt_id or "", r.n if r.n is not None else -1,
                     sorted((r.attrs or {}).items()), r.attrs is None)
    assert sorted(back.collect(), key=key) == sorted(df.collect(), key=key)
    files = back.inputFiles()
    per_month = {m: sum(f"batch_month={m}/" in f for f in files) for m in (202401, 202402, 202403)}
    assert 1 < per_month[202401] <= 3
    assert per_month[202402] == 1 and per_month[202403] == 1

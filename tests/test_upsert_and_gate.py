import pytest
from pyspark.sql import types as T

from batchflow.operators import upsert, validate


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replaces_matched_and_inserts_new(spark):
    target = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 9)], "k string, v int")
    source = spark.createDataFrame([("a", 10), ("c", 30)], "k string, v int")
    once = upsert.upsert(target, source, ["k"])
    assert _rows(once) == _rows(spark.createDataFrame([("a", 10), ("b", 2), ("c", 30), (None, 9)], "k string, v int"))
    assert _rows(upsert.upsert(once, source, ["k"])) == _rows(once)


def test_upsert_rejects_duplicate_and_null_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    for bad in ([("a", 1), ("a", 2)], [(None, 1)]):
        with pytest.raises(ValueError):
            upsert.upsert(target, spark.createDataFrame(bad, "k string, v int"), ["k"])


def test_key_problems_rows(spark):
    source = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    got = sorted((r.problem, r.k, r.rows) for r in upsert.key_problems(source, ["k"]).collect())
    assert got == [("duplicate_key", "a", 2), ("null_key", None, 2)]


def _schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


def test_schema_gate_cases():
    base = _schema(("id", T.LongType()), ("tags", T.ArrayType(T.StringType(), True)))
    assert validate.schema_differences(base, base) == []
    assert validate.schema_differences(_schema(("ID", T.LongType()), ("TAGS", T.ArrayType(T.StringType(), True))), base) == []
    extra = _schema(("id", T.LongType()), ("tags", T.ArrayType(T.StringType(), True)), ("x", T.IntegerType()))
    assert validate.schema_differences(extra, base) == [("extra", "x", None, "int")]
    assert validate.schema_differences(_schema(("id", T.LongType())), base) == [("missing", "tags", "array<string>", None)]
    narrow = _schema(("id", T.IntegerType()), ("tags", T.ArrayType(T.StringType(), True)))
    assert validate.schema_differences(narrow, base) == [("type", "id", "bigint", "int")]
    no_null = _schema(("id", T.LongType()), ("tags", T.ArrayType(T.StringType(), False)))
    assert [d[0] for d in validate.schema_differences(no_null, base)] == ["type"]
    nullable = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("tags", T.ArrayType(T.StringType(), True))])
    assert validate.schema_differences(nullable, base) == []


def test_partition_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    import os

    from batchflow.operators.layout import upsert_partitions

    path = str(tmp_path / "t")
    # Made-up rows over three months; key k3 moves from month 1 to month 3.
    rows = [("k1", 1, "a"), ("k2", 2, "b"), ("k3", 1, "c"), ("k3", 1, "c"), ("k4", 2, "d")]
    spark.createDataFrame(rows, "k string, m int, v string").write.partitionBy("m").parquet(path)
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("m=")}
    source = spark.createDataFrame([("k3", 3, "C"), ("k5", 3, "e")], "k string, m int, v string")
    affected = upsert_partitions(spark, path, source, ["k"], "m")
    assert affected == ["m=1", "m=3"]
    assert sorted(os.listdir(os.path.join(path, "m=2"))) == before["m=2"]
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "m", "v").collect())
    assert got == [("k1", 1, "a"), ("k2", 2, "b"), ("k3", 3, "C"), ("k3", 3, "C"), ("k4", 2, "d"), ("k5", 3, "e")]
    upsert_partitions(spark, path, source, ["k"], "m")
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "m", "v").collect()) == got

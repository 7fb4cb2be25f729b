"""Joins on the policy number when one policy holds most of the rows."""

import pytest
from pyspark.sql import functions as F

from batchflow.operators.validate import event_rule_flags
from batchflow.plans.domains import risk_location_rows

# Small tables are to be treated like large ones: no broadcast, and a partition of some kilobytes counts as skewed.
AS_IF_LARGE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def as_if_large(spark):
    before = {name: spark.conf.get(name, None) for name in AS_IF_LARGE}
    for name, value in AS_IF_LARGE.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def hot_rows(spark, n=40_000):
    """Rows of which nine in ten belong to one policy; each tenth of the others has an unknown one."""
    number = F.when(F.col("id") % 10 > 0, "HOT").when(F.col("id") % 100 > 0, F.concat(F.lit("P"), F.col("id") % 1000)).otherwise("NONE")
    return spark.range(0, n, 1, 8).withColumn("pol_nbr", number)


def known_policies(spark):
    numbers = spark.range(1000).select(F.concat(F.lit("P"), "id").alias("pol_nbr"))
    return numbers.union(numbers).union(spark.createDataFrame([("HOT",), ("HOT",), (None,)], "pol_nbr string"))


def test_rules_split_the_rows_of_a_hot_policy(as_if_large):
    spark = as_if_large
    events = hot_rows(spark).select(F.col("id").cast("string").alias("evnt_id"), "pol_nbr", F.lit("NB").alias("evnt_type_cd"),
                                    F.lit(1).alias("prem_amt"), F.sha2(F.col("id").cast("string"), 256).alias("evnt_desc"))
    codes = spark.createDataFrame([("evnt_type", "NB", "E01")], "code_set string, raw_value string, code string")
    flagged = event_rule_flags(events, F.lit("1"), known_policies(spark), codes)
    rows = flagged.collect()
    assert len(rows) == 40_000 and sum(r._rule_known_policy for r in rows) == 400
    assert "skew=true" in executed_plan(flagged)


def test_locations_of_a_hot_policy_are_split(as_if_large):
    spark = as_if_large
    text = [F.sha2(F.col("id").cast("string"), 256).alias(name) for name in ("addr_line1", "addr_line2", "city_nm")]
    others = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("state_cd", "string"), ("postal_cd", "string"), ("country_cd", "string"),
        ("latitude", "double"), ("longitude", "double"), ("src_batch_id", "int"))]
    locations = hot_rows(spark).select("pol_nbr", F.col("id").cast("int").alias("loc_seq"), *text, *others)
    found = risk_location_rows(known_policies(spark), locations)
    assert len(found.collect()) == 39_600
    assert "skew=true" in executed_plan(found)

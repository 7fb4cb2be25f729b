"""Erasing the personal data of parties who asked for it, in every table that holds any."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.functions.parsing import parse_integer, trim_spaces
from batchflow.plans.pipeline import materialize

# Columns with personal data by table.
PERSONAL = {
    "pty_role_stg": ["pty_nm", "birth_dt", "email_addr"],
    "pty_ident_stg": ["ident_value"],
    "pol_stg": ["insured_nm"],
    "pol_evnt_stg": ["evnt_desc"],
    "pol_evnt_landing": ["evnt_desc", "attrs_json"],
    "pol_evnt_load": ["evnt_desc"],
}


def _owner(table: DataFrame, name: str) -> Column:
    """What ties a row to a party: the policy number in pol_stg, else the party id, which landed rows give as text."""
    if name == "pol_stg":
        return trim_spaces("pol_nbr")
    return parse_integer("pty_id", "bigint") if table.schema["pty_id"].dataType.simpleString() == "string" else F.col("pty_id")


def _marked(table: DataFrame, name: str, owners: dict[str, DataFrame]) -> DataFrame:
    """`table` with `_owner`, null on rows of nobody who asked."""
    wanted = owners["policies" if name == "pol_stg" else "parties"]
    return table.withColumn("_key", _owner(table, name)).join(wanted, F.col("_key") == F.col("_owner"), "left").drop("_key")


def erase(tables: dict[str, DataFrame], requests: DataFrame, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the tables to `folder` without the personal data of the parties in `requests`; return them and a report.

    Only the erased form is ever written. A policy's insured name belongs to the parties insured by it (role INSD). The
    report counts, in the stored tables, all rows, those of erased parties, and personal values left there: none. Who
    asked is stored first, ids alone, so that the joins can split a party with very many rows.
    """
    spark = requests.sparkSession
    asked = requests.select(F.col("pty_id").alias("_owner")).where("_owner is not null").distinct()
    parties = materialize(spark, {"parties": asked}, f"{folder}/asked")["parties"]
    insured = tables["pty_role_stg"].where(F.upper(trim_spaces("role_cd")) == "INSD").join(
        parties, F.col("pty_id") == F.col("_owner"), "left_semi").select(trim_spaces("pol_nbr").alias("_owner"))
    policies = insured.where("_owner is not null").distinct()
    owners = {"parties": parties} | materialize(spark, {"policies": policies}, f"{folder}/asked")

    def without(name: str) -> DataFrame:
        return _marked(tables[name], name, owners).select(*(
            F.when(F.col("_owner").isNull(), F.col(c)).alias(c) if c in PERSONAL[name] else F.col(c)
            for c in tables[name].columns))

    stored = materialize(spark, {name: without(name) for name in PERSONAL}, f"{folder}/tables")

    def counted(name: str) -> DataFrame:
        left = sum((F.col(c).isNotNull().cast("int") for c in PERSONAL[name]), F.lit(0))
        return _marked(stored[name], name, owners).agg(
            F.count("*").alias("rows"), F.count("_owner").alias("rows_erased"),
            F.coalesce(F.sum(F.when(F.col("_owner").isNotNull(), left)), F.lit(0)).alias("values_left"),
        ).select(F.lit(name).alias("table_name"), "*")

    return stored, reduce(DataFrame.union, (counted(name) for name in PERSONAL))

"""Refined policies with their history: every version with the batches between which it was in force.

Two named tables are kept. One holds every state a batch has brought, the other the history that follows from them. A
batch adds its states and the histories of its policies are derived anew from all their states, so that batches may come
in any order, or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.plans.domains import POLICY_LOAD_SCHEMA
from batchflow.plans.named import NamedTable
from batchflow.sources.config import latest_per_key

#: Groups of policies that the tables are cut into; a batch rewrites the groups its policies lie in.
GROUPS = 64
BY_POLICY = f"cast(pmod(xxhash64(pol_nbr), {GROUPS}) as int)"

VALUES = [field for field in POLICY_LOAD_SCHEMA if field.name != "src_batch_id"]
HISTORY_SCHEMA = T.StructType([
    *VALUES, T.StructField("valid_from_batch_id", T.IntegerType()), T.StructField("valid_to_batch_id", T.IntegerType()),
    T.StructField("is_current", T.BooleanType())])


def version_history(states: DataFrame) -> DataFrame:
    """The history that follows from policy `states`, all those of a policy.

    Of different states with the same policy, batch and version the greatest counts. A state that repeats the one before
    it adds no row. The end of a row is the start of the next, exclusive; the last one has none.
    """
    order = ["src_batch_id", "pol_ver"]
    values = F.struct(*(field.name for field in VALUES))
    one_each = latest_per_key(states, ["pol_nbr", *order], [])
    in_turn = Window.partitionBy("pol_nbr").orderBy(*order)
    changed = one_each.withColumn("_before", F.lag(values).over(in_turn)).where(~values.eqNullSafe(F.col("_before")))
    until = F.lead("src_batch_id").over(in_turn)
    return changed.select(
        *(field.name for field in VALUES), F.col("src_batch_id").alias("valid_from_batch_id"),
        until.alias("valid_to_batch_id"), until.isNull().alias("is_current"))


class PolicyHistory:
    """The refined policy table `<schema>.pol_history` and the states it comes from, `<schema>.pol_states`."""

    def __init__(self, spark: SparkSession, schema: str, location: str):
        self.states = NamedTable.create(
            spark, f"{schema}.pol_states", POLICY_LOAD_SCHEMA, f"{location}/pol_states", ["pol_nbr"], BY_POLICY)
        self.history = NamedTable.create(
            spark, f"{schema}.pol_history", HISTORY_SCHEMA, f"{location}/pol_history", ["pol_nbr"], BY_POLICY)

    def apply(self, rows: DataFrame) -> None:
        """Take in the policy load rows of one or more batches; the rows that they replace are closed.

        A stop between the two tables is made good by applying the batch again.
        """
        policies = rows.select("pol_nbr").distinct()
        known = self.states.read().join(policies, "pol_nbr", "left_semi").select(rows.columns)
        self.states.append(rows.subtract(known))
        self.states.compact()
        of_policies = self.states.read().join(policies, "pol_nbr", "left_semi")
        self.history.exchange(version_history(of_policies), ["pol_nbr"])

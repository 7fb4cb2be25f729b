"""The book of business over all staged rows: whole policies, premium earned by month, and what is insured nearby."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchflow.operators.lookup import code_lookup
from batchflow.plans.domains import policy_rows
from batchflow.sources.config import latest_per_key

CANCELLED, PENDING = "S2", "S4"
COVERAGE = ["prdct_ln_code", "cov_seq", "cov_limit_amt", "deductible_amt"]
LOCATION = ["loc_seq", "addr_line1", "city_nm", "state_cd", "postal_cd", "latitude", "longitude"]
EARTH_RADIUS_KM = 6371.0


# ---------------------------------------------------------------- whole policies


def current_policies(policies: DataFrame, code_values: DataFrame) -> DataFrame:
    """The newest version of each policy with its standard codes."""
    return policy_rows(latest_per_key(policies, ["pol_nbr"], ["src_batch_id", "pol_ver"]), code_values)


def current_coverages(product_lines: DataFrame, code_values: DataFrame) -> DataFrame:
    """The newest row of each policy's coverages; of rows of one batch the greatest."""
    coded = code_lookup(product_lines, code_values, "prdct_ln", "prdct_ln_cd", "prdct_ln_code")
    return latest_per_key(coded.select("pol_nbr", *COVERAGE, "src_batch_id"),
                          ["pol_nbr", "prdct_ln_code", "cov_seq"], ["src_batch_id"])


def current_locations(locations: DataFrame) -> DataFrame:
    """The newest row of each policy's locations; of rows of one batch the greatest."""
    return latest_per_key(locations.select("pol_nbr", *LOCATION, "src_batch_id"), ["pol_nbr", "loc_seq"], ["src_batch_id"])


def event_totals(events: DataFrame) -> DataFrame:
    """Events and their premium by the policy that the newest version of each event names (`events`: load rows)."""
    # Later columns can't change which policy and amount the greatest row has.
    newest = F.struct("src_batch_id", "pol_nbr", "evnt_type_cd", "evnt_dt", "trans_eff_ts", "prem_amt")
    return events.groupBy("evnt_id").agg(F.max(newest).alias("_e")).groupBy("_e.pol_nbr").agg(
        F.count("*").alias("events"), F.sum("_e.prem_amt").alias("event_prem"))


def _listed(rows: DataFrame, fields: list[str], name: str) -> DataFrame:
    return rows.groupBy("pol_nbr").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def policy_records(policies: DataFrame, coverages: DataFrame, locations: DataFrame, roles: DataFrame,
                   totals: DataFrame) -> DataFrame:
    """One nested row per policy: its current version, coverages, locations, parties and event totals.

    Every part is reduced by policy before it is joined, so that a policy with many events moves as one row. Parts of
    unknown policies are left out; a policy without parts has empty arrays and zeros.
    """
    parties = roles.select("pol_nbr", "pty_id", "role_code").distinct()
    records = policies.select("pol_nbr", "pol_ver", "lob_code", "pol_status_code", "insured_nm", "annual_prem")
    parts = {"coverages": (coverages, COVERAGE), "locations": (locations, LOCATION), "parties": (parties, ["pty_id", "role_code"])}
    for name, (rows, fields) in parts.items():
        listed = _listed(rows, fields, name)
        records = records.join(listed, "pol_nbr", "left").withColumn(
            name, F.coalesce(name, F.array().cast(listed.schema[name].dataType)))
    return records.join(totals, "pol_nbr", "left").withColumn("events", F.coalesce("events", F.lit(0))).withColumn(
        "event_prem", F.coalesce("event_prem", F.lit(0)).cast("decimal(28,2)"))


# ---------------------------------------------------------------- earned premium


def earned_premium(versions: DataFrame) -> DataFrame:
    """Policies, days in force and earned premium by month and line of business.

    `versions` are policy load rows. A version applies from its first day to the one before it expires; where several
    do, the greatest (pol_ver, src_batch_id, other columns) counts, and a cancelled one means no cover. Versions are
    brought together by policy and cut only at the days on which one of that policy starts or expires. What counts
    between two such days is split by month as it is added up, so neither months nor days are shuffled or sorted.
    """
    order = ["pol_ver", "src_batch_id", "lob_code", "pol_status_code", "pol_eff_dt", "pol_exp_dt", "insured_nm", "annual_prem"]
    applying = versions.where((F.col("pol_status_code") != PENDING) & (F.col("pol_eff_dt") < F.col("pol_exp_dt")))
    # One version for each pair of dates: this bounds what a policy with any number of versions brings to its task.
    greatest = applying.groupBy("pol_nbr", "pol_eff_dt", "pol_exp_dt").agg(F.max(F.struct(*order)).alias("version"))
    # Those left differ in their dates, so the name of the insured can't decide between them any more.
    by_policy = greatest.withColumn("version", F.col("version").dropFields("insured_nm")).repartition("pol_nbr")
    # A version never counts if a greater one starts on the same day and lasts as long.
    as_long = Window.partitionBy("pol_nbr", "pol_eff_dt").orderBy(F.desc("pol_exp_dt"))
    counting = by_policy.withColumn("_greatest", F.max("version").over(as_long)).where("version = _greatest")

    policy = Window.partitionBy("pol_nbr")
    changes = F.array_union(F.collect_set("pol_eff_dt").over(policy), F.collect_set("pol_exp_dt").over(policy))
    cuts = F.filter("_changes", lambda day: (day >= F.col("pol_eff_dt")) & (day < F.col("pol_exp_dt")))
    best = counting.withColumn("_changes", changes).select("pol_nbr", "version", F.explode(cuts).alias("first")).groupBy(
        "pol_nbr", "first").agg(F.max("version").alias("version"))
    next_first = F.lead("first").over(policy.orderBy("first"))
    in_force = best.select("pol_nbr", "first", F.date_sub(F.least("version.pol_exp_dt", next_first), 1).alias("last"),
                           "version.lob_code", "version.pol_status_code", "version.annual_prem").where(
        F.col("pol_status_code") != CANCELLED)

    # A policy counts once a month and line of business: not again in the month in which its cover before this ended.
    before = F.lag("last").over(Window.partitionBy("pol_nbr", "lob_code").orderBy("first"))
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
    by_month = in_force.withColumn("_before", before).select("*", F.explode(months).alias("month"))
    days = F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    totals = by_month.groupBy("month", "lob_code").agg(
        F.count_if(F.col("_before").isNull() | (F.col("_before") < F.col("month"))).alias("policies"),
        F.sum(days).alias("policy_days"), F.sum(F.coalesce("annual_prem", F.lit(0)) * days).cast("decimal(36,2)").alias("_prem"))
    # A 365th of the sum in cents, rounded once and half away from zero, in whole numbers.
    cents = F.expr("CAST((abs(_prem) * 200 + 365) div 730 AS DECIMAL(26,0)) * sign(_prem)").cast("decimal(26,0)")
    return totals.select("month", "lob_code", "policies", "policy_days", (cents * F.expr("0.01BD")).cast("decimal(28,2)").alias("earned_prem"))


# ---------------------------------------------------------------- exposure


def insured_locations(locations: DataFrame, coverages: DataFrame, policies: DataFrame) -> DataFrame:
    """Locations of known policies with usable coordinates, each with its policy's whole limit (0 without any)."""
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & (F.col("latitude") != 0) & (
        F.col("longitude") != 0)
    limits = coverages.groupBy("pol_nbr").agg(F.sum("cov_limit_amt").alias("_sum"))
    return locations.where(usable).join(policies.select("pol_nbr"), "pol_nbr", "left_semi").join(limits, "pol_nbr", "left").select(
        "pol_nbr", "loc_seq", "latitude", "longitude", F.coalesce("_sum", F.lit(0)).cast("decimal(28,2)").alias("policy_limit"))


def _on_globe() -> dict[str, Column]:
    """Where a latitude and longitude lie in three dimensions, in km from the centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
            "z": EARTH_RADIUS_KM * F.sin(lat)}


def _touching(cubes: DataFrame, region: int = 10) -> DataFrame:
    """Each of `cubes`, as `_from_x` to `_from_z`, with every one that touches it and itself.

    Cubes meet in regions of `region` cubes a side; only one at the edge of its region is sent to more than one.
    """
    axes = ["_x", "_y", "_z"]
    others = cubes.withColumns({f"_region{axis}": F.floor(F.col(axis) / region) for axis in axes})
    own = cubes.select(*(F.col(axis).alias(f"_from{axis}") for axis in axes))
    for axis in axes:
        at = F.col(f"_from{axis}")
        own = own.withColumn(f"_region{axis}", F.explode(F.sequence(F.floor((at - 1) / region), F.floor((at + 1) / region))))
    pairs = own.join(others, [f"_region{axis}" for axis in axes])
    for axis in axes:
        pairs = pairs.where(F.abs(F.col(axis) - F.col(f"_from{axis}")) <= 1)
    return pairs.drop(*(f"_region{axis}" for axis in axes))


def accumulated(insured: DataFrame, km: float = 5.0, block: int = 2000) -> DataFrame:
    """For each row of `insured`, the policies within `km` of it and the sum of their limits, each policy once.

    Points are put on the globe in three dimensions and into cubes of side `km`, so that poles and the 180th meridian
    need no care: what is near lies in the same cube or one that touches it. Each policy's points are sent to those of
    these cubes that hold points; a cube with many points is worked on in blocks of about `block`. Pairs are compared,
    told apart by policy and added up where they meet, and never dealt out. Give a stored table: it is read several times.
    """
    globe = _on_globe()
    cube = [f"_{axis}" for axis in globe]
    points = insured.select("latitude", "longitude").distinct().withColumns({f"_{axis}": F.floor(at / km) for axis, at in globe.items()})
    blocks = points.groupBy(*cube).agg(F.ceil(F.count("*") / block).alias("_blocks"))
    # One number for cube and block keeps rows and groups small. Where two share it, pairs are compared in vain, no more.
    place = F.xxhash64(*cube, "_block").alias("_place")
    asked = points.join(blocks, cube).withColumn("_block", F.pmod(F.xxhash64("latitude", "longitude"), "_blocks")).select(
        place, "latitude", "longitude", *(at.alias(axis) for axis, at in globe.items()))
    held = insured.select("pol_nbr", "policy_limit", "latitude", "longitude").distinct().withColumns(
        {f"_from_{axis}": F.floor(at / km) for axis, at in globe.items()})
    held = held.join(_touching(blocks), [f"_from{axis}" for axis in cube]).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))).select(
        place, "pol_nbr", "policy_limit", *(at.alias(f"p{axis}") for axis, at in globe.items()))
    # The straight line through the globe that belongs to an arc of `km`.
    chord = 2 * EARTH_RADIUS_KM * math.sin(km / (2 * EARTH_RADIUS_KM))
    apart = sum(((F.col(a) - F.col(f"p{a}")) * (F.col(a) - F.col(f"p{a}")) for a in "xyz"), F.lit(0.0))
    point = ["_place", "latitude", "longitude"]
    near = asked.join(held, "_place").where(apart <= chord * chord)
    totals = near.groupBy(*point, "pol_nbr").agg(F.first("policy_limit").alias("policy_limit")).groupBy(*point).agg(
        F.count("*").alias("policies"), F.sum("policy_limit").cast("decimal(28,2)").alias("total_limit"))
    return insured.join(totals, ["latitude", "longitude"]).select("pol_nbr", "loc_seq", "policies", "total_limit")

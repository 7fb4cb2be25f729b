"""Whole policies, earned premium and exposure against plain Python over the same rows."""

import datetime as dt
import math
import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from batchflow import jobs
from batchflow.functions.casting import cast_by_mapping, mapping_for
from batchflow.plans import domains, portfolio


def _typed(spark, data_dir, name):
    mapping = mapping_for(spark.read.parquet(f"{data_dir}/cast_mapping.parquet"), "pas1", name)
    return cast_by_mapping(spark.read.parquet(f"{data_dir}/{name}.parquet"), mapping)


def _rank(value):
    """Nulls below everything else."""
    return (value is not None, value)


def _earned_by_day(rows):
    """Every day of every version, one at a time."""
    best = {}
    for r in rows:
        if r.pol_status_code == "S4" or r.pol_eff_dt is None or r.pol_exp_dt is None:
            continue
        rank = tuple(_rank(r[c]) for c in ("pol_ver", "src_batch_id", "lob_code", "pol_status_code", "pol_eff_dt", "pol_exp_dt",
                                           "insured_nm", "annual_prem", "cust_acct_nbr", "state_cd"))
        for day in range(r.pol_eff_dt.toordinal(), r.pol_exp_dt.toordinal()):
            if (r.pol_nbr, day) not in best or best[r.pol_nbr, day][0] < rank:
                best[r.pol_nbr, day] = (rank, r)
    found = defaultdict(lambda: [set(), 0, Decimal(0)])
    for (policy, day), (_, r) in best.items():
        if r.pol_status_code != "S2":
            total = found[dt.date.fromordinal(day).replace(day=1), r.lob_code]
            total[0].add(policy)
            total[1] += 1
            total[2] += r.annual_prem or 0
    return {key: (len(p), n, (prem / 365).quantize(Decimal("0.01"), ROUND_HALF_UP)) for key, (p, n, prem) in found.items()}


def _as_dict(earned):
    return {(r.month, r.lob_code): (r.policies, r.policy_days, r.earned_prem) for r in earned.collect()}


def test_earned_premium_equals_a_count_by_day(spark, sf001):
    codes = spark.read.parquet(f"{sf001}/code_values.parquet")
    rows = domains.policy_rows(_typed(spark, sf001, "pol_stg"), codes).collect()
    assert _as_dict(jobs.earned_premium_month(spark, sf001)) == _earned_by_day(rows)


def test_earned_premium_of_overlapping_versions(spark):
    rng = random.Random(5)
    start = dt.date(2023, 11, 20)
    rows = []
    for _ in range(300):
        first = start + dt.timedelta(rng.randrange(120))
        last = rng.choice([None, first, first + dt.timedelta(rng.randrange(-5, 150))])
        rows.append((f"P{rng.randrange(12)}", rng.choice([None, 1, 2, 3]), rng.choice("AB"), rng.choice(["S1", "S1", "S2", "S4"]),
                     first, last, None, rng.choice([None, Decimal("-73.05"), Decimal("365.01")]), None, None, rng.randrange(3)))
    versions = spark.createDataFrame(rows + rows[:40], domains.POLICY_LOAD_SCHEMA)
    found = _as_dict(portfolio.earned_premium(versions))
    assert found and found == _earned_by_day(versions.collect())
    assert portfolio.earned_premium(versions.limit(0)).collect() == []


def test_earned_premium_of_versions_that_differ_in_little(spark):
    rng = random.Random(8)
    start = dt.date(2024, 1, 30)
    rows = []
    for _ in range(400):
        first = start + dt.timedelta(rng.randrange(4))
        rows.append((rng.choice([None, "", "P"]), 1, rng.choice([None, "A"]), rng.choice(["S1", "S1", "S2"]), first,
                     first + dt.timedelta(rng.choice([1, 2, 30, 31, 400])), rng.choice([None, "", "X", "Y"]),
                     rng.choice([None, Decimal("1.83"), Decimal("365.01")]), None, None, rng.randrange(2)))
    for some in (rows[:5], rows[5:30], rows):
        versions = spark.createDataFrame(some + some[:9], domains.POLICY_LOAD_SCHEMA)
        assert _as_dict(portfolio.earned_premium(versions)) == _earned_by_day(versions.collect())


def test_earned_premium_shuffles_versions_not_their_months(spark):
    earned = portfolio.earned_premium(spark.createDataFrame([], domains.POLICY_LOAD_SCHEMA).repartition(2))
    plan = earned._jdf.queryExecution().executedPlan().toString()
    shuffled = [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]
    assert {"pol_nbr"} in shuffled and {"month", "lob_code"} in shuffled
    assert not [keys for keys in shuffled if "pol_nbr" in keys and keys & {"month", "day", "first"}]


def _km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a.latitude, a.longitude, b.latitude, b.longitude))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_exposure_equals_all_distances(spark, tmp_path):
    rng = random.Random(7)
    centres = [(48.1, 11.5), (-17.0, 179.99), (-17.0, -179.99), (89.99, 20.0), (89.99, -150.0), (-90.0, 3.0)]
    rows = []
    for n in range(400):
        lat, lon = rng.choice(centres)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.05, 0.05)))
        lon = max(-180.0, min(180.0, lon + rng.uniform(-0.05, 0.05)))
        policy = rng.randrange(90)
        rows.append((f"P{policy}", n, lat, lon, Decimal(policy * 10)))
    rows.append(("P91", 0, rows[0][2], rows[0][3], Decimal(7)))  # another policy at the very same place
    spark.createDataFrame(rows, "pol_nbr string, loc_seq int, latitude double, longitude double, policy_limit decimal(28,2)"
                          ).write.parquet(f"{tmp_path}/insured")
    insured = spark.read.parquet(f"{tmp_path}/insured")
    places = insured.collect()
    expected = {}
    for a in places:
        near = {b.pol_nbr: b.policy_limit for b in places if _km(a, b) <= 5}
        expected[a.pol_nbr, a.loc_seq] = (len(near), sum(near.values()))
    for block in (2000, 7):
        found = portfolio.accumulated(insured, block=block).collect()
        assert len(found) == len(places)
        assert {(r.pol_nbr, r.loc_seq): (r.policies, r.total_limit) for r in found} == expected


INSURED = "pol_nbr string, loc_seq int, latitude double, longitude double, policy_limit decimal(28,2)"


def test_exposure_of_repeated_and_incomplete_rows(spark):
    rows = [("A", 1, 10.0, 10.0, Decimal(1)), ("A", 1, 10.0, 10.0, Decimal(1)), ("A", 2, 10.0, 10.0, Decimal(1)),
            (None, None, 10.01, 10.0, Decimal(20)), ("", 1, 10.0, 10.01, None), ("B", 1, None, 10.0, Decimal(300)),
            ("C", 1, 10.0, None, Decimal(4000)), ("D", 1, -10.0, 10.0, None)]
    found = portfolio.accumulated(spark.createDataFrame(rows, INSURED)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        ("A", 1, 3, Decimal("21.00")), ("A", 1, 3, Decimal("21.00")), ("A", 2, 3, Decimal("21.00")),
        (None, None, 3, Decimal("21.00")), ("", 1, 3, Decimal("21.00")), ("D", 1, 1, None)]))
    assert portfolio.accumulated(spark.createDataFrame([], INSURED)).collect() == []


def test_cubes_meet_all_that_touch_them(spark):
    rng = random.Random(9)
    cubes = {(rng.randrange(-12, 13), rng.randrange(-2, 3), rng.choice([-11, -10, -9, 0, 9, 10])) for _ in range(300)}
    frame = spark.createDataFrame([(*cube, sum(cube)) for cube in cubes], "_x long, _y long, _z long, _blocks int")
    found = [tuple(r) for r in portfolio._touching(frame).select("_from_x", "_from_y", "_from_z", "_x", "_y", "_z", "_blocks").collect()]
    assert sorted(found) == sorted((*a, *b, sum(b)) for a in cubes for b in cubes if all(abs(i - j) <= 1 for i, j in zip(a, b)))


def test_policies_are_sent_only_to_cubes_that_hold_points(spark):
    plan = portfolio.accumulated(spark.createDataFrame([], INSURED).repartition(2))._jdf.queryExecution().executedPlan().toString()
    copied = [line for line in plan.splitlines() if "Generate explode" in line and "pol_nbr" in line]
    assert copied and all("_blocks" in line for line in copied)


def test_locations_without_usable_coordinates_are_left_out(spark):
    rows = [("A", 1, 10.0, 10.0), ("A", 2, 0.0, 10.0), ("A", 3, 10.0, None), ("A", 4, 90.1, 10.0), ("A", 5, 10.0, -180.5),
            ("B", 1, 10.0, 10.0)]
    locations = spark.createDataFrame(rows, "pol_nbr string, loc_seq int, latitude double, longitude double")
    coverages = spark.createDataFrame([("A", Decimal("5.10")), ("A", None), ("A", Decimal("5.10"))], "pol_nbr string, cov_limit_amt decimal(18,2)")
    policies = spark.createDataFrame([("A",), ("A",)], "pol_nbr string")
    kept = portfolio.insured_locations(locations, coverages, policies).collect()
    assert [(r.pol_nbr, r.loc_seq, r.policy_limit) for r in kept] == [("A", 1, Decimal("10.20"))]


def test_policy_records_hold_every_part(spark, sf001):
    records = {r.pol_nbr: r for r in jobs.policy_record(spark, sf001).collect()}
    master = {r.pol_nbr: r for r in jobs.master_policy_load(spark, sf001).collect()}
    assert records.keys() == master.keys()
    assert all((records[p].pol_ver, records[p].annual_prem) == (master[p].pol_ver, master[p].annual_prem) for p in master)

    newest = {}
    for r in _typed(spark, sf001, "pol_risk_geo_loc_stg").collect():
        fields = tuple(r[c] for c in portfolio.LOCATION)
        rank = (r.src_batch_id, tuple(map(_rank, fields)))
        if (r.pol_nbr, r.loc_seq) not in newest or newest[r.pol_nbr, r.loc_seq][0] < rank:
            newest[r.pol_nbr, r.loc_seq] = (rank, fields)
    places = defaultdict(list)
    for (policy, _), (_, fields) in newest.items():
        places[policy].append(fields)
    for policy, record in records.items():
        assert [tuple(x) for x in record.locations] == sorted(places[policy], key=lambda f: tuple(map(_rank, f)))

    codes = spark.read.parquet(f"{sf001}/code_values.parquet")
    events = domains.event_rows(_typed(spark, sf001, "pol_evnt_stg"), codes, dt.datetime(2024, 1, 1))
    last = {}
    for r in events.drop("load_ts").collect():
        rank = (r.src_batch_id, tuple(_rank(r[c]) for c in events.columns if c not in ("evnt_id", "src_batch_id", "load_ts")))
        if r.evnt_id not in last or last[r.evnt_id][0] < rank:
            last[r.evnt_id] = (rank, r)
    totals = defaultdict(lambda: [0, Decimal(0)])
    for _, r in last.values():
        totals[r.pol_nbr][0] += 1
        totals[r.pol_nbr][1] += r.prem_amt or 0
    assert all([r.events, r.event_prem] == totals[p] for p, r in records.items())


def test_policy_without_parts_has_empty_lists(spark):
    policy = spark.createDataFrame([("A", 1, "L", "S1", None, None, None, None, None, None, 1)], domains.POLICY_LOAD_SCHEMA)
    lines = spark.createDataFrame([], domains.PRODUCT_LINE_LOAD_SCHEMA)
    places = spark.createDataFrame([], domains.RISK_LOCATION_LOAD_SCHEMA)
    roles = spark.createDataFrame([(1, "B", "R1")], "pty_id long, pol_nbr string, role_code string")
    totals = portfolio.event_totals(spark.createDataFrame([], domains.EVENT_LOAD_SCHEMA))
    row = portfolio.policy_records(policy, lines, places, roles, totals).select(
        F.size("coverages"), F.size("locations"), F.size("parties"), "events", "event_prem").collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0, Decimal("0.00"))]

"""Parties of one person, and parties whose personal data is erased."""

import random

from batchflow import jobs
from batchflow.operators import persons
from batchflow.plans import privacy

IDENTIFIERS = "pty_id long, ident_type string, ident_value string"


def _joined_one_by_one(pairs, ids):
    """Union-find over all pairs."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_persons_equal_joining_one_by_one(spark, tmp_path):
    rng = random.Random(3)
    # Made-up identifiers: random pairs, and one chain of 200 parties in random order.
    chain = rng.sample(range(1000, 5000), 200)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)] + list(zip(chain, chain[1:]))
    rows = [(party, "PHONE", f"55-{n:04d}") for n, pair in enumerate(pairs) for party in pair]
    only = spark.createDataFrame([(9999,), (None,)], "pty_id long")
    found = persons.persons(spark.createDataFrame(rows, IDENTIFIERS), only, f"{tmp_path}/rounds").collect()
    expected = _joined_one_by_one(pairs, {party for pair in pairs for party in pair} | {9999})
    assert {r.pty_id: r.person_id for r in found} == expected
    sizes = list(expected.values())
    assert all(r.parties == sizes.count(r.person_id) for r in found)


def test_which_values_link(spark):
    rows = [
        (1, "EMAIL", " Ann@Example.org"), (2, "EMAIL", "ann@example.org"), (3, "EMAIL", "a.nn@example.org"),
        (4, "PHONE", "(555) 12-34"), (5, "PHONE", "555.1234"), (6, "TAXREF", "5551234"),
        (7, "PHONE", None), (8, "PHONE", None), (9, "PHONE", "-"), (10, "PHONE", " "),
        *((n, "TAXREF", "n/a") for n in range(20, 31)), *((n, "TAXREF", "77") for n in range(40, 50)), (40, "TAXREF", "7 7"),
    ]
    found = persons.shared_identifiers(spark.createDataFrame(rows, IDENTIFIERS)).collect()
    # Eleven parties with one value are too many; ten aren't.
    assert {(r.a, r.b) for r in found} == {(2, 1), (5, 4)} | {(n, 40) for n in range(41, 50)}


def test_no_identifiers(spark, tmp_path):
    found = persons.persons(spark.createDataFrame([], IDENTIFIERS), spark.createDataFrame([(5,), (5,)], "pty_id long"), f"{tmp_path}/none")
    assert [tuple(r) for r in found.collect()] == [(5, 5, 1)]


def test_erasing_keeps_everything_else(spark, sf001, tmp_path):
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in privacy.PERSONAL}
    requests = spark.read.parquet(f"{sf001}/pty_erase_request.parquet")
    asked = {r.pty_id for r in requests.collect()}
    insured = {r.pol_nbr.strip(" ") for r in tables["pty_role_stg"].collect()
               if r.pty_id in asked and (r.role_cd or "").strip(" ").upper() == "INSD"}
    stored, report = privacy.erase(tables, requests, f"{tmp_path}/first")
    report = {r.table_name: (r.rows, r.rows_erased, r.values_left) for r in report.collect()}
    assert sum(erased for _, erased, _ in report.values()) > 0

    def is_erased(name, row):
        if name == "pol_stg":
            return row.pol_nbr.strip(" ") in insured
        owner = row.pty_id
        if isinstance(owner, str):
            owner = int(owner) if owner.strip(" ").isdigit() else None
        return owner in asked

    for name, columns in privacy.PERSONAL.items():
        before = tables[name].collect()
        expected = [tuple(None if c in columns and is_erased(name, r) else r[c] for c in tables[name].columns) for r in before]
        assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in stored[name].collect()), name
        assert report[name] == (len(before), sum(is_erased(name, r) for r in before), 0)
    again, _ = privacy.erase(stored, requests, f"{tmp_path}/second")
    assert all(again[name].exceptAll(stored[name]).isEmpty() for name in stored)


def test_jobs_cover_every_party(spark, sf001):
    ids = {r.pty_id for name in ("pty_ident_stg", "pty_role_stg") for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()}
    found = jobs.party_unify(spark, sf001).collect()
    assert len(found) == len(ids) and {r.pty_id for r in found} == ids

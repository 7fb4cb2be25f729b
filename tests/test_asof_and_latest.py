"""As-of lookup and latest-per-key against brute-force answers on small made-up frames."""

import random

from batchflow.plans.domains import asof_latest
from batchflow.sources.config import latest_per_key


def test_asof_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    # Made-up policies: "HOT" holds most rows, some keys have no versions at all.
    versions = [(rng.choice(["HOT", "HOT", "HOT", "A", "B"]), rng.randint(1, 40), rng.randint(1, 3), f"v{i}")
                for i in range(300)]
    versions += versions[:20]
    events = [(f"e{i}", rng.choice(["HOT", "HOT", "A", "B", "NOVER"]), rng.randint(0, 45)) for i in range(500)]
    right = spark.createDataFrame(versions, "k string, t int, ver int, val string")
    left = spark.createDataFrame(events, "id string, k string, t int")
    got = {(r.id, r.ver, r.val) for r in asof_latest(left, right, "k", "t", ["ver", "val"], ["ver"]).collect()}
    expected = set()
    for eid, k, t in events:
        cands = [(vt, ver, val) for vk, vt, ver, val in versions if vk == k and vt <= t]
        best = max(cands) if cands else (None, None, None)
        expected.add((eid, best[1], best[2]))
    assert got == expected


def test_latest_per_key_breaks_ties_and_counts_copies_once(spark):
    rows = [("x", 1, "a"), ("x", 2, "b"), ("x", 2, "b"), ("y", 5, None), ("y", 5, "c"), ("z", None, "q")]
    df = spark.createDataFrame(rows, "k string, b int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["b"]).collect())
    assert got == [("x", 2, "b"), ("y", 5, "c"), ("z", None, "q")]


def test_global_rank_matches_sorted_order(spark):
    from pyspark.sql import functions as F

    from batchflow.operators.lookup import global_rank

    # Made-up values with mixed case and non-Latin letters.
    values = sorted({f"{c}{i}" for c in ["a", "B", "é", "Ж", "z"] for i in range(97)}, key=lambda s: s.encode())
    df = spark.createDataFrame([(v,) for v in reversed(values)], "v string")
    got = sorted((r._rank, r.v) for r in global_rank(df, F.col("v").cast("binary"), partitions=7).collect())
    assert got == list(enumerate(values, start=1))

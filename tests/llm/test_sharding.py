import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from batchflow.llm.sharding import Shard, even_tree, shard_of, sharded


def shards(spark, tree, rows=20_000):
    return [r[0] for r in spark.range(rows).select(shard_of(F.col("id"), tree)).collect()]


def test_shards_are_filled_by_weight(spark):
    tree = [Shard(0, 0, 0, 1), Shard(0, 1, 1, 2), Shard(1, 2, 2, 4), Shard(1, 2, 3, 1), Shard(1, 3, 4, 0)]
    counts = Counter(shards(spark, tree))
    assert set(counts) == {0, 1, 2, 3}
    assert all(abs(counts[s.shard] - 2500 * s.weight) < 250 for s in tree)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    for n in (1, 3, 8, 9):
        old, new = shards(spark, even_tree(n)), shards(spark, even_tree(n + 1))
        moved = [(a, b) for a, b in zip(old, new) if a != b]
        assert {b for _, b in moved} == {n}
        assert abs(len(moved) - 20_000 / (n + 1)) < 0.1 * 20_000


def test_a_changed_weight_moves_rows_only_into_or_out_of_its_subtree(spark):
    before = even_tree(8)
    old = shards(spark, before)
    for weight in (3.0, 0.5):
        new = shards(spark, [s._replace(weight=weight) if s.shard == 2 else s for s in before])
        assert all((b if weight > 1 else a) == 2 for a, b in zip(old, new) if a != b)


def test_slots_are_gapless_and_all_rows_stay(spark):
    texts = [None, "", "é", "same", "same"]
    rows = [(i, texts[i % 5], 7, "x") for i in range(500)] + [(3, "same", 7, "x")] * 2 + [(None, "x", 7, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, shard string")
    found = sharded(docs, even_tree(4), even_tree(5)).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sharded(docs.limit(0), even_tree(4)).collect() == []

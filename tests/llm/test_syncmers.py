import random

import numpy as np

from batchflow.llm.syncmers import alike, anchors, fingerprint, in_order, likeness


def made_up_text(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 9))) for _ in range(words))


def fingerprints(spark, texts):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, fingerprint int")
    return [r.f for r in rows.select("doc_id", fingerprint("text").alias("f")).orderBy("doc_id").collect()]


def test_anchors_of_a_passage_are_the_same_in_every_text():
    rng = random.Random(1)
    passage = made_up_text(rng, 100)
    inside = anchors(passage)
    for _ in range(20):
        text = made_up_text(rng, rng.randint(1, 50)) + passage + made_up_text(rng, rng.randint(1, 50))
        assert in_order(anchors(text), inside) == len(inside)


def test_every_stretch_of_a_text_has_an_anchor():
    rng = random.Random(2)
    for length, inner in ((32, 8), (16, 4)):
        for _ in range(50):
            # Runs in a stretch of twice their length are more than may lie between two anchors.
            assert len(anchors(made_up_text(rng, 40)[: 2 * length], length, inner))


def test_shared_order_equals_the_longest_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(100):
        one = rng.permutation(12)[: rng.integers(1, 13)].astype(np.uint32)
        other = rng.permutation(12)[: rng.integers(1, 13)].astype(np.uint32)
        best = np.zeros((len(one) + 1, len(other) + 1), int)
        for i, x in enumerate(one):
            for j, y in enumerate(other):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert in_order(one, other) == best[-1, -1]


def test_likeness_of_equal_edited_moved_and_other_texts(spark):
    rng = random.Random(4)
    text, other = made_up_text(rng, 400), made_up_text(rng, 400)
    half = len(text) // 2
    same, edited, moved, apart = fingerprints(spark, [text, text[:half] + other[:half], text[half:] + text[:half], other])
    assert fingerprints(spark, [text]) == [same]
    assert alike(same, same) == 1 and alike(same, apart) < 0.05
    assert 0.4 < alike(same, edited) < 0.6
    assert 0.4 < alike(same, moved) < 0.6  # of two halves that change places, one is still in order


def test_null_empty_short_very_long_and_repetitive_texts(spark):
    texts = [None, "", "a", "b", "a" * 31, "\0", "é" * 1_000_000, "ab " * 300_000, "x" * 40]
    found = fingerprints(spark, texts)
    assert found[0] == found[1] == "" and all(found[2:])
    assert len(set(found[1:])) == len(texts) - 1
    assert len(found[6]) < 10  # one anchor, repeated
    pairs = spark.createDataFrame(
        [(None, None), ("", None), (found[2], None), (found[2], found[3]), (found[7], found[7])], "a string, b string")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [1, 1, 0, 0, 1]


def test_empty_table(spark):
    assert fingerprints(spark, []) == []

import random
import re

import numpy as np

from batchflow.llm import ngram_join

SCHEMA = "doc_id bigint, text string, component_id int, parity string"  # names that the join uses itself


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size=4, percent=85):
    """(doc_id, shingles, component) of every row by comparing all pairs."""
    sets = [shingles(text, size) for _, text in rows]
    component = [doc_id for doc_id, _ in rows]
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted([component[i], component[j]])
                component = [low if c == high else c for c in component]
    return sorted((doc_id, len(x), c) for (doc_id, _), x, c in zip(rows, sets, component))


def joined(spark, rows, **options):
    docs = spark.createDataFrame([(doc_id, text, 0, "x") for doc_id, text in rows], SCHEMA)
    return sorted(tuple(row) for row in ngram_join.joined(docs, **options).collect())


def edited_copies(rng, originals=12, copies=12):
    """Made-up texts: copies of some originals with up to a tenth of their words changed."""
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(originals):
        original = rng.choices(words, k=rng.choice([3, 8, 30, 120, 300]))
        for _ in range(copies):
            copy = list(original)
            for _ in range(rng.randint(0, max(1, len(copy) // 10)) // rng.choice([1, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_links_as_by_comparing_all_pairs(spark):
    for seed in (1, 2):
        rows = edited_copies(random.Random(seed))
        assert joined(spark, rows) == brute_force(rows)


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 5)
    rows = edited_copies(random.Random(3), originals=3, copies=40)
    assert joined(spark, rows) == brute_force(rows)


def test_other_sizes_and_thresholds(spark):
    rows = edited_copies(random.Random(4), originals=8)
    assert joined(spark, rows, size=2, percent=60) == brute_force(rows, 2, 60)


def test_null_empty_short_and_repeated_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one two"), (6, "one  TWO"), (6, "one two"),
            (7, "ÉTÉ été a b c"), (8, "été été a b c"), (9, "a b c d " * 30_000), (10, "b c d a " * 30_000)]
    assert joined(spark, rows) == brute_force(rows)


def test_rows_without_id_and_empty_table(spark):
    assert joined(spark, []) == []
    docs = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (4, "A b c d e")], "doc_id bigint, text string")
    found = {tuple(row) for row in ngram_join.joined(docs).collect()}
    assert found == {(None, 2, None), (3, 2, 3), (4, 2, 3)}


def test_divide_skip_counts_what_is_in_enough_lists():
    rng = np.random.default_rng(5)
    for _ in range(200):
        lists = [np.unique(rng.integers(0, 30, rng.integers(1, 25))) for _ in range(rng.integers(1, 12))]
        least = int(rng.integers(1, len(lists) + 1))
        counts = np.bincount(np.concatenate(lists))
        assert ngram_join.divide_skip(lists, least) == {k: c for k, c in enumerate(counts) if c >= least}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(2, text), (1, text + " more"), (1, text + " more"), (1, "quite another text of some words"), (3, None), (3, None),
            (4, ""), (None, text), (5, "alone in this table of texts")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id bigint, text string, group_id string, _id int")
    kept = ngram_join.one_of_each(docs.drop("_id"))
    assert kept.columns == ["doc_id", "text", "group_id"]
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=repr) == sorted(
        [(1, text + " more"), (1, "quite another text of some words"), (3, None), (3, None), (4, ""), (None, text),
         (5, "alone in this table of texts")], key=repr)

import random
import re
from collections import Counter

from batchflow.llm import spelling


def one_edit(x, y):
    """Whether one inserted, deleted or replaced letter makes `x` into `y`."""
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    x, y = sorted((x, y), key=len)
    return len(y) == len(x) + 1 and any(y[:i] + y[i + 1 :] == x for i in range(len(y)))


def brute_force(words, times=10):
    """(word, form, root, n, n_near, form_n) by comparing all words."""
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        if others:
            best = min(others, key=lambda v: (-words[v], v))
            if words[best] >= times * words[w]:
                form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def by_word(rows):
    return sorted((tuple(row) for row in rows), key=lambda row: row[0])


def some_words(rng, letters, stems=60):
    """Made-up words with neighbours of all kinds, and how often each occurs."""
    words = {}
    for _ in range(stems):
        word = "".join(rng.choices(letters, k=rng.randint(2, 9)))
        for _ in range(rng.randint(1, 6)):
            words[word] = rng.choice([1, 3, 10, 30, 100, 1000])
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", rng.choice(letters)]) + word[at + rng.randint(0, 1) :]
            if not word:
                break
    words.pop("", None)
    return words


def test_variants_as_by_comparing_all_words(spark):
    for seed, letters, symbols in ((1, "abc", 6), (2, "abcdefgéèü", 6), (3, "ab", 2), (4, "abcdefgh", 3)):
        words = some_words(random.Random(seed), letters)
        found = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long"), symbols=symbols)
        assert by_word(found.select("word", "form", "root", "n", "n_near", "form_n").collect()) == brute_force(words)


def test_forms_are_followed_to_the_last(spark):
    words = {"aaaaaaa": 10**9} | {"b" * k + "a" * (7 - k): 10 ** (9 - k) for k in range(1, 8)}
    found = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {row.root for row in found.collect()} == {"aaaaaaa"}


def test_vocabulary_counts_whole_words(spark):
    texts = [None, "", "Straße straßE STRAßE-straße", "ÉCOLES écoles école", "longest1longest 7 ÷longest×", "a" * 50_000, "a" * 50_000]
    docs = spark.createDataFrame([(text, 1, 2) for text in texts], "text string, word int, n int")
    every = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    found = {row.word: row.n for row in spelling.vocabulary(docs, 6, 2).collect()}
    assert found == {word: n for word, n in every.items() if len(word) >= 6 and n >= 2}
    assert spelling.variants(spelling.vocabulary(docs)).count() == 2
    assert spelling.variants(spelling.vocabulary(docs.limit(0))).collect() == []

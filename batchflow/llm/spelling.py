"""Spelling variants: words that differ by one letter, grouped under the form that most texts use.

Comparing every word with every other is out of reach, and so is writing out all words one edit away from a word of a
large alphabet. So letters are hashed to a few symbols first. A reduced word has a small neighbourhood: two words
that differ by one edit have reduced words that are equal or differ by one edit, and thus meet if one of them looks up
the neighbourhood of its reduced word among the reduced words of all. Whatever meets is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.saved import saved

#: Letters of a word: Latin script as far as U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: The least letters and occurrences of a word that is looked at.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How often a form must occur for each occurrence of its variant.
TIMES = 10
#: Symbols that letters are hashed to. More symbols mean larger neighbourhoods, fewer mean more words that meet.
SYMBOLS = 6
#: Distinct words a worker gathers before it passes its counts on, and letters whose neighbourhoods are made at once.
GATHERED, AT_ONCE = 200_000, 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n, how often it occurs, of all words of the texts; only A-Z are lower-cased. Null texts have no words."""
    long_word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Bytes have only ASCII letters to lower-case.
                counts.update(long_word.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > GATHERED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def reduced(words: list[str], symbols: int) -> np.ndarray:
    """One row per word, all of one length, with a symbol from 1 to `symbols` for each letter."""
    codes = np.array(words, dtype=f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    return (codes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def neighbourhoods(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the reduced words one edit away from those of `words`, all of one length, and how many each has.

    The first hash of a word is that of its own reduced word. Every neighbour is named once, and of two reduced words
    one edit apart only one names the other: the longer, or that with the smaller symbol where they differ.
    """
    letters = reduced(words, symbols)
    count, length = letters.shape
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length - 1, _BASE, np.uint64)]), dtype=np.uint64)
    sums = np.concatenate([np.zeros((count, 1), np.uint64), np.cumsum(letters * powers, axis=1, dtype=np.uint64)], axis=1)
    own = sums[:, -1:]
    shorter = sums[:, :-1] + (own - sums[:, 1:]) * _INVERSE
    # Taking any letter out of a run of equal ones gives the same word.
    distinct = np.concatenate([np.ones((count, 1), bool), letters[:, 1:] != letters[:, :-1]], axis=1)
    higher = [np.uint64(symbol) for symbol in range(2, symbols + 1)]
    hashes = np.concatenate([own, shorter, *(own + (symbol - letters) * powers for symbol in higher)], axis=1)
    named = np.concatenate([np.ones((count, 1), bool), distinct, *(letters < symbol for symbol in higher)], axis=1)
    return hashes[named].view(np.int64), named.sum(axis=1)


def reduced_words(words: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    """`words` (word, n) with `codes`: the hash of the reduced word, with `neighbours` followed by theirs."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length = {}
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                by_length.setdefault(len(word), []).append((word, n))
            for length, rows in by_length.items():
                for at in range(0, len(rows), step := max(1, AT_ONCE // length)):
                    part, counts = zip(*rows[at : at + step])
                    codes, sizes = neighbourhoods(list(part), symbols)
                    offsets = np.concatenate([[0], np.cumsum(sizes)])
                    if not neighbours:
                        codes, offsets = codes[offsets[:-1]], np.arange(len(part) + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part, pa.string()), pa.array(counts, pa.int64()),
                         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(codes))],
                        names=["word", "n", "codes"])

    return words.select("word", "n").mapInArrow(hashed, "word string, n bigint, codes array<bigint>")


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """a, a_n, b and b_n of every two of the distinct `words` (word, n) that differ by one letter more, less or other."""
    asking = reduced_words(words, symbols, neighbours=True).select(
        F.col("word").alias("a"), F.col("n").alias("a_n"), F.posexplode("codes").alias("_at", "_code"))
    asked = reduced_words(words, symbols, neighbours=False).select(
        F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("codes")[0].alias("_code"))
    # Words with the same reduced word find each other twice.
    once = (F.col("_at") > 0) | (F.col("a") < F.col("b"))
    return (asking.join(asked, "_code").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root, where following `forms` (word, form) from the word ends. Forms must not lead in a circle.

    Each pass lets every word point to what its form points to, so that a chain of any length shortens by half.
    """
    found = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        found = saved(found.drop("_moved").join(further, "root", "left").select(
            "word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")), "roots")
        if found.where("_moved").isEmpty():
            return found.drop("_moved")


def variants(words: DataFrame, times: int = TIMES, symbols: int = SYMBOLS) -> DataFrame:
    """The form and the root of every word in `words` (word, n), in which no word occurs twice.

    Returns word, form, root, n, n_near and form_n. `n_near` words are one letter away. The most frequent of them, of
    equally frequent ones the first in code-point order, is the word's form if it occurs `times` as often or more; else
    form and form_n are null. `root` is where the forms lead, the word itself if it has none. An empty table gives an
    empty result.
    """
    words = saved(words.select("word", "n"), "vocabulary")
    one, other = (F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n"))
                  for x, y in ("ab", "ba"))
    near = near_words(words, symbols).select(F.inline(F.array(one, other)))
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("_best"))
    frequent = -F.col("_best.less") >= times * F.col("n")
    formed = saved(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("_best.less")).alias("form_n")), "forms")
    return formed.join(roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

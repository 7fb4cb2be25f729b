"""Language identification by rank order: a text's most frequent n-grams against each language's profile.

An n-gram is one to three letters of a lower-case text, with a space for whatever parts words. The distance of a
text to a language adds up how far each of its n-grams is out of place in the language's ranking; an n-gram that
the language lacks counts as far as possible. The nearest language is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, of a language and of a text.
RANKS = 300
#: The language of a text without letters.
UNDETERMINED = "und"
#: N-grams a worker gathers before it adds them up.
GATHERED = 4_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """All n-grams of a text, each as one number of 21 bits per character; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letters = np.concatenate([[False], _letters()[codes], [False]])
    codes = np.where(letters, np.concatenate([[32], codes, [32]]), 32)
    codes = codes[letters | np.concatenate([[True], letters[:-1]])]  # one space between words
    if len(codes) < 3:
        return codes[:0]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.concatenate([codes[codes != 32], pairs, triples[codes[1:-1] != 32]])


def ranked(grams: np.ndarray) -> np.ndarray:
    """The most frequent distinct n-grams, ties by their number."""
    distinct, counts = np.unique(grams, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")][:RANKS]


def profiles(docs: DataFrame) -> DataFrame:
    """(lang, gram, place): the `RANKS` most frequent n-grams of each language over all labelled `docs`."""
    schema = "lang string, gram bigint, n bigint"

    def totals(gathered: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, grams in gathered.items():
            distinct, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(distinct)), pa.array(distinct), pa.array(counts)], names=["lang", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                gathered.setdefault(lang.as_py(), []).append(grams := ngrams(text.as_py()))
                size += len(grams)
                if size > GATHERED:
                    yield from totals(gathered)
                    gathered, size = {}, 0
        yield from totals(gathered)

    counts = (docs.select("lang", "text").dropna().mapInArrow(count, schema)
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("place", place).where(F.col("place") < RANKS).drop("n")


def identified(docs: DataFrame, known: DataFrame) -> DataFrame:
    """`docs` with lang_pred and score, 1 for the profile itself and 0 for no n-gram in common.

    `known` are profiles; it holds `RANKS` rows per language. Null texts and texts without letters are `und` with
    score 0, as are all texts if no language is known. Between equally near languages the first by name wins.
    """
    rows = known.collect()
    langs = sorted({row["lang"] for row in rows})
    grams = np.array(sorted({row["gram"] for row in rows}), np.int64)
    places = np.full((len(grams) + 1, len(langs)), RANKS)  # the last row stands for n-grams in no profile
    for row in rows:
        places[np.searchsorted(grams, row["gram"]), langs.index(row["lang"])] = row["place"]

    def judge(text: str | None) -> tuple[str, float]:
        own = ranked(ngrams(text or ""))
        if not len(own) or not langs:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        theirs = places[np.where(grams[at] == own, at, len(grams))]
        apart = np.where(theirs == RANKS, RANKS, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return langs[best], float(1 - apart[best] / (RANKS * len(own)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py()) for text in batch["text"]]
            pred, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pred, pa.string()), pa.array(score, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return docs.mapInArrow(predict, f"{kinds}, lang_pred string, score double")

"""From raw documents to training sequences: filter, keep one of near copies, mix the sources, pack.

Every stage takes (spark, docs, data_dir), works on all documents that the stage before it left, and returns them
with the same columns; the last returns the token ids of every piece of text and its place in a training sequence. `run` writes what
a stage returns as Parquet to the session's shared work folder and gives the next stage the stored table, so that a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm import language_id, mixing, ngram_join, quality, queries
from batchflow.llm.saved import saved
from batchflow.session import prepare, read_table

#: The least score of a text in one of the languages that the documents are labelled with. Prose scores over 0.4.
LEAST_LANGUAGE_SCORE = 0.3
#: Near copies share this percentage of their runs of so many words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judged(docs).where("kept").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the documents' own labels teach; text in none of them goes."""
    identified = language_id.identified(docs, language_id.profiles(docs))
    return identified.where(
        (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return ngram_join.one_of_each(docs, NEAR_WORDS, NEAR_PERCENT)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of the words."""
    return mixing.repeated(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece of the documents, with its place in a training sequence."""
    return queries.packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", known_language),
    ("n-gram Jaccard join", near_duplicates),
    ("mixing sources to target weights", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents` of a data folder."""
    docs = read_table(prepare(spark), data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

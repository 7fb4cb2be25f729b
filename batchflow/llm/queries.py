"""One job per operator, `(spark, data_dir) -> DataFrame`, over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm import (
    fill_in_middle, html_text, language_id, licenses, mixing, ngram_join, packing, quality, sharding, token_counts, warc)
from batchflow.llm.saved import saved
from batchflow.llm.words import words
from batchflow.session import prepare, read_table, run_dir

#: Tokens of a training window, and the id that ends a document.
WINDOW, END_ID = 4096, 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; one row per piece with its place and checksum."""
    return placed(token_pieces(read_table(prepare(spark), data_dir, "documents")).drop("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of `docs` with their token ids and their place in sequences of 4096 tokens."""
    # The ids join their places at the end, so that they are dealt out only once.
    pieces = saved(token_pieces(docs).withColumn("_piece", F.monotonically_increasing_id()), "token-pieces")
    return placed(pieces.drop("token_ids")).join(pieces.select("_piece", "token_ids"), "_piece").select(
        "doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")


def token_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), WINDOW, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def placed(pieces: DataFrame) -> DataFrame:
    return packing.pack(pieces, WINDOW, key=["doc_id", "start", "ids_crc32"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(prepare(spark), data_dir, "documents").select("doc_id", "text")
    return quality.judged(docs).drop("text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words", "n_ellipsis_lines", "n_bullet_lines")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and licence notices in the documents, by document, paragraph and line."""
    docs = read_table(prepare(spark), data_dir, "documents")
    return licenses.scanned(docs, licenses.known_licenses(spark))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training window."""
    docs = read_table(prepare(spark), data_dir, "documents")
    return token_counts.counted(docs, tokenizer_file("piece_bpe_32k.model"), WINDOW)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document, so that each source gets its target share."""
    docs = read_table(prepare(spark), data_dir, "documents")
    in_order = words(F.col("text"))
    sizes = docs.select("doc_id", "source", F.coalesce(F.size(in_order), F.lit(0)).alias("size"),
                        mixing.richness(in_order).alias("prior"))
    return mixing.mixed(sizes).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "prior", "rate", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the training."""
    docs = read_table(prepare(spark), data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = language_id.profiles(docs.where(~held_out))
    return language_id.identified(docs.select("doc_id", held_out.alias("held_out"), "text"), known).drop("text")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the smallest id that links between similar texts lead to."""
    return ngram_join.joined(read_table(prepare(spark), data_dir, "documents"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document arranged for fill-in-the-middle training, and of the text rebuilt from it."""
    return fill_in_middle.digests(read_table(prepare(spark), data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, its slot there, and its shard if there were nine."""
    docs = read_table(prepare(spark), data_dir, "documents")
    return sharding.sharded(docs, sharding.even_tree(8), sharding.even_tree(9)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(prepare(spark), data_dir, "pages").select("page_id", "url", "html")
    return html_text.main_texts(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to WARC archives, equal pages as revisits, and read back."""
    warc.register(prepare(spark))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    folder = run_dir(spark, "archive")
    warc.archived(pages, key="page_id").write.format("warc").mode("append").save(folder)
    archive = lambda columns: spark.read.format("warc").schema(columns).load(folder)
    page_id = lambda column: F.regexp_extract(column, r"^<urn:page_id:(-?\d+)>$", 1).cast("long")
    # The payloads of responses are read and digested again; of revisits, only the headers are read.
    responses = archive("record_id string, record_type string, payload binary").where("record_type = 'response'")
    revisits = archive("record_id string, record_type string, refers_to string, payload_digest string,"
                       " payload_length bigint").where("record_type = 'revisit'")
    return responses.select(
        page_id("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"),
    ).union(revisits.select(
        page_id("record_id"), "payload_length", F.regexp_replace("payload_digest", "^sha1:", ""), "record_type",
        page_id("refers_to")))

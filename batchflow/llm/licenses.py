"""Licence scan: canonical digests of whole texts looked up in a table of known licences.

A text and a known licence are the same if they agree once case, punctuation, copyright lines and equivalent
spellings are levelled. Documents rarely consist of a licence alone, so four kinds of unit are looked up, each
in full: the document, its passages of several paragraphs, its paragraphs and its lines. The lookup is a hash join
on SHA-256 digests. A passage is found by its paragraphs: all those of a known text, in order and side by side.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "license_texts"
#: Spellings that licence texts use for the same thing, as (pattern, common form), applied to lower-case text.
EQUIVALENT = [
    (r"licence", "license"),
    (r"sub-license", "sublicense"),
    (r"non-?infringement", "noninfringement"),
    (r"non-?commercial", "noncommercial"),
    (r"copyright (holder|owner)s?", "copyright holder"),
    (r"https?://", ""),
]
#: A line that only names whose work it is.
COPYRIGHT_LINE = r"(?m)^[ \t#*/;-]*(?:copyright|©|\(c\))[^\n]*(?:\d{4}|<year>|\[yyyy\])[^\n]*$|^[ \t#*/;-]*all rights reserved\.?[ \t]*$"


def levelled(text: Column) -> Column:
    """Lower-case text without copyright lines, punctuation and spelling variants; line ends stay."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for pattern, common in EQUIVALENT:
        text = F.regexp_replace(text, pattern, common)
    # White space at line ends goes too, so that blank lines part paragraphs.
    return F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), r" ?\n ?", "\n")


def digest(unit: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(unit, r"\s+", " ")), 256)


def digests(kind: str, units: Column) -> Column:
    """Array of (unit, digest, at, of) for an array of texts of one kind, without empty ones.

    `at` is the place among the `of` texts.
    """
    found = F.filter(F.transform(units, digest), lambda d: d != digest(F.lit("")))
    # A lambda's argument is computed once, however often it is mentioned.
    return F.transform(F.array(found), lambda all_: F.transform(all_, lambda d, i: F.struct(
        F.lit(kind).alias("unit"), d.alias("digest"), i.alias("at"), F.size(all_).alias("of"))))[0]


def paragraphs(text: Column) -> Column:
    return F.split(text, r"\n\n+")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The packaged licences as (license, text): full texts with and without their title, and usual notices.

    Long licences are often copied without what stands before and after their terms, so the terms count by themselves
    too. The text of a GNU licence doesn't tell whether later versions are allowed, and is named by its version alone.
    """
    rows = []
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8").strip()
        if path.stem == "notices":
            rows += [tuple(line.split(": ", 1)) for line in text.splitlines()]
        else:
            terms = re.search(r"^[^\n]*TERMS AND CONDITIONS[^\n]*\n(.*?)^ *END OF TERMS AND CONDITIONS", text, re.M | re.S)
            rows += [(path.stem, text), (path.stem, text.partition("\n")[2])] + ([(path.stem, terms[1])] if terms else [])
    return spark.createDataFrame(rows, "license string, text string")


def scanned(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences found in each document: doc_id, license, unit ('document', 'passage', 'paragraph' or 'line') and n_units.

    `known` holds (license, text), a curated list of at most some thousand rows. Null and empty texts, and texts
    of copyright lines alone, match nothing. Repeated documents are counted together under their doc_id. A passage
    is part of a longer document; one that several texts of a licence match, such as with and without title, counts once.
    """
    known = known.select("license", levelled(F.col("text")).alias("_text"))
    whole = known.select("license", digest(F.col("_text")).alias("digest"), F.lit(None).cast("string").alias("_passage"),
                         F.lit(0).alias("_part"), F.lit(1).alias("_parts")).distinct()
    parts = known.select("license", digests("", paragraphs(F.col("_text"))).alias("_all")).where(F.size("_all") > 1).select(
        "license", F.sha2(F.array_join("_all.digest", ""), 256).alias("_passage"), F.explode("_all").alias("_one")).select(
        "license", "_one.digest", "_passage", F.col("_one.at").alias("_part"), F.col("_one.of").alias("_parts")).distinct()
    units = (docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), levelled(F.col("text")).alias("_text"))
             .select("doc_id", "_row", F.explode(F.concat(
                 digests("document", F.array("_text")),
                 digests("paragraph", paragraphs(F.col("_text"))),
                 digests("line", F.split("_text", r"\n+")))).alias("_unit"))
             .select("doc_id", "_row", "_unit.*"))
    in_passage = F.col("_passage").isNotNull()
    found = units.join(F.broadcast(whole.union(parts)), "digest").where(
        ~in_passage | ((F.col("unit") == "paragraph") & (F.col("_parts") < F.col("of"))))
    # Paragraphs of one occurrence of a passage agree in where it starts.
    complete = found.groupBy(
        "doc_id", "license", F.when(in_passage, "passage").otherwise(F.col("unit")).alias("unit"), "_passage", "_parts",
        F.when(in_passage, F.col("_row")).alias("_row"), F.when(in_passage, F.col("at") - F.col("_part")).alias("_start"),
    ).agg(F.count("*").alias("_n")).where(~in_passage | (F.col("_n") == F.col("_parts")))
    return (complete.groupBy("doc_id", "license", "unit", "_passage")
            .agg(F.sum(F.when(in_passage, 1).otherwise(F.col("_n"))).alias("_n"))
            .groupBy("doc_id", "license", "unit").agg(F.max("_n").alias("n_units")))

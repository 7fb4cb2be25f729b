"""Party ids that belong to one person, found by the identifiers they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An identifier held by more parties than this stands for an unknown one.
MOST_HOLDERS = 10
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shared_identifiers(identifiers: DataFrame, most: int = MOST_HOLDERS) -> DataFrame:
    """Pairs (a, b) of a party and the smallest one with an equal identifier, a > b.

    Values compare without case and spaces, those other than e-mail addresses also without - . / ( and ).
    """
    value = F.when(F.col("ident_type") == "EMAIL", F.translate("ident_value", _CAPITALS + " ", _CAPITALS.lower())).otherwise(
        F.translate("ident_value", _CAPITALS + " -./()", _CAPITALS.lower()))
    held = identifiers.select("pty_id", "ident_type", value.alias("_value")).where("_value <> '' and pty_id is not null").distinct()
    # Counted before anything is paired, so that a stand-in under millions of parties is a number and no more.
    holders = held.groupBy("ident_type", "_value").agg(F.count("*").alias("_holders"), F.min("pty_id").alias("b")).where(
        F.col("_holders").between(2, most))
    return held.join(holders, ["ident_type", "_value"]).where("pty_id > b").select(F.col("pty_id").alias("a"), "b").distinct()


def smallest_reachable(pairs: DataFrame, folder: str) -> DataFrame:
    """(a, b) for every a that is not the smallest id of its group; b is that smallest id.

    In turn, larger neighbours and then smaller ones are tied to the smallest neighbour, until nothing changes. A chain
    of n ids takes in the order of log n rounds. Each is written to `folder`, so that a lost executor costs one round.
    """
    spark = pairs.sparkSession

    def stored(df: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{number:04d}")
        kept = spark.read.parquet(f"{folder}/{number:04d}")
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    number = 0
    found, state = stored(pairs, number)
    while True:
        both = found.union(found.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "_least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("_least"))
        smaller = larger.join(least, "a").where("b > _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        number, before = number + 1, state
        found, state = stored(smaller.union(least).distinct(), number)
        if state == before:
            return found


def persons(identifiers: DataFrame, parties: DataFrame, folder: str) -> DataFrame:
    """Every pty_id of both tables with person_id, the smallest id of the same person, and that person's number of ids."""
    smallest = smallest_reachable(shared_identifiers(identifiers), folder)
    ids = identifiers.select("pty_id").union(parties.select("pty_id")).where("pty_id is not null").distinct()
    named = ids.join(smallest, ids["pty_id"] == smallest["a"], "left").select("pty_id", F.coalesce("b", "pty_id").alias("person_id"))
    sizes = named.groupBy("person_id").agg(F.count("*").alias("parties"))
    return named.join(sizes, "person_id").select("pty_id", "person_id", "parties")

"""Documents placed on shards by a weighted hash tree of regions, racks and shards.

Every document draws a number for every shard, an exponential one whose rate is the shard's weight. The draw of a rack
is the least of its shards', that of a region the least of its racks', and a document goes down the tree to the least
draw on each level. The least of several such draws is again exponential, with their weights added up, so that every
node gets its share by weight. Since the draws of a subtree come from its own shards alone, a changed weight moves
documents only into or out of the subtrees it lies in, and a new shard takes documents only into itself: with draws of
their own, regions and racks would send part of what a new shard attracts to its old neighbours.
"""

from __future__ import annotations

from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.llm.packing import numbered
from batchflow.llm.saved import saved


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """So many shards of equal weight, filling one rack of `per_rack` after the other and regions of `racks` racks."""
    return [Shard(shard // (per_rack * racks), shard // per_rack, shard) for shard in range(shards)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key. It depends on the key, the shards' numbers and their weights only; null is a key as well."""

    def draw(shard: Shard) -> Column:
        # 53 bits of a hash as a number between 0 and 1, both excluded.
        even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard.shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(even) / F.lit(float(shard.weight))).alias("draw"), F.lit(shard.shard).alias("shard"))

    def least(draws: list[Column]) -> Column:
        return F.least(*draws) if len(draws) > 1 else draws[0]

    used = sorted(shard for shard in tree if shard.weight > 0)
    regions = [
        least([least([draw(shard) for shard in rack]) for _, rack in groupby(region, attrgetter("rack"))])
        for _, region in groupby(used, attrgetter("region"))]
    return least(regions)["shard"]


def sharded(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """Every document's doc_id with its shard and its slot there, numbered without gaps from 0.

    Returns doc_id, size (UTF-8 bytes of the text and one more; null counts as empty), text_crc32, shard, slot and, if a
    `grown` tree is given, grown_shard, the shard it would have there. The order of the slots depends on the documents
    only; rows that repeat get a slot each. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        *([shard_of(F.col("doc_id"), grown).alias("grown_shard")] if grown else []))
    placed = saved(placed, "shards")
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return numbered(placed, "shard", order, placed.count()).withColumnRenamed("_rank", "slot")

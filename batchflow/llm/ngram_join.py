"""Joining texts by the Jaccard similarity of their word n-grams, by T-occurrence search.

A text is a set of shingles, and an inverted list holds the texts that contain a shingle. Two texts are linked if
they meet in enough lists. The search goes in steps, each exact:

1. Equal sets are one text. Only the rarest shingles of a text are looked up, as many as two linked texts can't
   both lack (`prefix`); lists of one text are dropped.
2. The texts of a list are compared. Sizes and parity bits, which bound the difference of two sets from below,
   rule out most pairs; the others are searched by `divide_skip`: a text's short lists are merged, its long ones
   probed for what the merge has found.
3. At first each text is searched for one partner per list only, among some that a hash deals together. The links
   found form components, and then only texts of different components are compared. A group of thousands of copies is
   thus done by a few comparisons per text.

Any order of the shingles that is the same for all texts gives the same links, so that rarity may be estimated.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchflow.llm.components import components
from batchflow.llm.saved import saved
from batchflow.llm.shingles import mixed, shingle_set

#: Words of a shingle, and the least similarity of linked texts in percent.
SIZE, PERCENT = 4, 85
#: The most frequent shingles whose frequency is known to all workers: 16 bytes each, whatever the input.
COMMON = 1_000_000
#: Counts that are told apart when the most frequent shingles are chosen.
COUNT_STEPS = 10_000
#: Shingles a worker gathers before it counts them.
GATHERED = 4_000_000
#: 64-bit words of parity that every text has at least, and texts of a list or of a search that are compared at once.
PARITY_WORDS, BLOCK = 8, 256


def prefix_length(n: int, percent: int) -> int:
    """Two linked texts share one of so many first shingles, in any common order, of a text of `n` shingles."""
    return n - -(-percent * n // 100) + 1


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles in most texts, sorted, and how many texts each is in, about."""

    def repeated(gathered: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *gathered]), return_counts=True)
        often = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often])], names=["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0
        for batch in batches:
            for text in batch["text"]:
                gathered.append(shingle_set(text.as_py() or "", size))
                held += len(gathered[-1])
                if held > GATHERED:
                    yield repeated(gathered)
                    gathered, held = [], 0
        yield repeated(gathered)

    found = saved(docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")),
                  "shingle-counts")
    # The least count that few enough shingles reach. Above the highest step all are equally common for the join.
    step = F.least("n", F.lit(COUNT_STEPS))
    least, held = COUNT_STEPS + 1, 0
    for row in found.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > COMMON:
            break
        least = row["step"]
    rows = found.where(F.col("n") >= least).toArrow()
    grams, counts = rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], counts[order]


def parity(shingles: np.ndarray, words: int) -> np.ndarray:
    """Bits that tell whether a set has an odd number of shingles in each of equal parts of a hash's range.

    Every shingle that only one of two sets has changes one bit, so that the bits in which two sets differ are
    never more than the shingles in which they do.
    """
    part = (mixed(shingles) & np.uint64(64 * words - 1)).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=64 * words) & 1).astype(np.uint8)).view(np.int64)


def parity_words(n: int) -> int:
    """A power of two that gives a set of `n` shingles two bits for each, or more."""
    return max(PARITY_WORDS, 1 << (2 * n // 64).bit_length())


def set_id(shingles: np.ndarray) -> int:
    """A number by which equal sets, and for all that matters only they, are known."""
    total = mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mixed(np.array([total])).view(np.int64)[0])


def text_sets(docs: DataFrame, common: Broadcast, size: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_id (equal for equal sets), parity, its short form and prefix of every text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = common.value
        for batch in batches:
            sizes, ids, bits, brief, prefixes = [], [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py() or "", size)
                n = len(shingles)
                frequency = np.zeros(n, np.int64)
                if len(grams) and n:
                    at = np.minimum(np.searchsorted(grams, shingles), len(grams) - 1)
                    frequency = np.where(grams[at] == shingles, counts[at], 0)
                rarest = np.lexsort((shingles, frequency))[: prefix_length(n, percent)] if n else []
                sizes.append(n)
                ids.append(set_id(shingles))
                bits.append(parity(shingles, parity_words(n)))
                brief.append(parity(shingles, PARITY_WORDS))
                prefixes.append(shingles[rarest].view(np.int64) if n else shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 *(pa.array(column, pa.list_(pa.int64())) for column in (bits, brief, prefixes))],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "parity", "brief", "prefix"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe, "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint,"
                  " parity array<bigint>, brief array<bigint>, prefix array<bigint>")


def _xor(x: Column, y: Column) -> Column:
    return F.zip_with(x, y, lambda a, b: a.bitwiseXOR(b))


def may_link(n: Column, other_n: Column, bits: Column, other_bits: Column, percent: int) -> Column:
    """Whether sizes and parity bits of two sets allow a link."""
    # A set just above a power of two has twice the words of one just below; its halves add up to as many.
    words = F.least(F.size(bits), F.size(other_bits))
    x, y = (F.when(F.size(b) == 2 * words, _xor(F.slice(b, F.lit(1), words), F.slice(b, words + 1, words))).otherwise(b)
            for b in (bits, other_bits))
    differing = F.aggregate(_xor(x, y), F.lit(0), lambda total, word: total + F.bit_count(word))
    # |x - y| = |x| + |y| - 2 overlap, and a link needs overlap * (100 + percent) >= percent * (|x| + |y|).
    return ((100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & (
        (F.greatest(F.size(bits), F.size(other_bits)) > 2 * words)
        | (differing * (100 + percent) <= (100 - percent) * (n + other_n))))


def divide_skip(lists: Iterable[np.ndarray], least: int) -> dict[int, int]:
    """Numbers that are in `least` or more of the sorted `lists`, with how many lists hold each.

    The longest lists are set aside, fewer than `least` of them: what is in enough lists is in some short one.
    The short lists are merged by a heap; what occurs often enough there is looked up in the long ones.
    """
    ordered = sorted(lists, key=len)
    longest = len(ordered[-1]) if ordered else 0
    # Probing costs a logarithm per list, merging costs every entry; this many long lists balance the two.
    aside = min(least - 1, int(least / (0.1 * np.log2(longest + 1) + 1)), len(ordered))
    short, long = ordered[: len(ordered) - aside], ordered[len(ordered) - aside :]
    found = {}
    for number, hits in groupby(heapq.merge(*(entries.tolist() for entries in short))):
        count = sum(1 for _ in hits)
        if count + len(long) >= least and count >= least - len(long):
            for entries in long:
                at = entries.searchsorted(number)
                count += at < len(entries) and entries[at] == number
            if count >= least:
                found[number] = int(count)
    return found


def linked_with(query: np.ndarray, others: list[np.ndarray], percent: int) -> list[int]:
    """Positions of the sets among `others` that are linked with `query`."""
    shingles = np.concatenate(others)
    owners = np.repeat(np.arange(len(others)), [len(other) for other in others])
    order = np.lexsort((owners, shingles))
    shingles, owners = shingles[order], owners[order]
    first, last = shingles.searchsorted(query), shingles.searchsorted(query, "right")
    lists = [owners[a:b] for a, b in zip(first.tolist(), last.tolist()) if a < b]
    overlaps = divide_skip(lists, -(-percent * len(query) // 100))
    return [k for k, both in overlaps.items() if 100 * both >= percent * (len(query) + len(others[k]) - both)]


def searched(pairs: DataFrame, apart: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The linked ones among `pairs` (a, b) of sets, by a search of each `a` among its partners.

    The sets are made anew from the texts of `docs` that `apart` names for them.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py() or "", size) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_id, sets), pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())],
                names=["b", "shingles"])

    # A partner's block is fixed by its id; the query goes to each of its blocks.
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("_blocks"))
    members = pairs.join(blocks, "a").select("a", F.pmod(F.xxhash64("b"), F.col("_blocks")).alias("_block"), "b")
    wanted = saved(members.union(members.select("a", "_block", F.col("a").alias("b")).distinct()), "wanted")
    ids = saved(apart.join(wanted.select(F.col("b").alias("set_id")).distinct(), "set_id", "left_semi").select("id"), "ids")
    texts = docs.select("doc_id", "text").join(ids, docs["doc_id"] == ids["id"], "left_semi").select("text")
    sets = saved(texts.mapInArrow(shingle, "b bigint, shingles binary"), "sets")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (a, _), block in groupby(rows, itemgetter(0, 1)):
            block = {b: np.frombuffer(shingles, np.uint64) for _, _, b, shingles in block}
            query = block.pop(a)
            found = linked_with(query, list(block.values()), percent) if block else []
            ids = list(block)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a] * len(found), pa.int64()), pa.array([ids[k] for k in found], pa.int64())], names=["a", "b"])

    return (wanted.join(sets, "b").select("a", "_block", "b", "shingles")
            .repartition("a", "_block").sortWithinPartitions("a", "_block").mapInArrow(search, "a bigint, b bigint"))


def possible_pairs(postings: DataFrame, members: DataFrame, percent: int, one_each: bool) -> DataFrame:
    """Pairs (a, b) of sets in one list that are in different components and that sizes and brief parity allow.

    With `one_each`, a set is paired with only the first of those before it in its block of a list: at most one pair
    for every entry of a list. Without, all sets of a list are compared.

    A long list is cut into blocks, and each pair of blocks is compared in one task. Lists with the same `leader`, the
    smallest set in them, are mostly those of one group of copies. They are cut alike and compared in the same tasks, so
    that a pair which meets in many lists is returned once.
    """
    names = ("leader", "low", "high", "gram")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, place, seen = None, None, set()

        def fresh(batch: pa.RecordBatch, cell: np.ndarray) -> pa.RecordBatch:
            """Pairs of `batch` but those already found between the same two blocks, of which there are few."""
            nonlocal place, seen
            found = set(pairs(batch, cell))
            new = found - seen
            if batch.num_rows:
                first, last = tuple(cell[:3, 0]), tuple(cell[:3, -1])
                seen = seen | new if first == last == place else new
                place = last
            a, b = zip(*new) if new else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            batch = pa.concat_batches([rest, batch]) if rest is not None else batch
            cell = np.stack([batch[name].to_numpy() for name in names])
            # The last cell may go on in the next batch.
            last = int(np.flatnonzero((cell != cell[:, -1:]).any(axis=0)).max(initial=-1)) + 1 if batch.num_rows else 0
            rest = batch.slice(last)
            yield fresh(batch.slice(0, last), cell[:, :last])
        if rest is not None:
            yield fresh(rest, np.stack([rest[name].to_numpy() for name in names]))

    def pairs(batch: pa.RecordBatch, cell: np.ndarray) -> Iterator[tuple[int, int]]:
        ids, n, component = (batch[name].to_numpy() for name in ("set_id", "n", "component"))
        bits = batch["brief"].flatten().to_numpy().view(np.uint64).reshape(len(ids), PARITY_WORDS)
        found = [np.zeros((2, 0), np.int64)]
        one = np.arange(len(ids))
        for apart in range(1, len(ids)):
            one = one[: np.searchsorted(one, len(ids) - apart)]
            one = one[(cell[:, one] == cell[:, one + apart]).all(axis=0)]
            if not len(one):
                break
            two = one + apart
            low, high = np.minimum(n[one], n[two]), np.maximum(n[one], n[two])
            close = (component[one] != component[two]) & (100 * low >= percent * high)
            a, b = one[close], two[close]
            differing = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
            close = differing * (100 + percent) <= (100 - percent) * (n[a] + n[b])
            found.append(np.stack([a[close], b[close]]))
        one, two = np.concatenate(found, axis=1)
        if one_each:
            order = np.lexsort((one, two))
            two, first = np.unique(two[order], return_index=True)
            one = one[order][first]
        a, b = ids[one], ids[two]
        return zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist())

    # Only what is left of the lists takes the sets' parity bits along.
    placed = postings.join(members.select("set_id", "component"), "set_id")
    lists = placed.groupBy("leader", "gram").agg(
        F.count("*").alias("_n"), F.min("component").alias("_least"), F.max("component").alias("_most"))
    lists = saved(lists.where("_least < _most").select("leader", "gram", "_n"), "lists")
    blocks = lists.groupBy("leader").agg(F.ceil(F.max("_n") / BLOCK).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("_blocks")).cast("int")
    other = F.col("_own") if one_each else F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    cells = (postings.join(lists.join(blocks, "leader").select("gram", "_blocks"), "gram").join(members, "set_id")
             .withColumn("_own", own).withColumn("_other", other)
             .select("leader", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"), "gram",
                     "set_id", "n", "component", "brief"))
    return (cells.repartition("leader", "low", "high").sortWithinPartitions(*names, "set_id")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def grouped(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """doc_id, text_hash, n_shingles and `group_id` of every text in `docs`: texts that links hold together share a group_id.

    Texts without words and rows without a doc_id have no group.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))
    sets = saved(text_sets(docs, common, size, percent), "text-sets")
    named = sets.where("n_shingles > 0 and doc_id is not null")
    apart = saved(named.groupBy("set_id").agg(
        F.min("doc_id").alias("id"), *(F.first(name).alias(name) for name in ("n_shingles", "parity", "brief")))
        .withColumnRenamed("n_shingles", "n"), "apart")

    postings = named.select(F.explode("prefix").alias("gram"), "set_id")
    lists = postings.groupBy("gram").agg(F.min("set_id").alias("_first"), F.max("set_id").alias("_last"))
    lists = saved(lists.where("_first < _last").select("gram", F.col("_first").alias("leader")), "lists")
    postings = saved(postings.join(lists, "gram").distinct(), "postings")

    def allowed(pairs: DataFrame) -> DataFrame:
        one, two = (apart.select(F.col("set_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("parity").alias(f"{x}_bits"))
                    for x in "ab")
        return saved(pairs.join(one, "a").join(two, "b").where(
            may_link(F.col("a_n"), F.col("b_n"), F.col("a_bits"), F.col("b_bits"), percent)).select("a", "b"), "allowed")

    known = apart.select(F.col("set_id").alias("node"), F.col("set_id").alias("component"))
    links = None
    for one_each in (True, False):
        members = saved(apart.join(known, apart["set_id"] == known["node"], "left").select(
            "set_id", "n", "brief", F.coalesce("component", "set_id").alias("component")), "members")
        pairs = possible_pairs(postings, members, percent, one_each)
        found = saved(searched(allowed(pairs), apart, docs, size, percent), "links")
        links = links.union(found) if links else found
        known = components(links)

    known = known.withColumnRenamed("node", "set_id")
    placed = named.join(known, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_id").alias("group_id"))
    return saved(placed.union(sets.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "text_hash", "n_shingles", F.lit(None).cast("long"))), "groups")


def joined(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, of every text in `docs`.

    Two texts are linked if their sets of `size`-word shingles have a Jaccard similarity of `percent` or more.
    Shorter texts are one shingle; null texts and texts without words have none and are linked with nothing.
    Rows that repeat a doc_id stay; texts without a doc_id are linked with nothing and have no component.
    An empty table gives an empty result.
    """
    placed = grouped(docs, size, percent)
    smallest = saved(placed.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id")), "smallest")
    alone = placed.where("group_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.join(smallest, "group_id").select("doc_id", "n_shingles", "component_id").union(alone)


def one_of_each(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """`docs` with one document of each group that links hold together: that with the smallest doc_id.

    If several texts of a group have that doc_id, one of them stays, and one of rows that repeat it with the same text.
    Texts without words and rows without a doc_id are in no group and all stay.
    """
    placed = grouped(docs, size, percent)
    kept = placed.where("group_id is not null").groupBy("group_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("_of"))
    alone = placed.where("group_id is null").select(F.col("doc_id").alias("_of_id"), F.col("text_hash").alias("_of_text"))
    own = docs.withColumn("_id", F.col("doc_id").cast("long")).withColumn("_hash", F.xxhash64("text"))
    same = F.col("_id").eqNullSafe(F.col("_of_id")) & (F.col("_hash") == F.col("_of_text"))
    named = own.join(kept.select("_of.*").toDF("_of_id", "_of_text"), same, "left_semi")
    turn = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy(F.xxhash64(*docs.columns)))
    others = own.join(alone, same, "left_semi")
    return named.withColumn("_turn", turn).where("_turn = 1").drop("_turn").union(others).drop("_id", "_hash")

"""Mixing sources to target token weights by entropy balancing.

Each document gets a rate, how often the mix takes it. Among all rates that give every source its target number
of words, the mix wants those nearest to the documents' prior rates in relative entropy. The convex dual has one
multiplier per source, and its solution tilts the priors exponentially: rate = min(2, prior * exp(multiplier)).
The prior of a text is how rich its wording is, so that a source gives less of its repetitive texts.
Newton steps, each one aggregation over sums by source and prior, solve for all sources at once. Rates are then
rounded into whole copies, in an order fixed by the documents' ids, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchflow.llm.saved import saved
from batchflow.llm.words import SPACES, words

#: Weights of the sources in code-point order, repeating, and the size of the mix as a multiple of all words.
WEIGHTS, SHARE = (3, 1, 2), 1.5
#: The most copies of a document.
MOST = 2.0
#: The prior rate of a text that only repeats one word.
LEAST_PRIOR = 0.1
#: Newton steps at most, and the relative error at which a source counts as solved.
STEPS, PRECISION = 60, 1e-9
#: Ranges of each half of the rounding order whose sizes are added up apart, so that no task orders a whole source.
RANGES = 4096


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) for every source: `share` of all words, by weight.

    No target is above `MOST` times its source's size; the excess goes to the others by weight until none is.
    That is a common level times the weight, cut off at each source's bound. The bound over the weight orders
    the sources by when they are cut off, and the level is where those before take their bounds. These windows
    run over one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[(place % len(weights)).cast("int")]
    sources = by_source.withColumn("_weight", weight.cast("double")).withColumn("_bound", F.col("source_size") * MOST)

    order = Window.orderBy(F.col("_bound") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_bound").over(before), F.lit(0.0))) / F.sum(
        "_weight").over(onward)
    leveled = sources.withColumn("_level", level)
    # Cutting off too few sources or too many both gives a lower level.
    target = F.least("_bound", F.max("_level").over(everything) * F.col("_weight"))
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def richness(in_order: Column) -> Column:
    """A text's prior rate from its words: the logarithm of the distinct ones over that of all, in hundredths.

    This hardly depends on a text's length. Steps of a hundredth keep the sums that a Newton step adds up few.
    """
    n = F.size(in_order)
    share = F.log(F.size(F.array_distinct(in_order)).cast("double")) / F.log(n.cast("double"))
    return F.when(n > 1, F.greatest(F.round(share, 2), F.lit(LEAST_PRIOR))).otherwise(1.0)


def _rate(multiplier: Column) -> Column:
    return F.least(F.lit(MOST), F.col("prior") * F.exp(multiplier))


def solved_multipliers(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """`targets` with each source's multiplier, by Newton steps on the dual, kept inside a bracket."""
    cells = saved(sizes.where("size > 0").groupBy("source", "prior").agg(F.sum("size").alias("_words")), "mix-cells")
    extremes = cells.groupBy(F.col("source").alias("_source")).agg(F.min("prior").alias("_least"))
    # From `highest` on, all documents of a source are at their bound. A source that needs them all starts there.
    highest = F.log(F.lit(MOST)) - F.log(F.coalesce("_least", F.lit(1.0)))
    start = F.when(F.col("target") >= (1 - PRECISION) * MOST * F.col("source_size"), highest).otherwise(
        F.log(F.greatest(F.try_divide("target", "source_size"), F.lit(1e-12))))
    state = targets.join(extremes, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", start.alias("multiplier"), F.lit(-40.0).alias("_low"), highest.alias("_high"))
    for _ in range(STEPS):
        tilted = cells.withColumnRenamed("source", "_source").join(state, F.col("source").eqNullSafe(F.col("_source")))
        free = F.col("prior") * F.exp("multiplier") < MOST
        sums = tilted.groupBy("_source").agg(
            F.sum(F.col("_words") * _rate(F.col("multiplier"))).alias("_taken"),
            F.sum(F.when(free, F.col("_words") * _rate(F.col("multiplier"))).otherwise(0.0)).alias("_slope"))
        error = F.coalesce(F.col("_taken") - F.col("target"), F.lit(0.0))
        low = F.when(error < 0, F.col("multiplier")).otherwise(F.col("_low"))
        high = F.when(error > 0, F.col("multiplier")).otherwise(F.col("_high"))
        newton = F.col("multiplier") - F.try_divide(error, F.col("_slope"))
        inside = newton.between(low, high)
        open_ = F.abs(error) > PRECISION * F.greatest(F.col("target"), F.lit(1.0))
        state = saved(state.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target",
            F.when(~open_, F.col("multiplier")).when(inside, newton).otherwise((low + high) / 2).alias("multiplier"),
            low.alias("_low"), high.alias("_high"), open_.alias("_open")), "mix-step")
        if state.where("_open").isEmpty():
            break
    return state.select("source", "source_size", "target", "multiplier")


def _places(rate: Column) -> tuple[Column, Column]:
    """A document's place in the order in which a source takes one more copy, and the range of that place.

    Ordered by draw over chance, a document is among those taken with about its chance, as the need runs out near 1.
    Documents from 2 up, and after them those without a chance, follow by their draw alone, which spreads them evenly.
    """
    chance = F.greatest(rate - F.floor(rate + 1e-6), F.lit(0.0))
    draw = (F.xxhash64("doc_id", F.lit("mix")) / F.lit(2.0**64)) + 0.5
    turn = F.when(chance > 0, F.when(draw / chance < 2, draw / chance).otherwise(draw + 2)).otherwise(draw + 3)
    return turn, F.floor(turn * (RANGES // 2)).cast("int")


def mixed(docs: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How many words the mix takes of each document (doc_id, source, size and, if given, its `prior` rate).

    Adds source_size, target and rate (solved), copies (whole copies taken) and taken (words, repeats counted).
    Each source's taken words equal its target, rounded: the last document that a source needs is taken in
    part, its first words only. Documents without words are never taken; null is a source of its own.
    """
    docs = docs.drop("source_size", "target", "rate", "copies", "taken")
    if "prior" not in docs.columns:
        docs = docs.withColumn("prior", F.lit(1.0))
    docs = saved(docs.withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0))), "mix-sizes")
    # One row per source: small beside the documents, and joined as Spark sees fit by its size.
    solved = solved_multipliers(docs, source_targets(docs, share, weights)).withColumnRenamed("source", "_source")
    rates = docs.join(solved, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
        "rate", _rate(F.col("multiplier")))
    turn, range_ = _places(F.col("rate"))
    rates = rates.withColumn("_sure", F.floor(F.col("rate") + 1e-6).cast("long")).withColumn("_turn", turn).withColumn(
        "_range", range_)

    by_range = rates.groupBy("_source", "target", "_range").agg(
        F.sum("size").alias("_words"), F.sum(F.col("_sure") * F.col("size")).alias("_sure_words"))
    source = Window.partitionBy("_source")
    earlier = source.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    need = F.round("target").cast("long") - F.sum("_sure_words").over(source)
    # The one range of each source in which its need runs out; a source without one takes all its ranges.
    last = saved(by_range.select(
        F.col("_source").alias("_s"), F.col("_range").alias("_last"), "_words",
        (F.greatest(need, F.lit(0)) - F.coalesce(F.sum("_words").over(earlier), F.lit(0))).alias("_needed"),
    ).where((F.col("_needed") >= 0) & (F.col("_needed") < F.col("_words"))).drop("_words"), "mix-last")
    rates = rates.join(last, F.col("_source").eqNullSafe(F.col("_s")), "left")
    # Only that range is put in order. The ranges before it are taken whole, those after it not at all.
    within = Window.partitionBy("_source").orderBy("_turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    here = F.coalesce(F.col("_range") == F.col("_last"), F.lit(False))
    ordered = rates.where(here).withColumn("_left", F.col("_needed") - F.coalesce(F.sum("size").over(within), F.lit(0)))
    others = rates.where(~here).withColumn(
        "_left", F.when(F.col("_range") > F.col("_last"), F.lit(0)).otherwise(F.col("size")).cast("long"))
    extra = F.when(F.col("_sure") < MOST, F.greatest(F.lit(0), F.least("size", "_left"))).otherwise(0)
    return (ordered.union(others)
            .withColumn("_extra", extra)
            .withColumn("copies", F.col("_sure") + ((F.col("_extra") == F.col("size")) & (F.col("size") > 0)).cast("long"))
            .withColumn("taken", F.col("_sure") * F.col("size") + F.col("_extra"))
            .select(*docs.columns, "source_size", "target", "rate", "copies", "taken"))


def first_words(text: Column, n: Column) -> Column:
    """The first `n` words of a text with the white space between them."""
    spaced = F.split(F.regexp_replace(text, rf"^[{SPACES}]+", ""), rf"(?<=[{SPACES}])(?=[^{SPACES}])")
    return F.array_join(F.slice(spaced, F.lit(1), n.cast("int")), "")


def repeated(docs: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """`docs` (doc_id, source, text and any others) with every row as often as the mix takes it.

    Of the document that a source needs only in part, one more copy has only the first words, as many as are needed.
    Rows that agree in doc_id and source are taken alike, such a part in proportion to their words; a row without a
    doc_id is known by its text. Documents without words go.
    """
    known = docs.where(F.translate("text", SPACES, "") != "").select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("_key"), "*")
    size = F.size(words(F.col("text"))).cast("long")
    mix = mixed(known.groupBy(F.col("_key").alias("doc_id"), "source").agg(
        F.sum(size).alias("size"), F.min(richness(words(F.col("text")))).alias("prior")), share, weights)
    times = mix.select(
        F.col("doc_id").alias("_of"), F.col("source").alias("_from"), F.col("copies").alias("_times"),
        F.col("size").alias("_size"), (F.col("taken") - F.col("copies") * F.col("size")).alias("_rest")).where("taken > 0")
    here = (F.col("_key") == F.col("_of")) & F.col("source").eqNullSafe(F.col("_from"))
    part = F.when(F.col("_rest") > 0, F.floor(F.col("_rest") * size / F.col("_size"))).otherwise(0)
    # Copy 0 is the part.
    first = F.when(F.col("_part") > 0, F.lit(0)).otherwise(F.lit(1)).cast("long")
    text = F.when(F.col("_copy") == 0, first_words(known["text"], F.col("_part"))).otherwise(known["text"]).alias("text")
    return (known.join(times, here).withColumn("_part", part).where("_times > 0 or _part > 0")
            .withColumn("_copy", F.explode(F.sequence(first, F.col("_times"))))
            .select(*(text if name == "text" else known[name] for name in docs.columns)))

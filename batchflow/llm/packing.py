"""Packing of token sequences: whole documents combined into windows of a fixed length with little padding.

The plan comes from the histogram of piece lengths alone. Long pieces are rounded up to one of `UNITS` steps of the
window; every combination of at most `DEPTH` steps that fills the window is a candidate, and non-negative least
squares finds how often each must be used to use up the histogram. Rounded down, these counts are a feasible
plan; what is left over is packed greedily, largest first. Short pieces, for which rounding would waste much, keep
their exact length and fill what room is left. Histogram and plan have a bounded number of lengths, so their size
doesn't depend on the number of documents; placing the pieces is a join with the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchflow.llm.saved import saved
from batchflow.llm.tokenizing import text_encoder

#: Steps into which a window is divided, and the most pieces of a combination solved for.
UNITS, DEPTH = 256, 3
#: Pieces of fewer steps than this keep their exact length.
EXACT = 16
#: Pieces of one length step that are numbered in one task.
PIECES_PER_SALT = 200_000


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int, end_id: int) -> DataFrame:
    """Token ids of every document, cut into pieces of at most `window` ids.

    A document's ids are those of its whole text (null counts as empty) followed by `end_id`; each id lies in
    exactly one piece and all pieces but the last are full. Returns doc_id, start, length, doc_tokens and
    token_ids (little-endian unsigned 32-bit integers).
    """
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(*(column.to_pylist() for column in batch.slice(at, 500).columns)):
                    ids = encoder.encode(text or "") + end
                    for start in range(0, len(ids), 4 * window):
                        piece = ids[start : start + 4 * window]
                        rows.append((doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                    names=["doc_id", "start", "length", "doc_tokens", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


@dataclass
class Combination:
    """How many pieces of each length share a window, and in how many windows they do."""

    pieces: dict[int, int]
    windows: int


def shallow_combinations(units: int, depth: int) -> list[tuple[int, ...]]:
    """Every way to fill `units` with at most `depth` steps, largest first."""
    found = []

    def extend(steps: tuple[int, ...], left: int, most: int) -> None:
        if left == 0:
            found.append(steps)
        elif len(steps) < depth:
            # The steps still allowed must be able to fill what is left.
            for step in range(min(left, most), -(-left // (depth - len(steps))) - 1, -1):
                extend((*steps, step), left - step, step)

    extend((), units, units)
    return found


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2_000) -> np.ndarray:
    """x >= 0 minimising |a x - b|, by the active-set method on the normal equations."""
    gram, target = a.T @ a, a.T @ b
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gradient = np.where(active, -np.inf, target - gram @ x)
        best = int(gradient.argmax())
        if gradient[best] <= 1e-7 * max(1.0, abs(target).max()):
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            solved = np.linalg.lstsq(gram[np.ix_(columns, columns)], target[columns], rcond=None)[0]
            if (solved > 1e-9).all():
                x[:] = 0
                x[columns] = solved
                break
            low = solved <= 1e-9
            step = (x[columns][low] / np.maximum(x[columns][low] - solved[low], 1e-300)).min()
            x[columns] += step * (solved - x[columns])
            gone = columns[low & (x[columns] <= 1e-9)]
            x[gone], active[gone] = 0, False
            if not len(gone):
                active[columns[low]] = False
    return x


def packing_plan(histogram: dict[int, int], window: int, step: int = 1, depth: int = DEPTH) -> list[Combination]:
    """Combinations that use every piece of `histogram` (pieces by length, at most `window`) exactly once.

    Lengths that are multiples of `step` are solved for; whatever is left is packed greedily.
    """
    left, plan = {length: count for length, count in histogram.items() if count}, []

    def use(pieces: dict[int, int], windows: int) -> None:
        windows = min(windows, *(left.get(length, 0) // each for length, each in pieces.items()))
        if windows > 0:
            plan.append(Combination(pieces, windows))
            for length, each in pieces.items():
                left[length] -= windows * each
                if not left[length]:
                    del left[length]

    use({window: 1}, left.get(window, 0))
    units = window // step
    counts = np.array([left.get(unit * step, 0) for unit in range(1, units + 1)])
    # Only combinations of lengths that occur can be used.
    shallow = [steps for steps in shallow_combinations(units, depth) if all(counts[unit - 1] for unit in steps)]
    if shallow:
        matrix = np.zeros((units, len(shallow)))
        for column, steps in enumerate(shallow):
            np.add.at(matrix[:, column], np.array(steps) - 1, 1)
        repeats = non_negative_least_squares(matrix, counts.astype(float))
        for column in np.argsort(-repeats, kind="stable"):
            use({unit * step: shallow[column].count(unit) for unit in shallow[column]}, int(repeats[column] + 1e-6))
    while left:
        pieces, room = {}, window
        for length in sorted(left, reverse=True):
            if each := min(room // length, left[length]):
                pieces[length] = each
                room -= each * length
        use(pieces, max(left.values()))
    return plan


def numbered(pieces: DataFrame, by: str, order: list[Column], rows: int) -> DataFrame:
    """Adds `_rank`, the number of each row among those with the same `by`, from 0, in no task holding a whole
    value of `by`: rows are numbered within salts, and the salts' counts are added up."""
    salts = 1 + rows // PIECES_PER_SALT
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    counts = salted.groupBy(by, "_salt").agg(F.count("*").alias("_count"))
    before = Window.partitionBy(by).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(by, "_salt", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(by, "_salt").orderBy(*order)) - 1
    return (salted.withColumn("_within", within).join(first, [by, "_salt"])
            .withColumn("_rank", F.col("_first") + F.col("_within")).drop("_salt", "_first", "_within"))


def pack(pieces: DataFrame, window: int, key: list[str], units: int = UNITS) -> DataFrame:
    """Place pieces (`length` from 1 to `window`) into sequences of at most `window` tokens.

    Returns the rows with sequence_id and offset (the piece's place in its sequence, gapless from 0); columns of
    these names are replaced, all others are carried along. `key` orders the pieces, so that reruns agree; rows
    that repeat in full are placed one by one. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    step = -(-window // units)
    rounded = F.when(F.col("length") < EXACT * step, F.col("length")).otherwise(
        F.least(F.ceil(F.col("length") / step) * step, F.lit(window)))
    pieces = saved(pieces.drop("sequence_id", "offset").withColumn("_step", rounded.cast("int")), "pieces")
    counts = {row["_step"]: row["count"] for row in pieces.groupBy("_step").count().collect()}

    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for combination in packing_plan(counts, window, step):
        slot = 0
        for length, each in combination.pieces.items():
            rows.append((length, used[length], used[length] + each * combination.windows, each, slot, sequence))
            used[length] += each * combination.windows
            slot += each
        sequence += combination.windows
    slots = spark.createDataFrame(
        rows, "_step int, _from bigint, _to bigint, _each bigint, _slot bigint, _sequence bigint")

    order = [F.col(name) for name in key]
    ranked = numbered(pieces, "_step", order, sum(counts.values())).withColumnRenamed("_step", "_own_step")
    inside = (F.col("_own_step") == F.col("_step")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    # The plan has some thousands of rows at most, whatever the number of pieces.
    placed = ranked.join(F.broadcast(slots), inside)
    nth = F.col("_rank") - F.col("_from")
    earlier = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
            .withColumn("_slot", F.col("_slot") + nth % F.col("_each"))
            .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
            .drop("_own_step", "_rank", *slots.columns))

"""Document fingerprints made of closed syncmers, compared by position.

Of all runs of `LENGTH` characters in a text, those are its anchors whose least inner run of `INNER` characters (by
hash) stands at the run's beginning or end. Whether a run is an anchor depends on nothing but the run itself, so a
passage has the same anchors in every text, and no gap between anchors is longer than a run. A fingerprint lists the
anchors of the whole text in order; two fingerprints are alike as far as they have the same anchors in the same order.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

#: Characters of an anchor and of the inner runs that choose it; a text has about two anchors in every
#: `LENGTH - INNER + 1` characters.
LENGTH, INNER = 32, 8
_FACTOR = 0x9E3779B1


def _spread(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 32-bit numbers over all others."""
    values = (values ^ (values >> np.uint32(16))) * np.uint32(0x7FEB352D)
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x846CA68B)
    return values ^ (values >> np.uint32(16))


def _run_sums(sums: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Sums that stand for all runs of `wanted` characters, from those of `size`; both are powers of two."""
    while size < wanted:
        # The second half of a run weighs as it does alone, the first by a power of the factor.
        sums = sums[:-size] * np.uint32(pow(_FACTOR, size, 2**32)) + sums[size:]
        size *= 2
    return sums


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def anchors(text: str, length: int = LENGTH, inner: int = INNER) -> np.ndarray:
    """32-bit hashes of the closed syncmers of a text in order; a repetition right after an anchor is left out.

    A text too short to have any is an anchor itself; an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    if len(codes) >= length:
        sums = _run_sums(codes, 1, inner)
        order, width = _spread(sums), length - inner + 1
        least = _least_within(order, width)
        chosen = np.flatnonzero((order[: len(least)] == least) | (order[width - 1 :] == least))
        if len(chosen):
            found = _spread(_run_sums(sums, inner, length)[chosen])
            return found[np.concatenate([[True], found[1:] != found[:-1]])]
    return np.frombuffer(xxhash.xxh32_digest(codes.tobytes()), np.uint32)[: len(codes)]


def _occurrences(values: np.ndarray) -> np.ndarray:
    """Every value joined with the number of equal ones before it, so that no two are the same."""
    order = np.argsort(values, kind="stable")
    ordered, at = values[order], np.arange(len(values))
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    numbered = np.empty(len(values), np.uint64)
    numbered[order] = ordered.astype(np.uint64) << np.uint64(32) | (
        at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
    return numbered


def in_order(one: np.ndarray, other: np.ndarray) -> int:
    """Anchors that two texts share in the same order, at most."""
    if not len(one) or not len(other):
        return 0
    _, here, there = np.intersect1d(_occurrences(one), _occurrences(other), assume_unique=True, return_indices=True)
    there = there[np.argsort(here)]
    if (there[1:] > there[:-1]).all():
        return len(there)
    ends: list[int] = []  # the least place at which a rising sequence of each length can end
    for place in there.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def alike(one: str, other: str) -> float:
    """Likeness of two fingerprints, 0 to 1: twice the anchors shared in order, over the anchors of both."""
    if one == other:
        return 1.0
    x, y = (np.frombuffer(b64decode(each), "<u4") for each in (one, other))
    return 2 * in_order(x, y) / (len(x) + len(y))


@arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of every text: its anchors as Base64 of little-endian 32-bit numbers.

    Equal texts have equal fingerprints. An empty text has an empty one; null counts as empty.
    """
    return pa.array((b64encode(anchors(text.as_py() or "").astype("<u4")).decode() for text in texts), pa.string())


@arrow_udf(DoubleType())
def likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Likeness of two fingerprints from 0 (no common anchor) to 1 (the same); null counts as empty."""
    return pa.array((alike(x.as_py() or "", y.as_py() or "") for x, y in zip(ones, others)), pa.float64())

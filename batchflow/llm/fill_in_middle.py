"""Documents rearranged for fill-in-the-middle training: a model sees beginning and end, then writes the middle.

A text is cut at line ends into prefix, middle and suffix, and these are put in another order, each behind a marker.
No task ever joins a long text: the sections travel as pieces keyed by document and place in the output, the shuffle
brings them in order, and they are read one after the other. The original text is rebuilt in the same way from the
output alone, by sorting its pieces again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Markers of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: The most code points of a piece.
PIECE = 32_768
#: Pieces handed on at once.
BATCH = 500

#: What tells the documents apart: rows that are equal in both are copies of one document.
KEY = ["doc_id", "text_hash"]
PIECES = ("doc_id bigint, text_hash bigint, place int, n bigint, form string, prefix_chars bigint, middle_chars bigint,"
          " piece string")


@dataclass(frozen=True)
class Order:
    """How texts are drawn: `percent` of them are rearranged, `suffix_first` percent of these begin with the suffix."""

    seed: int = 7
    percent: int = 100
    suffix_first: int = 50

    def draws(self, doc_id: int | None) -> list[int]:
        """Four numbers below 2**32 that depend on the seed and the document only."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]

    def sections(self, doc_id: int | None, text: str) -> tuple[int, str, list[str]]:
        """Lines of the text, its form (plain, psm or spm) and its prefix, middle and suffix; a plain text is all prefix."""
        lines = text.split("\n")
        ends = list(accumulate((len(line) + 1 for line in lines), initial=0))
        # What follows the last line end is a line unless it is empty.
        ends[-1] -= 1
        if not lines[-1]:
            ends.pop()
        n = len(ends) - 1
        one, two, chance, first = self.draws(doc_id)
        if not text or any(marker in text for marker in MARKERS) or chance % 100 >= self.percent:
            return n, "plain", [text]
        start, end = (ends[line] for line in sorted((one % (n + 1), two % (n + 1))))
        return n, "spm" if first % 100 < self.suffix_first else "psm", [text[:start], text[start:end], text[end:]]


def record_batch(rows: list[tuple], columns: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=columns)


def in_batches(rows: Iterator[tuple], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    gathered = []
    for row in rows:
        gathered.append(row)
        if len(gathered) == BATCH:
            yield record_batch(gathered, list(columns), list(columns.values()))
            gathered = []
    if gathered:
        yield record_batch(gathered, list(columns), list(columns.values()))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, BATCH).columns))


_PIECES = {"doc_id": pa.int64(), "text_hash": pa.int64(), "place": pa.int32(), "n": pa.int64(), "form": pa.string(),
           "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "piece": pa.string()}


def output_pieces(docs: DataFrame, order: Order = Order()) -> DataFrame:
    """The pieces of every document's output, with `place`, their order in it; each section's first has its marker.

    Null texts count as empty; every document has one piece at least. `n` is the number of lines; `prefix_chars` and
    `middle_chars` are null if the form is plain, which leaves a text as it is.
    """

    def arranged(row: tuple) -> Iterator[tuple]:
        doc_id, text_hash, text = row
        n, form, sections = order.sections(doc_id, text)
        sizes = (None, None)
        if form != "plain":
            sizes = tuple(map(len, sections[:2]))
            prefix, middle, suffix = (marker + section for marker, section in zip((MARKERS[0], MARKERS[2], MARKERS[1]), sections))
            sections = [prefix, suffix, middle] if form == "psm" else [suffix, prefix, middle]
        pieces = (section[at : at + PIECE] for section in sections for at in range(0, max(1, len(section)), PIECE))
        for place, piece in enumerate(pieces):
            yield doc_id, text_hash, place, n, form, *sizes, piece

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((piece for row in rows_of(batches) for piece in arranged(row)), _PIECES)

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text")
                       ).mapInArrow(cut, PIECES)


def in_order(pieces: DataFrame) -> DataFrame:
    """`pieces` with all those of a document in one partition, in the order of the output."""
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "place")


def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, Iterator[str]]]:
    """First row, number of copies and pieces, in order, of every document; the pieces must be used up in turn."""
    for _, rows in groupby(rows_of(batches), itemgetter(0, 1)):
        # The copies of a document have the same pieces in the same places.
        places = (list(same) for _, same in groupby(rows, itemgetter(2)))
        first = next(places)

        def pieces(first=first, places=places) -> Iterator[str]:
            yield first[0][-1]
            for same in places:
                yield same[0][-1]

        yield first[0], len(first), pieces()


def outputs(docs: DataFrame, order: Order = Order()) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and `output`, the text to train on, of every document."""
    columns = {name: _PIECES[name] for name in ("doc_id", "n", "form", "prefix_chars", "middle_chars")} | {"output": pa.string()}

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (((doc_id, n, form, *sizes, "".join(pieces)), copies)
                 for (doc_id, _, _, n, form, *sizes, _), copies, pieces in documents_of(batches))
        return in_batches((row for row, copies in found for _ in range(copies)), columns)

    return in_order(output_pieces(docs, order)).mapInArrow(
        joined, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def original_places(form: str) -> Callable[[str], tuple[int, str]]:
    """Tells for one piece of an output after the other its section in the original text, and the piece without marker."""
    section = 0

    def place(piece: str) -> tuple[int, str]:
        nonlocal section
        if form != "plain" and piece[:3] in MARKERS:
            section = (0, 2, 1)[MARKERS.index(piece[:3])]
            piece = piece[3:]
        return section, piece

    return place


def digests(docs: DataFrame, order: Order = Order()) -> DataFrame:
    """SHA-256 of every document's output, and of the text that is rebuilt from the output and its form.

    Returns doc_id, n, form, prefix_chars, middle_chars, output_sha256 and restored_sha256, one row for each of `docs`,
    repeated ones too. An empty table gives an empty result.
    """
    passed = _PIECES | {"section": pa.int32(), "copies": pa.int32(), "output_sha256": pa.string()}

    def output_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (doc_id, text_hash, _, n, form, *sizes, _), copies, pieces in documents_of(batches):
                digest, original = hashlib.sha256(), original_places(form)
                for place, piece in enumerate(pieces):
                    digest.update(piece.encode())
                    section, piece = original(piece)
                    yield doc_id, text_hash, place, None, None, None, None, piece, section, None, None
                # Known only now, it follows the text also after sorting.
                yield doc_id, text_hash, 0, n, form, *sizes, "", 3, copies, digest.hexdigest()

        return in_batches(rows(), passed)

    def restored_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            digest = hashlib.sha256()
            for doc_id, _, _, n, form, *sizes, piece, _, copies, output_sha256 in rows_of(batches):
                if copies is None:
                    digest.update(piece.encode())
                    continue
                for _ in range(copies):
                    yield doc_id, n, form, *sizes, output_sha256, digest.hexdigest()
                digest = hashlib.sha256()

        columns = {name: _PIECES[name] for name in ("doc_id", "n", "form", "prefix_chars", "middle_chars")}
        return in_batches(rows(), columns | {"output_sha256": pa.string(), "restored_sha256": pa.string()})

    # The second sort stays within the partitions that the first has made: the text is shuffled once.
    return (in_order(output_pieces(docs, order))
            .mapInArrow(output_digest, f"{PIECES}, section int, copies int, output_sha256 string")
            .sortWithinPartitions(*KEY, "section", "place")
            .mapInArrow(restored_digest, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint,"
                                         " output_sha256 string, restored_sha256 string"))

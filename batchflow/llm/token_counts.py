"""Token counts of whole texts, most words by a look-up instead of the tokenizer's merges.

For a sentencepiece vocabulary two facts are proved once from its pieces. No piece has a space after another
character and none holds a line end, so a text's count is the sum over its space-led words and lines. And a
vocabulary entry which the tokenizer encodes as itself alone is one token wherever it is a whole word; these
words are counted directly, and merging is left to the others, once per distinct word and worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.tokenizing import text_encoder

#: Words whose counts one Python worker remembers before it starts afresh (about 100 MB).
MEMO_WORDS = 1_000_000
#: How sentencepiece writes a space.
SPACE_MARK = "▁"
#: A space that begins a new word: the others of a run belong to the word that follows.
WORD_START = re.compile("(?<=[^ ]) ")


class Counted(dict):
    """word -> number of tokens, by `count` where it isn't known yet."""

    def __init__(self, known: dict[str, int], count):
        super().__init__(known)
        self.count = count

    def __missing__(self, word: str) -> int:
        self[word] = self.count(word)
        return self[word]


class PieceCounter:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.encode = SentencePieceProcessor(model_file=path).encode
        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.separable = (
            not any(SPACE_MARK in piece.lstrip(SPACE_MARK) or "\n" in piece for piece in pieces)
            and len(self.encode("\n")) == 2 and len(self.encode("a\nb")) == 3)
        candidates = [piece[1:] for piece in pieces if piece.startswith(SPACE_MARK) and len(piece) > 1]
        #: Vocabulary entries that are one token as a word of their own; a lone space is one as well.
        self.whole = {word: 1 for word, ids in zip(candidates, self.encode(candidates)) if len(ids) == 1} | {"": 1}
        self._forget()

    def _forget(self) -> None:
        self.words = Counted(self.whole, lambda word: len(self.encode(word)))
        # A line's first word has no space before it; the line end sets it apart from the space put first.
        self.starts = Counted({"": 0}, lambda word: len(self.encode("\n" + word)) - 2)

    def __call__(self, text: str) -> int:
        if not text or not self.separable:
            return len(self.encode(text))
        if len(self.words) + len(self.starts) > MEMO_WORDS:
            self._forget()
        lines = (" " + text.replace(SPACE_MARK, " ")).split("\n")
        total, word_count = len(lines) - 1, self.words.__getitem__
        for line in lines:
            first, *others = WORD_START.split(line) if "  " in line else line.split(" ")
            total += self.starts[first] + sum(map(word_count, others))
        return total


@lru_cache(maxsize=4)
def token_counter(path: str):
    """text -> number of tokens, as the library for the file (`.model` or `.json`) gives them."""
    if path.endswith(".model"):
        return PieceCounter(path)
    encode = text_encoder(path).encode
    return lambda text: len(encode(text)) // 4


def counted(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every text; null counts as empty.

    Begin, end and other special tokens aren't added, nothing is cut, and repeated rows stay.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_counter(tokenizer_path)
        for batch in batches:
            counts = [tokens(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))

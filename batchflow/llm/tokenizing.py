"""Token ids of whole texts, encoding each distinct word of a worker only once."""

from __future__ import annotations

from array import array
from functools import lru_cache

#: Words one Python worker remembers before it forgets those it hasn't met for as many others (about 250 bytes each).
MEMO_WORDS = 150_000
#: Letters below this code point have one form only, whatever Unicode normalisation a tokenizer applies.
SIMPLE_LETTERS = "ɐ"


class ByteSymbols(dict):
    """Code point -> the symbols byte-level tokenizers write for its UTF-8 bytes, learned from the library."""

    def __init__(self):
        from tokenizers import pre_tokenizers

        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(piece for piece, _ in self.split(chr(code)))
        return self[code]


class WordMemo(dict):
    """word -> its token ids as little-endian unsigned 32-bit integers.

    Only for tokenizers that drop white space: their tokens never span two words, so the ids of a text are
    those of its words in a row. A word of plain lower-case letters goes straight to the merge model, a word
    with a final comma or stop is put together from its parts, and all else takes the whole tokenizer.
    What an `older` memo knows isn't encoded again.
    """

    def __init__(self, tokenizer, older: dict[str, bytes] | None = None):
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.symbols = ByteSymbols()
        self.older = older or {}

    def whole(self, word: str) -> bytes:
        return array("I", self.encode(word, add_special_tokens=False).ids).tobytes()

    def merged(self, word: str) -> bytes:
        return array("I", [token.id for token in self.merge(word.translate(self.symbols))]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is not None:
            pass
        elif word.isalpha() and max(word) < SIMPLE_LETTERS:
            lower = word.lower()
            ids = self.merged(word) if lower == word else self[lower]
        elif word[-1:] in (",", ".") and word[:-1].isalpha() and word[:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a `tokenizers` file exactly as the library does, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memo = WordMemo(self.tokenizer)
        probe = " Straße \n éclair, The end.  x"
        self.by_word = self._words(probe) == self.memo.whole(probe)

    def _words(self, text: str) -> bytes:
        return b"".join(map(self.memo.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self.memo.whole(text)
        if len(self.memo) > MEMO_WORDS:
            self.memo.older = {}
            self.memo = WordMemo(self.tokenizer, self.memo)
        return self._words(text)


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return TextEncoder(path)

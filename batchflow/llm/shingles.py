"""Word shingles of whole texts as sets of 64-bit hashes, computed over arrays instead of word by word."""

from __future__ import annotations

import numpy as np

_BYTE = np.arange(256, dtype=np.uint64) + 1
_BYTE[65:91] += 32  # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))
_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.uint64(0xFF51AFD7ED558CCD)
#: Factors that tell the places of a word in a shingle apart.
_PLACES = np.cumprod(np.full(64, 0xC2B2AE3D27D4EB4F, np.uint64), dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    values = (values ^ (values >> np.uint64(29))) * _SPREAD
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
                for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word in order: runs of characters other than ASCII white space, A-Z in lower case."""
    codes = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(codes):
        return np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _IS_SPACE[codes], [True]])))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(codes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[codes] * up, dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts]) if len(starts) else np.zeros(0, np.uint64)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; of fewer words, the whole sequence is the one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        joined += words[k : len(words) - size + 1 + k] * _PLACES[k % 64]
    ordered = np.sort(mixed(joined))
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]

"""SuperMinHash signatures of word shingle sets.

Every element of a set draws a random permutation of the signature's slots and an increasing
sequence of ranks for them: its first slot gets a rank in [0, 1), its second one in [1, 2) and
so on. A slot keeps the smallest rank any element gave it. The ranks of one element are thus
correlated, which lowers the variance against independent hash functions, and once every slot
holds a rank below ``j + 1`` no later draw can change anything, so the work stops early: after
one or two draws an element for sets larger than the signature.

The draws of all elements are made together as numpy vectors.
"""

from __future__ import annotations

import numpy as np
import xxhash

MAX_CACHED_WORDS = 200_000
ELEMENTS_AT_ONCE = 65_536
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RANK_BITS = np.uint64(48)
_RANK = np.uint64((1 << 48) - 1)
_EMPTY = np.iinfo(np.uint64).max


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser (splitmix64): similar inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash of each word, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, width: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are separated by ASCII white space and compared with A-Z lower-cased. A text of fewer
    than ``width`` words is one shingle; null and blank texts have none.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, parts), np.uint64, len(parts))
    size = min(width, len(parts))
    count = len(parts) - size + 1
    rolled = np.full(count, size, np.uint64)
    for i in range(size):
        rolled *= _ODD
        rolled += hashes[i : i + count]
    return np.unique(mix(rolled))


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signature of a set given as distinct 64-bit hashes (all ones if empty)."""
    best = np.full(slots, _EMPTY, np.uint64)
    for start in range(0, len(elements), ELEMENTS_AT_ONCE):
        _lower(best, elements[start : start + ELEMENTS_AT_ONCE])
    return best


def _lower(best: np.ndarray, elements: np.ndarray) -> None:
    slots, order = len(best), None
    state = elements.copy()
    for j in range(slots):
        if best.max() >> _RANK_BITS < j:
            return
        state = mix(state + _ODD)
        swap = (((state >> np.uint64(32)) * np.uint64(slots - j)) >> np.uint64(32)).astype(np.intp) + j
        if order is None and j:
            # Only now is the permutation needed; the first draw swapped slot 0 with ``slot``.
            rows = np.arange(len(elements))
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
            order[rows, slot] = 0
        if j:
            slot = order[rows, swap]
            order[rows, swap] = order[:, j]
        else:
            slot = swap
        np.minimum.at(best, slot, (np.uint64(j) << _RANK_BITS) | (state & _RANK))

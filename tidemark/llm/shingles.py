"""Word shingles of whole texts, as sorted arrays of 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text of fewer words than a shingle has its whole word sequence as its
only shingle; a text without words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

# Stored word hashes per worker; the store starts afresh when it is full.
MAX_WORDS = 100_000

_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
     0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class WordHashes(dict):
    """Hash of each word seen so far by this worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def words(self, text: str | bytes | None) -> np.ndarray:
        """The hashes of a text's words, in order."""
        if not text:
            return np.empty(0, np.uint64)
        # bytes.lower and bytes.split know ASCII letters and white space only.
        raw = text.encode("utf-8") if isinstance(text, str) else text
        words = raw.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """This worker's word hashes, kept from task to task."""
    return WordHashes()


def forget_words() -> None:
    """Give back the memory of this worker's word hashes: Spark reuses workers for jobs that need none."""
    word_hashes.cache_clear()


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The hash of the shingle at every word position, repeats included."""
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += words[k:k + n] * _MULTIPLIERS[k]
    return mix(total)


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct shingles, ascending."""
    found = np.sort(shingles(words, size))
    if len(found) < 2:
        return found
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two ascending distinct arrays."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())

"""Word shingles of a text as sorted arrays of 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
shingle is five consecutive words; a shorter text is one shingle of all its
words; a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

from pawnstorm.llm.packing import distinct

WIDTH = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


class _WordHashes(dict):
    """Hash of each word seen by this worker; emptied when it reaches its limit."""

    limit = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hash_of = _WordHashes()


def words(text: str | None) -> list[bytes]:
    """Lower-cased words; ``bytes`` methods touch ASCII letters and white space only."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def shingle_hashes(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Distinct shingles of ``text`` as a sorted uint64 array."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hash_of.__getitem__, found), np.uint64, len(found))
    size = min(width, len(found))
    count = len(found) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out + hashes[i : i + count]) * _FACTOR
        out ^= out >> _SHIFT
    return distinct(out)

"""Hash the word shingles of a text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import xxhash

# Matches the seed of Spark's `xxhash64`, so a shingle has the same hash in SQL.
_SEED = 42
# Matches chunks of up to 256 KiB, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hash of every word shingle, including duplicates, in bounded-size batches.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with a single space. A
    text with fewer than `shingle_words` words produces one shingle containing all of them, and a
    text with no words produces none.
    """
    words: list[bytes] = []
    has_full_shingle = False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        if len(words) >= shingle_words:
            has_full_shingle = True
            yield _hash_shingles(
                zip(*(words[offset:] for offset in range(shingle_words)))
            )
    if words and not has_full_shingle:
        yield _hash_shingles([words])


def _hash_shingles(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    joined = map(b" ".join, shingles)
    return np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(_SEED)), np.uint64)

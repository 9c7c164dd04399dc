"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents.

Each shingle is hashed once, and the hash determines both its bin and its rank within that bin
(one-permutation hashing: Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty
bin in its own random probe sequence (optimal densification: Shrivastava, 2017). Only the lowest
bits of each bin are stored, and the estimate is corrected for the resulting random collisions
(b-bit hashing: Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike
from coachlake.llm.arrays import splitmix64
from coachlake.llm.frames import text_or_empty
from coachlake.llm.shingles import shingle_hashes

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """Fingerprint settings. The defaults use 128 bytes and have a standard error of about 0.03."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole longs"
            )

    def fingerprint(self, text: ColumnLike = "text") -> Column:
        """Compute the fingerprint of a full text of any length, bit-packed into an array of longs.

        The result depends only on the text, so identical texts and duplicate rows have the same
        fingerprint. Null, empty and whitespace-only texts share one that is dissimilar to all
        others.
        """
        bins = self.bins
        bits = self.bits
        shingle_words = self.shingle_words

        def fingerprints(texts: pa.Array) -> pa.Array:
            probe_ranks = _probe_ranks(bins)
            minima = (_bin_minima(text.as_py(), bins, shingle_words) for text in texts)
            packed = [
                _pack_bits(_densify(values, probe_ranks), bits) for values in minima
            ]
            return pa.array(packed, pa.list_(pa.int64()))

        return F.arrow_udf(fingerprints, "array<long>")(
            text_or_empty(text).cast("binary")
        )

    def similarity(self, a: ColumnLike, b: ColumnLike) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = _pack_bits(np.ones(64 // self.bits, np.uint64), self.bits).item()

        def count_mismatches(x: Column, y: Column) -> Column:
            difference = folded = x.bitwiseXOR(y)
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftrightunsigned(difference, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        mismatches = F.aggregate(
            F.zip_with(a, b, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        collision_prob = 0.5**self.bits
        estimate = (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob)
        return F.when(estimate < 0, 0.0).otherwise(estimate)


def _bin_minima(text: bytes, bins: int, shingle_words: int) -> np.ndarray:
    minima = np.full(bins, _EMPTY, np.uint64)
    for hashes in shingle_hashes(text, shingle_words):
        np.minimum.at(minima, ((hashes >> 32) * bins >> 32).astype(np.intp), hashes)
    return minima


def _probe_ranks(bins: int) -> np.ndarray:
    """Return a matrix where [donor, bin] is the donor's rank in the bin's random probe sequence."""
    random_keys = splitmix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    return random_keys.argsort(axis=0).astype(np.min_scalar_type(bins - 1))


def _densify(minima: np.ndarray, probe_ranks: np.ndarray) -> np.ndarray:
    """Fill the empty bins from the non-empty ones, in place.

    Each copied value is rehashed with the index of its destination bin. Otherwise two short texts
    whose few values happen to collide in the stored bits would match in every bin.
    """
    empty = np.flatnonzero(minima == _EMPTY)
    filled = np.flatnonzero(minima != _EMPTY)
    donors = (
        filled[probe_ranks[filled][:, empty].argmin(axis=0)] if len(filled) else empty
    )
    minima[empty] = splitmix64(minima[donors] ^ empty.astype(np.uint64))
    return minima


def _pack_bits(values: np.ndarray, bits: int) -> np.ndarray:
    low_bits = (values & ((1 << bits) - 1)).reshape(-1, 64 // bits)
    return (
        (low_bits << np.arange(0, 64, bits, dtype=np.uint64)).sum(axis=1).view(np.int64)
    )

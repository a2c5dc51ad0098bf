"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and Zhang, 2012). An empty
bin copies the first non-empty bin in its own random probe sequence (optimal densification; Shrivastava, 2017).
Only the lowest bits of each bin are stored, and similarity is corrected for random collisions (Li and Konig, 2010).
Both steps are column expressions: they need no shuffle and do not affect other columns or duplicate rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    greatest,
    lit,
    lower,
    lpad,
    transform,
    when,
)

from earshot.functions.matrices import from_matrix
from earshot.llm.bit_planes import hamming_distance, pack_planes
from earshot.llm.tokens import GOLDEN_GAMMA, Ragged, map_slices, mix64, shingles

_EMPTY = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins`` * ``bits`` bits over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.bins <= 0 or self.bins % 64 or not 1 <= self.bits <= 8:
            raise ValueError(
                "bins must be a positive multiple of 64, and bits from 1 to 8"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a whole text as an array of longs.

        ASCII case and the amount of whitespace are ignored. A text shorter than a shingle is treated as one shingle.
        Null, empty and blank texts all have the same fingerprint.
        """

        @arrow_udf("array<bigint>")
        def one_permutation_minhash(texts: pa.Array) -> pa.Array:
            probes = probe_sequences(self.bins)
            return map_slices(
                texts, lambda chunk: from_matrix(self._planes(chunk, probes))
            )

        return one_permutation_minhash(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        collision_prob = 0.5**self.bits
        distance = hamming_distance(left, right, self.bins, self.bits) / self.bins
        return when(
            left.isNotNull() & right.isNotNull(),
            greatest(1 - distance / (1 - collision_prob), lit(0.0)),
        )

    def _planes(self, texts: pa.Array, probes: np.ndarray) -> np.ndarray:
        minima = densify(
            bin_minima(shingles(texts, self.shingle_words), self.bins), probes
        )
        # Mix in the bin index so that copies of one minimum collide independently, as the bias correction assumes.
        return pack_planes(
            mix64(minima + np.arange(self.bins, dtype=np.uint64) * GOLDEN_GAMMA),
            self.bits,
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(
            transform(fingerprint, lambda plane: lpad(F.hex(plane), 16, "0")), ""
        )
    )


def bin_minima(hashes: Ragged, bins: int) -> np.ndarray:
    """Return the minimum hash per text and bin, or the maximum uint64 value for an empty bin."""
    minima = np.full(len(hashes.counts) * bins, _EMPTY, np.uint64)
    np.minimum.at(
        minima,
        hashes.owners() * bins + (hashes.values % np.uint64(bins)).view(np.int64),
        hashes.values,
    )
    return minima.reshape(-1, bins)


def probe_sequences(bins: int) -> np.ndarray:
    """Return each bin's probe sequence, a pseudorandom permutation of all bins that is the same for every text."""
    return (
        mix64(np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        .reshape(bins, bins)
        .argsort(axis=1)
    )


def densify(minima: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe sequence. All-empty rows are left unchanged."""
    is_filled, dense = minima != _EMPTY, minima.copy()
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    n_probed = 0
    while len(rows):
        sources = probes[
            empty_bins, n_probed : n_probed + min(n_probed + 1, _PROBE_BATCH_SIZE)
        ]
        hits = is_filled[rows[:, None], sources]
        found = hits.any(axis=1)
        dense[rows[found], empty_bins[found]] = minima[
            rows[found], sources[found, hits[found].argmax(axis=1)]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        n_probed = n_probed + sources.shape[1]
    return dense

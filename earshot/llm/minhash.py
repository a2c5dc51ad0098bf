"""MinHash signatures of shingle sets and similarity checks for near-duplicate detection."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from earshot.functions.matrices import from_matrix
from earshot.llm.bit_planes import hamming_distance, pack_planes
from earshot.llm.tokens import GOLDEN_GAMMA, distinct, mix64, shingles, iter_slices
from earshot.llm.totals import Batches

_VALUE_BITS = 42
_CODE_BITS = 4
_PARITY_BITS = 1024
_SHINGLE_BATCH_SIZE = 1024
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Resemblance:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    ``coordinates`` is the signature length and must be a multiple of 64. ``miss_rate`` is the maximum false negative
    probability for a pair exactly at the threshold; more similar pairs are far less likely to be missed.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        threshold = self.min_percent / 100
        total = self.coordinates
        miss_prob = 0.0
        for matches in range(total):
            miss_prob += (
                math.comb(total, matches)
                * threshold**matches
                * (1 - threshold) ** (total - matches)
            )
            if miss_prob > self.miss_rate:
                return max(matches, 1)
        return total

    def sketch(self, df: DataFrame) -> DataFrame:
        """Map (key, text) rows to key, n_shingles, a 128-bit digest of the shingle set, postings, codes and parity.

        Each posting packs a coordinate index and its MinHash value into one long. Codes are the low bits of the
        MinHash values. Parity has one bit for each of 1,024 hash buckets, set if the bucket's shingle count is odd.
        """

        def sketch_partition(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), _ROW_BATCH_SIZE):
                    yield self._sketch_batch(batch.slice(start, _ROW_BATCH_SIZE))

        array_fields = (
            "postings array<bigint>, codes array<bigint>, parity array<bigint>"
        )
        schema = f"key {df.schema['key'].dataType.simpleString()}, n_shingles bigint, digest binary, {array_fields}"
        return df.select("key", "text").mapInArrow(sketch_partition, schema)

    def compared_columns(self) -> dict[str, Column]:
        """Return the sketch fields used by ``may_link`` as scalar long columns, keyed by name."""
        sizes = {
            "codes": self.coordinates // 64 * _CODE_BITS,
            "parity": _PARITY_BITS // 64,
        }
        planes = {
            f"{name}_{i}": col(name)[i]
            for name, size in sizes.items()
            for i in range(size)
        }
        return {"n_shingles": col("n_shingles"), **planes}

    def may_link(self, prefix: str) -> Column:
        """Build a candidate pair filter comparing ``compared_columns`` with their prefixed counterparts.

        Codes give an upper bound on collisions. Set sizes and parity give a lower bound on the symmetric difference.
        """

        def get_pair_columns(field: str) -> list[list[Column]]:
            names = [name for name in self.compared_columns() if name.startswith(field)]
            return [[col(side + name) for name in names] for side in ("", prefix)]

        (size,), (other_size,) = get_pair_columns("n_shingles")
        collisions = self.coordinates - hamming_distance(
            *get_pair_columns("codes"), self.coordinates, _CODE_BITS
        )
        min_diff = greatest(
            F.abs(size - other_size),
            hamming_distance(*get_pair_columns("parity"), _PARITY_BITS, 1),
        )
        diff_limit = (100 - self.min_percent) * (size + other_size)
        return (collisions >= self.min_collisions) & (
            min_diff * (100 + self.min_percent) <= diff_limit
        )

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by the exact Jaccard similarity of ``text`` and ``other_text``, then drop both columns."""
        output_schema = pairs.drop("text", "other_text").schema

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> bool:
            union_size = len(distinct(np.concatenate([left, right])))
            return (
                100 * (len(left) + len(right) - union_size)
                >= self.min_percent * union_size
            )

        def filter_partition(batches: Batches) -> Batches:
            for batch in batches:
                mask = map(
                    is_near_duplicate,
                    self._sets(batch["text"]),
                    self._sets(batch["other_text"]),
                )
                yield batch.select(output_schema.names).filter(
                    pa.array(mask, pa.bool_())
                )

        return pairs.mapInArrow(filter_partition, output_schema)

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_slices(texts):
            yield from map(distinct, shingles(chunk, self.shingle_words).rows())

    def _sketch_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        # Multiplying by an odd number permutes the 64-bit hashes.
        permutations = (
            mix64((coordinates + np.uint64(1)) * GOLDEN_GAMMA) | np.uint64(1)
        )[:, None]
        signatures = np.full(
            (len(batch), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        parity = np.zeros((len(batch), _PARITY_BITS), np.uint8)
        sizes = []
        digests = []
        for sig, parity_row, hashes in zip(
            signatures, parity, self._sets(batch["text"])
        ):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    sig,
                    (permutations * hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=sig,
                )
            parity_row[:] = (
                np.bincount(
                    hashes.view(np.int64) & (_PARITY_BITS - 1), minlength=_PARITY_BITS
                )
                & 1
            )
            sizes.append(len(hashes))
            digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
        postings = coordinates << np.uint64(_VALUE_BITS) | signatures & np.uint64(
            (1 << _VALUE_BITS) - 1
        )
        arrays = map(
            from_matrix,
            (
                postings.view(np.int64),
                pack_planes(signatures, _CODE_BITS),
                pack_planes(parity, 1),
            ),
        )
        names = ["key", "n_shingles", "digest", "postings", "codes", "parity"]
        return pa.record_batch(
            [batch["key"], pa.array(sizes, pa.int64()), pa.array(digests), *arrays],
            names,
        )

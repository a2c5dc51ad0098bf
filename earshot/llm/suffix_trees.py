"""Executor-side data structures for word-level suffixes and suffix subtrees.

A suffix starts at a word and is truncated at a maximum word count or at the end of its text segment. It is stored as
raw bytes: space-separated words terminated by a line feed. Hashes are used only for partitioning, never for equality
checks, so all counts are exact.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.llm.tokens import (
    GOLDEN_GAMMA,
    cut,
    distinct,
    hash_spans,
    mix64,
    substrings,
)

# Segment delimiters, and the word separators within a segment.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

_SPACE, _END = b" \n"
_NORMAL_BYTES = bytes(
    _END if byte in SEGMENT_DELIMITERS else _SPACE if byte in BLANKS else byte
    for byte in range(256)
).lower()
# Memory per suffix while building a subtree: copies of its bytes, plus overhead for offsets, counts and hash slots.
_COPIES, _OVERHEAD_BYTES = 3, 128


class Leaves(NamedTuple):
    """Suffixes and their occurrence counts."""

    suffixes: pa.LargeBinaryArray
    totals: np.ndarray

    @classmethod
    def unpack(cls, data: bytes, totals: np.ndarray) -> "Leaves":
        """Deserialise leaves from the concatenated, newline-terminated suffixes in ``data``."""
        return cls(
            cut(
                data,
                np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == _END) + 1),
            ),
            totals,
        )

    @classmethod
    def merge(cls, parts: Sequence["Leaves"]) -> "Leaves":
        """Merge ``parts`` into one leaf per distinct suffix, summing the counts."""
        encoded = pa.concat_arrays(
            [part.suffixes for part in parts]
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            np.bincount(
                encoded.indices, np.concatenate([part.totals for part in parts])
            ),
        )

    def nodes(
        self, min_count: int, shared_depth: int
    ) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """Traverse the subtree over these leaves breadth-first, yielding (depth, phrases, counts) for each level.

        A node's count is the sum of its leaf counts. Nodes below ``min_count`` are pruned with their descendants.
        Nodes at depths up to ``shared_depth`` are never pruned, because other subtrees also contribute to their counts.
        """
        data, offsets = _layout(self.suffixes)
        word_ends = np.flatnonzero((data == _SPACE) | (data == _END))
        first_words = np.append(0, np.flatnonzero(data[word_ends] == _END) + 1)
        yield 0, pa.array([b""], pa.large_binary()), self.totals.sum(
            keepdims=True
        ).astype(np.int64)
        active = np.arange(len(self.totals))
        word_counts = np.diff(first_words)
        for depth in count(1):
            if not len(active):
                return
            nodes = substrings(
                data, offsets[active], word_ends[first_words[active] + depth - 1]
            ).dictionary_encode()
            node_ids = nodes.indices.to_numpy()
            counts = np.bincount(node_ids, self.totals[active]).astype(np.int64)
            keep_mask = (counts >= min_count) | (depth <= shared_depth)
            yield depth, nodes.dictionary.filter(keep_mask), counts[keep_mask]
            active = active[keep_mask[node_ids] & (word_counts[active] > depth)]


class Suffixes:
    """All suffixes of a batch of texts in one language, indexed by starting word. ASCII letters are lowercased."""

    def __init__(self, lang: str, texts: pa.Array, max_words: int):
        joined = b"\n".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
        normalized = np.frombuffer(joined.translate(_NORMAL_BYTES), np.uint8)
        keep_mask = (normalized != _SPACE) & (normalized != _END)
        word_starts, word_ends = (
            (np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        keep_mask[word_ends] = True
        segment_bounds = distinct(
            word_starts.searchsorted(np.flatnonzero(normalized == _END))
        )

        self.lang = lang
        self.max_words = max_words
        self.numbers = np.arange(len(word_starts))
        # Space-terminated words, the byte offset of each word, and the exclusive end word index of each suffix.
        self._data = normalized[keep_mask].tobytes().replace(b"\n", b" ")
        self._starts = np.append(0, np.cumsum(word_ends - word_starts + 1))
        self._stops = np.minimum(
            np.repeat(segment_bounds[1:], np.diff(segment_bounds)),
            self.numbers + max_words,
        )
        self._hashes = hash_spans(self._data, self._starts[:-1], self._starts[1:] - 1)

    def roots(self, indices: np.ndarray) -> np.ndarray:
        """Return the hash of the empty prefix for each suffix in ``indices``."""
        return mix64(np.full(len(indices), zlib.crc32(self.lang.encode()), np.uint64))

    def extended(
        self, prefix_hashes: np.ndarray, indices: np.ndarray, depth: int
    ) -> np.ndarray:
        """Extend the hashes of ``depth``-word prefixes by one word. Exhausted suffixes contribute an empty word."""
        word_hashes = self._hashes.take(indices + depth, mode="clip") * (
            indices + depth < self._stops[indices]
        )
        return mix64(prefix_hashes * GOLDEN_GAMMA + word_hashes)

    def memory(self, indices: np.ndarray) -> np.ndarray:
        """Estimate the peak memory, in bytes, that each suffix in ``indices`` needs in its subtree."""
        return (
            _COPIES * (self._starts[self._stops[indices]] - self._starts[indices])
            + _OVERHEAD_BYTES
        )

    def different(self) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
        """Return the distinct suffixes (still space-terminated), their counts and one occurrence index for each."""
        strided = [
            self.numbers[offset :: self.max_words]
            for offset in range(min(self.max_words, len(self.numbers)))
        ]
        suffix_arrays = [
            substrings(self._data, self._starts[idx], self._starts[self._stops[idx]])
            for idx in strided
        ]
        encoded = pa.concat_arrays(suffix_arrays).dictionary_encode()
        occurrence_indices = np.empty(len(encoded.dictionary), np.int64)
        occurrence_indices[encoded.indices.to_numpy()] = np.concatenate(strided)
        return encoded.dictionary, np.bincount(encoded.indices), occurrence_indices


def pack_suffixes(suffixes: pa.LargeBinaryArray, bounds: np.ndarray) -> pa.Array:
    """Replace each suffix's trailing space with a line feed and concatenate suffixes between consecutive ``bounds``."""
    data, offsets = _layout(suffixes)
    terminated = data.copy()
    terminated[offsets[1:] - 1] = _END
    return cut(terminated, offsets[bounds])


def _layout(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow array, which must not be a slice of another array."""
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)
    return np.frombuffer(values.buffers()[2], np.uint8, offsets[-1]), offsets

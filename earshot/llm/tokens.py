"""Executor-side conversion of texts to arrays of 64-bit token and shingle hashes.

All operations are vectorized over the UTF-8 bytes of a batch of texts, with no per-word Python objects.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.functions.matrices import to_contiguous_array, concat_ranges

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 1 << 20
_ROW_BYTES = 512
_WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _is_letter(byte: int) -> bool:
    return byte > 127 or chr(byte).isalnum()


# Tokenization tables mapping each byte value to a class. A token is a run of bytes of the same non-zero class.
NON_WHITESPACE_CLASSES = bytes(byte not in _WHITE_SPACE for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(map(_is_letter, range(256)))
WORD_PUNCT_CLASSES = bytes(
    (
        1
        if _is_letter(byte)
        else 2 if byte == ord("\n") else 0 if byte in _WHITE_SPACE else 3
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array holding the flattened values of a batch of texts and the value count per text."""

    values: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def rows(self) -> list[np.ndarray]:
        """Split the values into one array per text."""
        return [
            self.values[start:end]
            for start, end in pairwise([0, *np.cumsum(self.counts).tolist()])
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def cut(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(
    data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Extract one or more byte ranges, which must be sorted and non-overlapping."""
    return cut(data, np.column_stack([starts, ends]).ravel()).take(
        np.arange(0, 2 * len(starts), 2)
    )


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about ``slice_bytes`` to bound task memory. Nulls become empty strings."""
    texts = to_contiguous_array(texts)
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // slice_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end].fill_null("")


def map_slices(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` slice by slice and concatenate the results, one value per text."""
    return pa.concat_arrays([func(chunk) for chunk in iter_slices(texts)])


def token_spans(
    texts: pa.Array, classes: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize non-null texts and return their bytes, token start and end offsets, and token count per text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
    offsets = offsets - offsets[0]
    byte_classes = np.frombuffer(data.translate(classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_indices]
    return (
        data,
        starts,
        boundaries[token_indices + 1],
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTES[np.minimum(remaining, 8)])
            + mix64(remaining.view(np.uint64))
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        offsets = np.repeat(starts[long_spans], tail_counts) + 8 * concat_ranges(
            np.ones_like(tail_counts), tail_counts
        )
        tail_hashes = hash_blocks(
            offsets, np.repeat(ends[long_spans], tail_counts) - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, np.cumsum(tail_counts) - tail_counts
        )
    return hashes


def hashed_tokens(texts: pa.Array, classes: bytes) -> Ragged:
    """Tokenize non-null texts and hash each token, ignoring ASCII case."""
    data, starts, ends, counts = token_spans(texts, classes)
    return Ragged(hash_spans(data.lower(), starts, ends), counts)


def shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash every shingle of ``width`` consecutive words, including duplicates.

    Words are split on ASCII whitespace, and ASCII case is ignored. A text with fewer than ``width`` words yields
    one shingle; a text with no words yields none.
    """
    words = hashed_tokens(texts, NON_WHITESPACE_CLASSES)
    padded_lengths = words.counts + width - 1
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum() + width, np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.values
    window_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    for shift in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift + len(window_hashes)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return Ragged(mix64(window_hashes[concat_ranges(starts, counts)]), counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]

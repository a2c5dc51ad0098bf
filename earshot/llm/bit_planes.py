"""Bit-plane packing of short codes, so Spark can compare 64 at a time with a few bitwise operations.

A row of codes is stored as an array of longs. Each block of 64 codes uses one long per bit position, starting with
the least significant bit.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count

# A packed row: either an array column or one column per long. The latter is several times faster in joins.
Planes = Column | Sequence[Column]


def pack_planes(codes: np.ndarray, n_bits: int) -> np.ndarray:
    """Pack the lowest ``n_bits`` bits (at most 8) of each code. The matrix width must be a multiple of 64."""
    n_rows, width = codes.shape
    blocks = codes.astype(np.uint8).reshape(n_rows, width // 64, 1, 64)
    planes = np.ascontiguousarray(
        blocks >> np.arange(n_bits, dtype=np.uint8)[:, None] & 1
    )
    return (
        np.packbits(planes, axis=-1)
        .view(">i8")
        .astype(np.int64)
        .reshape(n_rows, width // 64 * n_bits)
    )


def hamming_distance(left: Planes, right: Planes, width: int, n_bits: int) -> Column:
    """Count the positions at which two packed rows of ``width`` codes differ."""

    def build_diff_mask(offset: int) -> Column:
        return reduce(
            Column.bitwiseOR,
            [left[i].bitwiseXOR(right[i]) for i in range(offset, offset + n_bits)],
        )

    return reduce(
        add,
        [
            bit_count(build_diff_mask(offset))
            for offset in range(0, width // 64 * n_bits, n_bits)
        ],
    )

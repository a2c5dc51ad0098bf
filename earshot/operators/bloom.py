"""Anti joins that use a Bloom filter to avoid shuffling non-matching rows from the larger side.

The smaller side's join keys populate a split-block Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to
one block and sets one bit in each of its eight words. The filter is a table of blocks, built by an aggregation and
probed by a broadcast join, so everything runs in generated code. Spark does not inject runtime filters into anti joins.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from earshot.scratch import materialize_with_aggregates
from earshot.session import is_broadcast_size

FILTER_BYTES = 64 << 20

_WORDS, _BLOCK_BITS = 8, 512
# The false positive rate is about 0.1% at 16 bits per key, and about one third at 4.
_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 16, 4


def anti_join(
    df: DataFrame,
    existing: DataFrame,
    join_keys: Sequence[str],
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return exactly the rows of ``df`` whose join key is not in ``existing``. Keys containing nulls never match.

    ``df`` is materialized and counted to size the filter. Falls back to a plain anti join if it has too many rows for
    a filter of ``filter_bytes`` to be selective, or if ``existing`` is small enough to broadcast.
    """
    existing = existing.select(*join_keys)
    if not is_broadcast_size(existing):
        df, row_count = materialize_with_aggregates(df, "count(*)")
        existing = bloom_prefilter(
            existing, df.select(*join_keys), row_count, filter_bytes
        )
    return df.join(existing, list(join_keys), "left_anti").select(df.columns)


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, num_keys: int, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Apply a Bloom filter sized for ``num_keys``, or return ``df`` unchanged if ``filter_bytes`` is too small to help."""
    if num_keys * _LEAST_BITS_PER_KEY > 8 * filter_bytes:
        return df
    return apply_bloom_filter(df, keys, min(num_keys * _BITS_PER_KEY, 8 * filter_bytes))


def apply_bloom_filter(df: DataFrame, keys: DataFrame, num_bits: int) -> DataFrame:
    """Return all rows matching ``keys`` on its columns, plus false positives, using a filter of ``num_bits`` bits."""
    common_types = keys.unionByName(df.select(keys.columns)).dtypes
    key_hash = f"xxhash64({', '.join(f'cast(`{name}` as {data_type})' for name, data_type in common_types)})"
    block_index = expr(
        f"pmod(xxhash64({key_hash}), {max(math.ceil(num_bits / _BLOCK_BITS), 1)})"
    )
    masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_WORDS)
    }
    words = [expr(f"bit_or({mask}) as {word}") for word, mask in masks.items()]
    blocks = keys.groupBy(block_index.alias("_block")).agg(*words)
    bit_checks = [expr(f"{word} & {mask} != 0") for word, mask in masks.items()]
    return df.join(
        broadcast(blocks), [block_index == col("_block"), *bit_checks], "left_semi"
    )

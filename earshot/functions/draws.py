"""Deterministic pseudorandom values generated by hashing a row's key.

Unlike ``rand``, they do not depend on partitioning or row order, so task retries produce the same values.
``salt`` keeps the values independent across operators that share a seed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

SEED = 17
_SHUFFLE_ROUNDS = 48


def lot(salt: str, seed: int, *key: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer, usable as a sort key for random ordering."""
    return xxhash64(lit(f"{salt}/{seed}"), *key)


def uniform(salt: str, seed: int, *key: Column | str) -> Column:
    """Return a uniform pseudorandom number in [0, 1)."""
    return shiftrightunsigned(lot(salt, seed, *key), 11) / float(2**53)


def random_int(size: Column | int, salt: str, seed: int, *key: Column | str) -> Column:
    """Return a pseudorandom integer in [0, ``size``)."""
    return pmod(lot(salt, seed, *key), lit(size))


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of [0, ``size``) determined by ``key``.

    Mapping 0..n-1 gives n samples without replacement, each computed on its own row. Implements the swap-or-not
    shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        return when(
            xxhash64(key, round_num, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )

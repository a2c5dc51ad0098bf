"""Skew-aware joins that keep tasks balanced when a few keys account for a large share of the rows.

A shuffle sends all rows of a key to one task. Adaptive query execution (AQE) can split skewed partitions, but not in
joins with a bucketed table, below an aggregate on the same key, or in streaming queries. This module detects hot keys
up front with a sketch. Their rows are salted across all tasks and matched with a broadcast join, while all other keys
use a regular join. Only built-in Spark functions are used.
"""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from earshot.scratch import materialize
from earshot.session import (
    estimate_size_bytes,
    is_broadcast_size,
    get_shuffle_partitions,
)

BROADCAST_BYTES = 64 << 20

# Maximum stored size per partition for the build side of a shuffle hash join.
_HASH_JOIN_BYTES = 16 << 20

_MAX_HOT_KEYS = 8192
# Keys are hashed into this many stripes so that no single task has to merge all the sketches.
_STRIPES = 64
_SKETCH_SIZE_FACTOR = 8
_UNHASHABLE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def join_evenly(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
    sketched: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute ``rows.join(lookup, key, how)``, handling skewed join keys in ``rows``, including null.

    A key is hot if it alone would fill half an average partition. Detection takes one pass over the keys of ``rows``,
    or of ``sketched``, an optional cheaper source of the same keys. The ``lookup`` rows for hot keys are measured and
    broadcast up to ``broadcast_bytes``; keys that do not fit stay in the shuffle join. Detection is skipped if either
    side is small enough for Spark to broadcast in full.

    The last key column must be a string, binary or an integer. The salt is a hash of the row, so it is deterministic
    across task retries, but rows that are equal in all hashable columns stay in the same partition.
    """
    key = [key] if isinstance(key, str) else list(key)
    if is_broadcast_size(lookup) or is_broadcast_size(rows):
        return rows.join(lookup, key, how)
    dtypes = dict(rows.dtypes)
    hash_expr = f"xxhash64({', '.join(f'try_cast(`{name}` as {dtypes[name]})' for name in key)})"
    min_share = 1 / min(2 * get_shuffle_partitions(rows.sparkSession), _MAX_HOT_KEYS)
    heavy_hitters = find_heavy_hitters(
        rows if sketched is None else sketched, hash_expr, min_share
    )
    right = lookup.select(*key).distinct() if how == "left_semi" else lookup
    if not (
        hot := _select_broadcast_keys(heavy_hitters, right, hash_expr, broadcast_bytes)
    ):
        return rows.join(lookup, key, how)

    is_hot = expr(_build_in_predicate(hash_expr, hot))
    values = [name for name in right.columns if name not in key]
    payload = struct(lit(True).alias("_is_found"), *values)
    aliased_keys = [col(name).alias(f"_key_{name}") for name in key]
    cold_lookup = right.filter(~is_hot).select(*aliased_keys, payload.alias("_other"))
    row_hash = F.hash(
        *[
            name
            for name, data_type in dtypes.items()
            if not _UNHASHABLE.search(data_type)
        ]
    )
    salted_key = when(is_hot, row_hash.cast("string").cast(dtypes[key[-1]])).otherwise(
        col(key[-1])
    )
    conditions = [
        column == col(f"_key_{name}")
        for column, name in zip([*map(col, key[:-1]), salted_key], key)
    ]
    joined = (
        rows.join(cold_lookup, [*conditions, ~is_hot], "left")
        .join(
            broadcast(right.filter(is_hot).select(*key, payload.alias("_hot"))),
            key,
            "left",
        )
        .withColumn("_partner", coalesce("_hot", "_other"))
    )
    result = joined if how == "left" else joined.filter("_partner is not null")
    left_columns = [name for name in rows.columns if name not in key]
    return result.select(
        *key, *left_columns, *[col("_partner")[name].alias(name) for name in values]
    )


def join_lookups(
    rows: DataFrame, lookups: Sequence[DataFrame], how: str, are_bucketed: bool
) -> DataFrame:
    """Join ``rows`` to each lookup table on its first column, without shuffling tables that ``are_bucketed`` by it.

    For unbucketed tables, skew is left to AQE, which needs no extra pass. The first join may sort the rows, which
    helps its repeated values compress well. Later joins avoid sorting because the rows are wider by then.
    """
    use_sketch = are_bucketed and not all(map(is_broadcast_size, lookups))
    joined = source = materialize(rows) if use_sketch else rows
    for i, lookup in enumerate(lookups):
        key = lookup.columns[0]
        if use_sketch:
            joined = join_evenly(joined, lookup, key, how, source)
        else:
            joined = joined.join(_hint_hash_join(lookup) if i else lookup, key, how)
    return joined


def _hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a non-broadcast table with small partitions, to avoid sorting and spilling."""
    fits = estimate_size_bytes(lookup) <= _HASH_JOIN_BYTES * get_shuffle_partitions(
        lookup.sparkSession
    )
    return (
        lookup.hint("shuffle_hash")
        if fits and not is_broadcast_size(lookup)
        else lookup
    )


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE skew join optimization is enabled."""
    config_keys = "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"
    return all(spark.conf.get(name).lower() == "true" for name in config_keys)


def find_heavy_hitters(rows: DataFrame, value_expr: str, min_share: float) -> dict:
    """Return estimated counts for the values of a SQL expression that cover about ``min_share`` of the rows or more.

    Uses a frequent-items sketch (Misra and Gries, 1982) whose size depends only on ``min_share``. Results are ordered
    by descending count. Null and values that occur only once are excluded.
    """
    top_k = max(round(4 / min_share / _STRIPES), 16)
    stripes = (
        rows.selectExpr(f"{value_expr} as value")
        .groupBy(expr(f"pmod(hash(value), {_STRIPES})"))
        .agg(
            F.count("*"),
            expr(f"approx_top_k(value, {top_k}, {_SKETCH_SIZE_FACTOR * top_k})"),
        )
        .collect()
    )
    min_count = max(min_share * sum(size for _, size, _ in stripes), 2)
    item_counts = [
        (item, count)
        for _, _, top_items in stripes
        for item, count in top_items
        if item is not None
    ]
    return {
        item: count
        for item, count in sorted(item_counts, key=lambda entry: -entry[1])
        if count >= min_count
    }


def _build_in_predicate(hash_expr: str, hashes: Sequence[int]) -> str:
    return f"{hash_expr} in ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def _select_broadcast_keys(
    hashes: Sequence[int], lookup: DataFrame, hash_expr: str, budget_bytes: int
) -> list[int]:
    """Greedily select key hashes, in order, whose ``lookup`` rows together fit within ``budget_bytes``."""
    if not hashes:
        return []
    size = F.sum(octet_length(to_json(struct(*lookup.columns))))
    sizes = dict(
        lookup.filter(_build_in_predicate(hash_expr, hashes))
        .groupBy(expr(hash_expr))
        .agg(size)
        .collect()
    )
    selected = []
    for key_hash in hashes:
        if sizes.get(key_hash, 0) <= budget_bytes:
            selected.append(key_hash)
            budget_bytes -= sizes.get(key_hash, 0)
    return selected

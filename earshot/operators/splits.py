"""Deterministic splits and samples. A split keeps every row and adds a ``split_name`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, when

from earshot.functions.draws import SEED, lot, uniform
from earshot.operators.ordering import (
    Order,
    first_per_group,
    with_running_aggregates,
    with_position,
)
from earshot.operators.ratings import PAIR_KEY
from earshot.scratch import materialize


def _to_split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def random_split(
    pairs: DataFrame, test_fraction: float = 0.33, seed: int = SEED
) -> DataFrame:
    """Hold out each pair independently with probability ``test_fraction``."""
    return pairs.withColumn(
        "split_name", _to_split_name(uniform("split", seed, *PAIR_KEY) < test_fraction)
    )


def bucket_split(pairs: DataFrame) -> DataFrame:
    """Split 6:2:2 by the last digit of the ids' sum, so assignments stay stable as the data grows."""
    bucket_expr = "int((pmod(user_id, 10) + pmod(song_id, 10)) % 10) as bucket_no"
    split_expr = "case when bucket_no < 6 then 'train' when bucket_no < 8 then 'validation' else 'test' end"
    return pairs.selectExpr("*", bucket_expr).withColumn("split_name", expr(split_expr))


def _pick_pairs_to_keep_in_train(flagged: DataFrame, group_col: str) -> DataFrame:
    """Return one pair for each user or song (``group_col``) whose pairs were all sampled for the holdout."""
    (other_col,) = set(PAIR_KEY) - {group_col}
    groups = flagged.groupBy(group_col).agg(
        F.max(other_col).alias(other_col), bool_and("drawn").alias("spared")
    )
    return groups.filter("spared")


def _assign_holdout_split(flagged: DataFrame, forced_train: DataFrame) -> DataFrame:
    is_test = expr("drawn and spared is null")
    return (
        flagged.join(forced_train, PAIR_KEY, "left")
        .withColumn("split_name", _to_split_name(is_test))
        .drop("spared")
    )


def coverage_split(pairs: DataFrame, percent: int = 33, seed: int = SEED) -> DataFrame:
    """Sample exactly ``percent`` of the pairs to hold out, but keep a training pair for every user and song."""
    shuffled = with_position(pairs, [lot("coverage", seed, *PAIR_KEY), *PAIR_KEY])
    flagged = shuffled.selectExpr(
        *pairs.columns, f"position < {shuffled.count() * percent // 100} as drawn"
    )
    forced_train = _pick_pairs_to_keep_in_train(flagged, "user_id").unionByName(
        _pick_pairs_to_keep_in_train(flagged, "song_id")
    )
    return _assign_holdout_split(flagged, materialize(forced_train.distinct()))


def user_holdout(pairs: DataFrame, percent: int = 20, seed: int = SEED) -> DataFrame:
    """Sample ``percent`` of each user's pairs to hold out, but keep a training pair for every song."""
    order = [lot("holdout", seed, *PAIR_KEY), "song_id"]
    shuffled = with_running_aggregates(
        pairs, ["user_id"], order, {"turn": lit(1)}, totals={"n": "turn"}
    )
    flagged = shuffled.selectExpr(
        *pairs.columns, f"turn <= n * {percent} div 100 as drawn"
    )
    return _assign_holdout_split(
        flagged, materialize(_pick_pairs_to_keep_in_train(flagged, "song_id"))
    )


def first_row_holdout(
    df: DataFrame, group_col: str, order: Order, key_col: str
) -> DataFrame:
    """Hold out the first row of each group. ``key_col`` must uniquely identify a row."""
    first_rows = first_per_group(df, [group_col], order).selectExpr(
        key_col, "true as is_first"
    )
    flagged = df.join(materialize(first_rows), key_col, "left")
    return flagged.select(
        *df.columns, _to_split_name(col("is_first")).alias("split_name")
    )


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows (all, if fewer) uniformly without replacement. ``key_cols`` must uniquely identify a row.

    Each task emits only the ``size`` rows with the smallest hashes, which avoids a global sort.
    """
    return df.orderBy(lot("sample", seed, *key_cols), *key_cols).limit(size)


def sample_active_users(
    pairs: DataFrame, size: int, min_pairs: int, seed: int = SEED
) -> DataFrame:
    """Sample from the users who have at least ``min_pairs`` pairs."""
    active_users = pairs.groupBy("user_id").count().filter(col("count") >= min_pairs)
    return sample_rows(active_users.select("user_id"), ["user_id"], size, seed)

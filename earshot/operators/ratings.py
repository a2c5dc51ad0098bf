"""Preprocessing and profiling of ratings: rows of ``user_id``, ``song_id`` and ``rating``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    try_divide,
)
from pyspark.sql.types import IntegralType

from earshot.operators.hot_keys import join_evenly, is_skew_join_enabled
from earshot.scratch import materialize, materialize_with_aggregates
from earshot.session import get_parallelism

PAIR_KEY = ["user_id", "song_id"]

_PROFILE_TASK_ROWS = 500_000


def get_explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Drop null ratings and deduplicate by user and song, keeping the highest rating."""
    return (
        ratings.filter("rating is not null")
        .groupBy(*PAIR_KEY)
        .agg(F.max("rating").alias("rating"))
    )


def get_implicit_ratings(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-song pairs, each with a rating of 1."""
    return ratings.select(*PAIR_KEY).distinct().withColumn("rating", lit(1.0))


def rescale_per_user(
    pairs: DataFrame, lowest: float = 1.0, highest: float = 5.0
) -> DataFrame:
    """Rescale play counts linearly, mapping one play to ``lowest`` and each user's maximum to ``highest``."""
    max_per_user = materialize(
        pairs.groupBy("user_id").agg(F.max("rating").alias("user_max"))
    )
    scaled_offset = expr(
        f"if(user_max > 1, {highest - lowest}d * (rating - 1) / (user_max - 1), 0d)"
    )
    # Nothing here relies on the join's partitioning, so Spark's skew join can split hot users without a detection pass.
    joined = (
        pairs.join(max_per_user, "user_id")
        if is_skew_join_enabled(pairs.sparkSession)
        else join_evenly(pairs, max_per_user, "user_id")
    )
    return joined.withColumn("scaled_rating", lowest + scaled_offset)


def min_max_scale(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Add ``output_column`` with ``input_column`` scaled to [0, 1], or null if its minimum equals its maximum."""
    df, *bounds = materialize_with_aggregates(
        df, f"min({input_column})", f"max({input_column})"
    )
    min_value, max_value = (value or 0.0 for value in bounds)
    return df.withColumn(
        output_column,
        try_divide(col(input_column) - min_value, lit(max_value - min_value)),
    )


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Return a single-row profile with exact counts and value ranges.

    Duplicate pairs are rare, so the aggregation keeps state for nearly every row. To bound task memory, the ratings
    are repartitioned first, with a partition count that scales with the row count.
    """
    n_partitions = max(
        1 + ratings.count() // _PROFILE_TASK_ROWS, get_parallelism(ratings.sparkSession)
    )
    pair_stats = (
        ratings.repartition(n_partitions, *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("n_rows"),
            count("rating").alias("n_rated"),
            F.sum("rating").alias("total"),
            F.min("rating").alias("low"),
            F.max("rating").alias("high"),
        )
    )
    user_and_song_stats = pair_stats.groupingSets(
        [["user_id"], ["song_id"]], *PAIR_KEY
    ).agg(
        (grouping("user_id") == 0).alias("is_user"),
        count("*").alias("n_pairs"),
        *[F.sum(column).alias(column) for column in ("n_rows", "n_rated", "total")],
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )

    def build_max_id_expr(column: str) -> str:
        is_integral = isinstance(ratings.schema[column].dataType, IntegralType)
        return f"bigint({f'max({column})' if is_integral else 'null'}) as max_{column}"

    return user_and_song_stats.selectExpr(
        "coalesce(sum(n_rows) filter (where is_user), 0) as n_rows",
        "coalesce(sum(n_rows - n_rated) filter (where is_user), 0) as n_null",
        "count_if(is_user) as n_users",
        "count_if(not is_user) as n_songs",
        "coalesce(sum(n_pairs) filter (where is_user), 0) as n_pairs",
        "max(n_rows) filter (where is_user) as max_user_rows",
        "max(n_rows) filter (where not is_user) as max_song_rows",
        "min(low) as min_rating",
        "max(high) as max_rating",
        "try_divide(sum(total), sum(n_rated)) as mean_rating",
        *map(build_max_id_expr, PAIR_KEY),
    )


def estimate_audience_sizes(
    ratings: DataFrame, song_attributes: DataFrame, precision: int = 14
) -> DataFrame:
    """Return each artist's exact rating count and approximate distinct user count.

    HyperLogLog sketches of at most 2**``precision`` bytes are shuffled instead of user ids. At precision 14 the
    standard error is below one percent, and small audiences are counted almost exactly.
    """
    song_artists = song_attributes.filter("artist_id is not null").select(
        "song_id", "artist_id"
    )
    approx_user_count = hll_sketch_estimate(hll_sketch_agg("user_id", precision))
    return (
        join_evenly(ratings.select(*PAIR_KEY), song_artists, "song_id")
        .groupBy("artist_id")
        .agg(count("*").alias("n_rows"), approx_user_count.alias("n_users"))
    )

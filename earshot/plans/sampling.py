"""Jobs that split and sample the star ratings. Results are deterministic for a given seed, regardless of row order."""

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.draws import SEED
from earshot.operators import negatives, splits
from earshot.operators.ratings import (
    PAIR_KEY,
    get_implicit_ratings,
    get_explicit_ratings,
)
from earshot.scratch import materialize, materialize_with_aggregates
from earshot.session import run_concurrently
from earshot.sources.inputs import load_input_ratings
from earshot.sources.output import Output


def _load_ratings(spark: SparkSession, data_dir: str, files: str | None) -> DataFrame:
    return load_input_ratings(spark, data_dir, "star_ratings", files)


def random_split(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    test_share: float = 0.33,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split the ratings into train and test sets, by default about two thirds and one third."""
    return splits.random_split(
        get_explicit_ratings(_load_ratings(spark, data_dir, files)), test_share, seed
    )


def coverage_split(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    percent: int = 33,
    seed: int = SEED,
) -> DataFrame:
    """Hold out up to a given percentage of the ratings while keeping every user and song in the training set."""
    return splits.coverage_split(
        get_explicit_ratings(_load_ratings(spark, data_dir, files)), percent, seed
    )


def bucket_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Split the ratings into train, validation and test sets. A pair's assignment is stable as the data grows."""
    split_names = ("train", "validation", "test")
    split = splits.bucket_split(
        get_explicit_ratings(_load_ratings(spark, data_dir, files))
    )
    split, *sizes = materialize_with_aggregates(
        split, *[f"count_if(split_name = '{name}')" for name in split_names]
    )
    Output(spark, out_dir).report("bucket_sizes", **dict(zip(split_names, sizes)))
    return split


def user_holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    percent: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Write train and test files, holding out a percentage of each user's songs but keeping every song in training."""
    pairs = materialize(get_explicit_ratings(_load_ratings(spark, data_dir, files)))
    split = splits.user_holdout(pairs, percent, seed)
    output = Output(spark, out_dir)

    def write_and_count(name: str) -> int:
        triplets = split.filter(f"split_name = '{name}'").select(*PAIR_KEY, "rating")
        return spark.read.text(output.delimited(f"{name}_files", triplets, " ")).count()

    n_train, n_test, n_pairs, _ = run_concurrently(
        spark,
        lambda: write_and_count("train"),
        lambda: write_and_count("test"),
        pairs.count,
        lambda: output.delimited(
            "users_per_song", split.groupBy("song_id").count(), " "
        ),
    )
    if n_train + n_test != n_pairs:
        raise RuntimeError(
            f"{n_train} train and {n_test} test lines were written for {n_pairs} pairs"
        )
    output.report("holdout_sizes", train=n_train, test=n_test)
    return split


def fixed_size_sample(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    size: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Take a fixed-size uniform sample of the ratings for exploratory analysis."""
    return splits.sample_rows(
        get_explicit_ratings(_load_ratings(spark, data_dir, files)),
        PAIR_KEY,
        size,
        seed,
    )


def popularity_negatives(
    spark: SparkSession, data_dir: str, files: str | None = None, seed: int = SEED
) -> DataFrame:
    """Sample unrated user-song pairs as negatives, weighted by user activity and song popularity."""
    pairs = materialize(get_implicit_ratings(_load_ratings(spark, data_dir, files)))
    return negatives.sample_popularity_negatives(pairs, pairs, seed)


def uniform_negatives(
    spark: SparkSession, data_dir: str, files: str | None = None, seed: int = SEED
) -> DataFrame:
    """Uniformly sample unrated songs as negatives for each user, about one per song they have rated."""
    pairs = materialize(get_implicit_ratings(_load_ratings(spark, data_dir, files)))
    return negatives.sample_uniform_negatives(pairs, pairs, seed)

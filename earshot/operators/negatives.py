"""Negative sampling of unobserved user-song pairs for evaluation.

Samples are random indices joined to indexed rows, so the cost scales with the sample count rather than the cross
product of users and songs. Only the observed pairs that may have been sampled are shuffled.
"""

from pyspark.sql import DataFrame

from earshot.functions.draws import SEED, random_int
from earshot.operators.bloom import anti_join
from earshot.operators.ids import number_sorted
from earshot.operators.ordering import repeat_rows, with_position
from earshot.operators.ratings import PAIR_KEY


def sample_uniform_negatives(
    positives: DataFrame,
    observed: DataFrame,
    seed: int = SEED,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Uniformly sample one song for the user of each positive pair, from ``candidates`` (default: all observed songs).

    Samples that match an observed pair are dropped without resampling.
    """
    songs = number_sorted(
        observed if candidates is None else candidates, "song_id"
    ).withColumnRenamed("raw_id", "song_id")
    samples = repeat_rows(positives.groupBy("user_id").count(), "count", "draw_no")
    indexed = samples.withColumn(
        "id_index",
        random_int(max(songs.count(), 1), "uniform", seed, "user_id", "draw_no"),
    )
    return anti_join(
        indexed.join(songs, "id_index").select("user_id", "draw_no", "song_id"),
        observed,
        PAIR_KEY,
    )


def sample_popularity_negatives(
    positives: DataFrame, observed: DataFrame, seed: int = SEED
) -> DataFrame:
    """Sample half as many pairs as positives, each combining the user of one random positive with the song of another.

    This weights users by activity and songs by popularity. Samples that match an observed pair are dropped
    without resampling.
    """
    numbered = with_position(positives.select(*PAIR_KEY), PAIR_KEY)
    n_positives = numbered.count()
    samples = positives.sparkSession.range(n_positives // 2).toDF("draw_no")
    for key_col in PAIR_KEY:
        indexed = samples.withColumn(
            "position",
            random_int(max(n_positives, 1), f"popular {key_col}", seed, "draw_no"),
        )
        samples = indexed.join(numbered.select("position", key_col), "position").drop(
            "position"
        )
    return anti_join(samples.select("draw_no", *PAIR_KEY), observed, PAIR_KEY)


def label_pairs(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Union the positive pairs (``label`` 1) with the deduplicated negative pairs (``label`` 0)."""
    deduplicated = negatives.select(*PAIR_KEY).distinct()
    return positives.selectExpr(*PAIR_KEY, "1 as label").unionByName(
        deduplicated.selectExpr(*PAIR_KEY, "0 as label")
    )

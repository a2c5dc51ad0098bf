"""Uploader affinity samples: own tracks as positives, random tracks from other uploaders as negatives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    isnull,
    least,
    struct,
    when,
)

from earshot.functions.draws import SEED, lot, permuted
from earshot.operators.hot_keys import join_evenly
from earshot.operators.ordering import repeat_rows, with_position
from earshot.scratch import materialize


def affinity_samples(
    tracks: DataFrame, min_tracks: int = 10, seed: int = SEED
) -> DataFrame:
    """Build train and test rows of ``track_id`` and ``label`` for each announcer with at least ``min_tracks``.

    An announcer's own tracks are positives (label 1), with the earliest held out for testing. Each split gets an
    equal number of negatives (label 0), sampled without replacement from other announcers' tracks outside the
    test track's category.

    Tracks are indexed by category and announcer, so an announcer's excluded tracks form at most one contiguous
    range per category. Negatives come from a random permutation of the remaining positions, so the candidate pool
    is never materialized.
    """
    eligible = tracks.filter("announcer_id is not null and category is not null")
    indexed_tracks = with_position(
        eligible.select("category", "announcer_id", "id", "created_at"),
        ["category", "announcer_id", "id"],
    )
    announcers = materialize(_summarize_announcers(indexed_tracks, min_tracks))
    positives = join_evenly(
        indexed_tracks, announcers.select("announcer_id", "test_id"), "announcer_id"
    ).selectExpr(
        "announcer_id",
        "if(id = test_id, 'test', 'train') as split_name",
        "id as track_id",
        "1 as label",
    )

    sample_sizes = announcers.selectExpr(
        "announcer_id",
        "barred",
        f"{indexed_tracks.count()} - aggregate(barred, 0L, (total, run) -> total + run.size) as pool",
        "stack(2, 'test', 1L, 'train', n - 1) as (split_name, likes)",
    ).withColumn("draws", least("likes", "pool"))
    pool_index = permuted(
        col("draw_no"), col("pool"), lot("dislikes", seed, "announcer_id", "split_name")
    )
    position = aggregate(
        "barred",
        pool_index,
        lambda pos, run: when(pos >= run.start, pos + run.size).otherwise(pos),
    )
    negatives = (
        materialize(
            repeat_rows(sample_sizes, "draws", "draw_no")
            .withColumn("position", position)
            .drop("barred")
        )
        .join(indexed_tracks.select("position", "id"), "position")
        .selectExpr("announcer_id", "split_name", "id as track_id", "0 as label")
    )
    return positives.unionByName(negatives)


def _summarize_announcers(indexed_tracks: DataFrame, min_tracks: int) -> DataFrame:
    """Return each announcer's track count ``n``, ``test_id`` and sorted excluded position ranges (``barred``)."""
    position_range = struct(
        F.min("position").alias("start"), count("*").alias("size"), "category"
    )
    sort_key = struct(
        isnull("created_at").alias("is_undated"), "created_at", "id", "category"
    )
    return (
        indexed_tracks.groupBy("announcer_id", "category")
        .agg(position_range.alias("run"), F.min(sort_key).alias("first"))
        .groupBy("announcer_id")
        .agg(
            collect_list("run").alias("runs"),
            F.sum("run.size").alias("n"),
            F.min("first").alias("first"),
        )
        .filter(col("n") >= min_tracks)
        .withColumn("category", col("first.category"))
        .join(
            indexed_tracks.groupBy("category").agg(
                position_range.alias("category_run")
            ),
            "category",
        )
        .selectExpr(
            "announcer_id",
            "n",
            "first.id as test_id",
            "sort_array(array_append(filter(runs, run -> run.category != category), category_run)) as barred",
        )
    )

"""Content-based modelling jobs: category prediction, tag embeddings and uploader affinity.

``vectors_dir`` points to vectors saved by a training job, and ``title_files`` to the segmented titles of
``tracks_table``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from earshot.functions.draws import SEED
from earshot.functions.scores import DECIMALS
from earshot.functions.times import upload_time_columns
from earshot.operators.affinity import affinity_samples
from earshot.operators.categories import (
    listed,
    filter_listed_tracks,
    predict_categories,
    tag_similarity,
)
from earshot.operators.forests import score_by_group
from earshot.operators.meaning import embed_texts
from earshot.operators.metrics import accuracy
from earshot.operators.projection import fit_pca_plane
from earshot.plans.evaluation import report_curves
from earshot.scratch import materialize
from earshot.session import run_concurrently
from earshot.sources.inputs import load_input_tracks, load_input_vectors
from earshot.sources.output import Output
from earshot.sources.tables import read_table

# Track features for the per-uploader random forests. Nulls are imputed with -1, which is below all valid values.
AFFINITY_FEATURES = (
    "duration",
    "play_count",
    "day_of_week",
    "hour_of_day",
    "upload_year",
    "predicted_category",
)


def _load_content_inputs(
    spark: SparkSession,
    data_dir: str,
    vectors_dir: str | None,
    title_files: str | None = None,
    table: str = "tracks",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the tracks in listed categories, the category table and the word vectors."""
    categories = read_table(spark, data_dir, "categories")
    tracks = filter_listed_tracks(
        load_input_tracks(spark, data_dir, table, title_files), categories
    )
    return tracks, categories, load_input_vectors(spark, data_dir, vectors_dir)


def category_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vectors_dir: str | None = None,
    title_files: str | None = None,
    tracks_table: str = "tracks",
) -> DataFrame:
    """Predict each track's category from its tag embeddings, falling back to its other text."""
    predictions = predict_categories(
        *_load_content_inputs(spark, data_dir, vectors_dir, title_files, tracks_table)
    )
    return Output(spark, out_dir).table("category_predictions", predictions)


def category_accuracy(
    spark: SparkSession,
    data_dir: str,
    vectors_dir: str | None = None,
    title_files: str | None = None,
    tracks_table: str = "tracks",
) -> DataFrame:
    """Report category prediction accuracy with its binomial error."""
    is_correct = expr("predicted_category = category and basis != 'none'")
    return predict_categories(
        *_load_content_inputs(spark, data_dir, vectors_dir, title_files, tracks_table)
    ).agg(
        count("*").alias("n_tracks"),
        count_if(is_correct).alias("n_correct"),
        expr("count_if(basis = 'none') as n_unpredicted"),
        *accuracy(is_correct),
    )


def tag_category_report(
    spark: SparkSession, data_dir: str, vectors_dir: str | None = None
) -> DataFrame:
    """Report the semantic similarity between each category's name and its tracks' tags."""
    tracks, categories, vectors = _load_content_inputs(spark, data_dir, vectors_dir)
    stats = [
        expr(f"round({name}(closeness), {DECIMALS}) as {name}_closeness")
        for name in ("mean", "max", "min")
    ]
    report = (
        tag_similarity(tracks, categories, vectors)
        .groupBy("category")
        .agg(count("*").alias("n_tracks"), count("closeness").alias("n_scored"), *stats)
    )
    return listed(categories).join(report, "category")


def track_tag_embeddings(
    spark: SparkSession, data_dir: str, size: int = 400, vectors_dir: str | None = None
) -> DataFrame:
    """Embed each track's tags as a single unit vector."""
    tags = read_table(spark, data_dir, "tracks").select("id", "track_tags")
    return embed_texts(
        tags, "track_tags", load_input_vectors(spark, data_dir, vectors_dir), size
    )


def track_tag_map(
    spark: SparkSession, data_dir: str, size: int = 400, vectors_dir: str | None = None
) -> DataFrame:
    """Project the embeddings of track tags and category names into a shared 2D space with PCA."""
    tracks, categories, vectors = _load_content_inputs(spark, data_dir, vectors_dir)
    used_categories = listed(categories).join(
        tracks.select("category").distinct(), "category"
    )
    texts = tracks.selectExpr(
        "'track' as point_kind", "id", "category", "track_tags as text"
    ).union(
        used_categories.selectExpr(
            "'category'", "category as id", "category", "category_name"
        )
    )
    points = materialize(embed_texts(texts, "text", vectors, size).drop("n_known"))
    return fit_pca_plane(points, "embedding", size).project(points, "embedding")


def uploader_affinity_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_tracks: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Build balanced train and test samples per uploader: own uploads as positives, others' tracks as negatives."""
    tracks = filter_listed_tracks(
        read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "categories")
    )
    samples = affinity_samples(tracks, min_tracks, seed)
    output = Output(spark, out_dir)

    def write_split(split_name: str) -> DataFrame:
        return output.table(
            f"affinity_{split_name}", samples.filter(col("split_name") == split_name)
        )

    train, test = run_concurrently(
        spark, partial(write_split, "train"), partial(write_split, "test")
    )
    return train.unionByName(test)


def uploader_affinity_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_tracks: int = 10,
    trees: int = 25,
    seed: int = SEED,
    max_examples: int = 50_000,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Fit a random forest per uploader, and evaluate it on a held-out upload and another uploader's track.

    ``max_examples`` caps the number of labelled rows used to train each tree.
    """
    tracks, categories, vectors = _load_content_inputs(spark, data_dir, vectors_dir)

    def build_track_features() -> DataFrame:
        base_features = tracks.select(
            "id", "duration", "play_count", *upload_time_columns(col("created_at"))
        )
        features_expr = ", ".join(
            f"coalesce(double({name}), -1)" for name in AFFINITY_FEATURES
        )
        enriched = base_features.join(
            predict_categories(tracks, categories, vectors), "id"
        )
        return materialize(
            enriched.selectExpr("id as track_id", f"array({features_expr}) as features")
        )

    def build_labelled_samples() -> DataFrame:
        # The splits are sampled independently. A negative that appears in both is used only for testing.
        samples = affinity_samples(tracks, min_tracks, seed).groupBy(
            "announcer_id", "track_id", "label"
        )
        return samples.agg(expr("bool_or(split_name = 'test') as is_test"))

    features, samples = run_concurrently(
        spark, build_track_features, build_labelled_samples
    )
    examples = samples.join(features, "track_id")
    scored = score_by_group(
        examples, "announcer_id", ["track_id"], trees, seed, max_examples
    )
    output = Output(spark, out_dir)
    scores = output.table(
        "affinity_scores", scored.select("announcer_id", "label", "track_id", "score")
    )
    report_curves(output, "affinity", scores, "score")
    return scores

"""Resolve edits to catalogue categories, and match tracks to category names by semantic similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, explode, explode_outer

from earshot.functions.text import PROSE_COLUMNS, terms
from earshot.functions.vectors import cosine
from earshot.operators.hot_keys import join_evenly
from earshot.operators.meaning import get_known_words
from earshot.operators.nearest import best_matches
from earshot.scratch import materialize
from earshot.session import spread

NO_CATEGORY = -1


def listed(categories: DataFrame) -> DataFrame:
    """Return the ``category`` and ``category_name`` of catalogue categories, excluding in-house topics."""
    return categories.filter("topic_of is null").selectExpr(
        "id as category", "category_name"
    )


def filter_listed_tracks(tracks: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the tracks that belong to a catalogue category."""
    return tracks.join(listed(categories), "category", "left_semi")


def _category_word_vectors(categories: DataFrame, vectors: DataFrame) -> DataFrame:
    name_tokens = listed(categories).select(
        "category", explode(terms("category_name")).alias("token")
    )
    return materialize(
        name_tokens.join(get_known_words(vectors), "token").select("category", "vec")
    )


def predict_categories(
    tracks: DataFrame, categories: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Assign each track the listed category whose name contains the word most similar to one of its tags.

    Falls back to the track's full text if no tag has a positive cosine similarity. The best category is precomputed
    per token, so tracks only need a lookup, and long text is tokenised only for tracks that need the fallback.
    """
    name_vectors = _category_word_vectors(categories, vectors).toDF("id", "vec")
    token_matches = materialize(
        best_matches(
            vectors.selectExpr("token as id", "vec"), name_vectors, 1, "cosine"
        ).selectExpr(
            "query_id as token",
            "struct(-rounded as distance, match_id as category) as match",
        )
    )

    def find_best_category(
        df: DataFrame, text_col: Column | str, output_col: str
    ) -> DataFrame:
        tokens = df.select("id", explode(terms(text_col)).alias("token"))
        return (
            join_evenly(tokens, token_matches, "token")
            .groupBy("id")
            .agg(F.min("match").alias(output_col))
        )

    by_tags = materialize(
        find_best_category(tracks, "track_tags", "by_tags").filter(
            "by_tags.distance < 0"
        )
    )
    by_text = find_best_category(
        tracks.join(by_tags, "id", "left_anti"),
        concat_ws(" ", *PROSE_COLUMNS),
        "by_text",
    )
    return (
        tracks.join(by_tags, "id", "left")
        .join(by_text, "id", "left")
        .selectExpr(
            "id",
            "category",
            f"coalesce(by_tags.category, by_text.category, {NO_CATEGORY}) as predicted_category",
            "0d - coalesce(by_tags.distance, by_text.distance) as similarity",
            "if(by_tags is not null, 'tags', if(by_text is not null, 'text', 'none')) as basis",
        )
    )


def tag_similarity(
    tracks: DataFrame, categories: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute ``closeness`` per track: the maximum cosine similarity between a tag and a word in its category name."""
    tags = tracks.select(
        "id", "category", explode_outer(terms("track_tags")).alias("token")
    )
    similarities = materialize(
        spread(get_known_words(vectors))
        .join(tags.select("category", "token").distinct(), "token")
        .join(
            _category_word_vectors(categories, vectors).toDF("category", "name_vec"),
            "category",
        )
        .groupBy("category", "token")
        .agg(F.max(cosine("vec", "name_vec")).alias("closeness"))
    )
    scored = join_evenly(tags, similarities, ["category", "token"], "left")
    return scored.groupBy("id", "category").agg(F.max("closeness").alias("closeness"))


def effective_edits(categories: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the parsed edits that take effect when applied in order.

    Ids are never deleted, so order only matters relative to each new id's first 'new' edit: that edit takes
    effect, as do any later renames.
    """
    valid_edits = edits.filter("is_good").selectExpr(
        "*", "struct(file_path, line_no) as moment"
    )
    first_inserts = (
        valid_edits.filter("action = 'new'")
        .groupBy("id")
        .agg(F.min("moment").alias("birth"))
    )
    ids = materialize(
        categories.selectExpr("id", "true as is_old").join(first_inserts, "id", "full")
    )
    takes_effect = "if(action = 'new', is_old is null and moment = birth, is_old or moment > birth)"
    return valid_edits.join(ids, "id").filter(takes_effect).select(*edits.columns)

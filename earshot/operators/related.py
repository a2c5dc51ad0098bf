"""Lists of related tracks.

Lists are built for source tracks, which have a ``cat_id`` and a ``track_rank`` within that category. Each list is a
source row with a ``similar_tracks`` array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    col,
    desc,
    desc_nulls_last,
    explode_outer,
    expr,
    flatten,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from earshot.functions.lists import ids_or_empty, interleave, collect_ordered_list
from earshot.functions.scores import DECIMALS
from earshot.functions.text import tags, words
from earshot.functions.vectors import cosine
from earshot.operators.hot_keys import join_evenly
from earshot.operators.matching import find_top_k_titles
from earshot.operators.meaning import get_known_words
from earshot.operators.ordering import with_running_aggregates, top_per_group
from earshot.scratch import materialize
from earshot.session import repartition_by_key, spread

SOURCE_COLUMNS = ["cat_id", "track_id", "track_rank"]

# Number of most played tracks per category to build lists for.
POOL_SIZE = 20_000

# Number of salt buckets for an album's sources, and number of track ids collected per chunk.
_ALBUM_SALTS, _ALBUM_CHUNK = 64, 10_000

# Histogram buckets per doubling of the play count, giving at most about a thousand buckets per category.
_BANDS_PER_DOUBLING = 16


def get_popularity_order() -> list[Column]:
    """Return the track sort order: play count descending with nulls last, then id."""
    return [desc_nulls_last("play_count"), asc("id")]


def get_most_played(
    tracks: DataFrame,
    limit: int,
    columns: Sequence[str],
    categories: Sequence[int] | None = None,
) -> DataFrame:
    """Return the top ``limit`` tracks per category as sources with ``columns``, optionally only for ``categories``.

    A play count histogram prunes tracks that cannot qualify, so only the remaining candidates are sorted.
    """
    category_filter = (
        col("category").isin(*categories) if categories else col("category").isNotNull()
    )
    bucket_expr = (
        f"floor({_BANDS_PER_DOUBLING} * log2(greatest(play_count, 1))) as band"
    )
    bucketed = tracks.filter(category_filter).selectExpr(
        "category", "id", "play_count", bucket_expr, *columns
    )
    bucket_window = Window.partitionBy("category").orderBy(desc("band"))
    histogram = (
        bucketed.groupBy("category", "band")
        .count()
        .withColumn("ahead", F.sum("count").over(bucket_window) - col("count"))
    )
    cutoffs = (
        histogram.filter(col("ahead") < limit)
        .groupBy("category")
        .agg(F.min("band").alias("lowest_band"))
    )
    candidates = (
        bucketed.join(materialize(cutoffs), "category")
        .filter("band >= lowest_band")
        .drop("band", "lowest_band")
    )
    return top_per_group(
        candidates, ["category"], get_popularity_order(), limit
    ).selectExpr(
        "category as cat_id", "id as track_id", "place - 1L as track_rank", *columns
    )


def build_album_lists(sources: DataFrame, tracks: DataFrame) -> DataFrame:
    """For each source, list all other tracks with the same ``subordinated_album_id``, ordered by popularity.

    Each album is ranked once, across as many tasks as needed, and its list is assembled from chunks of track ids.
    The list is then replicated per salt, so the sources of a large album are not all expanded in one task. The list
    is still a single array value; use ``rank_album_tracks`` if an album may be too large for that.
    """
    album_key = "subordinated_album_id"
    sources = materialize(
        sources.select(
            *SOURCE_COLUMNS, album_key, (col("track_rank") % _ALBUM_SALTS).alias("salt")
        )
    )
    album_tracks = join_evenly(
        tracks.select(album_key, "id", "play_count"),
        sources.select(album_key).distinct(),
        album_key,
        "left_semi",
    )
    album_lists = (
        rank_album_tracks(album_tracks)
        .groupBy(
            col("album_id").alias(album_key),
            expr(f"place div {_ALBUM_CHUNK} as chunk_no"),
        )
        .agg(collect_ordered_list("track_id", "place").alias("chunk"))
        .groupBy(album_key)
        .agg(flatten(collect_ordered_list("chunk", "chunk_no")).alias("members"))
    )
    salted_lists = (
        sources.select(album_key, "salt").distinct().join(album_lists, album_key)
    )
    other_track_ids = ids_or_empty(array_remove("members", col("track_id")))
    joined = repartition_by_key(sources, album_key, "salt").join(
        salted_lists, [album_key, "salt"], "left"
    )
    return joined.select(*SOURCE_COLUMNS, other_track_ids.alias("similar_tracks"))


def rank_album_tracks(tracks: DataFrame) -> DataFrame:
    """Rank each album's tracks by popularity, one row per track. Unlike an array, this scales to any album size."""
    album_tracks = tracks.selectExpr(
        "subordinated_album_id as album_id", "id", "play_count"
    ).filter("album_id is not null")
    ranked = with_running_aggregates(
        album_tracks,
        ["album_id"],
        get_popularity_order(),
        {"place": lit(1)},
        totals={"n_tracks": "place"},
    )
    return ranked.selectExpr("album_id", "place", "id as track_id", "n_tracks")


def build_tag_lists(
    sources: DataFrame, tracks: DataFrame, per_tag: int = 10
) -> DataFrame:
    """For each of a source's ``track_tags`` in order, list the most played other tracks that have only that tag.

    The top ``per_tag + 1`` tracks of each tag are kept before the join, in case the source is among them.
    """
    single_tag_tracks = tracks.filter(~col("track_tags").contains(",")).selectExpr(
        "track_tags as tag", "id", "play_count"
    )
    top_tracks_by_tag = materialize(
        top_per_group(single_tag_tracks, ["tag"], get_popularity_order(), per_tag + 1)
        .groupBy("tag")
        .agg(collect_ordered_list("id", "place").alias("leaders"))
    )
    other_track_ids = ids_or_empty(
        F.slice(array_remove("leaders", col("track_id")), 1, per_tag)
    )
    source_tags = sources.select(
        *SOURCE_COLUMNS, posexplode_outer(tags("track_tags")).alias("pos", "tag")
    )
    return (
        join_evenly(source_tags, top_tracks_by_tag, "tag", "left")
        .withColumn("others", other_track_ids)
        .groupBy(*SOURCE_COLUMNS)
        .agg(flatten(collect_ordered_list("others", "pos")).alias("similar_tracks"))
    )


def _find_title_matches(
    sources: DataFrame, vectors: DataFrame, top_k: int, with_points: bool
) -> DataFrame:
    titles = sources.select(*SOURCE_COLUMNS, words("track_title")).toDF(
        "cell", "id", "rank", "words"
    )
    flagged_titles = titles.selectExpr("*", "true as is_probe", "true as is_candidate")
    matches = find_top_k_titles(
        flagged_titles, vectors, top_k, with_points=with_points
    ).toDF(*SOURCE_COLUMNS, "matches")
    return matches.withColumn(
        "matches", expr("filter(matches, match -> match.id != track_id)")
    )


def match_lists(sources: DataFrame, vectors: DataFrame, top_k: int = 50) -> DataFrame:
    """For each source, list the sources in its category with the most similar ``track_title``, compared word by word.

    Self-matches are removed after the top-k selection, so a list usually has ``top_k - 1`` entries.
    """
    return _find_title_matches(sources, vectors, top_k, False).selectExpr(
        *SOURCE_COLUMNS, "matches.id as similar_tracks"
    )


def rerank_matches(
    sources: DataFrame, vectors: DataFrame, top_k: int = 50
) -> DataFrame:
    """Rerank the entries of ``match_lists`` by the score (``points``) of their optimal word assignment."""
    entries_expr = "transform(matches, (match, n) -> struct(-match.points as deficit, n + 1 as greedy, match.id))"
    return (
        _find_title_matches(sources, vectors, top_k, True)
        .selectExpr("track_id", f"posexplode(sort_array({entries_expr}))")
        .selectExpr(
            "track_id",
            "col.id as similar_track_id",
            "col.greedy as greedy_place",
            "bigint(-col.deficit) as points",
            "pos + 1 as place",
        )
    )


def select_topic_sources(
    categories: DataFrame,
    tracks: DataFrame,
    vectors: DataFrame,
    pool_size: int = 200_000,
    limit: int = 5_000,
    min_score: float | None = None,
) -> DataFrame:
    """Select each topic's source tracks from its parent category.

    Tracks are ranked by the highest cosine similarity between any title word and the topic's search word.
    """
    topics = categories.filter("topic_of is not null and topic_word is not null")
    category_tracks = tracks.join(
        topics.selectExpr("topic_of as category"), "category", "left_semi"
    )
    candidates = get_most_played(
        category_tracks, pool_size, ["track_title"]
    ).withColumnRenamed("cat_id", "topic_of")
    title_words = materialize(
        candidates.join(topics.withColumnRenamed("id", "cat_id"), "topic_of").select(
            *SOURCE_COLUMNS,
            "track_title",
            "topic_word",
            explode_outer(words("track_title")).alias("token"),
        )
    )
    known_words = get_known_words(vectors)
    similarities = materialize(
        spread(known_words)
        .join(title_words.select("topic_word", "token").distinct(), "token")
        .join(known_words.toDF("topic_word", "topic_vec"), "topic_word")
        .select(
            "topic_word",
            "token",
            F.round(cosine("vec", "topic_vec"), DECIMALS).alias("score"),
        )
    )
    scored = (
        join_evenly(title_words, similarities, ["topic_word", "token"], "left")
        .groupBy(*SOURCE_COLUMNS, "track_title")
        .agg(expr("coalesce(max(score), 0d) as score"))
    )
    if min_score is not None:
        scored = scored.filter(col("score") >= min_score)
    return top_per_group(
        scored, ["cat_id"], [desc("score"), "track_rank"], limit
    ).selectExpr(
        "cat_id", "track_id", "place - 1L as track_rank", "score", "track_title"
    )


def explode_known_members(lists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Explode the lists into ``pos`` and ``member`` rows, keeping only tracks that are in the catalogue."""
    entries = lists.select(
        "*", posexplode("similar_tracks").alias("pos", "member")
    ).drop("similar_tracks")
    return join_evenly(
        entries, tracks.selectExpr("id as member"), "member", "left_semi"
    )


def blend_lists(lists: DataFrame, tracks: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Interleave each source's lists of the given ``kinds``, dropping the source, duplicates and unknown tracks."""
    key_columns = ["cat_id", "track_id"]
    pivoted_lists = (
        explode_known_members(lists, tracks)
        .filter("member != track_id")
        .groupBy(*key_columns, "list_kind")
        .agg(collect_ordered_list("member", "pos").alias("queue"))
        .unionByName(lists.select(*key_columns), allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            *[
                F.max(when(col("list_kind") == kind, col("queue"))).alias(kind)
                for kind in kinds
            ]
        )
    )
    return pivoted_lists.select(
        *key_columns, interleave(*kinds).alias("related_tracks")
    )


def audit_lists(lists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count lists, empty lists, entries and references to unknown tracks per ``list_kind`` and category."""
    track_refs = lists.selectExpr(
        "list_kind",
        "cat_id",
        "track_id",
        "size(similar_tracks) as length",
        "posexplode(concat(array(track_id), similar_tracks)) as (pos, id)",
    )
    conditions = {
        "n_lists": "pos = 0",
        "n_empty": "length = 0",
        "n_unknown_sources": "pos = 0 and is_known is null",
        "n_members": "pos > 0",
        "n_unknown_members": "pos > 0 and is_known is null",
    }
    return (
        join_evenly(
            track_refs, tracks.selectExpr("id", "true as is_known"), "id", "left"
        )
        .groupBy("list_kind", "cat_id")
        .agg(
            *[
                expr(f"count_if({condition}) as {name}")
                for name, condition in conditions.items()
            ]
        )
    )

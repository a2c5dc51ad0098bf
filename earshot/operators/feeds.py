"""Build user feeds by interleaving the related-track lists of each user's most recently viewed tracks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    expr,
    get,
    min_by,
    posexplode,
    row_number,
)

from earshot.functions.lists import interleave, collect_ordered_list
from earshot.operators.hot_keys import join_evenly
from earshot.operators.ordering import top_per_group
from earshot.operators.related import explode_known_members
from earshot.scratch import materialize
from earshot.session import repartition_by_key

SEEDS = 3
DISPLAY_COLUMNS = [
    "track_title",
    "cover_url_large",
    "play_url_64",
    "announcer_nickname",
]


def valid_views(affinity_log: DataFrame) -> DataFrame:
    """Return view events with non-null ``user_id``, ``track_id`` and ``last_viewed``."""
    views = affinity_log.filter("affinity = 0").selectExpr(
        "user_id", "track_id", "event_time as last_viewed"
    )
    return views.filter(
        "user_id is not null and track_id is not null and last_viewed is not null"
    )


def latest_views(views: DataFrame, n_seeds: int = SEEDS) -> DataFrame:
    """Return each user's ``n_seeds`` most recently viewed distinct tracks, ranked by ``place``.

    Supports incremental updates: the result can be passed back in with newer or older views, repeatedly, in any order.
    """
    per_track = views.groupBy("user_id", "track_id").agg(
        F.max("last_viewed").alias("last_viewed")
    )
    latest = top_per_group(
        per_track, ["user_id"], [desc("last_viewed"), "track_id"], n_seeds
    )
    return latest.select("user_id", "place", "track_id", "last_viewed")


def build_track_queues(related_lists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Concatenate each track's lists into a ``queue`` by descending category, dropping entries not in ``tracks``."""
    queue = collect_ordered_list("member", bitwise_not("cat_id"), "pos")
    return materialize(
        explode_known_members(related_lists, tracks)
        .groupBy("track_id")
        .agg(queue.alias("queue"))
    )


def build_feed_rows(
    seeds: DataFrame, queues: DataFrame, tracks: DataFrame, n_seeds: int = SEEDS
) -> DataFrame:
    """Return one row per feed entry, with its seed track and display columns.

    A user has at most ``n_seeds`` queues, so groups stay small even for very active users.
    """
    feed_order = expr(f"bigint(pos) * {n_seeds} + place")
    # Materialize first: seeds still partitioned by user would skip the shuffle and be exploded in too few tasks.
    seed_queues = join_evenly(materialize(seeds), queues, "track_id")
    entries = (
        repartition_by_key(seed_queues, "user_id")
        .selectExpr(
            "user_id", "place", "track_id as seed", "posexplode(queue) as (pos, entry)"
        )
        .groupBy("user_id", col("entry").alias("track_id"))
        .agg(
            F.min(feed_order).alias("turn"),
            min_by("seed", feed_order).alias("seed_track_id"),
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy("user_id").orderBy("turn"))
        )
    )
    metadata = tracks.selectExpr("id as track_id", *DISPLAY_COLUMNS)
    enriched = join_evenly(
        entries,
        metadata,
        "track_id",
        sketched=seed_queues.selectExpr("explode(queue) as track_id"),
    )
    return enriched.select(
        "user_id", "place", "track_id", "seed_track_id", *DISPLAY_COLUMNS
    )


def with_feed(
    listeners: DataFrame, queues: DataFrame, n_seeds: int = SEEDS
) -> DataFrame:
    """Add ``feed_tracks`` to a DataFrame with one row per listener and a ``seed_tracks`` array."""
    seeds = listeners.select("*", posexplode("seed_tracks").alias("pos", "track_id"))
    listener_queues = (
        join_evenly(seeds, queues, "track_id", "left")
        .groupBy(*listeners.columns)
        .agg(collect_ordered_list("queue", "pos").alias("queues"))
    )
    feed = interleave(*[get("queues", i) for i in range(n_seeds)])
    return listener_queues.select(*listeners.columns, feed.alias("feed_tracks"))

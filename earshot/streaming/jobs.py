"""Streaming jobs. Each incrementally updates a table under ``out_dir`` and returns it.

Jobs read the Parquet files that arrive in ``inbox``; without an inbox, the stored input table is processed as a
backlog. State is held in the query's checkpoint, so a micro-batch only writes to the table. When restarted with the
same ``out_dir``, a job resumes from that checkpoint. Upserts are versioned by batch ID, so no batch is applied
twice. There are no watermarks: late rows are processed like any other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, explode

from earshot.operators import feeds
from earshot.operators.lookups import PAGE_BYTES, PartitionedLookup
from earshot.session import cached, run_concurrently
from earshot.sources.inputs import load_input_match_lists
from earshot.sources.keyed_table import KeyedTable
from earshot.sources.output import Output
from earshot.sources.responses import extract_track_records, find_invalid_responses
from earshot.sources.tables import SCHEMAS, read_table
from earshot.streaming.arrivals import (
    read_input_stream,
    get_table_glob,
    build_upsert_writer,
    run_streams,
)
from earshot.streaming.state import update_listener_seeds, get_latest_versions

_LISTENER_SCHEMA = (
    "user_id string, seed_tracks array<bigint>, seed_times array<timestamp>"
)


def stream_latest_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each listener's three most recently viewed tracks as events arrive."""
    output = Output(spark, out_dir)
    table = KeyedTable(
        spark, output.path("latest_views"), _LISTENER_SCHEMA, ["user_id"]
    )
    events_df = read_input_stream(spark, data_dir, "affinity_log", output, inbox)
    run_streams(
        every,
        build_upsert_writer(update_listener_seeds(feeds.valid_views(events_df)), table),
    )
    seeds_df = table.read().selectExpr(
        "*", "posexplode(seed_tracks) as (pos, track_id)"
    )
    return seeds_df.selectExpr(
        "user_id", "pos + 1 as place", "track_id", "seed_times[pos] as last_viewed"
    )


def stream_history_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    published_dir: str | None = None,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Refresh listeners' feeds from the published match lists as their views arrive.

    On startup, the lists are partitioned by track into pages of ``page_bytes``. Each micro-batch reads only the pages
    that contain its seed tracks.
    """
    output = Output(spark, out_dir)
    table = KeyedTable(
        spark,
        output.path("live_feeds"),
        f"{_LISTENER_SCHEMA}, feed_tracks array<bigint>",
        ["user_id"],
    )
    match_lists_df = load_input_match_lists(spark, data_dir, published_dir)
    tracks_df = read_table(spark, data_dir, "tracks")
    queue_lookup, events_df = run_concurrently(
        spark,
        lambda: PartitionedLookup(
            feeds.build_track_queues(match_lists_df, tracks_df), "track_id", page_bytes
        ),
        lambda: read_input_stream(spark, data_dir, "affinity_log", output, inbox),
    )

    def upsert_feeds(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as listeners_df, cached(
            queue_lookup.rows_for(listeners_df.select(explode("seed_tracks")))
        ) as queues_df:
            table.upsert(feeds.with_feed(listeners_df, queues_df), batch_id)

    run_streams(
        every,
        build_upsert_writer(
            update_listener_seeds(feeds.valid_views(events_df)), table, upsert_feeds
        ),
    )
    return table.read().drop("seed_times")


def stream_catalogue_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge crawled track records into the stored catalogue as they arrive, keeping each track's latest version.

    Existing tracks are loaded once, in the first micro-batch, as versions with a null ``response_id``. Responses with
    no records are quarantined in ``responses_refused``. So are responses containing records with no ID, along with
    the ``pos`` of each such record.
    """
    output = Output(spark, out_dir)
    schema = f"{SCHEMAS['tracks']}, response_id bigint"
    table = KeyedTable(spark, output.path("live_catalogue"), schema, ["id"])
    responses_df = read_input_stream(spark, data_dir, "api_responses", output, inbox)
    existing_df = spark.readStream.schema(SCHEMAS["tracks"]).parquet(
        get_table_glob(data_dir, "tracks")
    )
    versions_df = existing_df.unionByName(
        extract_track_records(responses_df).filter("id is not null"),
        allowMissingColumns=True,
    )
    latest_df = get_latest_versions(
        versions_df, "id", ["updated_at", "response_id", "pos"]
    ).drop("pos")

    quarantine_path = output.path("responses_refused")
    quarantine_writer = find_invalid_responses(responses_df).writeStream.format(
        "parquet"
    )
    run_streams(
        every,
        build_upsert_writer(latest_df, table),
        quarantine_writer.options(
            path=quarantine_path, checkpointLocation=f"{quarantine_path}_progress"
        ),
    )
    return table.read()


def stream_song_popularity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each song's rating count and mean rating as ratings arrive."""
    output = Output(spark, out_dir)
    schema = "song_id bigint, n_rows bigint, n_rated bigint, mean_rating double"
    table = KeyedTable(spark, output.path("song_popularity"), schema, ["song_id"])
    rating_stats_df = (
        read_input_stream(spark, data_dir, "star_ratings", output, inbox)
        .groupBy("song_id")
        .agg(
            count("*").alias("n_rows"),
            count("rating").alias("n_rated"),
            avg("rating").alias("mean_rating"),
        )
    )
    run_streams(every, build_upsert_writer(rating_stats_df, table))
    return table.read()

"""Jobs that prepare search terms for the crawler and flatten its API responses into files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from earshot.functions.text import search_term
from earshot.operators.ordering import first_per_group
from earshot.plans.catalogue import write_catalogue_files
from earshot.scratch import materialize
from earshot.session import run_concurrently, spread
from earshot.sources.output import Output
from earshot.sources.responses import (
    extract_album_records,
    resolve_shop_links,
    extract_track_records,
)
from earshot.sources.tables import read_table
from earshot.sources.text_formats import LINK_COLUMNS


def track_responses_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten nested track records from the crawl into pipe-delimited catalogue files.

    Line breaks are replaced with spaces in the files to keep one record per line. The returned DataFrame retains them.
    """
    records = materialize(
        extract_track_records(spread(read_table(spark, data_dir, "api_responses")))
    )
    write_catalogue_files(Output(spark, out_dir), "catalogue_files", records)
    return records


def album_responses_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten crawled album playlists into CSV files with one record per track."""
    records = materialize(
        extract_album_records(read_table(spark, data_dir, "api_responses"))
    )
    Output(spark, out_dir).delimited(
        "album_files", records.drop("response_id", "pos"), ","
    )
    return records


def song_search_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one cleaned title and artist name per song for use as shop search terms.

    If a song has several spellings, the first in alphabetical order is used.
    """
    spellings = (
        read_table(spark, data_dir, "song_plays")
        .select("song_id", "title", "artist_name")
        .distinct()
    )
    deduplicated = first_per_group(
        spellings, ["song_id"], [asc_nulls_last("title"), asc_nulls_last("artist_name")]
    )
    output = Output(spark, out_dir)
    cleaned = deduplicated.select(
        "song_id",
        search_term(col("title")).alias("search_title"),
        search_term(col("artist_name")).alias("search_artist"),
    )
    terms = output.table("search_terms", cleaned)
    output.lines("song_ids", terms, "song_id")
    return terms


def song_link_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve one shop link per searched song, preferring the first shop, and list the unmatched songs."""
    links = materialize(
        resolve_shop_links(read_table(spark, data_dir, "api_responses"))
    )
    output = Output(spark, out_dir)
    run_concurrently(
        spark,
        lambda: output.delimited(
            "link_files",
            links.filter("endpoint is not null").select(*LINK_COLUMNS),
            ",",
        ),
        lambda: output.lines(
            "unmatched_songs", links.filter("endpoint is null"), "song_id"
        ),
    )
    return links

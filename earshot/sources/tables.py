"""Input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

# Catalogue column names and types, in the order they appear in catalogue files.
CATALOGUE_COLUMNS = {
    "id": "bigint",
    "kind": "string",
    "track_title": "string",
    "track_tags": "string",
    "track_intro": "string",
    "category": "bigint",
    "cover_url_small": "string",
    "cover_url_middle": "string",
    "cover_url_large": "string",
    "announcer_id": "bigint",
    "announcer_nickname": "string",
    "announcer_avatar_url": "string",
    "announcer_is_verified": "string",
    "duration": "double",
    "play_count": "bigint",
    "favorite_count": "bigint",
    "comment_count": "bigint",
    "download_count": "bigint",
    "play_url_32": "string",
    "play_size_32": "bigint",
    "play_url_64": "string",
    "play_size_64": "bigint",
    "download_url": "string",
    "subordinated_album_id": "bigint",
    "subordinated_album_album_title": "string",
    "subordinated_album_cover_url_small": "string",
    "subordinated_album_cover_url_middle": "string",
    "subordinated_album_cover_url_large": "string",
    "source_type": "int",
    "updated_at": "bigint",
    "created_at": "bigint",
}

SCHEMAS = {
    "star_ratings": "user_id bigint, song_id bigint, rating double",
    "starter_factors": "side string, entity_id bigint, factors array<double>",
    "song_attributes": "song_id bigint, album_id bigint, artist_id bigint, genre_id bigint",
    "genres": "genre_id bigint, parent_genre_id bigint, genre_level int, genre_name string",
    "song_plays": (
        "user_id string, song_id string, rating double, artist_vendor_id bigint, artist_familiarity double,"
        " artist_hotness double, danceability double, energy double, loudness double, tempo double,"
        " title string, artist_name string"
    ),
    "tracks": ", ".join(
        f"{name} {data_type}" for name, data_type in CATALOGUE_COLUMNS.items()
    ),
    "categories": "id bigint, category_name string, topic_of bigint, topic_word string",
    "word_vectors": "token string, vec array<float>",
    "affinity_log": "user_id string, track_id bigint, affinity int, event_time timestamp",
    "mood_clips": "clip_id bigint, mood string, pixels binary",
    "audio_files": "clip_id bigint, mood string, audio binary",
    "unspaced_tracks": (
        "id bigint, category bigint, play_count bigint, track_title string, track_tags string, track_intro string"
    ),
    "api_responses": (
        "response_id bigint, fetched_at timestamp, endpoint string, request_key string, body string"
    ),
    "file_lines": "file_path string, line_no bigint, file_kind string, line_text string",
    "pages": "page_id bigint, url string, html string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))

"""Flatten crawled JSON responses into records. Malformed JSON bodies yield no records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, desc, from_json, lit, when

from earshot.functions.text import PROSE_COLUMNS, without_separators
from earshot.operators.ordering import first_per_group
from earshot.sources.tables import CATALOGUE_COLUMNS
from earshot.sources.text_formats import LINK_COLUMNS

_TRACKS_BODY_SCHEMA = """struct<tracks: array<struct<
    id: bigint, kind: string, track_title: string, track_tags: string, track_intro: string,
    category_id: bigint, cover_url_small: string, cover_url_middle: string, cover_url_large: string,
    announcer: struct<id: bigint, nickname: string, avatar_url: string, is_verified: boolean>,
    duration: double, play_count: bigint, favorite_count: bigint, comment_count: bigint,
    download_count: bigint, play_url_32: string, play_size_32: bigint, play_url_64: string,
    play_size_64: bigint, download_url: string,
    subordinated_album: struct<id: bigint, album_title: string,
        cover_url_small: string, cover_url_middle: string, cover_url_large: string>,
    source: int, updated_at: bigint, created_at: bigint>>>"""

# Album track fields as (column name, JSON key, data type).
_ALBUM_FIELDS = (
    ("track_id", "trackId", "decimal(38)"),
    ("uid", "uid", "decimal(38)"),
    ("title", "title", "string"),
    ("album_title", "albumTitle", "string"),
    ("album_id", "albumId", "decimal(38)"),
    ("album_image", "albumImage", "string"),
    ("duration", "duration", "decimal(38)"),
    ("is_paid", "isPaid", "boolean"),
    ("play_url_32", "playUrl32", "string"),
    ("play_url_64", "playUrl64", "string"),
    ("download_url", "downloadUrl", "string"),
    ("play_path_aac_164", "playPathAacv164", "string"),
    ("play_path_aac_224", "playPathAacv224", "string"),
)

_FIRST_SHOP_BODY_SCHEMA = """struct<tracks: struct<items: array<struct<
    name: string, id: string, artists: array<struct<name: string, id: string>>,
    external_urls: struct<web: string>,
    album: struct<name: string, id: string, images: array<struct<url: string>>>>>>>"""

_SECOND_SHOP_BODY_SCHEMA = """struct<response: struct<searchResults: struct<searchResult: struct<track: struct<
    title: string, `@id`: string, artist: struct<name: string, `@id`: string, url: string>,
    release: struct<title: string, `@id`: string, image: string>>>>>>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_response_bodies(
    responses: DataFrame, endpoint: str, schema: str
) -> DataFrame:
    """Parse an endpoint's response bodies into a ``document`` column, which is null for malformed JSON.

    Spark returns partial results for malformed documents and ignores trailing text after valid ones. To detect
    both, the body is wrapped in an envelope whose last key is reached only if the body is exactly one JSON value.
    """
    wrapped = concat(lit('{"document":'), "body", lit(',"whole":true}'))
    envelope = from_json(
        wrapped, f"document {schema}, whole boolean", _STRICT_JSON_OPTIONS
    )
    return (
        responses.filter(col("endpoint") == endpoint)
        .withColumn("envelope", envelope)
        .selectExpr(
            *responses.columns,
            "if(envelope.whole, envelope.document, null) as document",
        )
    )


def _format_boolean(flag: Column) -> Column:
    return when(flag, "True").when(~flag, "False")


def _extract_catalogue_field(column: str) -> Column:
    field_path = {"category": "category_id", "source_type": "source"}.get(
        column, column
    )
    for struct_name in ("announcer", "subordinated_album"):
        field_path = field_path.replace(f"{struct_name}_", f"{struct_name}.")
    value = col(f"record.{field_path}")
    if column == "announcer_is_verified":
        return _format_boolean(value)
    return without_separators(value) if column in PROSE_COLUMNS else value


def extract_track_records(responses: DataFrame) -> DataFrame:
    """Explode 'tracks' responses into one catalogue row per record, with ``response_id`` and ``pos``."""
    records = _parse_response_bodies(
        responses, "tracks", _TRACKS_BODY_SCHEMA
    ).selectExpr("response_id", "posexplode(document.tracks) as (pos, record)")
    return records.select(
        "response_id",
        "pos",
        *[_extract_catalogue_field(c).alias(c) for c in CATALOGUE_COLUMNS],
    )


def find_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return one row per 'tracks' response with no records (null ``pos``) and per record with no id (its ``pos``)."""
    records = _parse_response_bodies(
        responses, "tracks", _TRACKS_BODY_SCHEMA
    ).selectExpr(
        *responses.columns, "posexplode_outer(document.tracks) as (pos, record)"
    )
    return records.filter("record.id is null").drop("record")


def extract_album_records(responses: DataFrame) -> DataFrame:
    """Explode successful 'album' responses into one row of strings per track, with 'NA' for missing values."""
    fields = ", ".join(f"{key}: {data_type}" for _, key, data_type in _ALBUM_FIELDS)
    albums = _parse_response_bodies(
        responses, "album", f"struct<ret: bigint, data: array<struct<{fields}>>>"
    )
    records = albums.selectExpr(
        "response_id",
        "posexplode(if(document.ret = 0, document.data, null)) as (pos, record)",
    )

    def format_field(key: str, data_type: str) -> Column:
        value = col(f"record.{key}")
        text = (
            _format_boolean(value) if data_type == "boolean" else value.cast("string")
        )
        return coalesce(text, lit("NA"))

    columns = [
        format_field(key, data_type).alias(column)
        for column, key, data_type in _ALBUM_FIELDS
    ]
    return records.select("response_id", "pos", *columns)


def resolve_shop_links(responses: DataFrame) -> DataFrame:
    """Return each searched song's earliest complete result, preferring the first shop, or nulls if there is none."""
    key_columns = ["request_key as song_id", "endpoint", "response_id"]
    first_shop = (
        _parse_response_bodies(responses, "search_a", _FIRST_SHOP_BODY_SCHEMA)
        .selectExpr("*", "get(document.tracks.items, 0) as hit")
        .selectExpr(
            *key_columns,
            """array(hit.name, hit.id, get(hit.artists, 0).name, get(hit.artists, 0).id,
                hit.external_urls.web, hit.album.name, hit.album.id, get(hit.album.images, 0).url) as link""",
        )
    )
    second_shop = (
        _parse_response_bodies(responses, "search_b", _SECOND_SHOP_BODY_SCHEMA)
        .selectExpr("*", "document.response.searchResults.searchResult.track as hit")
        .selectExpr(
            *key_columns,
            """array(hit.title, hit.`@id`, hit.artist.name, hit.artist.`@id`,
                hit.artist.url, hit.release.title, hit.release.`@id`, hit.release.image) as link""",
        )
    )
    candidates = first_shop.unionByName(second_shop).selectExpr(
        "*", "forall(link, v -> v is not null) as is_full"
    )
    best_matches = first_per_group(
        candidates, ["song_id"], [desc("is_full"), "endpoint", "response_id"]
    )
    link_exprs = [
        f"if(is_full, link[{i}], null) as {column}"
        for i, column in enumerate(LINK_COLUMNS[1:])
    ]
    return best_matches.selectExpr(
        "song_id", "if(is_full, endpoint, null) as endpoint", *link_exprs
    )

"""Parsers for the text formats that jobs exchange.

Each parser takes numbered lines and adds the format's columns and an ``is_good`` flag, keeping invalid lines.
The caller decides whether to drop, count or quarantine them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    lower,
    replace,
    size,
    split,
    transform,
    when,
)

from earshot.functions.parsing import csv_fields, to_integer, to_number, to_type
from earshot.functions.text import words
from earshot.sources.tables import CATALOGUE_COLUMNS

# The fields of a shop link file, in order.
LINK_COLUMNS = (
    "song_id",
    "track_title",
    "track_id",
    "artist_name",
    "artist_id",
    "artist_url",
    "release_title",
    "release_id",
    "release_image",
)

# The full-width comma that separates the id from the words in segmented text.
SEGMENT_DELIMITER = "，"


def _parse_fields(
    lines: DataFrame, fields: Column, columns: Mapping[str, Column], is_valid: str
) -> DataFrame:
    # Use a generator so the fields are evaluated once; Spark would inline a plain column expression into every filter.
    return (
        lines.withColumn("fields", explode(array(fields)))
        .withColumns(columns)
        .withColumn("is_good", expr(f"coalesce({is_valid}, false)"))
        .drop("fields")
    )


def _get_field(index: int) -> Column:
    return expr(f"get(fields, {index})")


def _cast_fields(column_types: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: to_type(_get_field(i), data_type)
        for i, (name, data_type) in enumerate(column_types.items())
    }


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Parse pipe-separated catalogue records. Valid lines have all fields and an id; other numbers may be null."""
    is_valid = f"size(fields) = {len(CATALOGUE_COLUMNS)} and id is not null"
    return _parse_fields(
        lines,
        csv_fields(col("line_text"), "|"),
        _cast_fields(CATALOGUE_COLUMNS),
        is_valid,
    )


def parse_links(lines: DataFrame) -> DataFrame:
    """Parse comma-separated shop links. Valid lines have all fields and a song id."""
    columns = _cast_fields(dict.fromkeys(LINK_COLUMNS, "string"))
    is_valid = f"size(fields) = {len(LINK_COLUMNS)} and song_id != ''"
    return _parse_fields(lines, csv_fields(col("line_text"), ","), columns, is_valid)


def parse_headlines(lines: DataFrame) -> DataFrame:
    """Parse comma-separated headlines, skipping the header line."""
    columns = _cast_fields(
        {"published": "string", "outlet": "string", "link": "string", "title": "string"}
    )
    fields = csv_fields(col("line_text"), ",")
    return _parse_fields(
        lines.filter("line_no > 0"), fields, columns, f"size(fields) = {len(columns)}"
    )


def parse_triplets(lines: DataFrame, binary: bool = False) -> DataFrame:
    """Parse 'user song rating' lines. With ``binary``, every rating is 1, whether or not the line has one."""
    columns = _cast_fields(
        {"user_id": "bigint", "song_id": "bigint", "rating": "double"}
    )
    if binary:
        columns["rating"] = lit(1.0)
    is_valid = "user_id is not null and song_id is not null and rating is not null"
    return _parse_fields(lines, words("line_text"), columns, is_valid)


def parse_song_attributes(lines: DataFrame) -> DataFrame:
    """Parse 'song album artist genre' lines."""
    columns = _cast_fields(
        dict.fromkeys(["song_id", "album_id", "artist_id", "genre_id"], "bigint")
    )
    return _parse_fields(
        lines, words("line_text"), columns, "size(fields) = 4 and song_id is not null"
    )


def parse_genres(lines: DataFrame) -> DataFrame:
    """Parse 'genre parent level name' lines. The name may have several words."""
    columns = _cast_fields(
        {"genre_id": "bigint", "parent_genre_id": "bigint", "genre_level": "int"}
    )
    columns["genre_name"] = expr("array_join(slice(fields, 4, size(fields)), ' ')")
    is_valid = "size(fields) >= 4 and genre_id is not null and genre_level is not null"
    return _parse_fields(lines, words("line_text"), columns, is_valid)


def parse_segmented(lines: DataFrame) -> DataFrame:
    """Parse 'id ， word word ...' lines, ignoring any text after a second delimiter."""
    columns = {
        "track_id": to_integer(replace(_get_field(0), lit(" "))),
        "words": words(_get_field(1)),
    }
    is_valid = "size(fields) >= 2 and track_id is not null"
    return _parse_fields(
        lines, split("line_text", SEGMENT_DELIMITER, -1), columns, is_valid
    )


def parse_word_vectors(lines: DataFrame, vector_size: int = 400) -> DataFrame:
    """Parse 'token v1 v2 ...' lines. Valid lines have exactly ``vector_size`` finite numbers."""
    columns = {
        "token": _get_field(0),
        "vec": transform(F.slice("fields", 2, vector_size), to_number),
    }
    is_valid = f"size(fields) = {vector_size + 1} and forall(vec, v -> v is not null)"
    return _parse_fields(lines, words("line_text"), columns, is_valid)


def parse_analogies(lines: DataFrame) -> DataFrame:
    """Lowercase and parse 'a b c d' lines, skipping section headers. Valid lines have at least a, b and c.

    ``word_d`` is the expected answer, present only on lines of exactly four words.
    """
    columns = _cast_fields(dict.fromkeys(["word_a", "word_b", "word_c"], "string"))
    columns["word_d"] = when(size("fields") == 4, _get_field(3))
    questions = lines.filter(~col("line_text").startswith(":"))
    return _parse_fields(
        questions, words(lower("line_text")), columns, "size(fields) >= 3"
    )


def parse_category_edits(lines: DataFrame) -> DataFrame:
    """Parse 'id|name|action' lines, where the action is 'new' or 'rename'."""
    columns = _cast_fields(
        {"id": "bigint", "category_name": "string", "action": "string"}
    )
    is_valid = "size(fields) = 3 and id is not null and action in ('new', 'rename')"
    return _parse_fields(lines, split("line_text", r"\|", -1), columns, is_valid)


def parse_id_lists(lines: DataFrame) -> DataFrame:
    """Parse 'track id id ...' lines. Valid lines have a track id and contain only integers."""
    columns = {
        "track_id": _get_field(0),
        "similar_tracks": expr("slice(fields, 2, size(fields))"),
    }
    is_valid = "size(fields) >= 1 and forall(fields, id -> id is not null)"
    ids = when(
        col("line_text").rlike(r"\A[-0-9\s]*\z"),
        words("line_text").try_cast("array<bigint>"),
    )
    return _parse_fields(lines, ids, columns, is_valid)

"""Text tokenization and cleaning. Whitespace means ASCII whitespace, which is what ``\\s`` matches in Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Free-text catalogue columns, in the order they are concatenated into a track's text.
PROSE_COLUMNS = (
    "track_title",
    "track_tags",
    "track_intro",
    "announcer_nickname",
    "subordinated_album_album_title",
)

# HTML markup to strip, in match order: comments, scripts and styles, tags, entities.
_MARKUP = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>]).*?</\1\s*>|<[^>]*+>|&[a-z0-9#]++;"


def _matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Tokenize on whitespace. Null text yields an empty array."""
    return _matches(text, r"\S+")


def terms(text: Column | str) -> Column:
    """Tokenize on whitespace and commas. Null text yields an empty array."""
    return _matches(text, r"[^\s,]+")


def tags(text: Column | str) -> Column:
    """Split on commas without trimming or dropping empty values."""
    return split(text, ",", -1)


def page_words(html: Column | str) -> Column:
    """Strip HTML markup and extract alphabetic tokens."""
    return _matches(regexp_replace(html, _MARKUP, " "), r"\p{L}+")


def one_line(text: Column | str) -> Column:
    """Sanitize text for line-delimited files: replace line breaks with spaces and null with an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"[\r\n]", " ")


def without_separators(text: Column | str) -> Column:
    """Remove the record and field separators used in catalogue files."""
    return replace(replace(text, lit("\r\n")), lit("|"))


def search_term(name: Column) -> Column:
    """Normalize a title or artist for store search by removing bracketed suffixes and apostrophes."""
    for opening, closing in ("()", "[]"):
        stripped = regexp_replace(name, rf"\s*\{opening}[^\{opening}]*\z", "")
        name = when(
            name.contains(opening) & name.contains(closing), stripped
        ).otherwise(name)
    return replace(name, lit("'"))

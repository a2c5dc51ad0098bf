"""Resolve root genres in the genre hierarchy."""

from functools import reduce

from pyspark.sql import DataFrame

from earshot.scratch import materialize


def find_genre_roots(genres: DataFrame, max_hops: int = 3) -> DataFrame:
    """Return the root genre and hop count for each genre within ``max_hops`` of a top-level genre.

    Traversal starts at the roots, so cycles and genres with a missing parent are never reached.
    """
    children = genres.filter("genre_level != 1").select("genre_id", "parent_genre_id")
    root_exprs = ["genre_id as root_genre_id", "genre_name as root_genre_name"]
    levels = [
        genres.filter("genre_level = 1").selectExpr(
            "genre_id", *root_exprs, "0 as hops"
        )
    ]
    for _ in range(max_hops):
        next_level = children.join(
            levels[-1].withColumnRenamed("genre_id", "parent_genre_id"),
            "parent_genre_id",
        )
        levels.append(
            next_level.selectExpr(
                "genre_id", "root_genre_id", "root_genre_name", "hops + 1 as hops"
            )
        )
    return reduce(DataFrame.unionByName, levels)


def with_root_genre(song_attributes: DataFrame, genres: DataFrame) -> DataFrame:
    """Return every song with its genre and, if it has one, its top-level genre."""
    joined = song_attributes.join(
        materialize(find_genre_roots(genres)), "genre_id", "left"
    )
    return joined.select(
        "song_id", "genre_id", "root_genre_id", "root_genre_name", "hops"
    )

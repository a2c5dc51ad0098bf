"""Map raw IDs to contiguous integer indices. An ID map has the columns ``raw_id`` and ``id_index``."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from earshot.operators.hot_keys import join_lookups
from earshot.operators.ordering import with_position
from earshot.session import run_concurrently


def number_sorted(rows: DataFrame, column: str) -> DataFrame:
    """Index a column's distinct values from 0 in ascending order, so the mapping is deterministic."""
    return with_position(
        rows.selectExpr(f"{column} as raw_id").distinct(), ["raw_id"], "id_index"
    )


def number_by_frequency(rows: DataFrame, column: str) -> DataFrame:
    """Index a column's distinct values from 0 by descending frequency.

    ``StringIndexer`` does the same but holds all values in one process.
    """
    counts = rows.groupBy(col(column).alias("raw_id")).count()
    return with_position(counts, [desc("count"), "raw_id"], "id_index").drop("count")


class IdMaps(NamedTuple):
    """User and song ID maps, and whether they are stored as bucketed tables."""

    users: DataFrame
    songs: DataFrame
    are_bucketed: bool = False

    @classmethod
    def of(cls, ratings: DataFrame, by_frequency: bool = False) -> "IdMaps":
        """Build ID maps for the users and songs in ``ratings``."""
        indexer = number_by_frequency if by_frequency else number_sorted
        id_maps = run_concurrently(
            ratings.sparkSession,
            lambda: indexer(ratings, "user_id"),
            lambda: indexer(ratings, "song_id"),
        )
        return cls(*id_maps)

    def encode(self, ratings: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``user_index`` and ``song_index``. Unknown IDs drop the row, or get a null index if ``keep_unknown``."""
        how = "left" if keep_unknown else "inner"
        users = self.users.selectExpr("raw_id as user_id", "id_index as user_index")
        songs = self.songs.selectExpr("raw_id as song_id", "id_index as song_index")
        encoded = join_lookups(ratings, [users, songs], how, self.are_bucketed)
        return encoded.select(*ratings.columns, "user_index", "song_index")

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace ``user_index`` and ``song_index`` with the original IDs."""
        users = self.users.selectExpr("id_index as user_index", "raw_id as user_id")
        songs = self.songs.selectExpr("id_index as song_index", "raw_id as song_id")
        return join_lookups(rows, [users, songs], "inner", self.are_bucketed).drop(
            "user_index", "song_index"
        )

    def stacked(self) -> DataFrame:
        """Union both maps, with a ``side`` column marking each row as a user or a song."""
        users = self.users.selectExpr("'user' as side", "raw_id", "id_index")
        return users.unionByName(
            self.songs.selectExpr("'song' as side", "raw_id", "id_index")
        )


def one_hot_encode_ratings(ratings: DataFrame, id_maps: IdMaps) -> DataFrame:
    """Encode each rating as a sparse vector: the one-hot user, the one-hot song, then the rating.

    Indices are stored as arrays of 64-bit integers because the dimension can exceed the Spark ML vector size limit.
    """
    n_users = id_maps.users.count()
    n_songs = id_maps.songs.count()
    indices_expr = f"array_compact(array(user_index, {n_users}L + song_index, {n_users + n_songs}L))"
    return (
        id_maps.encode(ratings, keep_unknown=True)
        .selectExpr("*", f"{indices_expr} as slots")
        .selectExpr(
            "user_id",
            "song_id",
            f"{n_users + n_songs + 1}L as vector_size",
            "slots",
            "array_append(array_repeat(1d, size(slots) - 1), rating) as slot_values",
        )
    )

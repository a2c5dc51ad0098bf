"""Matrix factorisation models that predict a rating as the dot product of a user vector and a song vector."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from earshot.functions.vectors import unrolled_dot
from earshot.operators.hot_keys import join_lookups
from earshot.operators.near import near_matches
from earshot.operators.nearest import best_matches


@dataclass(frozen=True)
class FactorModel:
    """Latent factors as rows of ``side`` ('user' or 'song'), ``id`` and ``factors``, with their training settings."""

    vectors: DataFrame
    rank: int
    settings: dict[str, Any] = field(default_factory=dict)
    is_bucketed: bool = False

    @classmethod
    def from_table(cls, table: DataFrame) -> "FactorModel":
        """Load a pretrained model from a table of side, id and factors."""
        vectors = table.toDF("side", "id", "factors")
        first_row = vectors.selectExpr("size(factors)").first()
        if first_row is None:
            raise ValueError("the model is missing: its table has no factors")
        return cls(vectors, first_row[0])

    @property
    def users(self) -> DataFrame:
        """User factors as ``id`` and ``vec``."""
        return self.vectors.filter("side = 'user'").selectExpr("id", "factors as vec")

    @property
    def songs(self) -> DataFrame:
        """Song factors as ``id`` and ``vec``."""
        return self.vectors.filter("side = 'song'").selectExpr("id", "factors as vec")

    def attach(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join pairs to their ``user_factors`` and ``song_factors``.

        The vectors joined first are carried through the second shuffle once per pair. Songs go first because a song
        has far more pairs than a user, so the copies of its vector are adjacent in the shuffle and compress well.
        """
        users = self.users.toDF("user_id", "user_factors")
        songs = self.songs.toDF("song_id", "song_factors")
        return join_lookups(pairs, [songs, users], how, self.is_bucketed)

    def predict(self, pairs: DataFrame, keep_unknown: bool = True) -> DataFrame:
        """Add a ``prediction``. Pairs with an unknown user or song get null, or are dropped if not ``keep_unknown``."""
        prediction = unrolled_dot("user_factors", "song_factors", self.rank).alias(
            "prediction"
        )
        return self.attach(pairs, "left" if keep_unknown else "inner").select(
            *pairs.columns, prediction
        )

    def top_songs(
        self, k: int, users: Sequence | None = None, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` songs for each of ``users`` (default: all), omitting the pairs in ``exclude``."""
        excluded = (
            None
            if exclude is None
            else exclude.selectExpr("user_id as query_id", "song_id as match_id")
        )
        return _rename_match_columns(
            best_matches(
                _filter_by_ids(self.users, users), self.songs, k, excluded=excluded
            ),
            "user_id",
            "song_id",
        )

    def near_top_songs(self, k: int) -> DataFrame:
        """Return the approximate top ``k`` songs for each user."""
        return _rename_match_columns(
            near_matches(self.users, self.songs, k), "user_id", "song_id"
        )

    def top_users(self, k: int, songs: Sequence | None = None) -> DataFrame:
        """Return the top ``k`` users for each of ``songs`` (default: all)."""
        return _rename_match_columns(
            best_matches(_filter_by_ids(self.songs, songs), self.users, k),
            "song_id",
            "user_id",
        )

    def similar_songs(
        self, k: int, songs: Sequence | None = None, exact: bool = True
    ) -> DataFrame:
        """Return the exact or approximate ``k`` nearest other songs by cosine for each of ``songs`` (default: all)."""
        search = best_matches if exact else near_matches
        matches = search(
            _filter_by_ids(self.songs, songs), self.songs, k, "cosine", skip_self=True
        )
        return _rename_match_columns(matches, "song_id", "similar_song_id")


def _filter_by_ids(vectors: DataFrame, ids: Sequence | None) -> DataFrame:
    return vectors if ids is None else vectors.filter(vectors["id"].isin(list(ids)))


def _rename_match_columns(
    matches: DataFrame, query_col: str, match_col: str
) -> DataFrame:
    return matches.withColumnsRenamed({"query_id": query_col, "match_id": match_col})

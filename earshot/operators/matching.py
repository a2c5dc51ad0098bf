"""Match titles by word embedding similarity.

Titles have the columns ``id``, ``rank`` (the tie-breaker) and ``words``. Words without a nonzero vector are ignored.
"""

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import desc, explode, explode_outer

from earshot.functions.lists import collect_ordered_list
from earshot.functions.matrices import (
    to_contiguous_array,
    concat_ranges,
    round_half_away,
    to_matrix,
)
from earshot.functions.pairings import greedy_totals, max_assignment_weights
from earshot.functions.vectors import is_nonzero
from earshot.operators.leaderboard import (
    TopKBuffer,
    get_matches_type,
    find_scores_at_least,
)
from earshot.operators.ordering import top_per_group
from earshot.operators.tiles import TILE_KEY, Tiles, partition_into_tiles

Pairing = Literal["greedy", "optimal"]

_TILE_SOURCES, _TILE_CANDIDATES = 2_000, 20_000

# Maximum elements in a cosine or bounds matrix, and maximum word pairs per call to a pairing function.
_MATRIX_CELLS = 16_000_000
_PAIRING_CELLS = 200_000

# Number of rounds of 2 * k candidates to evaluate before the remaining candidates are processed together.
_WAVES = 4


def find_top_k_titles(
    titles: DataFrame,
    vectors: DataFrame,
    k: int,
    pairing: Pairing = "greedy",
    with_points: bool = False,
    tile_candidates: int = _TILE_CANDIDATES,
) -> DataFrame:
    """For each ``is_probe`` title, find the exact top ``k`` ``is_candidate`` titles in the same ``cell``.

    Greedy pairing matches each source word, in order, to the most similar unmatched word and sums the cosines.
    Optimal pairing finds the maximum-weight one-to-one assignment, scored in points (100 times the cosine,
    rounded). The result has ``cell``, ``id``, ``rank`` and ``matches``, an array of each candidate's ``id``,
    ``rank``, ``score`` and ``rounded`` score, plus its optimal ``points`` if ``with_points`` is set.
    """
    tiles = partition_into_tiles(titles, ["id"], _TILE_SOURCES, tile_candidates)

    def match_tile(tile: pa.Table, vocab: pa.Table) -> pa.Table:
        sources = tile.filter(tile["is_probe"])
        candidates = tile.filter(pc.invert(tile["is_probe"])).sort_by("rank")
        matches = _TileMatcher(candidates, vocab, k, pairing, with_points).matches(
            sources
        )
        return sources.select(["cell", "id", "rank"]).append_column("matches", matches)

    keys = titles.select("cell", "id", "rank")
    matches_type = get_matches_type(
        keys.drop("cell"), *(["points: double"] if with_points else [])
    )
    schema = ", ".join([*map(" ".join, keys.dtypes), f"matches {matches_type}"])
    tile_matches = cogroup_with_vectors(tiles, vectors).applyInArrow(match_tile, schema)
    if not tiles.is_split:
        return tile_matches
    exploded = tile_matches.select(*keys.columns, explode("matches").alias("match"))
    top_k = top_per_group(
        exploded, keys.columns, [desc("match.rounded"), "match.rank"], k
    )
    return top_k.groupBy(*keys.columns).agg(
        collect_ordered_list("match", "place").alias("matches")
    )


def cogroup_with_vectors(tiles: Tiles, vectors: DataFrame) -> PandasCogroupedOps:
    """Cogroup each tile with only the vectors for its ``words``, so the full vocabulary need not fit in memory."""
    tile_tokens = tiles.rows.select(
        *TILE_KEY, explode_outer("words").alias("token")
    ).distinct()
    tile_vectors = tile_tokens.join(
        vectors.where(is_nonzero("vec")), "token"
    ).selectExpr(*[f"{column} as tile_{column}" for column in TILE_KEY], "token", "vec")
    return tiles.rows.groupBy(*TILE_KEY).cogroup(
        tile_vectors.groupBy(*tile_vectors.columns[: len(TILE_KEY)])
    )


def search_titles(
    sentences: DataFrame, titles: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` titles by ``points`` for each sentence (``id``, ``words``), ranked by ``place``.

    Sentences and titles must have IDs of the same type.
    """
    queries = sentences.selectExpr("id", "0L as rank", "words", "true as is_probe")
    rows = queries.unionByName(
        titles.selectExpr("id", "rank", "words", "false as is_probe")
    )
    top_k = find_top_k_titles(
        rows.selectExpr("*", "not is_probe as is_candidate", "0 as cell"),
        vectors,
        k,
        "optimal",
    )
    return top_k.selectExpr("id", "posexplode(matches) as (pos, match)").selectExpr(
        "id",
        "pos + 1 as place",
        "match.id as match_id",
        "bigint(match.score) as points",
    )


def _cosines_to_points(cosines: np.ndarray) -> np.ndarray:
    return np.maximum(round_half_away(100 * cosines), 0)


def _compute_optimal_points(cosines: np.ndarray) -> np.ndarray:
    return max_assignment_weights(_cosines_to_points(cosines))


class Words:
    """The in-vocabulary words of a batch of titles, stored as a ragged array of vocabulary indices."""

    def __init__(self, word_ids: np.ndarray, lengths: np.ndarray):
        self.flat = word_ids
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths

    @classmethod
    def look_up(cls, titles: pa.Table, tokens: pa.ChunkedArray) -> "Words":
        """Encode each title's words as indices into ``tokens``, dropping out-of-vocabulary words."""
        word_lists = to_contiguous_array(titles["words"])
        word_ids = (
            pc.index_in(word_lists.flatten(), to_contiguous_array(tokens))
            .fill_null(-1)
            .to_numpy()
        )
        title_indices = word_lists.value_parent_indices().to_numpy()[word_ids >= 0]
        return cls(
            word_ids[word_ids >= 0].astype(np.intp),
            np.bincount(title_indices, minlength=len(titles)),
        )

    def of(self, titles: np.ndarray) -> np.ndarray:
        """Return the word indices of equal-length titles as a matrix with one column per title."""
        return self.flat.take(
            np.arange(self.lengths[titles[0]])[:, None] + self.starts.take(titles)
        )

    def narrowed(self, titles: np.ndarray) -> tuple[np.ndarray, "Words"]:
        """Return the distinct word indices of the given titles, and those titles reindexed against that subset."""
        unique_ids, local_ids = np.unique(
            self.flat[concat_ranges(self.starts[titles], self.lengths[titles])],
            return_inverse=True,
        )
        return unique_ids, Words(local_ids, self.lengths[titles])


def score_title_pairs(
    score_fn: Callable,
    cosines: np.ndarray,
    sources: Words,
    titles: Words,
    rows: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Compute exact scores for (source, title) pairs, batching pairs with the same source and title lengths."""
    scores = np.zeros(len(rows))
    source_lens = sources.lengths[rows]
    title_lens = titles.lengths[ranks]
    shapes = source_lens << 32 | title_lens
    # A stable sort keeps each source's pairs together, so its cosines are read while still in the CPU cache.
    order = np.lexsort(
        [
            lens.astype(np.min_scalar_type(lens.max(initial=0)))
            for lens in (title_lens, source_lens)
        ]
    )
    for group in np.split(order, np.flatnonzero(np.diff(shapes[order], prepend=-1)))[
        1:
    ]:
        if n_cells := source_lens[group[0]] * title_lens[group[0]]:
            for batch in np.array_split(
                group, min(len(group), 1 + len(group) * n_cells // _PAIRING_CELLS)
            ):
                left = sources.of(rows[batch])
                right = titles.of(ranks[batch])
                scores[batch] = score_fn(
                    cosines.take(left[:, None] * cosines.shape[1] + right)
                )
    return scores


class _TileMatcher:
    """Top-k search within one tile, using upper-bound pruning.

    Matching each source word to its most similar word, allowing reuse, gives an upper bound that costs only a
    few additions. Exact scores are computed only for candidates whose bound could reach the top k.
    """

    def __init__(
        self,
        candidates: pa.Table,
        vocab: pa.Table,
        k: int,
        pairing: Pairing,
        with_points: bool,
    ):
        self.k = k
        self.is_greedy = pairing == "greedy"
        self.with_points = with_points
        self.tokens = vocab["token"]
        self.vectors = to_matrix(vocab["vec"])
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.keys = candidates.select(["id", "rank"])
        self.titles = Words.look_up(candidates, self.tokens)
        self.longest_first = np.argsort(-self.titles.lengths, kind="stable")
        self.longer_than = (
            len(candidates) - np.cumsum(np.bincount(self.titles.lengths))[:-1]
        )

    def matches(self, sources: pa.Table) -> pa.ListArray:
        """Return the top-k matches for each source title."""
        words = Words.look_up(sources, self.tokens)
        words_per_batch = max(
            _MATRIX_CELLS // max(len(self.keys), len(self.tokens), 1), 1
        )
        splits = (
            np.flatnonzero(
                np.diff(np.cumsum(np.maximum(words.lengths, 1)) // words_per_batch)
            )
            + 1
        )
        batches = zip(
            np.split(words.flat, words.starts[splits]), np.split(words.lengths, splits)
        )
        return pa.concat_arrays(
            [self._match_batch(word_ids, lengths) for word_ids, lengths in batches]
        )

    def _match_batch(self, word_ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        unique_ids, local_ids = np.unique(word_ids, return_inverse=True)
        sources = Words(local_ids, lengths)
        top_k = TopKBuffer(len(lengths), self.k)
        cosines = self.vectors[unique_ids] @ self.vectors.T
        cosines /= np.outer(self.norms[unique_ids], self.norms)
        if len(self.keys):
            self._fill(top_k, sources, cosines)
        if not self.with_points:
            return top_k.to_arrow(self.keys)
        points = score_title_pairs(
            _compute_optimal_points, cosines, sources, self.titles, *top_k.entries()
        )
        return top_k.to_arrow(self.keys, points=points)

    def _fill(self, top_k: TopKBuffer, sources: Words, cosines: np.ndarray) -> None:
        """Score the candidates with the highest bounds first, so each round tightens the pruning threshold."""
        bounds = self._bounds(sources, cosines)
        all_rows = np.arange(len(sources.lengths))
        score_fn = greedy_totals if self.is_greedy else _compute_optimal_points

        def score_candidates(rows: np.ndarray, columns: np.ndarray) -> None:
            is_viable = top_k.admits(
                rows, self.longest_first[columns], bounds[rows, columns]
            )
            rows = rows[is_viable]
            ranks = self.longest_first[columns[is_viable]]
            top_k.enter(
                rows,
                ranks,
                score_title_pairs(score_fn, cosines, sources, self.titles, rows, ranks),
            )

        shortlist_size = min(2 * _WAVES * self.k, len(self.keys))
        shortlist = np.argpartition(bounds, -shortlist_size)[:, -shortlist_size:]
        shortlist = np.take_along_axis(
            shortlist, np.argsort(-np.take_along_axis(bounds, shortlist, 1)), 1
        )
        top_bounds = np.take_along_axis(bounds, shortlist, 1)
        for start in range(0, shortlist_size, 2 * self.k):
            rows, offsets = find_scores_at_least(
                top_bounds[:, start : start + 2 * self.k], top_k.floors(all_rows)
            )
            score_candidates(rows, shortlist[rows, start + offsets])
        np.put_along_axis(bounds, shortlist, np.nan, 1)
        pending_rows = all_rows[top_bounds[:, -1] >= top_k.floors(all_rows)]
        rows, columns = find_scores_at_least(
            bounds[pending_rows], top_k.floors(pending_rows)
        )
        score_candidates(pending_rows[rows], columns)

    def _bounds(self, sources: Words, cosines: np.ndarray) -> np.ndarray:
        """Compute upper bounds on all scores, with the candidates in ``longest_first`` order."""
        weights = cosines if self.is_greedy else _cosines_to_points(cosines)
        starts = self.titles.starts[self.longest_first]
        max_weights = np.zeros((len(weights), len(self.keys)))
        for position, count in enumerate(self.longer_than):
            word_weights = weights.take(
                self.titles.flat[starts[:count] + position], axis=1
            )
            np.maximum(
                max_weights[:, :count] if position else word_weights,
                word_weights,
                out=max_weights[:, :count],
            )
        bounds = np.zeros((len(sources.lengths), len(self.keys)))
        # With greedy pairing, the n-th source word is unmatched in titles with fewer than n words.
        candidate_counts = (
            self.longer_than
            if self.is_greedy
            else np.full(len(sources.flat), len(self.keys))
        )
        for bound, title in zip(bounds, np.split(sources.flat, sources.starts[1:])):
            for word, count in zip(title, candidate_counts):
                bound[:count] += max_weights[word, :count]
        return bounds

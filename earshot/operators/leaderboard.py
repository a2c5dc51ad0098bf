"""Top-k selection within a task, which avoids materializing every scored pair as a Spark row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.functions.matrices import to_contiguous_array, round_half_away, to_lists
from earshot.functions.scores import DECIMALS

# Two scores that differ by more than this cannot round to the same value.
TOLERANCE = 10.0**-DECIMALS


class TopKBuffer:
    """Track the top ``k`` candidates per row by rounded score, breaking ties by lowest rank.

    ``min_scores`` are inclusive per-row lower bounds on the rounded score, known to be met by ``k`` other candidates.
    """

    def __init__(self, rows: int, k: int, min_scores: np.ndarray | None = None):
        self.k = k
        self.scores = np.full((rows, k), -np.inf)
        self.ranks = np.full((rows, k), -1)
        self._lowest = (
            np.full(rows, -np.inf)
            if min_scores is None
            else np.nextafter(min_scores, -np.inf)
        )

    def floors(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's score threshold, below which a candidate cannot reach the top k."""
        return self._lowest[rows] - TOLERANCE

    def admits(
        self, rows: np.ndarray, ranks: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that would displace the last entry of their row."""
        rounded = round_half_away(scores, DECIMALS)
        cutoffs = self._lowest[rows]
        return (rounded > cutoffs) | (
            (rounded == cutoffs) & (ranks < self.ranks[:, -1][rows])
        )

    def enter(self, rows: np.ndarray, ranks: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k. Each candidate must be submitted at most once per row."""
        accepted = np.flatnonzero(self.admits(rows, ranks, scores))
        if not accepted.size:
            return
        updated, new_counts = np.unique(rows[accepted], return_counts=True)
        rows = np.concatenate([np.repeat(updated, self.k), rows[accepted]])
        ranks = np.concatenate([self.ranks[updated].ravel(), ranks[accepted]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[accepted]])
        # Packing row, score and rank into one integer key is several times faster than sorting on three keys.
        unique_scores, score_idx = np.unique(
            -round_half_away(scores, DECIMALS), return_inverse=True
        )
        order = np.argsort(
            ((rows - updated[0]) * len(unique_scores) + score_idx) * (ranks.max() + 2)
            + ranks
        )
        sizes = new_counts + self.k
        top_k = order[(np.cumsum(sizes) - sizes)[:, None] + np.arange(self.k)]
        self.ranks[updated], self.scores[updated] = ranks[top_k], scores[top_k]
        self._lowest[updated] = np.maximum(
            self._lowest[updated], round_half_away(scores[top_k[:, -1]], DECIMALS)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and rank of every entry, ordered by row and then best first."""
        filled = self.ranks >= 0
        return np.nonzero(filled)[0], self.ranks[filled]

    def to_arrow(
        self, candidates: pa.Table, **extra_fields: np.ndarray
    ) -> pa.ListArray:
        """Return each row's entries as structs of candidate columns and scores. Expects candidates in rank order."""
        filled = self.ranks >= 0
        selected = candidates.take(self.ranks[filled])
        scores = self.scores[filled]
        fields = {
            name: to_contiguous_array(selected[name]) for name in selected.column_names
        }
        fields |= {
            "score": scores,
            "rounded": round_half_away(scores, DECIMALS),
            **extra_fields,
        }
        return to_lists(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
            filled.sum(axis=1),
        )


def find_scores_at_least(
    scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of scores at or above their row's threshold."""
    return np.divmod(np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1])


def find_top_k_candidates(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of scores that may be in their row's top ``k`` after rounding, using a single sort."""
    keys = rows * (2 * np.abs(scores).max(initial=0) + 1) - scores
    counts = np.bincount(rows)
    cutoffs = np.sort(keys)[np.cumsum(counts) - np.maximum(counts - k, 0) - 1]
    return np.flatnonzero(
        ~(keys > (cutoffs + TOLERANCE + 4 * np.abs(np.spacing(cutoffs)))[rows])
    )


def get_matches_type(candidates: DataFrame, *extra_fields: str) -> str:
    """Return the Spark DDL type of the ``TopKBuffer.to_arrow`` output for these candidates."""
    fields = [f"{name}: {data_type}" for name, data_type in candidates.dtypes]
    return f"array<struct<{', '.join([*fields, 'score: double', 'rounded: double', *extra_fields])}>>"

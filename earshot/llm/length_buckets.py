"""Task-local maximum inner product search with norm-based and coordinate-based pruning.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). An inner product is the product of two norms and a cosine.
Within a bucket of vectors with similar norms, a score threshold therefore implies a maximum angle to the anchor, which
in turn bounds each coordinate of the normalized vector. Only vectors within the bounds for all of the anchor's focus
coordinates are verified.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

LOWEST, HIGHEST = -(2**63 - 1), 2**63 - 1

# Start with small buckets so that score thresholds rise before the large buckets are searched.
_FIRST_BUCKET_ROWS, _BUCKET_ROWS = 32, 1024
_ANCHOR_BATCH_SIZE = 256
# Margin added to bounds so that rounding errors never prune a match.
_TOLERANCE = 1e-6
# Value offset between per-coordinate lists, so they can be concatenated into one sorted array.
_LIST_SHIFT = 4
# Above this fraction of candidate pairs, one matrix multiplication is faster than per-pair dot products.
_DENSE_SHARE = 0.03


class Anchors:
    """Integer query vectors with their norms, focus (largest-magnitude) coordinates and angles to those axes."""

    def __init__(self, vectors: np.ndarray, focus_size: int):
        self.vectors = vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.focus = np.argsort(-np.abs(vectors), axis=1)[:, :focus_size]
        cosines = (
            np.take_along_axis(vectors, self.focus, 1)
            / np.maximum(self.lengths, 1)[:, None]
        )
        self.angles = np.arccos(cosines.clip(-1, 1))


class Bucket:
    """Integer vectors with similar norms, indexed by one sorted list per normalized coordinate."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, norms: np.ndarray):
        self.rows = rows
        self.vectors = vectors[rows]
        self.lengths = norms[rows]

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated lists and each vector's position in each. Lazy, so pruned buckets are never sorted."""
        directions = self.vectors.T / np.maximum(self.lengths, 1)
        order = np.argsort(directions, axis=1)
        positions = np.empty(directions.shape, np.int16)
        np.put_along_axis(positions, order, np.arange(len(self.rows)), 1)
        values = (
            np.take_along_axis(directions, order, 1)
            + _LIST_SHIFT * np.arange(len(directions))[:, None]
        )
        return values.ravel(), positions

    def search(
        self, anchors: Anchors, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (anchor indices, rows, exact scores) for pairs that meet their anchor's threshold."""
        cosines = self.least_cosines(anchors, thresholds)
        active_idx = np.flatnonzero(cosines <= 1)
        for start in range(0, len(active_idx), _ANCHOR_BATCH_SIZE):
            batch = active_idx[start : start + _ANCHOR_BATCH_SIZE]
            feasible = self.feasible(
                anchors.focus[batch], anchors.angles[batch], cosines[batch]
            )
            anchor_idx, vector_idx, scores = self._verified(
                anchors.vectors[batch], feasible, thresholds[batch]
            )
            yield batch[anchor_idx], self.rows[vector_idx], scores.astype(np.int64)

    def least_cosines(self, anchors: Anchors, thresholds: np.ndarray) -> np.ndarray:
        """Return the minimum cosine needed to meet each anchor's threshold; above 1 if all norms are too small."""
        scale = anchors.lengths * np.where(
            thresholds > 0, self.lengths.max(), self.lengths.min()
        )
        return (
            np.divide(
                thresholds,
                scale,
                out=np.where(thresholds > 0, np.inf, -1.0),
                where=scale > 0,
            )
            - _TOLERANCE
        )

    def feasible(
        self, focus: np.ndarray, angles: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return a per-anchor mask of the vectors within the feasible range of every focus coordinate."""
        (values, positions), max_angles = (
            self._lists,
            np.arccos(cosines.clip(-1, 1))[:, None],
        )
        lower = np.cos(np.minimum(angles + max_angles, np.pi))
        upper = np.cos(np.maximum(angles - max_angles, 0))
        starts, ends = (
            (
                values.searchsorted(bounds + _LIST_SHIFT * focus)
                - len(self.rows) * focus
            ).astype(np.int16)
            for bounds in (lower - _TOLERANCE, upper + _TOLERANCE)
        )
        feasible = np.ones((len(focus), len(self.rows)), bool)
        for coordinates, start, end in zip(focus.T, starts.T, ends.T):
            list_positions = positions[coordinates]
            feasible &= (list_positions >= start[:, None]) & (
                list_positions < end[:, None]
            )
        return feasible

    def _verified(
        self, vectors: np.ndarray, feasible: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        if np.count_nonzero(feasible) > _DENSE_SHARE * feasible.size:
            scores = vectors @ self.vectors.T
            anchor_idx, vector_idx = np.nonzero(
                feasible & (scores >= thresholds[:, None])
            )
            return anchor_idx, vector_idx, scores[anchor_idx, vector_idx]
        anchor_idx, vector_idx = np.nonzero(feasible)
        scores = np.einsum("nk,nk->n", vectors[anchor_idx], self.vectors[vector_idx])
        is_match = scores >= thresholds[anchor_idx]
        return anchor_idx[is_match], vector_idx[is_match], scores[is_match]


def length_buckets(vectors: np.ndarray) -> Iterator[Bucket]:
    """Yield buckets of vectors in descending order of norm."""
    norms = np.linalg.norm(vectors, axis=1)
    remaining = np.argsort(-norms, kind="stable")
    size = _FIRST_BUCKET_ROWS
    while len(remaining):
        yield Bucket(remaining[:size], vectors, norms)
        remaining = remaining[size:]
        size = min(2 * size, _BUCKET_ROWS)


class BandTopK:
    """Tracks each anchor's top ``k`` scores within its ``[low, high]`` band. Ties go to the smaller id."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self.lows = np.where(lows <= highs, lows, HIGHEST)
        self.highs = highs
        self.scores = np.full((len(lows), k), LOWEST)
        self.ids = np.zeros((len(lows), k), np.int64)

    def floors(self) -> np.ndarray:
        """Return the minimum score that could still enter each anchor's top k."""
        return np.maximum(self.lows, self.scores[:, -1])

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into each anchor's top k, ignoring scores outside its band."""
        k = self.scores.shape[1]
        kth_scores = self.scores[anchors, -1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[anchors, -1])
        )
        accepted = (
            is_better & (scores >= self.lows[anchors]) & (scores <= self.highs[anchors])
        )
        updated = np.unique(anchors[accepted])
        anchors = np.append(np.repeat(updated, k), anchors[accepted])
        ids = np.append(self.ids[updated], ids[accepted])
        scores = np.append(self.scores[updated], scores[accepted])
        order = np.lexsort((ids, -scores, anchors))
        top_idx = order[anchors[order].searchsorted(updated)[:, None] + np.arange(k)]
        self.ids[updated], self.scores[updated] = ids[top_idx], scores[top_idx]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor indices, ids and scores of all filled entries."""
        is_filled = self.scores > LOWEST
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]

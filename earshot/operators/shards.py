"""The task-local view of a ``PairGraph`` and the interface that update rules implement."""

from typing import Any, NamedTuple

import numpy as np

LEFT, RIGHT = 0, 1

# Number of vector elements gathered per batch, chosen to fit in the CPU cache.
_GATHERED_NUMBERS = 65_536


class Shard(NamedTuple):
    """A subset of the pairs, sorted by left endpoint. ``ends`` holds row indices into ``vectors`` for each side."""

    vectors: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    values: np.ndarray
    order_by_right: np.ndarray

    def products(self) -> np.ndarray:
        """Return the dot product of each pair's two vectors."""
        batch_size = max(_GATHERED_NUMBERS // self.vectors[LEFT].shape[1], 1)
        products = np.empty(len(self.values), self.vectors[LEFT].dtype)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(products), batch_size)
        ):
            left, right = (
                vectors.take(indices[batch], axis=0)
                for vectors, indices in zip(self.vectors, self.ends)
            )
            products[batch] = np.einsum("nk,nk->n", left, right)
        return products

    def weighted_partners(self, side: int, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of neighbour vectors for each vector on ``side``, given one weight per pair.

        Vectors with the same degree are processed together in a batched matrix multiplication.
        """
        order = slice(None) if side == LEFT else self.order_by_right
        other_vectors = self.vectors[1 - side]
        neighbours = self.ends[1 - side][order]
        weights = weights[order]
        degrees = np.bincount(self.ends[side])
        starts = np.cumsum(degrees) - degrees
        by_degree = np.argsort(degrees)
        sums = np.empty_like(self.vectors[side])
        for group in np.split(
            by_degree, np.flatnonzero(np.diff(degrees[by_degree])) + 1
        ):
            offsets = np.arange(degrees[group[0]])
            batch_size = max(
                _GATHERED_NUMBERS // (len(offsets) * other_vectors.shape[1]), 1
            )
            for rows in (
                group[start : start + batch_size]
                for start in range(0, len(group), batch_size)
            ):
                pairs = starts[rows, None] + offsets
                sums[rows] = (
                    weights.take(pairs)[:, None]
                    @ other_vectors.take(neighbours.take(pairs), axis=0)
                )[:, 0]
        return sums

    def with_elements(self, dimensions: slice) -> "Shard":
        """Return a shard with the same pairs and each vector sliced to ``dimensions``."""
        return self._replace(
            vectors=tuple(
                np.ascontiguousarray(side[:, dimensions]) for side in self.vectors
            )
        )


class UpdateRule:
    """Defines one training step. Each cost is a scalar or an array, and costs are summed per step."""

    # Summaries of a few kilobytes are sent with the existing shuffles. Large ones justify a separate job per step.
    has_large_summary = False

    def summary(self, side: int, vectors: np.ndarray, step: int) -> Any:
        """Return a bounded-size block summary for every update of the other side, or None if not needed."""
        return None

    def combine(self, summary: Any, other: Any) -> Any:
        """Merge the summaries of two blocks."""
        return summary + other

    def needed(self, side: int, vectors: np.ndarray, step: int) -> np.ndarray:
        """Select the columns of a block's vectors that ``pair_sums`` reads in this step. Only these are sent."""
        return vectors

    def pair_sums(self, shard: Shard, step: int) -> tuple[Any, Any, Any]:
        """Return a row of sums for each left and each right vector, plus a cost. None leaves a side unchanged.

        The rows may use any compact representation that supports slicing and that ``expanded`` converts to a matrix.
        """
        raise NotImplementedError

    def expanded(self, sums: Any) -> np.ndarray:
        """Convert a slice of one side's ``pair_sums`` output to a matrix."""
        return sums

    def block_cost(self, vectors: np.ndarray, other_summary: Any) -> Any:
        """Return the non-pairwise part of the cost, evaluated before the update."""
        return 0.0

    def update(
        self, vectors: np.ndarray, sums: np.ndarray, other_summary: Any
    ) -> np.ndarray:
        """Return a block's updated vectors, given its sums over all pairs and the other side's summary."""
        raise NotImplementedError

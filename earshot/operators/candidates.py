"""Top-k search over one block of candidate vectors within a task."""

import sys
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.functions.matrices import to_contiguous_array, logistic, to_matrix
from earshot.operators.leaderboard import TOLERANCE, TopKBuffer, find_scores_at_least

Measure = Literal["dot", "cosine", "logistic"]

# Initial and maximum number of candidates scored between threshold updates.
_FIRST_STRETCH, _LONGEST_STRETCH = 128, 4096

# Dot products per batch (sized to fit in the CPU cache), and approximate number of matches per top-k buffer insert.
_PRODUCT_CELLS, _ENTRIES = 100_000, 50_000

# Maximum total entries across the top-k lists of one query batch.
_MAX_LIST_ENTRIES = 100_000

# Parallel arrays of query index, candidate offset within the chunk, and dot product.
_CandidateMatches = tuple[np.ndarray, np.ndarray, np.ndarray]


def prepare_vectors(column: pa.Array | pa.ChunkedArray, measure: Measure) -> np.ndarray:
    """Convert a vector column to a matrix for dot product scoring, L2-normalising the rows for cosine similarity."""
    vectors = to_matrix(column)
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        if measure == "cosine"
        else vectors
    )


class CandidateBlock:
    """Candidates (``match_id``, ``vec``) sorted by descending norm. A candidate's rank is its position in id order.

    Duplicate vectors always tie, so only the ``max_copies`` with the smallest ids are kept per vector; None keeps all.
    """

    def __init__(self, candidates: pa.Table, measure: Measure, max_copies: int | None):
        id_order = pc.sort_indices(candidates["match_id"]).to_numpy()
        self.measure = measure
        self.ids = candidates.select(["match_id"]).take(id_order)
        vec_column = candidates["vec"]
        dim = len(vec_column[0]) if len(vec_column) else 0
        # Read the vectors in small batches so that the block holds the only full copy made of them.
        batch_size = max(_PRODUCT_CELLS // max(dim, 1), 1)
        batches = [
            slice(offset, offset + batch_size)
            for offset in range(0, len(vec_column), batch_size)
        ]
        norms = np.ones(len(vec_column))
        sums = np.empty(len(vec_column))
        for batch in batches:
            vectors = prepare_vectors(vec_column[batch], measure)
            sums[batch] = vectors.sum(axis=1)
            if measure != "cosine":
                norms[batch] = np.linalg.norm(vectors, axis=1)
        self.ranks = np.lexsort((sums[id_order], -norms[id_order]))
        order = id_order[self.ranks]
        positions = np.argsort(order)
        self.lengths = norms[order]
        self.vectors = np.empty((len(vec_column), dim))
        for batch in batches:
            self.vectors[positions[batch]] = prepare_vectors(vec_column[batch], measure)
        if max_copies and len(vec_column) > max_copies:
            self._drop_copies(max_copies, batches)

    def _drop_copies(self, max_copies: int, batches: list[slice]) -> None:
        """Keep at most ``max_copies`` of each run of duplicate vectors, compacting the matrix in place."""
        boundaries = [
            (self.vectors[1:][batch] != self.vectors[:-1][batch]).any(axis=1)
            for batch in batches
        ]
        run_ids = np.cumsum(np.concatenate([[0], *boundaries]))
        keep_idx = np.delete(
            np.arange(len(run_ids)),
            max_copies + np.flatnonzero(run_ids[max_copies:] == run_ids[:-max_copies]),
        )
        compacted = self.vectors[: len(keep_idx)]
        for batch in batches:
            compacted[batch] = self.vectors[keep_idx[batch]]
        self.ranks, self.lengths, self.vectors = (
            self.ranks[keep_idx],
            self.lengths[keep_idx],
            compacted,
        )

    def search(
        self, queries: pa.Table | pa.RecordBatch, k: int, skip_self: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each query's top-k candidates and the minimum norm any other candidate would need to qualify.

        Candidates are scanned by descending norm in growing chunks, and a query is pruned once the remaining norms are
        too small. Queries with a ``bar`` only match candidates whose rounded score reaches that threshold.
        """
        batch_size = max(_MAX_LIST_ENTRIES // max(k, 1), 1)
        batches = (
            queries.slice(offset, batch_size)
            for offset in range(0, max(len(queries), 1), batch_size)
        )
        matches, min_norms = zip(
            *(self._search(batch, k, skip_self) for batch in batches)
        )
        return pa.concat_arrays(matches), np.concatenate(min_norms)

    def _search(
        self, queries: pa.Table | pa.RecordBatch, k: int, skip_self: bool
    ) -> tuple[pa.Array, np.ndarray]:
        thresholds = (
            queries["bar"].fill_null(-np.inf).to_numpy()
            if "bar" in queries.column_names
            else None
        )
        vectors = prepare_vectors(queries["vec"], self.measure)
        top_k = TopKBuffer(len(queries), k, thresholds)
        query_norms = np.linalg.norm(vectors, axis=1) * (1 + 1e-12)

        def compute_min_norms(rows: np.ndarray) -> np.ndarray:
            products = self._product(top_k.floors(rows))
            return np.divide(
                products, query_norms[rows], out=np.zeros(len(rows)), where=products > 0
            )

        excluded = self._skipped(queries, skip_self)
        min_norms = compute_min_norms(np.arange(len(queries)))
        start = 0
        while (
            start < len(self.vectors)
            and (active_rows := np.flatnonzero(min_norms <= self.lengths[start])).size
        ):
            stop = start + max(k, min(max(2 * start, _FIRST_STRETCH), _LONGEST_STRETCH))
            chunk_excluded = excluded[
                :,
                (excluded[1] >= start)
                & (excluded[1] < stop)
                & (min_norms[excluded[0]] <= self.lengths[start]),
            ]
            matches = self._contenders(
                top_k, active_rows, vectors, slice(start, stop), chunk_excluded
            )
            for row, column, products in _batch_matches(matches):
                top_k.enter(row, self.ranks[start + column], self._score(products))
            min_norms[active_rows], start = compute_min_norms(active_rows), stop
        return top_k.to_arrow(self.ids), min_norms

    def _contenders(
        self,
        top_k: TopKBuffer,
        rows: np.ndarray,
        queries: np.ndarray,
        chunk: slice,
        excluded: np.ndarray,
    ) -> Iterator[_CandidateMatches]:
        """Yield the query-candidate pairs that meet the score threshold, one query batch at a time."""
        candidates = np.ascontiguousarray(self.vectors[chunk].T)
        batch_size = max(_PRODUCT_CELLS // candidates.shape[1], len(candidates))
        for batch in np.split(rows, range(batch_size, len(rows), batch_size)):
            products = queries[batch] @ candidates
            thresholds = top_k.floors(batch)
            query_idx, candidate_idx = excluded[
                :, slice(*np.searchsorted(excluded[0], [batch[0], batch[-1] + 1]))
            ]
            products[np.searchsorted(batch, query_idx), candidate_idx - chunk.start] = (
                -np.inf
            )
            if (
                chunk.start == 0
                and products.shape[1] > top_k.k
                and np.isneginf(thresholds).any()
            ):
                thresholds = (
                    self._score(np.partition(products, -top_k.k, axis=1)[:, -top_k.k])
                    - TOLERANCE
                )
            row, column = find_scores_at_least(
                products, np.maximum(self._product(thresholds), -sys.float_info.max)
            )
            yield batch[row], column, products[row, column]

    def _skipped(
        self, queries: pa.Table | pa.RecordBatch, skip_self: bool
    ) -> np.ndarray:
        """Return excluded pairs as a 2 x n array of query indices (ascending) and candidate positions in this block."""
        exclusions = (
            [(np.arange(len(queries)), queries["query_id"])] if skip_self else []
        )
        if "skip" in queries.column_names:
            skip_ids = to_contiguous_array(queries["skip"])
            exclusions.append(
                (skip_ids.value_parent_indices().to_numpy(), skip_ids.flatten())
            )
        # The extra last element is a sentinel for ids that are not in this block.
        positions = np.full(len(self.ids) + 1, -1)
        positions[self.ranks] = np.arange(len(self.ranks))
        resolved = [
            (rows, positions[pc.index_in(ids, self.ids["match_id"]).fill_null(-1)])
            for rows, ids in exclusions
        ]
        pairs = np.hstack([np.empty((2, 0), np.int64), *resolved])
        return pairs[:, np.argsort(pairs[0], kind="stable")]

    def _score(self, products: np.ndarray) -> np.ndarray:
        return logistic(products) if self.measure == "logistic" else products

    def _product(self, scores: np.ndarray) -> np.ndarray:
        if self.measure != "logistic":
            return scores
        with np.errstate(divide="ignore"):
            return 2 * np.arctanh(2 * np.maximum(scores, 0) - 1)


def _batch_matches(matches: Iterator[_CandidateMatches]) -> Iterator[_CandidateMatches]:
    """Coalesce matches into batches of about ``_ENTRIES`` for efficient inserts, bounding memory even with many ties."""
    pending, size = [], 0
    for batch in matches:
        pending.append(batch)
        size += len(batch[0])
        if size >= _ENTRIES:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*pending)))

"""Bipartite matching between the words of two texts, vectorized over a batch of text pairs.

``weights[i, j, pair]`` is the weight of matching word i of the first text to word j of the second.
"""

import numpy as np


def greedy_totals(weights: np.ndarray) -> np.ndarray:
    """Return total weights from greedily matching each first-text word to the best unmatched word, earliest on ties."""
    _, n_cols, n_pairs = weights.shape
    totals = np.zeros(n_pairs)
    mask = np.zeros((n_cols, n_pairs))
    positions = np.arange(n_cols, dtype=np.int32)[:, None]
    for word_weights in weights[:n_cols]:
        scores = word_weights + mask
        best = scores.max(axis=0)
        totals += best
        mask[
            (positions + (scores < best) * np.int32(n_cols)).min(axis=0),
            np.arange(n_pairs),
        ] = -np.inf
    return totals


def max_assignment_weights(weights: np.ndarray) -> np.ndarray:
    """Return the maximum total weight of a one-to-one matching for each pair. Weights must be non-negative.

    Uses the Hungarian algorithm with shortest augmenting paths, vectorized over all text pairs.
    """
    weights = np.ascontiguousarray(weights.transpose(2, *np.argsort(weights.shape[:2])))
    n_pairs, n_rows, n_cols = weights.shape
    row_duals = np.zeros((n_pairs, n_rows))
    col_duals = np.zeros((n_pairs, n_cols))
    row_to_col = np.full((n_pairs, n_rows), -1)
    col_to_row = np.full((n_pairs, n_cols), -1)

    for start_row in range(n_rows):
        # Find the shortest augmenting path to an unmatched column.
        dist = np.full((n_pairs, n_cols), np.inf)
        predecessor = np.zeros((n_pairs, n_cols), int)
        visited = np.zeros((n_pairs, n_cols), bool)
        path_cost = np.zeros(n_pairs)
        sink = np.zeros(n_pairs, int)
        active = np.arange(n_pairs)
        row = np.full(n_pairs, start_row)
        while active.size:
            new_dist = (
                (path_cost[active] + row_duals[active, row])[:, None]
                + col_duals[active]
                - weights[active, row]
            )
            is_shorter = (new_dist < dist[active]) & ~visited[active]
            dist[active] = np.where(is_shorter, new_dist, dist[active])
            predecessor[active] = np.where(
                is_shorter, row[:, None], predecessor[active]
            )
            col = np.where(visited[active], np.inf, dist[active]).argmin(axis=1)
            visited[active, col], path_cost[active], sink[active] = (
                True,
                dist[active, col],
                col,
            )
            matched_row = col_to_row[active, col]
            active = active[matched_row >= 0]
            row = matched_row[matched_row >= 0]

        # Update the dual variables to keep reduced costs non-negative for the next search.
        delta = np.where(visited, path_cost[:, None] - dist, 0)
        col_duals += delta
        pair, matched_col = np.nonzero(col_to_row >= 0)
        row_duals[pair, col_to_row[pair, matched_col]] -= delta[pair, matched_col]
        row_duals[:, start_row] -= path_cost

        # Augment the matching by backtracking along the path from the sink.
        active, col = np.arange(n_pairs), sink
        while active.size:
            path_row = predecessor[active, col]
            prev_col = row_to_col[active, path_row]
            row_to_col[active, path_row], col_to_row[active, col] = col, path_row
            active = active[prev_col >= 0]
            col = prev_col[prev_col >= 0]

    return np.take_along_axis(weights, row_to_col[:, :, None], axis=2).sum(axis=(1, 2))

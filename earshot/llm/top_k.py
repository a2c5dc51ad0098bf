"""Exact top-k maximum inner product search using distributed histogram selection.

The query-by-candidate score matrix is computed in bounded-size tiles and never emitted in full. Each pass merges
the per-tile histograms and narrows every query's score range to the bin containing its k-th score, until that range
is a single integer. A final pass keeps the scores above this threshold, plus enough ties to reach k.

Candidates are partitioned by tile once and cached, so each pass shuffles only the queries. After executor loss,
missing tiles are recomputed from the materialized candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    row_number,
    struct,
    zeroifnull,
)

from earshot.functions.matrices import to_contiguous_array
from earshot.scratch import materialize, materialize_with_aggregates
from earshot.session import cached

_QUERY_BATCH_SIZE = 64
_MAX_TASKS = 200_000
_MAX_SCORE = 2**60
_MAX_EXACT_DOUBLE_INT = 2**53
_NO_SCORE = -(2**62)

# Maps (query batch, the tile's sorted candidate ids, score matrix) to query row indices and two value columns.
Kernel = Callable[
    [pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 4096,
    bin_bits: int = 10,
) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding itself: query_id, rank (1-based), candidate_id and score.

    Both inputs need an ``id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and
    a query with fewer than ``k`` candidates gets them all. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. The result is empty
    if either input is empty. Raises ``ValueError`` if the vector norms allow scores above 2**60.
    """
    queries, query_count, query_width, max_query_norm = _valid_rows_with_stats(queries)
    candidates, candidate_count, candidate_width, max_candidate_norm = (
        _valid_rows_with_stats(candidates)
    )
    bound = math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9)) + 1
    if bound > _MAX_SCORE:
        raise ValueError(
            "the vectors are too long for their inner products to be exact"
        )
    n_rows = query_count // block_rows + 1
    n_cols = candidate_count // block_rows + 1
    with cached(
        _replicate_to_tiles(candidates, "column", n_cols, "row", n_rows)
    ) as replicated:
        tiles = _Tiles(
            replicated,
            n_rows,
            n_cols,
            max(query_width, candidate_width),
            bound < _MAX_EXACT_DOUBLE_INT,
        )
        return materialize(_select_top_k(queries, tiles, k, bound, bin_bits))


def _select_top_k(
    queries: DataFrame, tiles: "_Tiles", k: int, bound: int, bin_bits: int
) -> DataFrame:
    """Find each query's k-th highest score in ``[-bound, bound]`` and rank its top ``k`` candidates."""
    # Invariant: a query's k-th score is in [low, low + 2**bits) and is the `needed`-th highest in that range.
    ranged = queries.selectExpr("*", f"{-bound}L as low", f"{k}L as needed")
    bits = (2 * bound).bit_length()
    while bits:
        next_bits = max(bits - bin_bits, 0)
        counts = tiles.score(
            ranged, _histogram_kernel(bits, next_bits), "bin", "scores"
        )
        ranged = materialize(_narrow(ranged, counts, next_bits))
        bits = next_bits

    window = Window.partitionBy("id").orderBy(desc("score"), "candidate_id")
    ranked = tiles.score(ranged, _top_k_kernel, "candidate_id", "score").withColumn(
        "rank", row_number().over(window)
    )
    return ranked.filter(col("rank") <= k).selectExpr(
        "id as query_id", "rank", "candidate_id", "score"
    )


def _valid_rows_with_stats(rows: DataFrame) -> tuple[DataFrame, int, int, float]:
    """Return the valid, deduplicated rows with their count, maximum dimension and maximum L2 norm."""
    valid_rows = rows.filter("id is not null and forall(vector, x -> x is not null)")
    return materialize_with_aggregates(
        valid_rows.groupBy(col("id").cast("bigint").alias("id")).agg(
            F.max("vector").alias("vector")
        ),
        "count(*)",
        "coalesce(max(size(vector)), 0)",
        "coalesce(sqrt(max(aggregate(vector, 0d, (total, x) -> total + double(x) * x))), 0d)",
    )


@dataclass(frozen=True)
class _Tiles:
    """The grid of query and candidate block pairs. ``offered`` holds the candidates from ``_replicate_to_tiles``."""

    offered: DataFrame
    query_blocks: int
    candidate_blocks: int
    width: int
    fits_doubles: bool

    def score(self, queries: DataFrame, kernel: Kernel, *value_cols: str) -> DataFrame:
        """Score every tile and apply ``kernel``, returning the query id and the two ``value_cols``."""
        width = self.width
        dtype = np.float64 if self.fits_doubles else np.int64
        schema = pa.schema([(name, pa.int64()) for name in ("id", *value_cols)])

        def score_batches(
            tile_queries: pa.Table, candidates: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            ids = candidates["id"].to_numpy()
            vectors = _to_padded_matrix(candidates["vector"], width, dtype)
            for start in range(0, len(tile_queries), _QUERY_BATCH_SIZE):
                batch = tile_queries.slice(start, _QUERY_BATCH_SIZE)
                scores = (
                    _to_padded_matrix(batch["vector"], width, dtype) @ vectors.T
                ).astype(np.int64)
                scores[batch["id"].to_numpy()[:, None] == ids] = _NO_SCORE
                rows, *values = kernel(batch, ids, scores)
                yield pa.record_batch(
                    [batch["id"].to_numpy()[rows], *values], schema=schema
                )

        def score_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                score_batches(tile_queries, candidates.sort_by("id")), schema
            )

        replicated = _replicate_to_tiles(
            queries, "row", self.query_blocks, "column", self.candidate_blocks
        )
        cogrouped = replicated.groupBy("row", "column").cogroup(
            self.offered.groupBy("row", "column")
        )
        return cogrouped.applyInArrow(
            score_tile, ", ".join(f"{name} bigint" for name in schema.names)
        )


def _replicate_to_tiles(
    rows: DataFrame, block_col: str, n_blocks: int, copy_col: str, n_copies: int
) -> DataFrame:
    """Hash rows into blocks by id, replicate them once per block of the other input, and partition by tile."""
    exprs = (
        f"pmod(xxhash64(id), {n_blocks}) as {block_col}",
        f"explode(sequence(0L, {n_copies - 1})) as {copy_col}",
    )
    n_partitions = min(2 * n_blocks * n_copies - 1, _MAX_TASKS)
    return (
        rows.selectExpr("*", *exprs)
        .repartition(n_partitions, "row", "column")
        .sortWithinPartitions("row", "column")
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    vectors = to_contiguous_array(vectors)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _histogram_kernel(bits: int, finer: int) -> Kernel:
    """Build a kernel that counts each query's scores over its range of width 2**bits, in bins of width 2**finer."""
    n_bins = 1 << (bits - finer)

    def count_bins(
        queries: pa.Table, _: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Negative offsets wrap around as unsigned, so scores below and above the range share one overflow bin.
        offsets = (scores - queries["low"].to_numpy()[:, None]).view(np.uint64)
        bin_ids = np.minimum(offsets >> np.uint64(finer), np.uint64(n_bins)).view(
            np.int64
        )
        bin_ids += (n_bins + 1) * np.arange(len(queries))[:, None]
        counts = np.bincount(
            bin_ids.ravel(), minlength=len(queries) * (n_bins + 1)
        ).reshape(-1, n_bins + 1)[:, :n_bins]
        # Prune bins with at least `needed` higher scores in this tile alone: they cannot contain the k-th score.
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero(
            (counts > 0) & (n_above < queries["needed"].to_numpy()[:, None])
        )
        return rows, bins, counts[rows, bins]

    return count_bins


def _narrow(ranged: DataFrame, counts: DataFrame, finer: int) -> DataFrame:
    """Narrow each query's range to the lowest bin with fewer than ``needed`` scores above it."""
    higher_bins = (
        Window.partitionBy("id")
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = counts.groupBy("id", "bin").agg(F.sum("scores").alias("scores"))
    cumulative = histogram.withColumn(
        "above", zeroifnull(F.sum("scores").over(higher_bins))
    )
    return (
        ranged.join(
            cumulative.groupBy("id").agg(
                collect_list(struct("bin", "above")).alias("steps")
            ),
            "id",
        )
        .withColumn(
            "step", expr("array_min(filter(steps, step -> step.above < needed))")
        )
        .selectExpr(
            "id",
            "vector",
            f"low + shiftleft(step.bin, {finer}) as low",
            "needed - step.above as needed",
        )
    )


def _top_k_kernel(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the candidates above each query's k-th score, plus the first ``needed`` ties."""
    rows, cols = np.nonzero(scores >= queries["low"].to_numpy()[:, None])
    is_tie = scores[rows, cols] == queries["low"].to_numpy()[rows]
    ties_before = np.cumsum(is_tie) - is_tie
    keep = ~is_tie | (
        ties_before - ties_before[np.searchsorted(rows, rows)]
        < queries["needed"].to_numpy()[rows]
    )
    return rows[keep], ids[cols[keep]], scores[rows[keep], cols[keep]]

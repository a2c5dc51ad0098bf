"""Approximate nearest neighbor search, for sets of vectors too large to search exactly."""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from earshot.functions.draws import SEED
from earshot.functions.matrices import to_lists, to_matrix
from earshot.functions.vectors import is_nonzero
from earshot.operators import nearest
from earshot.operators.candidates import Measure
from earshot.operators.clusters import (
    SAMPLE_PER_CLUSTER,
    fit_centroids,
    split_into_batches,
    with_nearest_centroid,
)
from earshot.operators.splits import sample_rows
from earshot.scratch import materialize
from earshot.session import spread

log = logging.getLogger(__name__)


def near_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: Measure = "dot",
    skip_self: bool = False,
    recall: float = 0.97,
    max_clusters: int = 16_384,
    trial_queries: int = 500,
    seed: int = SEED,
    sample_bytes: int = 128 << 20,
) -> DataFrame:
    """Approximate ``nearest.best_matches`` at roughly the target ``recall``. The returned scores are exact.

    The n candidates are partitioned into sqrt(n) / 3 clusters. Each query probes only its highest-scoring clusters,
    but always enough to return ``k`` matches. There are at most ``max_clusters``, and fewer if the vectors are so wide
    that the centroid training sample would exceed ``sample_bytes``. The number of clusters to probe (nprobe) is
    calibrated against exact results for a sample of ``trial_queries`` queries.
    """
    queries = nearest.filter_valid_vectors(queries, measure)
    candidates = nearest.filter_valid_vectors(candidates, measure)
    n_candidates, block_rows = nearest.get_count_and_block_rows(
        candidates, nearest.BLOCK_BYTES
    )
    query_sample = materialize(
        sample_rows(queries.filter(is_nonzero("vec")), ["id"], trial_queries, seed)
    )
    exact_matches = nearest.best_matches(
        query_sample, candidates, k, measure, skip_self=skip_self
    )
    if not n_candidates:
        return exact_matches

    cluster_budget = max(
        block_rows * sample_bytes // (nearest.BLOCK_BYTES * SAMPLE_PER_CLUSTER), 1
    )
    centroids = fit_centroids(
        candidates,
        min(math.isqrt(n_candidates) // 3 + 1, max_clusters, cluster_budget),
        measure,
        seed + 1,
    )
    members = materialize(
        with_nearest_centroid(
            candidates.toDF("match_id", "vec"), centroids, measure
        ).drop("closeness")
    )
    cell_counts = members.groupBy("cell").count().toArrow()
    ground_truth = exact_matches.join(
        query_sample.toDF("query_id", "query"), "query_id"
    ).join(members, "match_id")
    nprobe = _estimate_nprobe(
        ground_truth.select("query", "cell").toArrow(), centroids, recall
    )
    log.info("queries visit %d of %d clusters", nprobe, len(centroids))

    cell_sizes = np.bincount(cell_counts["cell"], cell_counts["count"], len(centroids))
    probes = _route_queries(queries, centroids, cell_sizes, nprobe, k + skip_self)
    return nearest.merge_top_k_matches(
        nearest.search_cells(probes, members, k, measure, skip_self, block_rows), k
    )


def _estimate_nprobe(
    ground_truth: pa.Table, centroids: np.ndarray, recall: float
) -> int:
    """Estimate how many clusters to probe to reach ``recall``, given the ``query`` and ``cell`` of each exact match."""
    centroid_scores = (centroids @ query for query in to_matrix(ground_truth["query"]))
    ranks = [
        np.count_nonzero(scores >= scores[cell])
        for scores, cell in zip(centroid_scores, ground_truth["cell"].to_numpy())
    ]
    return int(np.quantile(ranks or [1], recall, method="higher"))


def _route_queries(
    queries: DataFrame,
    centroids: np.ndarray,
    cell_sizes: np.ndarray,
    nprobe: int,
    min_candidates: int,
) -> DataFrame:
    """Return one row per query and probed ``cell``: the top ``nprobe`` cells, or more to cover ``min_candidates``."""

    def select_cells(vectors: np.ndarray) -> Iterator[pa.Array]:
        for batch in split_into_batches(vectors, centroids):
            ranked_cells = np.argsort(-(batch @ centroids.T), axis=1)
            preceding_counts = (
                np.cumsum(cell_sizes[ranked_cells], axis=1) - cell_sizes[ranked_cells]
            )
            probe_mask = (np.arange(len(centroids)) < nprobe) | (
                preceding_counts < min_candidates
            )
            yield to_lists(ranked_cells[probe_mask], probe_mask.sum(axis=1))

    @arrow_udf("array<bigint>")
    def select_cells_udf(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(select_cells(to_matrix(vectors))))

    return (
        spread(queries)
        .toDF("query_id", "vec")
        .withColumn("cell", explode(select_cells_udf("vec")))
    )

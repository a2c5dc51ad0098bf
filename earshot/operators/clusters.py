"""K-means clustering of vectors (``id``, ``vec``), used to narrow nearest-neighbour searches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from earshot.functions.draws import SEED
from earshot.operators.candidates import Measure, prepare_vectors
from earshot.operators.splits import sample_rows

# Centroids are fitted on a random sample of this many vectors per cluster. All vectors are then assigned to them.
SAMPLE_PER_CLUSTER = 32

_ITERATIONS = 8
# Vector-centroid dot products per batch. Ranking them allocates several more matrices of this size.
_MATRIX_CELLS = 250_000


def fit_centroids(
    vectors: DataFrame, num_clusters: int, measure: Measure, seed: int = SEED
) -> np.ndarray:
    """Fit up to ``num_clusters`` k-means centroids, L2-normalised for cosine. ``vectors`` must not be empty."""
    sample = prepare_vectors(
        sample_rows(vectors, ["id"], SAMPLE_PER_CLUSTER * num_clusters, seed).toArrow()[
            "vec"
        ],
        measure,
    )
    centroids = _init_centroids(sample, num_clusters, np.random.default_rng(seed))
    for _ in range(_ITERATIONS):
        _, labels, sizes = np.unique(
            nearest_centroids(sample, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = (
            np.stack([np.bincount(labels, values) for values in sample.T], axis=1)
            / sizes[:, None]
        )
        if measure == "cosine":
            centroids /= np.maximum(
                np.linalg.norm(centroids, axis=1, keepdims=True), np.finfo(float).tiny
            )
    return centroids


def _init_centroids(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ seeding on a subset of the sample, weighting by squared distance to the nearest chosen centroid."""
    candidates = sample[: 8 * num_clusters]
    chosen = [0]
    sq_distances = np.full(len(candidates), np.inf)
    sq_norms = np.square(candidates).sum(axis=1)
    for _ in range(min(num_clusters, len(candidates)) - 1):
        sq_distances = np.minimum(
            sq_distances,
            sq_norms + sq_norms[chosen[-1]] - 2 * (candidates @ candidates[chosen[-1]]),
        )
        chosen.append((sq_distances / rng.exponential(size=len(candidates))).argmax())
    return np.unique(candidates[chosen], axis=0)


def split_into_batches(vectors: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    """Split vectors into batches to limit the memory used by their dot products with all centroids."""
    return np.array_split(vectors, 1 + len(vectors) * len(centroids) // _MATRIX_CELLS)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    half_sq_norms = 0.5 * np.square(centroids).sum(axis=1)
    return np.concatenate(
        [
            (batch @ centroids.T - half_sq_norms).argmax(axis=1)
            for batch in split_into_batches(vectors, centroids)
        ]
    )


def with_nearest_centroid(
    vectors: DataFrame, centroids: np.ndarray, measure: Measure
) -> DataFrame:
    """Add the index of each ``vec``'s nearest centroid as ``cell``, and their similarity as ``closeness``."""

    @arrow_udf("struct<cell: bigint, closeness: double>")
    def assign_cluster(column: pa.Array) -> pa.Array:
        batch = prepare_vectors(column, measure)
        labels = nearest_centroids(batch, centroids)
        return pa.StructArray.from_arrays(
            [labels, np.einsum("nk,nk->n", batch, centroids[labels])],
            ["cell", "closeness"],
        )

    return vectors.withColumn("home", assign_cluster("vec")).select(
        *vectors.columns, "home.*"
    )

"""Projection of vectors onto their first two principal components."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from earshot.functions.matrices import from_matrix, to_matrix
from earshot.functions.vectors import dot


class PcaPlane(NamedTuple):
    """A fitted 2D PCA projection: the mean vector and the first two principal axes as matrix columns."""

    mean: np.ndarray
    axes: np.ndarray

    def project(self, df: DataFrame, vector_column: str) -> DataFrame:
        """Replace a vector column with its projected coordinates ``x`` and ``y``."""
        coordinates = {
            name: dot(vector_column, lit(axis.tolist())) - float(self.mean @ axis)
            for name, axis in zip("xy", self.axes.T)
        }
        return df.withColumns(coordinates).drop(vector_column)


def fit_pca_plane(df: DataFrame, vector_column: str, n_dims: int) -> PcaPlane:
    """Fit a two-component PCA in one pass. Each axis is signed so that its largest-magnitude element is positive.

    Each task sums the outer products of its vectors. Only the total, a square matrix of order ``n_dims + 1``, is
    collected to the driver.
    """

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.insert(to_matrix(batch[vector_column]), 0, 1.0, axis=1)
            gram_matrix += augmented.T @ augmented
        yield pa.record_batch(
            {"element": np.arange(n_dims + 1), "products": from_matrix(gram_matrix)}
        )

    totals = (
        df.select(vector_column)
        .mapInArrow(compute_partition_moments, "element bigint, products array<double>")
        .groupBy("element")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector("products"))).alias(
                "products"
            )
        )
        .toArrow()
    )
    moments = (
        to_matrix(totals.sort_by("element")["products"])
        if len(totals)
        else np.eye(n_dims + 1)
    )
    moments = moments / max(moments[0, 0], 1)
    mean = moments[0, 1:]
    axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean)).eigenvectors[
        :, [-1, -2]
    ]
    return PcaPlane(mean, axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]]))

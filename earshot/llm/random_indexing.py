"""Random-indexing word vectors and pooled document vectors.

Every token has a sparse random index vector. Its word vector is the sum of its neighbours' index vectors across the
corpus (Kanerva, Kristofersson and Holst, 2000), with separate index vectors for left and right context.
Words, runs of punctuation and line breaks are all tokens. They are hashed into a table of 2 ** ``table_bits``
rows, so the table has a fixed size regardless of corpus size (8 MB by default) and can be broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.llm.tokens import (
    WORD_PUNCT_CLASSES,
    Ragged,
    distinct,
    hashed_tokens,
    iter_slices,
)
from earshot.llm.totals import Batches, sum_over_tasks

TABLE_BITS = 15
DIMENSIONS = 64
POOLED_SIZE = 2 * DIMENSIONS + 2

# The non-zero values of an index vector.
_SIGNS = (1, -1)
_TOKEN_BATCH_SIZE = 1 << 14


def table_rows(texts: pa.Array, table_bits: int = TABLE_BITS) -> Ragged:
    """Return each token's row index in the word vector table. ``texts`` must not contain nulls."""
    tokens = hashed_tokens(texts, WORD_PUNCT_CLASSES)
    return Ragged(
        (tokens.values >> np.uint64(64 - table_bits)).view(np.int64), tokens.counts
    )


def learn_word_vectors(
    docs: DataFrame, seed: int, table_bits: int = TABLE_BITS
) -> np.ndarray:
    """Learn a table of L2-normalised word vectors from ``text``. Tokens with no neighbours get a zero vector."""
    table_size = DIMENSIONS << table_bits

    def sum_context_vectors(batches: Batches) -> np.ndarray:
        nonzero_dims = np.random.default_rng(seed).integers(
            DIMENSIONS, size=(2, len(_SIGNS), 1 << table_bits)
        )
        sums = np.zeros(table_size, np.int64)
        for batch in batches:
            for tokens in (
                table_rows(texts, table_bits) for texts in iter_slices(batch["text"])
            ):
                is_same_doc = np.diff(tokens.owners()) == 0
                left = tokens.values[:-1][is_same_doc]
                right = tokens.values[1:][is_same_doc]
                for side_dims, (word, neighbour) in zip(
                    nonzero_dims, [(right, left), (left, right)]
                ):
                    for dims, sign in zip(side_dims, _SIGNS):
                        np.add.at(sums, word * DIMENSIONS + dims[neighbour], sign)
        return sums

    vectors = sum_over_tasks(
        docs.select("text"), sum_context_vectors, table_size
    ).reshape(-1, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean token vector, the contribution of first occurrences to that mean, and both L2 norms.

    The second vector is smaller for more repetitive texts. A text with no tokens yields all zeros.
    """
    pooled = np.zeros((len(texts), 2, DIMENSIONS), np.float32)
    tokens = table_rows(texts, len(vectors).bit_length() - 1)
    for sums, indices in zip(pooled, tokens.rows()):
        for start in range(0, len(indices), _TOKEN_BATCH_SIZE):
            sums[0] += _sum_of_rows(vectors, indices[start : start + _TOKEN_BATCH_SIZE])
        sums[1] = _sum_of_rows(vectors, distinct(indices))
    pooled /= np.maximum(tokens.counts, 1)[:, None, None]
    return np.hstack(
        [pooled.reshape(len(texts), 2 * DIMENSIONS), np.linalg.norm(pooled, axis=2)]
    )


def _sum_of_rows(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.ones(len(indices), np.float32) @ vectors.take(indices, axis=0)

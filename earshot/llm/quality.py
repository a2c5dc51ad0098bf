"""Text quality classifier (prose vs. junk): a calibrated neural network over pooled random-indexing vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from earshot.functions.draws import SEED
from earshot.functions.matrices import from_matrix, to_matrix
from earshot.llm.examples import sample_labelled_texts
from earshot.llm.network import Network, fit_network
from earshot.llm.random_indexing import (
    POOLED_SIZE,
    TABLE_BITS,
    learn_word_vectors,
    pool,
)
from earshot.llm.tokens import map_slices


@dataclass(frozen=True)
class QualityClassifier:
    """A broadcast word vector table and the network that scores the pooled document vectors."""

    word_vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is high quality.

        Null is treated as an empty string and scored like any other text. Identical texts get identical scores.
        Scoring requires no shuffle and does not affect other columns or duplicate rows.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            # Round away floating-point noise, which depends on a row's position in the matrix product.
            return pa.array(
                self.network.probabilities(pool(texts, self.word_vectors.value)).round(
                    9
                )
            )

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return map_slices(texts, predict_proba)

        return quality(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    table_bits: int = TABLE_BITS,
    seed: int = SEED,
) -> QualityClassifier:
    """Learn word vectors from all ``docs`` (doc_id, text) and train the network on ``labels`` (doc_id, label).

    The network is trained on a random sample of at most ``max_examples`` labelled documents, each pooled into a
    520-byte feature vector on the executors. See ``sample_labelled_texts`` for how nulls and duplicate ids are handled.
    If there are no labelled documents, e.g. for empty input, every text scores 0.5.
    """
    word_vectors = docs.sparkSession.sparkContext.broadcast(
        learn_word_vectors(docs, seed, table_bits)
    )

    @arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        return map_slices(
            texts, lambda text_slice: from_matrix(pool(text_slice, word_vectors.value))
        )

    sample = sample_labelled_texts(docs, labels, max_examples, seed).select(
        "lot", "label", embed("text").alias("inputs")
    )
    examples = sample.toArrow().sort_by("lot")
    inputs = to_matrix(examples["inputs"], np.float32).reshape(-1, POOLED_SIZE)
    return QualityClassifier(
        word_vectors,
        fit_network(inputs, examples["label"].to_numpy(), hidden_units, seed),
    )

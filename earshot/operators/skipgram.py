"""Skip-gram word vectors with negative sampling, trained on co-occurrence counts.

The corpus is read once; every pass then runs on the much smaller set of distinct pairs. The model is distributed
across the cluster, so unlike with Spark ML's Word2Vec the vocabulary need not fit in one process.
"""

import logging
import math
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from earshot.functions.draws import SEED, lot
from earshot.functions.matrices import logistic
from earshot.operators.corpus import (
    NOISE_POWER,
    keep_probability,
    word_occurrences,
    count_cooccurrences,
)
from earshot.operators.hot_keys import join_evenly
from earshot.operators.pair_graph import PairGraph
from earshot.operators.shards import LEFT, RIGHT, UpdateRule, Shard
from earshot.scratch import materialize, materialize_with_aggregates
from earshot.session import is_broadcast_size, spread
from earshot.sources.epochs import StepStore

log = logging.getLogger(__name__)

# Row layout during training: the vector, its weight in the noise term, and its sum of squared gradients.
_VECTOR = slice(None, -2)
_WEIGHT = -2
_SQUARES = -1

_CHECKPOINT_PASSES = 5

# Number of words scored against the negative sample per batch.
_NEGATIVE_BATCH_WORDS = 1024


@dataclass(frozen=True)
class _SkipGram(UpdateRule):
    """One AdaGrad pass. Positives are the observed pairs; negatives are a sample of the other side shared by all words.

    Negatives are drawn by priority sampling (Duffield, Lund and Thorup, 2007), which is mergeable across blocks and
    gives an unbiased estimate of the sum over the whole vocabulary.
    """

    negatives: int
    noise_words: int
    rate: float
    seed: int

    has_large_summary = True

    def summary(
        self, side: int, vectors: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = vectors[:, _WEIGHT]
        rng = np.random.default_rng(
            [self.seed, step, side, zlib.crc32(weights.tobytes())]
        )
        return self._highest(weights / (1 - rng.random(len(vectors))), vectors)

    def combine(self, summary: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
        return self._highest(*map(np.concatenate, zip(summary, other)))

    def needed(self, side: int, vectors: np.ndarray, step: int) -> np.ndarray:
        return np.ascontiguousarray(vectors[:, _VECTOR])

    def pair_sums(
        self, shard: Shard, step: int
    ) -> tuple[np.ndarray, np.ndarray, float]:
        probabilities = self._belief(shard.products())
        gradient_weights = shard.values.astype(probabilities.dtype) * (
            1 - probabilities
        )
        loss = -float(shard.values @ np.log(np.maximum(probabilities, 1e-7)))
        return (
            shard.weighted_partners(LEFT, gradient_weights),
            shard.weighted_partners(RIGHT, gradient_weights),
            loss,
        )

    def update(
        self, vectors: np.ndarray, sums: np.ndarray, other_summary: tuple
    ) -> np.ndarray:
        priorities, sample = other_summary
        threshold = (
            float(priorities[self.noise_words])
            if len(priorities) > self.noise_words
            else 0.0
        )
        noise = np.ascontiguousarray(sample[: self.noise_words, _VECTOR])
        sample_weights = np.maximum(sample[: self.noise_words, _WEIGHT], threshold)
        updated = vectors.copy()
        for start in range(0, len(updated), _NEGATIVE_BATCH_WORDS):
            batch = updated[start : start + _NEGATIVE_BATCH_WORDS]
            noise_term = (
                self._belief(batch[:, _VECTOR] @ noise.T) * sample_weights
            ) @ noise
            gradient = (
                sums[start : start + _NEGATIVE_BATCH_WORDS]
                - self.negatives * batch[:, [_WEIGHT]] * noise_term
            )
            batch[:, _SQUARES] += np.square(gradient).sum(axis=1)
            batch[:, _VECTOR] += (
                self.rate * gradient / np.sqrt(batch[:, [_SQUARES]] + 1e-30)
            )
        return updated

    def _belief(self, products: np.ndarray) -> np.ndarray:
        """Return the probability that each pair is positive. The offset encodes the prior, so the vectors need not."""
        return logistic(products - math.log(self.negatives))

    def _highest(
        self, priorities: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        top_indices = np.argsort(-priorities)[: self.noise_words + 1]
        return priorities[top_indices], vectors[top_indices]


def train_vectors(
    sentences: DataFrame,
    words: DataFrame,
    size: int = 400,
    window: int = 5,
    passes: int = 15,
    negatives: int = 5,
    noise_words: int = 1024,
    rate: float = 0.4,
    seed: int = SEED,
    progress_dir: str | None = None,
) -> DataFrame:
    """Train an embedding (``vec``) for each word in the vocabulary.

    Instead of randomly subsampling frequent words, their pairs are weighted by the probability of being kept.
    ``noise_words`` is the size of the negative sample that approximates the whole vocabulary, redrawn on each pass.
    If ``progress_dir`` is set, both sides' vectors and AdaGrad accumulators are checkpointed there every five passes,
    and repeating the call resumes from the latest checkpoint, even in a new session.
    """
    pairs = _build_weighted_pairs(sentences, words, window)
    store = StepStore(progress_dir, pairs, words) if progress_dir else None
    weight_sums = pairs.groupBy(col("centre").alias("token_index")).agg(
        F.sum("weight").alias("weight")
    )
    word_weights = (
        words.select("token_index")
        .join(weight_sums, "token_index", "left")
        .fillna({"weight": 0.0})
    )
    noise_expr = f"pow(weight, {NOISE_POWER}d)"
    word_weights, noise_total = materialize_with_aggregates(
        word_weights, f"sum({noise_expr})"
    )

    def init_vectors(purpose: str, weight_expr: str) -> DataFrame:
        scale = 0.1 / math.sqrt(size) / 2**63
        values_expr = (
            f"transform(sequence(1, {size}), k -> xxhash64(key, k) * {scale}d)"
        )
        return (
            spread(word_weights)
            .withColumn("key", lot(purpose, seed, "token_index"))
            .selectExpr(
                "token_index",
                f"cast(concat({values_expr}, array({weight_expr}, 0d)) as array<float>) as vector",
            )
        )

    centres = init_vectors("centres", "weight")
    contexts = init_vectors("contexts", f"{noise_expr} / {noise_total or 1}d")
    with PairGraph(pairs, centres, contexts, size) as graph:
        result = graph.finish(
            _SkipGram(negatives, noise_words, rate, seed),
            passes,
            store,
            _CHECKPOINT_PASSES,
        )
        log.info(
            "the loss of the observed pairs went from %g to %g",
            result.costs[0],
            result.costs[-1],
        )
        trained_centres = graph.vectors(result).filter(f"side = {LEFT}")
    vectors = trained_centres.selectExpr(
        "id as token_index", f"slice(vector, 1, {size}) as vec"
    )
    return words.join(vectors, "token_index").select("token", "n", "vec")


def _build_weighted_pairs(
    sentences: DataFrame, words: DataFrame, window: int
) -> DataFrame:
    """Materialize the word pairs, with ``weight`` set to the expected count after subsampling frequent words."""
    keep_probs = words.select("token_index", keep_probability(words).alias("share"))
    joined = pair_counts = count_cooccurrences(
        word_occurrences(sentences, words), "token_index", window
    )
    if not is_broadcast_size(keep_probs):
        joined = pair_counts = materialize(pair_counts)
    for join_key in ("centre", "context"):
        joined = join_evenly(
            joined,
            keep_probs.toDF(join_key, f"{join_key}_share"),
            join_key,
            sketched=pair_counts,
        )
    return materialize(
        joined.selectExpr(
            "centre", "context", "n * centre_share * context_share as weight"
        )
    )

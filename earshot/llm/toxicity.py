"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-coordinate learning rates, so rare insults are learned as fast as
common ones. Its L1 penalty leaves only a few hundred of the two million weights non-zero.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod

from earshot.functions.draws import SEED
from earshot.functions.matrices import logistic
from earshot.llm.examples import sample_labelled_texts
from earshot.llm.tokens import (
    GOLDEN_GAMMA,
    ALPHANUMERIC_CLASSES,
    distinct,
    hashed_tokens,
    mix64,
    iter_slices,
)
from earshot.llm.totals import Batches, sum_over_tasks
from earshot.scratch import materialize_with_aggregates
from earshot.session import cached

# Words and word pairs use separate halves of the feature space, so the many pairs never collide with a word.
_HALF_BITS = 20
_FIRST_PAIR = 1 << _HALF_BITS
_BIAS = 2 << _HALF_BITS
COORDINATES = _BIAS + 1

# Distance between the words of a pair: 1 for bigrams, 2 for skip-grams that skip one word.
_PAIR_DISTANCES = (1, 2)
_PAIR_VALUE = 0.25
_BIAS_VALUE = 3.0


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.01
    epochs: int = 6

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and squared gradient sums ``n``; zero if ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def changes(
        self,
        state: np.ndarray,
        examples: Iterable[tuple[np.ndarray, int]],
        n_shards: int,
    ) -> np.ndarray:
        """Return the delta to the ``(z, n)`` state from one pass over a shard's (feature indices, label) examples.

        Local updates are scaled as if every shard made the same update. Otherwise each shard would fully correct
        the same error, and the summed deltas would overshoot (Ma et al., 2015).
        """
        z, n = local_state = state.copy()
        for coordinates, label in examples:
            indices = coordinates.astype(np.intp)
            values = feature_values(indices)
            old_n = n[indices]
            weights = self.weights(z[indices], old_n)
            gradient = (logistic(weights @ values) - label) * values
            n[indices] = new_n = old_n + n_shards * gradient**2
            z[indices] += (
                n_shards * gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
        return (local_state - state) / n_shards


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model, broadcast as the indices and values of its non-zero weights: usually kilobytes, 16 MB at most."""

    sparse_weights: Broadcast

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic.

        Null, empty and wordless texts are scored on the bias alone. Identical texts get identical scores. Scoring
        needs no shuffle and does not affect other columns or duplicate rows.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            weights = np.zeros(COORDINATES, np.float32)
            weights.put(*self.sparse_weights.value)
            logits = [
                (weights[indices] * feature_values(indices)).sum(dtype=float)
                for indices in features(texts)
            ]
            return pa.array(logistic(np.array(logits)))

        return toxicity(text)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's sorted unigram, bigram and skip-gram feature indices, followed by the bias index."""

    def to_indices(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _HALF_BITS)).astype(np.int32)

    for chunk in iter_slices(texts):
        words = hashed_tokens(chunk, ALPHANUMERIC_CLASSES)
        indices_by_gap = {0: to_indices(words.values)}
        for gap in _PAIR_DISTANCES:
            pair_hashes = (
                words.values[:-gap] * GOLDEN_GAMMA + words.values[gap:] + np.uint64(gap)
            )
            indices_by_gap[gap] = _FIRST_PAIR + to_indices(mix64(pair_hashes))
        ends = np.cumsum(words.counts).tolist()
        for start, end in zip([0, *ends], ends):
            text_features = [
                indices[start : max(start, end - gap)]
                for gap, indices in indices_by_gap.items()
            ]
            yield distinct(np.concatenate([*text_features, [_BIAS]], dtype=np.int32))


def feature_values(indices: np.ndarray) -> np.ndarray:
    """Return a text's feature values, which decay slowly with its vocabulary size to offset chance matches."""
    n_words = int(indices.searchsorted(_FIRST_PAIR))
    values = np.full(len(indices), (200 / (n_words + 40)) ** 0.25, np.float32)
    values[n_words:] *= _PAIR_VALUE
    values[-1] = _BIAS_VALUE
    return values


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    shard_bytes: int = 32 << 20,
    learner: FtrlConfig = FtrlConfig(),
    seed: int = SEED,
) -> ToxicityClassifier:
    """Train on a random sample of at most ``max_examples`` of the ``docs`` (doc_id, text) that have ``labels``.

    The sample is partitioned into shards of about ``shard_bytes`` for parallel training. After each epoch the shard
    deltas are summed into a shared 16 MB state, so the L1 threshold applies to gradients from the whole sample, and
    a lost executor costs one pass over its shards. Text never leaves the executors. See ``sample_labelled_texts``
    for null and duplicate id handling. With no labelled documents (e.g. an empty table), every text scores 0.5.
    """

    def featurize_shard(batches: Batches) -> Batches:
        for batch in batches:
            encoded = pa.array(
                [
                    indices.astype(np.int32).tobytes()
                    for indices in features(batch["text"])
                ],
                pa.binary(),
            )
            yield batch.select(["lot", "label"]).append_column("present", encoded)

    def fit_shard(state_bc: Broadcast, epoch: int, batches: Batches) -> np.ndarray:
        rows = sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        shuffled = (
            rows[i] for i in np.random.default_rng([seed, epoch]).permutation(len(rows))
        )
        examples = (
            (np.frombuffer(encoded, np.int32), label) for _, label, encoded in shuffled
        )
        return learner.changes(state_bc.value, examples, n_shards)

    sample, n_bytes = materialize_with_aggregates(
        sample_labelled_texts(docs, labels, max_examples, seed),
        "sum(octet_length(text))",
    )
    sc = docs.sparkSession.sparkContext
    n_shards = (n_bytes or 0) // shard_bytes + 1
    shards = sample.repartitionById(n_shards, pmod("lot", lit(n_shards)).cast("int"))
    state = np.zeros((2, COORDINATES), np.float32)
    with cached(
        shards.mapInArrow(featurize_shard, "lot bigint, label int, present binary")
    ) as hashed:
        for epoch in range(learner.epochs):
            state_bc = sc.broadcast(state)
            state = state + sum_over_tasks(
                hashed, partial(fit_shard, state_bc, epoch), state.size
            ).reshape(state.shape)
            state_bc.unpersist()
    nonzero_indices = np.flatnonzero(weights := learner.weights(*state)).astype(
        np.int32
    )
    return ToxicityClassifier(sc.broadcast((nonzero_indices, weights[nonzero_indices])))

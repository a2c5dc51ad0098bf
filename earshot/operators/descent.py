"""Train matrix factorisation models with full-batch gradient descent."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, sqrt

from earshot.functions.vectors import unrolled_dot
from earshot.operators.factors import FactorModel
from earshot.operators.ids import IdMaps
from earshot.operators.pair_graph import SHARD_PAIRS, PairGraph, TrainingProgress
from earshot.operators.shards import LEFT, RIGHT, UpdateRule, Shard
from earshot.scratch import materialize, short_lived_shuffles
from earshot.session import run_concurrently
from earshot.sources.epochs import EpochStore

log = logging.getLogger(__name__)

# Maximum total parameter count of models trained together in the same passes over the data.
_SIDE_BY_SIDE_NUMBERS = 32_000_000


class DivergenceError(ArithmeticError):
    """Raised when training cannot start because the cost of the initial factors is not finite."""


@dataclass(frozen=True)
class GradientDescent(UpdateRule):
    """One epoch minimising ``(sum(weight * error^2) + reg_lambda * sum(factor^2)) / 2`` with learning rate ``alpha``.

    Without ``gain``, ratings are explicit targets. With it, feedback is implicit: observed pairs have target 1 and
    weight ``1 + gain * rating``, and unobserved user-song pairs have target 0 and weight 1. Unobserved pairs are
    never materialized, because their contribution is derived from each side's Gram matrix.
    """

    rank: int
    alpha: float
    reg_lambda: float = 1.0
    gain: float | None = None

    def summary(self, side: int, vectors: np.ndarray, step: int) -> np.ndarray | None:
        return None if self.gain is None else vectors.T @ vectors

    def pair_sums(
        self, shard: Shard, step: int
    ) -> tuple[np.ndarray, np.ndarray, float]:
        predicted = shard.products()
        if self.gain is None:
            gradient = predicted - shard.values
            sq_errors = gradient * gradient
        else:
            weighted_error = (1 + self.gain * shard.values) * (predicted - 1)
            gradient = weighted_error - predicted
            sq_errors = weighted_error * (predicted - 1) - predicted * predicted
        return (
            shard.weighted_partners(LEFT, gradient),
            shard.weighted_partners(RIGHT, gradient),
            sq_errors.sum() / 2,
        )

    def block_cost(self, vectors: np.ndarray, other_side: np.ndarray | None) -> float:
        # Both sides compute the all-pairs cost, so each contributes half to avoid double counting.
        all_pairs_cost = (
            0.0 if other_side is None else np.vdot(vectors @ other_side, vectors) / 4
        )
        return self.reg_lambda * np.vdot(vectors, vectors) / 2 + all_pairs_cost

    def update(
        self, vectors: np.ndarray, sums: np.ndarray, other_side: np.ndarray | None
    ) -> np.ndarray:
        gradient = sums + self.reg_lambda * vectors
        return vectors - self.alpha * (
            gradient if other_side is None else gradient + vectors @ other_side
        )


class _StackedDescent(UpdateRule):
    """Train several explicit-feedback models in the same passes, each on its own slice of a concatenated vector."""

    def __init__(self, rules: Sequence[GradientDescent]):
        ends = accumulate(rule.rank for rule in rules)
        self.parts = [
            (rule, slice(end - rule.rank, end)) for rule, end in zip(rules, ends)
        ]

    def pair_sums(
        self, shard: Shard, step: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        results = [
            rule.pair_sums(shard.with_elements(cols), step) for rule, cols in self.parts
        ]
        user_sums, song_sums, costs = zip(*results)
        return np.hstack(user_sums), np.hstack(song_sums), np.array(costs)

    def block_cost(self, vectors: np.ndarray, other_side: None) -> np.ndarray:
        return np.array(
            [rule.block_cost(vectors[:, cols], None) for rule, cols in self.parts]
        )

    def update(
        self, vectors: np.ndarray, sums: np.ndarray, other_side: None
    ) -> np.ndarray:
        return np.hstack(
            [
                rule.update(vectors[:, cols], sums[:, cols], None)
                for rule, cols in self.parts
            ]
        )


def init_model(id_maps: IdMaps, rank: int) -> FactorModel:
    """Initialise factors in [0, 1) deterministically from each id's index, so that runs are reproducible."""
    factors = f"transform(sequence(0, {rank - 1}), k -> (31 * id_index + 17 * k + 7) % 97 / 97d) as factors"
    return FactorModel(
        id_maps.stacked().selectExpr("side", "raw_id as id", factors), rank
    )


def train_factors(
    pairs: DataFrame,
    start: FactorModel,
    rule: GradientDescent,
    epochs: int,
    shard_pairs: int = SHARD_PAIRS,
    progress_dir: str | None = None,
) -> FactorModel:
    """Train a factor model, restarting with a tenth of the learning rate whenever the cost becomes non-finite.

    The returned settings record the final learning rate and the cost at the start of each epoch. If ``progress_dir``
    is set, factors are checkpointed there every ten epochs, and repeating the call resumes from the latest checkpoint,
    even in a new session or on a cluster of a different size.
    """
    if start.rank != rule.rank:
        raise ValueError(
            f"the model to continue has rank {start.rank}, not {rule.rank}"
        )
    store = EpochStore(progress_dir, pairs, start) if progress_dir else None
    with factor_graph(pairs, start, start.rank, shard_pairs) as graph:
        while (model := _try_train(graph, rule, epochs, store)) is None:
            log.warning(
                "the cost is no longer finite; starting over with a tenth of alpha %g",
                rule.alpha,
            )
            rule = replace(rule, alpha=float(f"{rule.alpha / 10:.15g}"))
        return model


def train_grid(
    train: DataFrame,
    validation: DataFrame,
    id_maps: IdMaps,
    rules: Sequence[GradientDescent],
    epochs: int,
) -> list[tuple[FactorModel | None, float | None]]:
    """Train a new explicit-feedback model per rule. Return each with its validation RMSE; either is None if non-finite.

    Models share passes over the data as long as their combined size stays small. There are no retries, and a
    model that diverges does not affect the others.
    """
    params_per_model = id_maps.stacked().count() * max(rule.rank for rule in rules)
    group_size = max(_SIDE_BY_SIDE_NUMBERS // max(params_per_model, 1), 1)
    groups = (
        rules[offset : offset + group_size]
        for offset in range(0, len(rules), group_size)
    )
    return [
        trial
        for group in groups
        for trial in _train_stacked(train, validation, id_maps, group, epochs)
    ]


def _train_stacked(
    train: DataFrame,
    validation: DataFrame,
    id_maps: IdMaps,
    rules: Sequence[GradientDescent],
    epochs: int,
) -> list[tuple[FactorModel | None, float | None]]:
    stacked_rule = _StackedDescent(rules)
    max_rank_model = init_model(id_maps, max(rule.rank for rule in rules))
    stacked_factors = concat(*[F.slice("factors", 1, rule.rank) for rule in rules])
    start = FactorModel(
        max_rank_model.vectors.withColumn("factors", stacked_factors),
        sum(rule.rank for rule in rules),
    )
    slice_exprs = [
        f"slice(factors, {cols.start + 1}, {rule.rank})"
        for rule, cols in stacked_rule.parts
    ]
    with factor_graph(train, start, start.rank) as graph:
        *_, final_progress = graph.run(stacked_rule, epochs)
        trained = FactorModel(
            materialize(factor_rows(graph, final_progress)), start.rank
        )

    predictions = [
        unrolled_dot("user_factors", "song_factors", rule.rank, cols.start)
        for rule, cols in stacked_rule.parts
    ]
    with short_lived_shuffles(train.sparkSession):
        rmses, max_abs_factors = run_concurrently(
            train.sparkSession,
            trained.attach(validation)
            .agg(*[sqrt(avg(F.pow(p - col("rating"), 2))) for p in predictions])
            .first,
            trained.vectors.selectExpr(
                *[
                    f"max(greatest(array_max({expr}), -array_min({expr})))"
                    for expr in slice_exprs
                ]
            ).first,
        )
    costs = np.broadcast_to(final_progress.costs.T, (len(rules), epochs)).tolist()
    trials = []
    for rule, expr, model_costs, rmse, max_abs_factor in zip(
        rules, slice_exprs, costs, rmses, max_abs_factors
    ):
        settings = {**asdict(rule), "epochs": epochs, "costs": model_costs}
        model = FactorModel(
            trained.vectors.withColumn("factors", F.expr(expr)), rule.rank, settings
        )
        trials.append(
            (
                model if np.isfinite(max_abs_factor or 0) else None,
                rmse if np.isfinite(rmse or 0) else None,
            )
        )
    return trials


def factor_graph(
    pairs: DataFrame, start: FactorModel, dim: int, shard_pairs: int = SHARD_PAIRS
) -> PairGraph:
    """Build the bipartite rating graph for training, with users on the left and songs on the right."""
    return PairGraph(
        pairs.select("user_id", "song_id", "rating"),
        start.users,
        start.songs,
        dim,
        shard_pairs,
    )


def factor_rows(graph: PairGraph, progress: TrainingProgress) -> DataFrame:
    """Convert the vectors of a ``factor_graph`` to the ``FactorModel`` schema."""
    side = f"if(side = {LEFT}, 'user', 'song') as side"
    return graph.vectors(progress).selectExpr(side, "id", "vector as factors")


def _try_train(
    graph: PairGraph, rule: GradientDescent, epochs: int, store: EpochStore | None
) -> FactorModel | None:
    """Run one training attempt at a fixed learning rate. Return None if it diverges."""
    checkpoint = store.latest(rule, epochs) if store else None
    costs = saved_costs = checkpoint.settings["costs"] if checkpoint else []
    log.info(
        "training %s for %d epochs, of which %d are saved",
        rule,
        epochs,
        len(saved_costs),
    )

    def build_model(progress: TrainingProgress) -> FactorModel:
        settings = {**asdict(rule), "epochs": len(costs), "costs": costs}
        return FactorModel(factor_rows(graph, progress), rule.rank, settings)

    for progress in graph.run(
        rule,
        epochs - len(saved_costs),
        (checkpoint.users, checkpoint.songs) if checkpoint else None,
    ):
        num_logged, costs = len(costs), saved_costs + progress.costs.tolist()
        for epoch, cost in enumerate(costs[num_logged:], num_logged):
            log.info("epoch %d starts at cost %r", epoch, cost)
            if not np.isfinite(cost):
                if epoch == 0:
                    raise DivergenceError(f"the starting cost is {cost}")
                return None
        if store and len(costs) < epochs:
            store.save(rule, build_model(progress))
    return build_model(progress)

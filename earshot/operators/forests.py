"""Train one random forest per group, for skewed data with many small groups and a few very large ones."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from earshot.functions.draws import SEED, lot, uniform
from earshot.functions.matrices import to_matrix
from earshot.operators.hot_keys import join_evenly
from earshot.scratch import materialize
from earshot.session import repartition_by_key

# Groups with more training rows than this have their trees split across multiple tasks.
_MAX_ROWS_PER_FOREST_TASK = 2_000


def score_by_group(
    samples: DataFrame,
    group: str,
    key: Sequence[str],
    n_trees: int,
    seed: int = SEED,
    max_examples: int = 50_000,
) -> DataFrame:
    """Fit a forest on each group's training rows and return its test rows with the probability of label 1 as ``score``.

    ``samples`` needs an integer ``group`` column, ``key`` columns that identify a row within its group, ``is_test``,
    ``label`` and ``features``. Groups are fitted in parallel with the same algorithm, and the trees of large groups
    are distributed across tasks. If a group has more than ``max_examples`` training rows, each task trains on its
    own random sample of about that size. All test rows are scored.
    """
    columns = [group, *key, "label"]

    def fit_and_predict(table: pa.Table) -> pa.Table:
        table = table.sort_by([(column, "ascending") for column in key])
        train = table.filter(pc.invert(table["is_test"]))
        test = table.filter(table["is_test"])
        part, n_parts, task_seed = (
            table[name][0].as_py() for name in ("part", "parts", "seed")
        )
        n_task_trees = len(range(part, n_trees, n_parts))
        scores = np.full(len(test), 0.5)
        if len(train) and len(test):
            rng = np.random.default_rng(task_seed % 2**64)
            levels = _fit_forest(
                to_matrix(train["features"]),
                train["label"].to_numpy(),
                n_task_trees,
                rng,
            )
            scores = _predict_proba(levels, to_matrix(test["features"]), n_task_trees)
        return test.select(columns).append_column(
            "votes", pa.array(n_task_trees * scores)
        )

    samples = materialize(samples)
    train_counts = materialize(
        samples.groupBy(group).agg(expr("greatest(count_if(not is_test), 1) as count"))
    )
    task_rows = (
        join_evenly(samples, train_counts, group)
        .selectExpr(
            "*", f"least(ceil(count / {_MAX_ROWS_PER_FOREST_TASK}), {n_trees}) as parts"
        )
        .selectExpr("*", "explode(sequence(0L, parts - 1)) as part")
        .filter(
            col("is_test")
            | (
                uniform("examples", seed, group, "part", *key) * col("count")
                < max_examples
            )
        )
        .withColumn("seed", lot("forest", seed, group, "part"))
    )
    schema = samples.selectExpr(*columns, "double(null) as votes").schema
    votes = (
        repartition_by_key(task_rows, group, "part")
        .groupBy(group, "part")
        .applyInArrow(fit_and_predict, schema)
    )
    return votes.groupBy(*columns).agg((F.sum("votes") / n_trees).alias("score"))


def _fit_forest(
    features: np.ndarray, labels: np.ndarray, n_trees: int, rng: np.random.Generator
) -> list[tuple]:
    """Grow all trees together on bootstrap samples, level by level, until no node can be split.

    Each level is a tuple of per-node arrays: positive rate, split feature, split threshold and the index of the
    left child in the next level (negative for a leaf).
    """
    ranks = np.stack(
        [np.unique(column, return_inverse=True)[1] for column in features.T]
    )
    rows = rng.integers(len(labels), size=n_trees * len(labels))
    nodes = np.repeat(np.arange(n_trees), len(labels))
    levels = []
    while rows.size:
        pos_rates = np.bincount(nodes, labels[rows]) / np.bincount(nodes)
        order = rows[np.argsort(nodes * len(labels) + ranks[:, rows], axis=1)]
        purities, thresholds = _find_best_splits(
            np.take_along_axis(features.T, order, 1), labels[order], nodes
        )

        # Sample sqrt(n_features) candidate features per node, preferring those with a valid split.
        random_keys = rng.random(purities.shape) + (purities < 0)
        candidates = np.where(
            random_keys <= np.sort(random_keys, axis=0)[math.isqrt(len(ranks)) - 1],
            purities,
            -1,
        )
        split_feature = candidates.argmax(axis=0)
        threshold = np.take_along_axis(thresholds, split_feature[None], 0)[0]
        is_split = (candidates.max(axis=0) >= 0) & (pos_rates > 0) & (pos_rates < 1)
        levels.append(
            (
                pos_rates,
                split_feature,
                threshold,
                np.where(is_split, 2 * np.cumsum(is_split) - 2, -2),
            )
        )

        nodes = _get_child_nodes(levels[-1], features, rows, nodes)
        rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
    return levels


def _find_best_splits(
    values: np.ndarray, labels: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the purity and threshold of the best Gini split per feature and node. Purity is -1 if no split exists.

    ``values`` and ``labels`` have one row per feature, sorted by node and then by that feature.
    """
    sizes = np.bincount(nodes)
    starts = np.cumsum(sizes) - sizes
    node = np.sort(nodes)
    cum_pos = np.cumsum(labels, axis=1, dtype=float)
    n_left = np.arange(1, len(node) + 1) - starts[node]
    n_left_pos = cum_pos - (cum_pos - labels)[:, starts[node]]
    n_right = sizes[node] - n_left
    n_right_pos = cum_pos[:, (starts + sizes - 1)[node]] - cum_pos
    next_values = np.roll(values, -1, axis=1)
    purity = n_left_pos**2 / n_left + n_right_pos**2 / np.maximum(n_right, 1)
    purity[(next_values == values) | (n_right == 0)] = -1
    best = np.maximum.reduceat(purity, starts, axis=1)
    midpoints = np.minimum(
        values / 2 + next_values / 2, np.nextafter(next_values, -np.inf)
    )
    return best, np.minimum.reduceat(
        np.where(purity == best[:, node], midpoints, np.inf), starts, axis=1
    )


def _get_child_nodes(
    level: tuple, features: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    _, split_feature, threshold, left_child = level
    return left_child[nodes] + (features[rows, split_feature[nodes]] > threshold[nodes])


def _predict_proba(
    levels: list[tuple], features: np.ndarray, n_trees: int
) -> np.ndarray:
    """Return each row's probability of label 1: the positive rate of its leaf, averaged over the trees."""
    nodes, rows = np.divmod(np.arange(n_trees * len(features)), len(features))
    votes = np.zeros(len(features))
    for level in levels:
        children = _get_child_nodes(level, features, rows, nodes)
        votes += np.bincount(rows, level[0][nodes] * (children < 0), len(features))
        rows = rows[children >= 0]
        nodes = children[children >= 0]
    return votes / n_trees

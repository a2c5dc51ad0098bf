"""Tests for distributed gradient descent and its sharding, checked against a dense reference implementation."""

import logging
import pickle
import subprocess
import sys
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from earshot.operators import pair_graph
from earshot.operators.descent import (
    GradientDescent,
    DivergenceError,
    train_factors,
    factor_graph,
    factor_rows,
    init_model,
)
from earshot.operators.ids import IdMaps
from earshot.operators.skipgram import _SkipGram
from earshot.sources.epochs import EpochStore
from tests import brute_force as brute
from tests.support import create_dataframe, report, rows, collect_sorted_tuples

# Every user rates song 0 and user 0 rates every song, so both hot keys span several shards.
SKEWED_RATINGS = {
    (user, song): float(1 + (user * song) % 5)
    for user in range(30)
    for song in range(20)
    if user == 0 or song == 0 or (user + 3 * song) % 7 == 0
}


def make_ratings_df(spark, ratings):
    schema = "user_id long, song_id long, rating double"
    return create_dataframe(
        spark, [(*pair, rating) for pair, rating in ratings.items()], schema
    )


def assert_factors(actual, expected, id_column):
    rows_by_side = brute.grouped(actual, "side")
    for side, expected_factors in zip(("user", "song"), expected):
        assert sorted(row[id_column] for row in rows_by_side[side]) == sorted(
            expected_factors
        )
        assert_allclose(
            [r["factors"] for r in rows_by_side[side]],
            [expected_factors[r[id_column]] for r in rows_by_side[side]],
            atol=1e-9,
        )


def assert_trained(actual, id_column, pairs, initial_factors, alpha, gain=None):
    factors, costs = brute.run_gradient_descent(pairs, initial_factors, alpha, 50, gain)
    while not np.isfinite(costs).all():
        alpha /= 10
        factors, costs = brute.run_gradient_descent(
            pairs, initial_factors, alpha, 50, gain
        )
    assert_factors(actual, factors, id_column)
    assert_allclose(
        [(row["alpha"], row["last_cost"]) for row in actual],
        [(alpha, costs[-1])] * len(actual),
    )


@pytest.mark.parametrize("gain", [None, 2.0])
def test_hot_keys_are_split_across_shards_and_blocks(spark, gain):
    pairs = make_ratings_df(spark, SKEWED_RATINGS)
    model = train_factors(
        pairs,
        init_model(IdMaps.of(pairs), 3),
        GradientDescent(3, 0.001, gain=gain),
        3,
        shard_pairs=7,
    )
    factors, costs = brute.run_gradient_descent(
        SKEWED_RATINGS, brute.init_factors(SKEWED_RATINGS, 3), 0.001, 3, gain
    )
    assert_factors(rows(model.vectors), factors, "id")
    assert_allclose(model.settings["costs"], costs)


@pytest.mark.parametrize("side", [4, 8, 16])
def test_vector_replication_scales_with_sqrt_of_shard_count(spark, monkeypatch, side):
    size, rule = 512, GradientDescent(2, 1e-4)
    ratings = {
        (user, song): 1.0 + song % 5
        for user in range(size)
        for song in range(size)
        if (user + song) % 3 == 0
    }
    pairs = make_ratings_df(spark, ratings)
    monkeypatch.setattr(pair_graph, "_BLOCK_NUMBERS", 2 * size // side)
    with factor_graph(
        pairs, init_model(IdMaps.of(pairs), 2), 2, -(-len(ratings) // side**2)
    ) as graph:
        layout = graph._layout
        messages = graph._start.flatMap(
            partial(pair_graph._emit_vectors, rule=rule, step=0, layout=layout)
        ).values()
        message_sizes = [
            len(record.vectors)
            for record in messages.collect()
            if record.kind == "vectors"
        ]
        actual = rows(factor_rows(graph, next(graph.run(rule, 1))))
    assert layout.grid == (side, side) and layout.n_blocks == 2 * side
    # Each shard receives vectors from one block per side. Sharding by user would require every song block.
    assert (
        len(message_sizes) <= 2 * layout.n_shards <= 2.2 * side**2
        and sum(message_sizes) <= 1.1 * side * 2 * size
    )
    assert_factors(
        actual,
        brute.run_gradient_descent(ratings, brute.init_factors(ratings, 2), 1e-4, 1)[0],
        "id",
    )


@pytest.mark.parametrize("hot, cold", [("user_id", "song_id"), ("song_id", "user_id")])
def test_shards_stay_balanced_under_key_skew(spark, hot, cold):
    pairs = spark.range(90_000).selectExpr(
        f"if(id % 3 = 0, -1, id % 30011) as {hot}", f"id div 3 as {cold}"
    )
    layout = pair_graph._Layout.fitting(
        90_000, 30_000, 30_000, 2, shard_pairs=900, n_cores=8
    )
    n_shards, sharded_df = pair_graph._assign_shards(
        pairs.selectExpr("user_id", "song_id", "1d"), 90_000, layout
    )
    sizes = dict(collect_sorted_tuples(sharded_df.groupBy("shard").count()))
    assert (
        sorted(sizes) == list(range(n_shards))
        and n_shards < 150
        and max(sizes.values()) < 1.5 * 900
    )


def test_epoch_checkpoints_require_matching_input_and_settings(spark, tmp_path):
    pairs = make_ratings_df(spark, SKEWED_RATINGS)
    descent = GradientDescent(2, 0.001)
    initial_model = init_model(IdMaps.of(pairs), 2)
    train_factors(pairs, initial_model, descent, 11, progress_dir=str(tmp_path))
    store = EpochStore(str(tmp_path), pairs.repartition(3), initial_model)
    assert store.latest(descent, 50).settings["epochs"] == 10
    assert (
        store.latest(descent, 10) is store.latest(GradientDescent(2, 0.002), 50) is None
    )
    assert (
        EpochStore(
            str(tmp_path),
            make_ratings_df(spark, SKEWED_RATINGS | {(0, 0): 9.0}),
            initial_model,
        ).latest(descent, 50)
        is None
    )


def test_training_survives_cache_eviction(spark):
    pairs = make_ratings_df(spark, SKEWED_RATINGS)
    with factor_graph(
        pairs, init_model(IdMaps.of(pairs), 2), 2, shard_pairs=40
    ) as graph:
        for progress in graph.run(GradientDescent(2, 0.001), 11):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        actual = rows(factor_rows(graph, progress))
    assert_factors(
        actual,
        brute.run_gradient_descent(
            SKEWED_RATINGS, brute.init_factors(SKEWED_RATINGS, 2), 0.001, 11
        )[0],
        "id",
    )


def test_divergence_restarts_with_one_tenth_learning_rate(spark, caplog):
    pairs = make_ratings_df(spark, SKEWED_RATINGS)
    with caplog.at_level(logging.INFO, "earshot"):
        model = train_factors(
            pairs, init_model(IdMaps.of(pairs), 2), GradientDescent(2, 2.0), 9
        )
    assert model.settings["alpha"] == 0.02
    assert caplog.text.count("starting over") == 2 and "epoch 8" in caplog.text
    assert_factors(
        rows(model.vectors),
        brute.run_gradient_descent(
            SKEWED_RATINGS, brute.init_factors(SKEWED_RATINGS, 2), 0.02, 9
        )[0],
        "id",
    )


def test_infinite_initial_cost_raises_divergence_error(spark):
    pairs = make_ratings_df(spark, {(1, 1): 1e200})
    with pytest.raises(DivergenceError):
        train_factors(
            pairs, init_model(IdMaps.of(pairs), 2), GradientDescent(2, 0.1), 1
        )


@pytest.mark.parametrize("n_words", [10**4, 10**6, 10**8])
def test_tasks_do_not_replicate_negative_samples_as_block_count_grows(n_words):
    layout = pair_graph._Layout.fitting(
        1000 * n_words, n_words, n_words, 400, pair_graph.SHARD_PAIRS, n_cores=4000
    )
    block = SimpleNamespace(
        kind="block",
        number=0,
        side=0,
        vectors=np.ones((2000, 402), np.float32),
        routes={},
    )
    messages = list(
        pair_graph._emit_vectors(block, _SkipGram(5, 1024, 0.4, 1), 0, layout)
    )
    assert len(pickle.dumps(messages)) < 1.01 * block.vectors.nbytes
    relay_targets = layout.relays(0)
    assert (
        sum(map(len, relay_targets)) == len(layout.blocks[1])
        and max(map(len, relay_targets)) < 2 * len(layout.blocks[1]) ** 0.5
    )


@pytest.mark.parametrize("by_tree", [False, True])
def test_summaries_propagate_to_blocks_via_relays_or_tree_aggregation(
    spark, monkeypatch, by_tree
):
    monkeypatch.setattr(pair_graph, "_BLOCK_NUMBERS", 15)
    monkeypatch.setattr(pair_graph, "_TREE_FAN_IN", 4)
    monkeypatch.setattr(GradientDescent, "has_large_summary", by_tree, raising=False)
    pairs = make_ratings_df(spark, SKEWED_RATINGS)
    model = train_factors(
        pairs,
        init_model(IdMaps.of(pairs), 3),
        GradientDescent(3, 0.001, gain=2.0),
        2,
        shard_pairs=40,
    )
    assert_factors(
        rows(model.vectors),
        brute.run_gradient_descent(
            SKEWED_RATINGS, brute.init_factors(SKEWED_RATINGS, 3), 0.001, 2, 2.0
        )[0],
        "id",
    )


def compute_song_gradient(model, reg_param, gain):
    """Return the song factors and the gradient of the cost on SKEWED_RATINGS with respect to them."""
    users, songs = (
        np.array([row["vec"] for row in rows(factors_df.orderBy("id"))])
        for factors_df in (model.users, model.songs)
    )
    predicted = users @ songs.T
    residuals = predicted * (gain is not None)
    for pair, rating in SKEWED_RATINGS.items():
        residuals[pair] = (
            predicted[pair] - rating
            if gain is None
            else (1 + gain * rating) * (predicted[pair] - 1)
        )
    return songs, residuals.T @ users + reg_param * songs


@pytest.mark.parametrize(
    "n_left, n_right",
    [(50_000, 50_000), (3_000_000,) * 2, (5_000_000, 900), (70_000, 10**6)],
)
@pytest.mark.parametrize("n_pairs", [5_000_000, 10**10])
def test_wide_vectors_fit_shard_limits_without_over_partitioning(
    n_pairs, n_left, n_right
):
    layout = pair_graph._Layout.fitting(
        n_pairs, n_left, n_right, 400, pair_graph.SHARD_PAIRS, 8
    )
    pairs_per_shard = n_pairs / layout.n_shards
    elements_per_shard = 400 * sum(
        min(n_ids / n_stripes, pairs_per_shard)
        for n_ids, n_stripes in zip((n_left, n_right), layout.grid)
    )
    assert (
        elements_per_shard <= pair_graph._SHARD_NUMBERS
        and pairs_per_shard <= pair_graph.SHARD_PAIRS
    )
    assert (
        elements_per_shard > pair_graph._SHARD_NUMBERS / 3
        or pairs_per_shard > pair_graph.SHARD_PAIRS / 2
    )

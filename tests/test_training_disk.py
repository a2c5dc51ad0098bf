"""Tests for disk usage and shuffle cleanup during training."""

import gc
import pickle
import time
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from earshot.operators import descent, pair_graph
from earshot.operators.descent import (
    GradientDescent,
    train_factors,
    factor_graph,
    factor_rows,
    init_model,
)
from earshot.operators.ids import IdMaps
from earshot.operators.ratings import PAIR_KEY
from earshot.scratch import short_lived_shuffles
from tests import brute_force as brute
from tests.support import rows, write_tables
from tests.test_training import SKEWED_RATINGS, assert_factors, make_ratings_df


@pytest.mark.parametrize("room", [1, 10**9])
def test_shuffle_and_checkpoint_files_of_completed_steps_are_cleaned_up(
    spark, monkeypatch, room
):
    def list_shuffle_files():
        manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        return {
            path
            for folder in manager.localDirsString()
            for path in Path(folder).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr(pair_graph, "_SHUFFLED_NUMBERS", room, raising=False)
    pairs = make_ratings_df(spark, SKEWED_RATINGS)
    shuffle_snapshots = []
    checkpoints = []
    with factor_graph(pairs, init_model(IdMaps.of(pairs), 2), 2) as graph:
        for progress in graph.run(GradientDescent(2, 0.001), 4, every=2):
            shuffle_snapshots.append(list_shuffle_files())
            checkpoints.append(Path(urlparse(progress.blocks.getCheckpointFile()).path))
        actual = rows(factor_rows(graph, progress))
    assert (
        shuffle_snapshots[0]
        and shuffle_snapshots[1] <= shuffle_snapshots[0]
        and [path.exists() for path in checkpoints] == [False, True]
    )
    assert_factors(
        actual,
        brute.run_gradient_descent(
            SKEWED_RATINGS, brute.init_factors(SKEWED_RATINGS, 2), 0.001, 4
        )[0],
        "id",
    )


def test_grid_search_trains_large_models_sequentially(spark, monkeypatch):
    def record_width(pairs, initial_model, width):
        widths.append(width)
        return factor_graph(pairs, initial_model, width)

    monkeypatch.setattr(descent, "_SIDE_BY_SIDE_NUMBERS", 200, raising=False)
    monkeypatch.setattr(descent, "factor_graph", record_width)
    pairs = make_ratings_df(spark, SKEWED_RATINGS)
    widths = []
    configs = [GradientDescent(2, 0.001), GradientDescent(3, 0.002)]
    trials = descent.train_grid(pairs, pairs, IdMaps.of(pairs), configs, 1)
    assert widths == [2, 3]
    for (model, _), config in zip(trials, configs, strict=True):
        expected, _ = brute.run_gradient_descent(
            SKEWED_RATINGS,
            brute.init_factors(SKEWED_RATINGS, config.rank),
            config.alpha,
            1,
        )
        assert_factors(rows(model.vectors), expected, "id")


def get_shuffle_file_sizes(spark):
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = (
        path
        for folder in manager.localDirsString()
        for path in Path(folder).glob("*/shuffle_*.data")
    )
    sizes = {}
    for path in files:
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def shuffle_bytes_since(spark, baseline):
    return sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in baseline
    )


def assert_no_shuffles_since(spark, baseline):
    """Assert that no new shuffle data remains, allowing a few seconds for Spark's asynchronous cleanup."""
    deadline = time.monotonic() + 5
    while shuffle_bytes_since(spark, baseline) and time.monotonic() < deadline:
        time.sleep(0.05)
    assert shuffle_bytes_since(spark, baseline) == 0


def test_concurrent_graphs_share_shuffle_budget(spark, monkeypatch):
    def record_step_count(
        graph, blocks, rule, steps, original_after=pair_graph.PairGraph._after
    ):
        steps_per_cleanup.append(len(steps))
        return original_after(graph, blocks, rule, steps)

    pairs = make_ratings_df(spark, SKEWED_RATINGS)
    steps_per_cleanup = []
    initial_model = init_model(IdMaps.of(pairs), 2)
    monkeypatch.setattr(pair_graph.PairGraph, "_after", record_step_count)
    with factor_graph(pairs, initial_model, 2) as graph:
        monkeypatch.setattr(pair_graph, "_SHUFFLED_NUMBERS", 2 * graph._step_numbers)
        with factor_graph(pairs, initial_model, 2):
            list(graph.run(GradientDescent(2, 0.001), 2))
        list(graph.run(GradientDescent(2, 0.001), 2))
    assert steps_per_cleanup == [1, 1, 2]


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    first_context = short_lived_shuffles(spark)
    second_context = short_lived_shuffles(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == original_value


def test_large_graph_cleans_up_layout_shuffles_and_survives_cache_eviction(
    spark, monkeypatch
):
    monkeypatch.setattr(pair_graph, "_RIDING_NUMBERS", 0)
    pairs = make_ratings_df(spark, SKEWED_RATINGS)
    initial_model = init_model(IdMaps.of(pairs), 2)
    baseline = get_shuffle_file_sizes(spark)
    with short_lived_shuffles(spark), factor_graph(pairs, initial_model, 2) as graph:
        assert_no_shuffles_since(spark, baseline)
        graph._shards.unpersist(blocking=True)
        graph._start.unpersist(blocking=True)
        actual = rows(
            factor_rows(graph, next(graph.run(GradientDescent(2, 0.001, gain=2.0), 2)))
        )
    assert_factors(
        actual,
        brute.run_gradient_descent(
            SKEWED_RATINGS, brute.init_factors(SKEWED_RATINGS, 2), 0.001, 2, 2.0
        )[0],
        "id",
    )


@pytest.fixture
def plays_dir(spark, tmp_path):
    """Write a play count table. Disable garbage collection during the test, as it also triggers Spark cleanup."""
    gc.disable()
    yield write_tables(
        tmp_path,
        song_plays=[
            (f"u{user}", f"s{song}", n) for (user, song), n in SKEWED_RATINGS.items()
        ],
    )
    gc.enable()


def assert_no_shuffle_files_before_training(spark, monkeypatch, job):
    """Run a job until training starts and assert that no shuffle data from preprocessing remains."""

    def check_and_interrupt(*_):
        assert_no_shuffles_since(spark, baseline)
        raise RuntimeError("made-up stop")

    monkeypatch.setattr(descent, "PairGraph", check_and_interrupt)
    baseline = get_shuffle_file_sizes(spark)
    with pytest.raises(RuntimeError, match="made-up stop"):
        job()


def test_cached_shard_size_is_independent_of_id_length(spark):
    pairs = make_ratings_df(spark, SKEWED_RATINGS).selectExpr(
        *[f"lpad({column}, 999, 'x') {column}" for column in PAIR_KEY], "1d as rating"
    )
    with factor_graph(pairs, init_model(IdMaps.of(pairs), 2), 2) as graph:
        assert len(pickle.dumps(graph._shards.collect())) < 50 * len(SKEWED_RATINGS)


@pytest.fixture
def stars_dir(tmp_path):
    """Write three rating rows per user-song pair and a model in which each song's score equals its ID."""
    ratings = [
        (*pair, rating)
        for pair, stars in SKEWED_RATINGS.items()
        for rating in (1.0, stars, None)
    ]
    users = [("user", user_id, [1.0]) for user_id in range(30)]
    songs = [("song", song_id, [float(song_id)]) for song_id in range(20)]
    return write_tables(tmp_path, star_ratings=ratings, starter_factors=users + songs)

"""Interrupted training resumes from its last checkpoint and matches an uninterrupted run."""

import logging
import random
from contextlib import contextmanager

import pytest
from numpy.testing import assert_allclose

from earshot.operators.pair_graph import PairGraph
from earshot.plans import words
from earshot.sources.epochs import StepStore, TrainingCheckpoint
from tests.support import create_dataframe, rows, collect_sorted_tuples, write_tables

PLAYS = {
    (f"user {user}", f"song {song}"): float(1 + (user * song) % 5)
    for user in range(30)
    for song in range(20)
    if user == 0 or song == 0 or (user + 3 * song) % 7 == 0
}


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path, song_plays=[(*pair, count) for pair, count in PLAYS.items()]
    )


@pytest.fixture
def steps(monkeypatch):
    """Record the step numbers executed by every PairGraph."""
    executed_steps = []

    def record_steps(
        graph, blocks, rule, step_numbers, original_after=PairGraph._after
    ):
        executed_steps.extend(step_numbers)
        return original_after(graph, blocks, rule, step_numbers)

    monkeypatch.setattr(PairGraph, "_after", record_steps)
    return executed_steps


@contextmanager
def stopped_after(n_steps):
    def save_and_interrupt(store, settings, checkpoint, original_save=StepStore.save):
        original_save(store, settings, checkpoint)
        if len(checkpoint.costs) == n_steps:
            raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(StepStore, "save", save_and_interrupt)
        yield


def test_resumed_word_vector_training_preserves_learning_rates_and_negative_samples(
    spark, tmp_path, steps
):
    # The vocabulary is larger than the negative sample pool, so the result depends on each epoch's number.
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(1500)]
    (tmp_path / "corpus.txt").write_text(
        "\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(900))
    )
    settings = {
        "files": f"{tmp_path}/corpus.txt",
        "size": 4,
        "passes": 7,
        "min_count": 1,
    }
    with stopped_after(5):
        words.train_word_vectors(spark, "", str(tmp_path), **settings)
    assert steps == list(range(5))
    resumed = collect_sorted_tuples(
        words.train_word_vectors(spark, "", str(tmp_path), **settings)
    )
    assert steps == list(range(7))
    uninterrupted = collect_sorted_tuples(
        words.train_word_vectors(spark, "", **settings)
    )
    assert [row[:2] for row in resumed] == [row[:2] for row in uninterrupted] and len(
        resumed
    ) > 1400
    assert_allclose(
        [row[2] for row in resumed], [row[2] for row in uninterrupted], atol=1e-5
    )


def test_checkpoint_requires_matching_run_and_survives_failed_save(spark, tmp_path):
    input_df, other_df = (
        create_dataframe(spark, [(1, 2.0), (2, weight)], "id long, weight double")
        for weight in (3.0, 4.0)
    )
    store = StepStore(str(tmp_path), input_df)
    store.save("slow", TrainingCheckpoint(other_df, [9.0]))
    with pytest.raises(Exception, match="made-up failure"):
        store.save(
            "slow",
            TrainingCheckpoint(
                input_df.filter("raise_error('made-up failure') is null"), [9.0, 8.0]
            ),
        )
    reopened = StepStore(str(tmp_path), input_df.repartition(2))
    parameters, costs = reopened.latest("slow", 5)
    assert (collect_sorted_tuples(parameters), costs) == (
        collect_sorted_tuples(other_df),
        [9.0],
    )
    assert reopened.latest("slow", 1) is reopened.latest("fast", 5) is None
    assert StepStore(str(tmp_path), other_df).latest("slow", 5) is None

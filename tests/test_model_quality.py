"""Tests that models without exact expected outputs meet quality thresholds on unseen data."""

from collections import Counter

import numpy as np
import pytest

from earshot.functions.matrices import to_matrix
from earshot.plans import content, moods, words
from tests import brute_force as brute
from tests.support import stored, write_tables


def column(rows, name):
    return np.array([row[name] for row in rows])


def get_user_song_pairs(rows, label=None):
    return [
        (row["user_id"], row["song_id"])
        for row in rows
        if label is None or row["label"] == label
    ]


def test_word_vectors_cluster_by_category(result, larger_dir):
    vector_rows = result(words.train_word_vectors, larger_dir)
    assert sorted((row["token"], row["n"]) for row in vector_rows) == sorted(
        brute.count_tokens(larger_dir).items()
    )
    token_category_counts = Counter(
        (token, t["category"])
        for t in stored(larger_dir, "tracks")
        for token in brute.tokenize_track(t)
    )
    dominant_category = dict(
        pair for pair, _ in reversed(token_category_counts.most_common())
    )
    vectors = column(vector_rows, "vec") / np.linalg.norm(
        column(vector_rows, "vec"), axis=1, keepdims=True
    )
    assert vectors.shape[1] == 400 and np.isfinite(vectors).all()
    nearest_indices = (vectors @ vectors.T - 2 * np.eye(len(vector_rows))).argmax(
        axis=1
    )
    assert (
        np.mean(
            [
                dominant_category[row["token"]]
                == dominant_category[vector_rows[index]["token"]]
                for row, index in zip(vector_rows, nearest_indices)
            ]
        )
        >= 0.65
    )


def test_affinity_model_distinguishes_uploader_tracks_from_negative_samples(
    result, larger_dir
):
    predictions = result(content.uploader_affinity_model, larger_dir)
    test_rows = [
        row
        for row in result(content.uploader_affinity_samples, larger_dir)
        if row["split_name"] == "test"
    ]
    keys = ("announcer_id", "label", "track_id")
    assert (
        len(predictions) == len(test_rows)
        and brute.grouped(predictions, *keys).keys()
        == brute.grouped(test_rows, *keys).keys()
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert brute.compute_auc(predictions, "score") >= 0.8


def test_mood_classifier_meets_top3_accuracy_thresholds(result, larger_dir):
    predictions = result(moods.mood_classifier_top3, larger_dir)
    assert (
        column(predictions, "scores").shape[1] == column(predictions, "label").max() + 1
    )
    for row in predictions:
        assert row["hit"] == (
            row["label"] in np.argsort(-np.array(row["scores"]), kind="stable")[:3]
        )
    splits = brute.grouped(predictions, "split_name")
    assert (
        column(splits["train"], "hit").mean() >= 0.8
        and column(splits["test"], "hit").mean() >= 0.65
    )


def make_synthetic_tracks(n_words, n_categories):
    """Yield tracks that use each word at least five times, mostly in one category, mixed with a few common words."""
    rng = np.random.default_rng(0)
    word_ids = np.arange(n_words)
    occurrences = rng.permutation(
        np.repeat(word_ids, 5 + 2000 // (1 + word_ids // n_categories))
    )
    categories = (
        np.where(
            rng.random(len(occurrences)) < 0.8,
            occurrences,
            rng.permutation(occurrences),
        )
        % n_categories
    )
    sorted_indices = np.argsort(categories, kind="stable")
    for track_id, indices in enumerate(
        np.array_split(sorted_indices, len(sorted_indices) // 8)
    ):
        title_words = [
            *(f"w{word_id}" for word_id in occurrences[indices]),
            *(f"common{word_id}" for word_id in rng.integers(10, size=2)),
        ]
        yield {
            "id": track_id,
            "category": int(categories[indices[0]]),
            "track_title": " ".join(rng.permutation(title_words)),
        }


def neighbour_category_match_rate(vectors, tracks, sample_size=2000):
    """Return the fraction of sampled tokens whose most frequent category matches that of their nearest neighbour."""
    token_category_counts = Counter(
        (token, track["category"])
        for track in tracks
        for token in track["track_title"].split()
    )
    dominant_category = dict(
        pair for pair, _ in reversed(token_category_counts.most_common())
    )
    categories = np.array(
        [dominant_category[token] for token in vectors["token"].to_pylist()]
    )
    matrix = to_matrix(vectors["vec"], None)
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    query_indices = np.random.default_rng(1).choice(
        len(matrix), sample_size, replace=False
    )
    similarities = matrix[query_indices] @ matrix.T
    similarities[np.arange(sample_size), query_indices] = -2
    return np.mean(categories[query_indices] == categories[similarities.argmax(axis=1)])


def test_word_vectors_cluster_by_category_with_50k_mostly_rare_words(spark, tmp_path):
    tracks = list(make_synthetic_tracks(50_000, 14))
    vectors = words.train_word_vectors(
        spark, write_tables(tmp_path, tracks=tracks), size=32
    ).toArrow()
    assert (
        len(vectors) == 50_010 and neighbour_category_match_rate(vectors, tracks) >= 0.4
    )

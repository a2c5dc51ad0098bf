"""Tests for the quality and toxicity classifiers, evaluated on documents with held-out labels."""

import math
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from earshot.functions.matrices import logistic
from earshot.llm.examples import sample_labelled_texts
from earshot.llm.network import best_temperature, fit_network
from earshot.llm.quality import fit_quality
from earshot.llm.random_indexing import learn_word_vectors, table_rows
from earshot.llm.toxicity import (
    COORDINATES,
    FtrlConfig,
    feature_values,
    features,
    fit_toxicity,
)
from tests.brute_force import compute_auc
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_words,
)
from tests.support import create_dataframe, rows, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scores_all_edge_case_rows(spark, fit):
    docs_df = create_edge_case_documents(spark)
    labels_df = create_dataframe(
        spark,
        [(1, 0), (4, 0), (6, 0), (6, 1), (7, 1), (8, None), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    actual = collect_sorted_tuples(
        docs_df.select("doc_id", fit(docs_df, labels_df).score("text"))
    )
    scores = dict(actual)
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert scores[1] == scores[2] and scores[5] == scores[6]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_empty_training_set_yields_neutral_scores(spark, fit):
    empty_df = documents(spark, [])
    score = fit(empty_df, create_dataframe(spark, [], LABELS_SCHEMA)).score("text")
    assert (
        collect_sorted_tuples(empty_df.select(score)) == []
        and collect_sorted_tuples(documents(spark, ["any", None]).select(score))
        == [(0.5,)] * 2
    )


def test_sample_respects_limit_and_excludes_unmatched_labels(spark):
    labels_df = create_dataframe(spark, [(n, n % 2) for n in range(500)], LABELS_SCHEMA)
    assert (
        sample_labelled_texts(
            documents(spark, ["text"] * 30), labels_df, 20, seed=1
        ).count()
        == 20
    )


def test_words_with_same_context_get_same_vector(spark):
    vectors = learn_word_vectors(
        documents(spark, ["a cat sat", "a dog sat", "red | green", "alone"]), seed=1
    )
    cat, dog, bar, alone = vectors[table_rows(pa.array(["cat dog | alone"])).values]
    assert cat @ dog == pytest.approx(1) and abs(cat @ bar) < 0.6 and not alone.any()


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(900, 2))
    labels = (inputs.prod(axis=1) > 0).astype(int)
    network = fit_network(inputs[:600], labels[:600], hidden_units=16, seed=1)
    assert np.mean((network.probabilities(inputs[600:]) >= 0.5) == labels[600:]) > 0.95
    assert fit_network(inputs[:3], np.ones(3), 16, 1).probabilities(
        inputs[:1]
    ) == pytest.approx(0.8)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert best_temperature(
        3 * logits, rng.random(len(logits)) < logistic(logits)
    ) == pytest.approx(3, rel=0.06)


def test_extracts_unigrams_bigrams_and_skip_grams_per_text():
    three_words, middle_changed, one_word, null_text = map(
        set, features(pa.array(["You, old fool", "you young FOOL", "fool", None]))
    )
    assert [
        len(three_words),
        len(three_words & middle_changed),
        len(one_word),
        null_text,
    ] == [3 + 2 + 1 + 1, 2 + 1 + 1, 2, {COORDINATES - 1}]


def test_sharded_training_yields_sparse_model_that_scores_full_text(spark):
    # Synthetic tokens stand in for real insults.
    insults = [f"zzq{n}" for n in range(8)]
    texts = [
        " ".join(
            generate_words(n, 60) + [insults[n % 7], insults[n % 8]] * (n % 5 == 0)
        )
        for n in range(1500)
    ]
    docs_df = documents(spark, texts)
    labels_df = create_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(1200)], LABELS_SCHEMA
    )
    classifier = fit_toxicity(docs_df, labels_df, shard_bytes=150_000)
    held_out_scores = collect_sorted_tuples(
        docs_df.filter("doc_id >= 1200").select("doc_id", classifier.score("text"))
    )
    assert all((score >= 0.5) == (n % 5 == 0) for n, score in held_out_scores)
    assert len(classifier.sparse_weights.value[0]) < 200
    long_docs_df = documents(spark, [LONG_TEXT, f"{LONG_TEXT} {' '.join(insults)}"])
    (_, clean_score), (_, toxic_score) = collect_sorted_tuples(
        long_docs_df.select("doc_id", classifier.score("text"))
    )
    assert clean_score < 0.5 < toxic_score


def test_detects_rare_insult_with_one_or_eight_shards(spark):
    # Synthetic tokens stand in for real insults.
    insults = {n: ["zzqcommon"] for n in range(0, 1200, 5)} | {
        n: ["zzqrare"] for n in range(1, 1200, 200)
    }
    texts = [" ".join(generate_words(n, 60) + insults.get(n, [])) for n in range(1200)]
    docs_df = documents(spark, texts)
    labels_df = create_dataframe(
        spark, [(n, int(n in insults)) for n in range(1200)], LABELS_SCHEMA
    )
    held_out_df = documents(
        spark,
        [" ".join(generate_words(2000, 60) + suffix) for suffix in ([], ["zzqrare"])],
    )
    one_shard_scores, eight_shard_scores = (
        collect_sorted_tuples(
            held_out_df.select(
                "doc_id",
                fit_toxicity(docs_df, labels_df, shard_bytes=size).score("text"),
            )
        )
        for size in (1 << 30, sum(map(len, texts)) // 8 + 1)
    )
    assert all(
        clean_score < 0.01 and toxic_score > 0.7
        for (_, clean_score), (_, toxic_score) in (one_shard_scores, eight_shard_scores)
    )


def test_ftrl_pass_matches_scalar_reference():
    texts = [
        " ".join(generate_words(n, 20, vocabulary=50) + ["zzq"] * (n % 2))
        for n in range(200)
    ]
    examples = [
        (feature_ids, n % 2) for n, feature_ids in enumerate(features(pa.array(texts)))
    ]
    ftrl = FtrlConfig(l1=1.0)
    z, n = defaultdict(float), defaultdict(float)
    for active_features, label in examples:
        x = dict(
            zip(active_features.tolist(), feature_values(active_features).tolist())
        )
        w = {
            i: (abs(z[i]) > 1)
            * (math.copysign(1, z[i]) - z[i])
            / ((1 + n[i] ** 0.5) / 3 + 0.01)
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i, gradient in ((i, error * value) for i, value in x.items()):
            z[i] += gradient - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 3 * w[i]
            n[i] += gradient**2
    state = ftrl.changes(np.zeros((2, COORDINATES), np.float32), examples, n_shards=1)
    assert state[:, list(z)] == pytest.approx(
        np.array([[z[i], n[i]] for i in z]).T, abs=1e-3
    )
    assert np.count_nonzero(state[1]) == len(n)


def test_quality_score_matches_reference_indexing_pooling_and_forward_pass(spark):
    texts = [
        " ".join(generate_words(n, 30, vocabulary=(20, 900)[n % 2])) for n in range(40)
    ]
    bits = 10
    docs_df = documents(spark, texts)
    labels_df = create_dataframe(spark, [(n, n % 2) for n in range(30)], LABELS_SCHEMA)
    classifier = fit_quality(docs_df, labels_df, table_bits=bits, seed=1)
    tokens = [
        [table_rows(pa.array([word]), bits).values[0] for word in text.split()]
        for text in texts
    ]
    random_index, vectors = np.random.default_rng(1).integers(
        64, size=(2, 2, 1 << bits)
    ), np.zeros((1 << bits, 64))
    for left, right in (pair for doc_tokens in tokens for pair in pairwise(doc_tokens)):
        for (positive_dims, negative_dims), word, neighbour in zip(
            random_index, (right, left), (left, right)
        ):
            vectors[word, positive_dims[neighbour]] += 1
            vectors[word, negative_dims[neighbour]] -= 1
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    net = classifier.network
    for doc_id, score in collect_sorted_tuples(
        docs_df.select("doc_id", classifier.score("text"))
    ):
        means = [
            vectors[doc_tokens].sum(axis=0) / 30
            for doc_tokens in (tokens[doc_id], list(set(tokens[doc_id])))
        ]
        inputs = (
            np.concatenate([*means, np.linalg.norm(means, axis=1)]) - net.centre
        ) / net.spread
        logit = (
            np.maximum(inputs @ net.hidden[:-1] + net.hidden[-1], 0) @ net.output[:-1]
            + net.output[-1]
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-logit / net.temperature)), abs=1e-5
        )

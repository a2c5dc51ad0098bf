"""Tests for hard negative mining against a brute-force reference, and for coordinate list pruning efficiency."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit
from earshot.llm.hard_negatives import mine_hard_negatives
from earshot.llm.length_buckets import Anchors, length_buckets
from tests.support import create_dataframe, collect_sorted_tuples

LABELLED_VECTORS_SCHEMA = "id long, label string, vector array<long>"


def brute_force_triples(matrix, labels, anchors):
    triples, exact_matrix = [], matrix.astype(object)
    for anchor in anchors:
        ranked = [
            (candidate, -neg_score)
            for neg_score, candidate in sorted(
                zip(-exact_matrix @ exact_matrix[anchor], range(len(exact_matrix)))
            )
        ]
        for positive, positive_score in [
            (n, s) for n, s in ranked if n != anchor and labels[n] == labels[anchor]
        ][:5]:
            negatives = [
                (n, s)
                for n, s in ranked
                if labels[n] != labels[anchor]
                and 50 * positive_score <= 100 * s <= 95 * positive_score
            ]
            triples += [
                (anchor, positive, rank, n, positive_score, s)
                for rank, (n, s) in enumerate(negatives[:3], 1)
            ]
    return sorted(triples)


@settings(deadline=None, database=None)
@given(
    arrays(np.int64, (45, 3), elements=st.integers(-4, 4), fill=st.nothing()),
    st.integers(-30, 30),
)
def test_pruning_keeps_all_pairs_at_or_above_threshold(vectors, threshold):
    anchors = Anchors(vectors, 2)
    scores = vectors @ vectors.T
    results = [
        pairs
        for bucket in length_buckets(vectors)
        for pairs in bucket.search(anchors, np.full(45, threshold))
    ]
    expected = [(*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= threshold))]
    assert sorted(entry for pairs in results for entry in zip(*pairs)) == expected


def test_norm_and_coordinate_filters_each_prune_most_candidates():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.standard_t(3, (6000, 12)) * rng.lognormal(3, 0.6, (6000, 1)))
    anchors, n_norm_candidates, n_coordinate_candidates = (
        Anchors(vectors[:100], 4),
        0,
        0,
    )
    thresholds = np.sort(anchors.vectors @ vectors.T)[:, -20].astype(np.int64)
    for bucket in length_buckets(vectors):
        n_norm_candidates += np.count_nonzero(
            bucket.least_cosines(anchors, thresholds) <= 1
        ) * len(bucket.rows)
    assert n_norm_candidates < 0.3 * 100 * 6000

    vectors = np.floor(
        1000 * vectors[:, :6] / np.linalg.norm(vectors[:, :6], axis=1, keepdims=True)
    )
    anchors = Anchors(vectors[:100], 4)
    thresholds = np.sort(anchors.vectors @ vectors.T)[:, -5].astype(np.int64)
    for bucket in length_buckets(vectors):
        n_coordinate_candidates += bucket.feasible(
            anchors.focus, anchors.angles, bucket.least_cosines(anchors, thresholds)
        ).sum()
    n_matches = sum(
        len(rows)
        for bucket in length_buckets(vectors)
        for rows, _, _ in bucket.search(anchors, thresholds)
    )
    assert n_coordinate_candidates < 0.05 * 100 * 6000 and n_matches == np.sum(
        anchors.vectors @ vectors.T >= thresholds[:, None]
    )


@pytest.mark.parametrize("scale", [1, 2 * 10**7 + 1])
def test_matches_brute_force_with_multiple_tiles_mixed_norms_and_ties(
    spark, as_if_large, scale
):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (400, 5)) * rng.choice([1, 2, 9], (400, 1)) * scale
    matrix[::3], matrix[10] = matrix[1], 0
    labels = rng.choice(["hot", "hot", "hot", "b", "c"], 400).tolist()
    labels[20], labels[40], labels[41] = "alone", "pair", "pair"
    vectors_df = create_dataframe(
        spark, list(zip(range(400), labels, matrix.tolist())), LABELLED_VECTORS_SCHEMA
    )
    actual = collect_sorted_tuples(
        mine_hard_negatives(vectors_df, col("id") % 10 == 0, tile_rows=90)
    )
    assert (
        actual == brute_force_triples(matrix, labels, range(0, 400, 10))
        and len(actual) > 400
    )


def test_handles_edge_case_rows(spark):
    data = [
        (0, "a", [10, 0]),
        (0, "a", [10, 0]),
        (1, "a", [10]),
        (1, "a", [-9]),
        (2, "a", []),
        (3, "a", [-1, 5, 5]),
    ]
    data += [
        (4, "b", [5, 7]),
        (5, "b", [9]),
        (6, "b", [10]),
        (7, "b", [4]),
        (8, "b", [0, 3]),
        (9, "b", [-1]),
    ]
    data += [(10, None, [8]), (11, "b", None), (12, "b", [8, None]), (None, "b", [8])]
    conflicting_columns = [
        f"'x' as {name}"
        for name in ("cell", "length", "is_anchor", "score", "lows", "content", "place")
    ]
    result_df = mine_hard_negatives(
        create_dataframe(spark, data, LABELLED_VECTORS_SCHEMA).selectExpr(
            "*", *conflicting_columns
        ),
        col("id").isin(0, 10, 11, 12),
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, 5, 100, 90),
        (0, 1, 2, 4, 100, 50),
        (0, 2, 1, 8, 0, 0),
    ]


@pytest.mark.parametrize("listed", [[], [(0, "a", [1]), (1, "a", [1])]])
def test_returns_no_triples_with_fewer_than_two_labels(spark, listed):
    assert not collect_sorted_tuples(
        mine_hard_negatives(
            create_dataframe(spark, listed, LABELLED_VECTORS_SCHEMA), lit(True)
        )
    )


def test_rejects_vectors_whose_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="too long"):
        mine_hard_negatives(
            create_dataframe(spark, [(0, "a", [2**32])], LABELLED_VECTORS_SCHEMA),
            lit(True),
        )

"""Histogram selection against sorting all scores."""

import duckdb
import numpy as np
import pytest

from earshot.llm import top_k
from earshot.llm.top_k import top_inner_products
from tests.llm.support import capture_shuffles
from tests.support import create_dataframe, collect_sorted_tuples

VECTORS_SCHEMA = "id long, vector array<long>"


@pytest.mark.parametrize("scale, bin_bits", [(1, 3), (10**8 + 1, 16)])
def test_many_tiles_and_ties_give_the_exact_lists(spark, scale, bin_bits):
    matrix = np.random.default_rng(1).integers(-3, 4, (150, 4)) * scale
    matrix[::3], matrix[10] = matrix[0], 0
    vectors = create_dataframe(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    found = top_inner_products(
        vectors.filter("id % 2 = 0"), vectors, 7, block_rows=70, bin_bits=bin_bits
    )
    expected = []
    for query in range(0, 150, 2):
        losses = sorted(
            (-score, other)
            for other, score in enumerate(matrix @ matrix[query])
            if other != query
        )
        expected += [
            (query, rank, other, -loss)
            for rank, (loss, other) in enumerate(losses[:7], 1)
        ]
    assert collect_sorted_tuples(found) == expected


def test_passes_shuffle_no_candidates_and_survive_the_loss_of_the_tiles(
    spark, monkeypatch
):
    matrix = np.random.default_rng(2).integers(-50, 50, (3000, 4))
    vectors = create_dataframe(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    seen = capture_shuffles(monkeypatch, top_k.__name__)

    def losing(ranged, counts, finer, narrow=top_k._narrow):
        for number in spark.sparkContext._jsc.getPersistentRDDs():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                number, True
            )
        return narrow(ranged, counts, finer)

    monkeypatch.setattr(top_k, "_narrow", losing)
    found = collect_sorted_tuples(
        top_inner_products(vectors.filter("id = 0"), vectors, 3, block_rows=1000)
    )
    losses = sorted(
        (-score, other) for other, score in enumerate(matrix @ matrix[0]) if other
    )
    assert found == [
        (0, rank, other, -loss) for rank, (loss, other) in enumerate(losses[:3], 1)
    ]
    assert seen and max(shuffle.n_rows for shuffle in seen) < 100


def test_odd_vectors_and_fewer_candidates_than_wanted(spark):
    listed = [(0, [1, 2]), (0, [1, 2]), (1, [3]), (1, [-9]), (2, []), (3, [-1, -1, 5])]
    listed += [(4, None), (5, [None]), (None, [1])]
    vectors = create_dataframe(spark, listed, VECTORS_SCHEMA).selectExpr(
        "*", "'x' as low", "'y' as row", "'z' as score"
    )
    found = top_inner_products(vectors.filter("id in (0, 4, 5)"), vectors, 5)
    assert collect_sorted_tuples(found) == [(0, 1, 1, 3), (0, 2, 2, 0), (0, 3, 3, -3)]


@pytest.mark.parametrize("listed", [[], [(0, [1])]])
def test_no_other_vector_gives_no_rows(spark, listed):
    vectors = create_dataframe(spark, listed, VECTORS_SCHEMA)
    assert not collect_sorted_tuples(top_inner_products(vectors, vectors, 5))


def test_scores_that_could_overflow_are_refused(spark):
    vectors = create_dataframe(spark, [(0, [2**31]), (1, [2**31])], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="too long"):
        top_inner_products(vectors, vectors, 1)

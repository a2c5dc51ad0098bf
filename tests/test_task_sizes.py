"""Per-task memory usage and workload stay bounded as the input grows."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from earshot.functions.matrices import from_matrix
from earshot.operators import pair_graph, segmentation
from earshot.operators.candidates import CandidateBlock
from earshot.operators.clusters import nearest_centroids
from earshot.operators.factors import FactorModel
from earshot.operators.meaning import embed_texts
from earshot.operators.nearest import best_matches
from earshot.operators.skipgram import _SkipGram
from earshot.scratch import materialize
from tests.support import create_dataframe, collect_shuffle_stats, collect_sorted_tuples


def run_with_peak_memory(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_vector_table(id_column, matrix, **extra_columns):
    return pa.table(
        {id_column: np.arange(len(matrix)), "vec": from_matrix(matrix), **extra_columns}
    )


def match_ids(matches):
    return [
        [match["match_id"] for match in query_matches]
        for query_matches in matches.to_pylist()
    ]


@pytest.mark.parametrize("measure", ["dot", "cosine"])
def test_candidate_block_copies_vectors_once(measure):
    matrix = np.random.default_rng(1).normal(size=(50_000, 64))
    matrix[::2] = matrix[0]
    table = make_vector_table("match_id", matrix)
    block, peak = run_with_peak_memory(lambda: CandidateBlock(table, measure, 3))
    assert peak < 1.5 * matrix.nbytes and len(block.vectors) == 25_003
    assert match_ids(
        block.search(make_vector_table("query_id", matrix[:1]), 2, True)[0]
    ) == [[2, 4]]


def test_search_memory_is_bounded_with_many_tied_scores():
    rng = np.random.default_rng(1)
    block = CandidateBlock(
        make_vector_table("match_id", rng.random((6000, 4)) * 1e-9), "logistic", 4
    )
    queries = make_vector_table("query_id", rng.random((2000, 4)))
    (matches, _), peak = run_with_peak_memory(lambda: block.search(queries, 3, False))
    assert peak < 40e6 and match_ids(matches) == [[0, 1, 2]] * 2000


def test_search_returns_only_matches_at_or_above_score_threshold():
    block = CandidateBlock(
        make_vector_table("match_id", np.arange(1000.0)[:, None]), "dot", None
    )
    queries = make_vector_table("query_id", np.ones((3, 1)), bar=[998.0, 1000.0, None])
    assert match_ids(block.search(queries, 3, False)[0]) == [
        [999, 998],
        [],
        [999, 998, 997],
    ]


def test_skipgram_shard_holds_one_copy_of_vectors_plus_partial_sums():
    def generate_records():
        yield SimpleNamespace(
            kind="pairs",
            ends=[words, words],
            values=np.ones(len(words)),
            order_by_right=words,
        )
        for side in (0, 1):
            payload = rule.needed(side, vectors, 0).copy()
            yield SimpleNamespace(
                kind="vectors",
                side=side,
                block=side,
                block_size=5000,
                rows=words,
                vectors=payload,
            )

    rule = _SkipGram(5, 1024, 0.4, 1)
    words = np.arange(5000)
    vectors = np.full((5000, 402), 0.01, np.float32)
    partial_sums, peak = run_with_peak_memory(
        lambda: list(pair_graph._emit_partial_sums(generate_records(), rule, 0))
    )
    assert peak < 5.5 * vectors.nbytes
    assert_allclose(
        partial_sums[-1][1].sums,
        np.full((5000, 400), 0.01 * 5 / (5 + np.exp(0.04))),
        rtol=1e-5,
    )


def test_embeddings_are_summed_without_python_workers(spark, capsys):
    vectors = create_dataframe(
        spark,
        [("a", [3.0, 0.0]), ("b", [0.0, 2.0]), ("c", [-3.0, 0.0])],
        "token string, vec array<float>",
    )
    texts = create_dataframe(
        spark, [(1, "a b,b"), (2, "a c"), (3, None)], "id long, text string"
    )
    embedded = embed_texts(texts, "text", vectors, size=2)
    embedded.explain()
    assert "Python" not in capsys.readouterr().out
    assert_allclose(
        [row[2] for row in sorted(collect_sorted_tuples(embedded))],
        [[0.6, 0.8], [0.5**0.5] * 2, [0.5**0.5] * 2],
    )
    with pytest.raises(Exception, match="must have 3 elements"):
        embed_texts(texts, "text", vectors, size=3).collect()


def test_predict_does_not_sort_pairs_with_joined_vectors(spark, as_if_large, capsys):
    vectors = spark.range(20).selectExpr(
        "if(id < 10, 'user', 'song') side", "id % 10 id", "array(double(id)) factors"
    )
    pairs = spark.range(100).selectExpr("id div 10 as user_id", "id % 10 as song_id")
    predicted = FactorModel(materialize(vectors), 1).predict(pairs)
    predicted.explain()
    assert "Sort [user_id" not in capsys.readouterr().out
    assert sorted(collect_sorted_tuples(predicted)) == [
        (user, song, user * (10.0 + song)) for user in range(10) for song in range(10)
    ]


def test_segmentation_partition_count_scales_with_text_length(spark, monkeypatch):
    def record_partition_count(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df)

    partition_counts = []
    words = ["abcdefghijklmnopq", "\U0001f600語", "xyz"] * 10
    monkeypatch.setattr(segmentation, "_TASK_LETTERS", 220, raising=False)
    monkeypatch.setattr(segmentation, "materialize", record_partition_count)
    texts = create_dataframe(
        spark,
        [(text_id, "".join(words)) for text_id in range(40)],
        "id long, text string",
    )
    segmented_df = segmentation.segment(
        texts,
        "text",
        create_dataframe(spark, [(word, 1) for word in words], "token string, n long"),
    )
    assert sorted(collect_sorted_tuples(segmented_df)) == [
        (text_id, words) for text_id in range(40)
    ]
    assert partition_counts[-1] > 40 and segmented_df.rdd.getNumPartitions() > 40


def test_matches_finalized_in_first_block_are_not_shuffled(spark):
    songs = [(song, [float(song), 0.0]) for song in range(1, 21)] + [(0, [0.0, 0.5])]
    users = [(user, [1.0, 0.0]) for user in range(1, 500)] + [(0, [0.0, 1.0])]
    queries, candidates = (
        create_dataframe(spark, vectors, "id long, vec array<double>")
        for vectors in (users, songs)
    )
    matches = best_matches(queries, candidates, 2, block_bytes=200)
    expected = [
        (0, 1, 0),
        (0, 2, 1),
        *[(user, rank, 21 - rank) for user in range(1, 500) for rank in (1, 2)],
    ]
    assert [row[:3] for row in collect_sorted_tuples(matches)] == expected
    assert max(shuffle.n_rows for shuffle in collect_shuffle_stats(matches)) < 50


@pytest.mark.parametrize("n_centres", [100, 1000])
def test_nearest_centroids_memory_is_bounded_as_cluster_count_grows(n_centres):
    vectors = np.random.default_rng(1).normal(size=(10_000, 8))
    assignments, peak = run_with_peak_memory(
        lambda: nearest_centroids(vectors, vectors[:n_centres])
    )
    assert peak < 6e6 and assignments[:n_centres].tolist() == list(range(n_centres))


def test_search_memory_is_bounded_by_result_size():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 40))
    query_vectors = rng.normal(size=(50_000, 40))
    block = CandidateBlock(make_vector_table("match_id", matrix), "dot", None)
    excluded_ids = (query_vectors @ matrix.T).argmax(axis=1)
    queries = make_vector_table(
        "query_id", query_vectors, skip=from_matrix(excluded_ids[:, None])
    )
    (matches, thresholds), peak = run_with_peak_memory(
        lambda: block.search(queries, 10, False)
    )
    assert peak < 2.5 * matches.nbytes and len(thresholds) == 50_000
    assert (
        match_ids(matches)[::999]
        == np.argsort(-query_vectors[::999] @ matrix.T)[:, 1:11].tolist()
    )

"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from statistics import median

from earshot.llm import near_duplicates
from earshot.llm.components import connected_components
from earshot.llm.minhash import Resemblance
from earshot.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tests.llm.support import (
    find_connected_components,
    documents,
    brute_force_near_duplicates,
    create_edge_case_documents,
    generate_words,
    capture_shuffles,
)
from tests.support import (
    create_dataframe,
    rows,
    collect_shuffle_stats,
    collect_sorted_tuples,
)


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return words


def test_matches_brute_force_on_chains_borderline_clusters_and_shared_passages(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_ENTRIES", 16)
    vocabulary = [f"w{n}" for n in range(400)]
    chain = [vocabulary[6 * n : 6 * n + 100] for n in range(25)]
    at_and_below_threshold = [
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("aabb", (102, 87, 102, 86))
    ]
    borderline = [
        apply_random_edits(generate_words(1, 110), n, 1 + n % 3) for n in range(90)
    ]
    shared_passage_docs = [
        generate_words(2, 80) + generate_words(100 + n, 4 + n % 20) for n in range(60)
    ]
    texts = [
        " ".join(words)
        for words in chain
        + at_and_below_threshold
        + borderline
        + shared_passage_docs
        + chain[:3]
    ]
    random.Random(0).shuffle(texts)
    clusters_df = find_duplicate_clusters(documents(spark, texts), Resemblance(3, 85))
    assert collect_sorted_tuples(clusters_df) == brute_force_near_duplicates(
        dict(enumerate(texts)), 3, 85
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []

    def spy_colliding_pairs(
        entries_df, config, original=near_duplicates._colliding_pairs
    ):
        pairs_df = original(entries_df, config)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(near_duplicates, "_colliding_pairs", spy_colliding_pairs)
    base_words = generate_words(1, 200)
    texts = [" ".join(apply_random_edits(base_words, n, 1)) for n in range(1500)] + [
        " ".join(generate_words(2, 50))
    ] * 1500
    assert collect_sorted_tuples(
        drop_near_duplicates(documents(spark, texts)).select("doc_id")
    ) == [(0,), (1500,)]
    assert sum(pair_counts) < 60 * 1500


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    actual = collect_sorted_tuples(
        find_duplicate_clusters(docs_df).filter("doc_id is distinct from 7")
    )
    singletons = [
        (None, 1, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
    ]
    assert actual == [
        *singletons,
        (5, 5, 5, True),
        (6, 5, 5, False),
        (6, 5, 5, False),
        (8, 1, 8, True),
        (8, 2, 8, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "key")) == [
        (n, "clash") for n in (None, 1, 2, 3, 4, 5, 7, 8, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert not rows(drop_near_duplicates(documents(spark, [])))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(100, 200)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = sorted(
        (node, root)
        for node, root in find_connected_components(range(501), edges).items()
        if node != root
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_dataframe(spark, edges, "a long, b long"))
        )
        == expected
    )


def test_large_clusters_avoid_skew_and_singleton_texts_are_not_shuffled(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    shuffles = capture_shuffles(monkeypatch, near_duplicates.__name__)
    base_words = generate_words(1, 200)
    singleton_texts = [
        " ".join(f"w{n}x{position}" for position in range(20)) for n in range(2000)
    ]
    texts = (
        [" ".join(apply_random_edits(base_words, n, 1)) for n in range(2000)]
        + [" ".join(generate_words(2, 50))] * 2000
        + singleton_texts
    )
    clusters_df = find_duplicate_clusters(documents(spark, texts))
    cluster_shuffles = [
        shuffle
        for shuffle in shuffles
        if "label" in shuffle.columns and "digest" in shuffle.columns
    ]
    shingle_set_shuffles = [
        shuffle
        for shuffle in collect_shuffle_stats(clusters_df)
        if shuffle.n_rows == len(texts)
    ]
    assert (
        cluster_shuffles
        and shingle_set_shuffles
        and all(
            max(stats.sizes) <= 2 * median(stats.sizes)
            for stats in cluster_shuffles + shingle_set_shuffles
        )
    )
    assert (
        2000
        <= max(
            shuffle.n_rows for shuffle in shuffles if "text STRING" in shuffle.columns
        )
        < 2100
    )
    assert clusters_df.filter("kept").count() == 2 + len(singleton_texts)


def test_high_degree_node_causes_no_skew_in_any_step(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    edges = [(10_000, n) for n in range(4000)] + [
        (20_000 + 2 * n, 20_001 + 2 * n) for n in range(4000)
    ]
    edges_df = create_dataframe(
        spark, edges + [(20_000, 20_001)] * 4000 + [(None, 5)], "a long, b long"
    )
    shuffles = capture_shuffles(monkeypatch, "earshot.scratch")
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        *[(n, 0) for n in [*range(1, 4000), 10_000]],
        *[(high, low) for low, high in edges[4000:]],
    ]
    full_shuffles = [shuffle for shuffle in shuffles if shuffle.n_rows >= len(edges)]
    assert len(full_shuffles) >= 4 and all(
        max(stats.sizes) <= 2 * median(stats.sizes) for stats in full_shuffles
    )


def test_merging_large_cluster_updates_root_without_skew(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    members = [(10_000 + n, n if n % 3 else 3) for n in range(1, 9000)]
    clusters_df, merges_df = (
        create_dataframe(spark, data, "node long, root long")
        for data in (members, [(3, 0)])
    )
    shuffles = capture_shuffles(monkeypatch, near_duplicates.__name__)
    actual = collect_sorted_tuples(
        near_duplicates._merge_clusters(clusters_df, merges_df)
    )
    assert actual == [
        (3, 0),
        *[(node, 0 if root == 3 else root) for node, root in members],
    ]
    (root_shuffle,) = [
        shuffle for shuffle in shuffles if shuffle.n_rows == len(members)
    ]
    assert max(root_shuffle.sizes) <= 2 * median(root_shuffle.sizes)

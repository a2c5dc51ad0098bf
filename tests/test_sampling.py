"""Random splits and samples satisfy their invariants and follow the expected distributions."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from earshot.functions.draws import permuted
from earshot.operators import corpus, negatives, splits
from earshot.operators.affinity import affinity_samples
from earshot.plans import content, sampling, words
from tests import brute_force as brute
from tests.support import (
    create_dataframe,
    rows,
    run_sql_statement,
    stored,
    collect_sorted_tuples,
)


def to_pairs(records):
    pairs = {(row["user_id"], row["song_id"]): row["rating"] for row in records}
    assert len(pairs) == len(records)
    return pairs


def assert_count_near(count, expected):
    assert abs(count - expected) <= 7 * expected**0.5 + 10


def assert_all_ids_in_train_split(records):
    for column in ("user_id", "song_id"):
        assert {row[column] for row in records if row["split_name"] == "train"} == {
            row[column] for row in records
        }


def test_random_split(result, data_dir):
    actual = result(sampling.random_split, data_dir)
    assert to_pairs(actual) == brute.get_explicit_ratings(data_dir, "star_ratings")
    groups = [
        group
        for column in ("rating", "user_id", "song_id")
        for group in brute.grouped(actual, column).values()
    ]
    for group in [actual, *[group for group in groups if len(group) >= 100]]:
        assert (
            abs(sum(row["split_name"] == "test" for row in group) - 0.33 * len(group))
            <= 3 * len(group) ** 0.5
        )


def test_coverage_split(result, data_dir):
    actual = result(sampling.coverage_split, data_dir)
    assert to_pairs(actual) == brute.get_explicit_ratings(data_dir, "star_ratings")
    assert sum(row["drawn"] for row in actual) == 33 * len(actual) // 100
    assert_all_ids_in_train_split(actual)
    users, songs = (
        {
            key
            for key, group in brute.grouped(actual, column).items()
            if all(row["drawn"] for row in group)
        }
        for column in ("user_id", "song_id")
    )
    moved_to_train = [
        row for row in actual if row["drawn"] != (row["split_name"] == "test")
    ]
    assert all(
        row["drawn"] and (row["user_id"] in users or row["song_id"] in songs)
        for row in moved_to_train
    )
    assert len(moved_to_train) <= len(users) + len(songs)


def test_user_holdout(result, data_dir):
    actual = result(sampling.user_holdout_split, data_dir)
    assert to_pairs(actual) == brute.get_explicit_ratings(data_dir, "star_ratings")
    assert_all_ids_in_train_split(actual)
    relative_positions = []
    for user_rows in brute.grouped(actual, "user_id").values():
        sampled_indices = [
            n
            for n, row in enumerate(sorted(user_rows, key=lambda row: row["song_id"]))
            if row["drawn"]
        ]
        assert len(sampled_indices) == len(user_rows) // 5
        relative_positions += [(n + 0.5) / len(user_rows) for n in sampled_indices]
    assert abs(np.mean(relative_positions) - 0.5) <= 2 / len(relative_positions) ** 0.5
    for song_rows in brute.grouped(actual, "song_id").values():
        train_user_id = (
            max(row["user_id"] for row in song_rows)
            if all(row["drawn"] for row in song_rows)
            else None
        )
        assert all(
            (row["split_name"] == "test")
            == (row["drawn"] and row["user_id"] != train_user_id)
            for row in song_rows
        )


def test_fixed_size_sample(result, larger_dir):
    sample = to_pairs(result(sampling.fixed_size_sample, larger_dir))
    pairs = brute.get_explicit_ratings(larger_dir, "star_ratings")
    assert len(sample) == 10_000 and sample.items() <= pairs.items()
    median_pair = sorted(pairs)[len(pairs) // 2]
    assert abs(np.mean([pair < median_pair for pair in sample]) - 0.5) <= 0.025


def test_popularity_negatives(result, data_dir):
    actual = result(sampling.popularity_negatives, data_dir)
    pairs = brute.get_implicit_ratings(data_dir, "star_ratings")
    draw_numbers = {row["draw_no"] for row in actual}
    assert len(draw_numbers) == len(actual) and draw_numbers <= set(
        range(len(pairs) // 2)
    )
    assert not any((row["user_id"], row["song_id"]) in pairs for row in actual)
    user_counts = Counter(user for user, _ in pairs)
    sample_counts = Counter(row["song_id"] for row in actual)
    expected = {
        song: len(song_pairs)
        / 2
        * (1 - sum(user_counts[user] for user, _ in song_pairs) / len(pairs))
        for song, song_pairs in brute.grouped(pairs, 1).items()
    }
    for song, count in expected.items():
        assert_count_near(sample_counts[song], count)
    assert_count_near(len(actual), sum(expected.values()))


def test_uniform_negatives(result, data_dir):
    actual = result(sampling.uniform_negatives, data_dir)
    pairs = brute.get_implicit_ratings(data_dir, "star_ratings")
    user_counts = Counter(user for user, _ in pairs)
    songs = brute.grouped(pairs, 1)
    assert len(brute.grouped(actual, "user_id", "draw_no")) == len(actual)
    assert all(0 <= row["draw_no"] < user_counts[row["user_id"]] for row in actual)
    assert not any((row["user_id"], row["song_id"]) in pairs for row in actual)
    sample_counts = Counter(row["song_id"] for row in actual)
    expected = {
        song: (len(pairs) - sum(user_counts[user] for user, _ in song_pairs))
        / len(songs)
        for song, song_pairs in songs.items()
    }
    for song, count in expected.items():
        assert_count_near(sample_counts[song], count)
    assert_count_near(len(actual), sum(expected.values()))


def test_sampling_is_independent_of_row_order_and_partitioning(spark, as_if_large):
    ratings = [
        (user, song, 1.0)
        for user in range(12)
        for song in range(40)
        if not user or (user + song) % 3 == 0
    ]
    schema = "user_id long, song_id long, rating double"
    df = create_dataframe(spark, ratings, schema)
    reordered_df = create_dataframe(spark, ratings[::-1], schema).repartition(5)
    for sampler in (
        splits.coverage_split,
        splits.user_holdout,
        lambda pairs: negatives.sample_popularity_negatives(pairs, df),
    ):
        assert collect_sorted_tuples(sampler(df)) == collect_sorted_tuples(
            sampler(reordered_df)
        )
    assert collect_sorted_tuples(splits.random_split(df)) == collect_sorted_tuples(
        splits.random_split(reordered_df)
    )
    assert collect_sorted_tuples(splits.random_split(df)) != collect_sorted_tuples(
        splits.random_split(df, seed=1)
    )


def test_permutations_are_bijective_and_uniform(spark):
    indices_df = spark.range(3000).selectExpr(
        "id as key", "id % 3 * 3 + 1 as size", "explode(sequence(0, id % 3 * 3)) as n"
    )
    actual = rows(
        indices_df.withColumn("place", permuted(col("n"), col("size"), col("key")))
    )
    for group in brute.grouped(actual, "key").values():
        assert sorted(row["place"] for row in group) == list(range(len(group)))
    for (size, _, _), group in brute.grouped(actual, "size", "n", "place").items():
        assert abs(len(group) - 1000 / size) <= 60


def test_affinity_samples(result, data_dir):
    category_ids = {
        row["id"] for row in stored(data_dir, "categories") if row["topic_of"] is None
    }
    eligible = [
        t
        for t in stored(data_dir, "tracks")
        if t["category"] in category_ids and t["announcer_id"] is not None
    ]
    samples = brute.grouped(
        result(content.uploader_affinity_samples, data_dir),
        "announcer_id",
        "split_name",
        "label",
    )
    relative_positions = []
    for announcer, tracks in brute.grouped(eligible, "announcer_id").items():
        if len(tracks) >= 10:
            first, *rest = sorted(
                tracks,
                key=lambda t: (t["created_at"] is None, t["created_at"] or 0, t["id"]),
            )
            other_tracks = [
                track for track in eligible if track["announcer_id"] != announcer
            ]
            pool = sorted(
                track["id"]
                for track in other_tracks
                if track["category"] != first["category"]
            )
            for split, positive_tracks in (("test", [first]), ("train", rest)):
                positive_ids, negative_ids = (
                    [
                        row["track_id"]
                        for row in samples.pop((announcer, split, label), [])
                    ]
                    for label in (1, 0)
                )
                assert sorted(positive_ids) == sorted(
                    track["id"] for track in positive_tracks
                )
                assert (
                    len(set(negative_ids))
                    == len(negative_ids)
                    == min(len(positive_tracks), len(pool))
                )
                relative_positions += [
                    (pool.index(track) + 0.5) / len(pool) for track in negative_ids
                ]
    assert (
        not samples
        and abs(np.mean(relative_positions) - 0.5) <= 2 / len(relative_positions) ** 0.5
    )


def test_small_negative_pool_is_fully_sampled(spark):
    announcer_tracks = [(n, 1, 1 + n % 2, n) for n in range(6)]
    schema = "id long, announcer_id long, category long, created_at long"
    tracks = create_dataframe(
        spark, [*announcer_tracks, (10, 2, 1, 0), (11, 2, 2, 0), (12, 0, 3, 0)], schema
    )
    negatives_df = affinity_samples(tracks, min_tracks=5).filter(
        "label = 0 and split_name = 'train'"
    )
    assert collect_sorted_tuples(negatives_df.select("announcer_id", "track_id")) == [
        (1, 11),
        (1, 12),
    ]


def test_frequent_words_are_subsampled(result, data_dir):
    actual = result(words.frequent_word_subsample, data_dir)
    counts = brute.count_tokens(data_dir)
    tokens = {
        track["id"]: brute.tokenize_track(track) for track in stored(data_dir, "tracks")
    }
    assert all(
        tokens[row["id"]][row["pos"]] == row["token"] in counts for row in actual
    )
    assert len(brute.grouped(actual, "id", "pos")) == len(actual)
    sample_counts = Counter(row["token"] for row in actual)
    total = sum(counts.values())
    for token, n in counts.items():
        keep_prob = min(1, ((n / total / 0.001) ** 0.5 + 1) * 0.001 * total / n)
        assert abs(sample_counts[token] - n * keep_prob) <= (
            0 if keep_prob == 1 else 6 * (n * keep_prob) ** 0.5 + 3
        )


def test_skipgram_negatives_follow_smoothed_unigram_distribution(result, data_dir):
    actual = result(words.skipgram_negatives, data_dir)
    counts = brute.count_tokens(data_dir)
    index = {token: n for n, token in enumerate(counts)}
    pairs = [
        (index[row["centre"]], index[row["context"]])
        for row in run_sql_statement(data_dir, "skipgram_pairs")
    ]
    assert sorted(
        (row["centre_index"], row["context_index"]) for row in actual
    ) == sorted(pairs)
    samples = np.array([row["negatives"] for row in actual])
    weights = np.array(list(counts.values())) ** 0.75
    assert samples.shape[1] == 25
    for count, weight in zip(
        np.bincount(samples.ravel(), minlength=len(weights)),
        weights / weights.sum(),
        strict=True,
    ):
        assert_count_near(count, samples.size * weight)


def test_skipgram_negatives_match_without_broadcast(spark):
    vocabulary = create_dataframe(
        spark, list(enumerate([5000, 70, 9, 5, 5, 1])), "token_index long, n long"
    )
    pairs = spark.range(36).selectExpr("id div 6 as centre", "id % 6 as context")
    joined = corpus.with_negative_samples(pairs, vocabulary, 25, broadcast_words=0)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        corpus.with_negative_samples(pairs, vocabulary, 25)
    )

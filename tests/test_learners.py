"""Tests for random forests and word segmentation, evaluated on held-out data."""

import numpy as np

from earshot.operators.corpus import word_counts
from earshot.operators.forests import score_by_group
from earshot.operators import segmentation
from earshot.operators.segmentation import segment
from earshot.plans import words
from tests import brute_force as brute
from tests.support import create_dataframe, rows, stored, collect_sorted_tuples


def test_score_by_group_fits_one_forest_per_group_of_any_size(spark):
    rng, samples = np.random.default_rng(5), []
    for group, size in enumerate([300, 2100, 2600]):
        for n, features in enumerate(rng.random((size, 4))):
            label = (features[0] > 0.5) ^ (features[1] > 0.3) ^ (group % 2)
            samples.append((group, n, n < 60, int(label), features.tolist()))
    constant_feature_samples = [(3, n, n == 0, n % 2, [1.0] * 4) for n in range(9)]
    positive_only_samples = [(4, n, n == 0, 1, [float(n)] * 4) for n in range(3)]
    schema = "owner long, id long, is_test boolean, label int, features array<double>"
    scored_df = score_by_group(
        create_dataframe(
            spark, samples + constant_feature_samples + positive_only_samples, schema
        ),
        "owner",
        ["id"],
        25,
        max_examples=2200,
    )
    groups = brute.grouped(rows(scored_df), "owner")
    assert all(
        len(groups[group]) == 60 and brute.compute_auc(groups[group], "score") > 0.9
        for group in range(3)
    )
    assert 0.3 < groups[3][0]["score"] < 0.7 and groups[4][0]["score"] == 1


def test_segmentation_recovers_word_boundaries_in_held_out_intros(spark, larger_dir):
    tracks = stored(larger_dir, "tracks")
    train_df = create_dataframe(
        spark,
        [(t["id"], brute.tokenize_track(t)) for t in tracks[100:]],
        "id long, tokens array<string>",
    )
    expected = {
        track["id"]: brute.words(track["track_intro"], ",") for track in tracks[:100]
    }
    unspaced_df = create_dataframe(
        spark,
        [(track_id, "".join(tokens)) for track_id, tokens in expected.items()],
        "id long, text string",
    )
    actual = dict(
        collect_sorted_tuples(segment(unspaced_df, "text", word_counts(train_df, 1)))
    )

    def get_word_spans(tokens_by_id):
        return {
            (track_id, len("".join(tokens[:n])), word)
            for track_id, tokens in tokens_by_id.items()
            for n, word in enumerate(tokens)
        }

    assert {track_id: "".join(tokens) for track_id, tokens in actual.items()} == {
        track_id: "".join(tokens) for track_id, tokens in expected.items()
    }
    assert len(get_word_spans(actual) & get_word_spans(expected)) >= 0.85 * max(
        len(get_word_spans(actual)), len(get_word_spans(expected))
    )


def best_segmentation_score(text, vocabulary, max_word_length):
    """Return (maximum characters covered by vocabulary words, negated minimum word count for that coverage)."""
    best_scores = [(0, 0)]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - max_word_length, 0), end)
            if text[start:end] in vocabulary
        ]
        best_scores.append(
            max(
                [
                    best_scores[-1],
                    *[
                        (best_scores[start][0] + end - start, best_scores[start][1] - 1)
                        for start in starts
                    ],
                ]
            )
        )
    return best_scores[-1]


def test_segmentation_maximizes_coverage_with_fewest_known_words(result, larger_dir):
    column_by_field = {
        "title": "track_title",
        "tags": "track_tags",
        "intro": "track_intro",
    }
    spaced_texts = [
        track[column]
        for track in stored(larger_dir, "tracks")
        for column in column_by_field.values()
    ]
    vocabulary = {word for text in spaced_texts for word in brute.words(text, ",，")}
    vocabulary |= {row["token"] for row in stored(larger_dir, "word_vectors")}
    tracks_by_id = {
        track["id"]: track for track in stored(larger_dir, "unspaced_tracks")
    }
    max_word_length = max(map(len, vocabulary))
    segmented_rows = result(words.text_segmentation, larger_dir)
    assert (
        len(segmented_rows)
        == len(brute.grouped(segmented_rows, "id", "field"))
        == 3 * len(tracks_by_id)
    )
    for row in segmented_rows:
        chunks = brute.words(
            tracks_by_id[row["id"]][column_by_field[row["field"]]], ",，"
        )
        known_words = [word for word in row["words"] if word in vocabulary]
        assert "".join(row["words"]) == "".join(chunks)
        assert (
            sum(map(len, known_words)),
            -len(known_words),
        ) == best_segmentation_score(" ".join(chunks), vocabulary, max_word_length)


def test_very_long_word_requires_full_match_and_does_not_affect_other_texts(spark):
    long_suffix = "ab" * 50_000
    lexicon_df = create_dataframe(
        spark, [(f"x{long_suffix}", 1), ("ab", 5), ("x", 5)], "token string, n long"
    )
    texts_df = create_dataframe(
        spark,
        [(1, "x" + "ab" * 2000), (2, "x" + "q" * 30), (3, "abx" + "q" * 40)],
        "id long, text string",
    )
    extra_lexicon_df = create_dataframe(
        spark, [("x" + "q" * 40, 1)], "token string, n long"
    )
    expected = [
        (1, ["x", *["ab"] * 2000]),
        (2, ["x", "q" * 30]),
        (3, ["ab", "x" + "q" * 40]),
    ]
    assert (
        collect_sorted_tuples(
            segment(texts_df, "text", lexicon_df.union(extra_lexicon_df))
        )
        == expected
    )


def test_segmentation_avoids_join_fan_out_on_shared_prefixes(spark, monkeypatch):
    def join_and_record_count(*args, original_join=segmentation.join_evenly):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    join_row_counts = []
    monkeypatch.setattr(segmentation, "join_evenly", join_and_record_count)
    lexicon_df = spark.range(1000, 2000).selectExpr(
        "concat('pre', id) as token", "1L as n"
    )
    texts_df = create_dataframe(
        spark, [(1, "pre1001pre1999pre12")], "id long, text string"
    )
    assert collect_sorted_tuples(segment(texts_df, "text", lexicon_df)) == [
        (1, ["pre1001", "pre1999", "pre", "12"])
    ]
    assert max(join_row_counts) <= 3

"""End-to-end tests for the pipeline from unsegmented text to published match lists, and for its downstream jobs."""

import re
from collections import Counter

import numpy as np
import pytest

from earshot.plans import content, publishing, words
from earshot.sources.inputs import load_input_match_lists
from tests import brute_force as brute
from tests.support import rows, stored


@pytest.fixture(scope="module")
def chain(spark, larger_dir, tmp_path_factory):
    """Run the pipeline and return its output directory, vectors keyed by word, and match list rows."""
    output_dir = tmp_path_factory.mktemp("chain")
    rows_by_kind = brute.grouped(
        rows(publishing.raw_text_to_match_lists(spark, larger_dir, str(output_dir))),
        "row_kind",
    )
    return (
        output_dir,
        {row["row_key"]: np.array(row["vec"]) for row in rows_by_kind["word"]},
        rows_by_kind["list"],
    )


def test_match_lists_are_consistent_with_segmented_titles_and_trained_vectors(
    larger_dir, chain
):
    _, vectors, match_lists = chain
    lists_by_id = {int(row["row_key"]): row for row in match_lists}
    scorer = brute.TitleScorer(vectors)
    tracks = [
        track
        for track in stored(larger_dir, "unspaced_tracks")
        if track["category"] is not None
    ]
    assert len(match_lists) == len(tracks)
    for track in tracks:
        assert "".join(lists_by_id[track["id"]]["title_words"]) == re.sub(
            r"(?a)[\s,，]", "", track["track_title"] or ""
        )
    for category_tracks in brute.grouped(tracks, "category").values():
        candidates = {
            track["id"]: " ".join(lists_by_id[track["id"]]["title_words"])
            for track in brute.sort_by_popularity(category_tracks)
        }
        assert [
            lists_by_id[source_id]["track_rank"] for source_id in candidates
        ] == list(range(len(candidates)))
        assert all(
            lists_by_id[source_id]["similar_tracks"]
            == scorer.match_list(source_id, candidates)
            for source_id in list(candidates)[::10]
        )


def test_word_vectors_cluster_by_category(chain):
    _, vectors, match_lists = chain
    word_category_counts = Counter(
        (word, row["cat_id"])
        for row in match_lists
        for word in row["title_words"]
        if word in vectors
    )
    dominant_category = dict(
        sorted(
            word_category_counts,
            key=lambda pair: (word_category_counts[pair], -pair[1]),
        )
    )
    matrix = np.array(
        [vectors[word] / np.linalg.norm(vectors[word]) for word in dominant_category]
    )
    categories = np.array([*dominant_category.values()])
    nearest_indices = (matrix @ matrix.T - 2 * np.eye(len(dominant_category))).argmax(
        axis=1
    )
    assert (
        matrix.shape[1] == 400
        and np.mean(categories[nearest_indices] == categories) >= 0.4
    )


def test_downstream_jobs_read_pipeline_outputs_and_rerun_does_not_rewrite_them(
    spark, larger_dir, chain
):
    output_dir, vectors, match_lists = chain
    job_options = {"vectors_dir": f"{output_dir}/word_model"}
    assert {
        row["token"] for row in rows(words.nearest_words(spark, "", k=1, **job_options))
    } == vectors.keys()
    job_options |= {
        "title_files": f"{output_dir}/segmented_title",
        "tracks_table": "unspaced_tracks",
    }
    metrics = content.category_accuracy(spark, larger_dir, **job_options).first()
    assert metrics.n_unpredicted < 0.02 * metrics.n_tracks
    assert load_input_match_lists(spark, "", str(output_dir)).count() == len(
        match_lists
    )

    mtimes_before = {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("part-*")
    }
    assert publishing.raw_text_to_match_lists(
        spark, "", str(output_dir)
    ).count() == len(vectors) + len(match_lists)
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("part-*")
    }

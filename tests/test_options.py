"""Tests for jobs that read upstream job outputs, and for options that control which rows a job includes."""

import pytest

from earshot.plans import catalogue, publishing, words
from tests.support import assert_same_rows, rows, run_sql_statement, stored


def test_nearest_words_returns_neighbours_only_for_known_words(spark, data_dir):
    neighbours_df = words.nearest_words(
        spark, data_dir, k=2, words=["twin", "nil", "absent"]
    )
    assert [tuple(row.values()) for row in rows(neighbours_df)] == [
        ("twin", 1, "east", 1.0),
        ("twin", 2, "twin", 1.0),
    ]


def test_untagged_tracks_can_be_exported(spark, data_dir):
    assert catalogue.catalogue_export(
        spark, data_dir, include_untagged=True
    ).count() == len(stored(data_dir, "tracks"))


def test_feeds_and_audits_read_published_tables(spark, data_dir, tmp_path):
    output_dir = str(tmp_path)
    publishing.similarity_tables_publish(spark, data_dir, output_dir)
    audit_df = publishing.similarity_tables_audit(spark, data_dir, output_dir)
    assert_same_rows(
        rows(audit_df), run_sql_statement(data_dir, "similarity_tables_audit")
    )
    publishing.similarity_match_upsert(spark, data_dir, output_dir)
    feeds_df = publishing.history_recommendations(spark, data_dir, output_dir)
    assert_same_rows(
        rows(feeds_df), run_sql_statement(data_dir, "history_recommendations")
    )
    with pytest.raises(FileNotFoundError):
        publishing.history_recommendations(spark, data_dir, f"{output_dir}/mistyped")

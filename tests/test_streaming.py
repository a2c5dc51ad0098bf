"""Streaming jobs produce the same table regardless of micro-batch boundaries and restarts."""

import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earshot.sources.keyed_table import KeyedTable
from earshot.streaming import jobs
from tests.support import (
    assert_same_rows,
    file_lines,
    rows,
    run_sql_statement,
    stored,
    collect_sorted_tuples,
    write_parquet_file,
    write_tables,
)


@pytest.mark.parametrize(
    "job, table, statement, committed",
    [
        (jobs.stream_latest_views, "affinity_log", "latest_views", True),
        (jobs.stream_history_recommendations, "affinity_log", "live_feeds", False),
        (jobs.stream_catalogue_merge, "api_responses", "merged_catalogue", True),
        (jobs.stream_song_popularity, "star_ratings", "song_popularity", True),
        (jobs.stream_song_popularity, "star_ratings", "song_popularity", False),
    ],
)
def test_processing_is_exactly_once_on_crash_before_or_after_commit(
    spark, data_dir, tmp_path, monkeypatch, job, table, statement, committed
):
    source_dir = tmp_path / "inbox"
    reversed_rows = stored(data_dir, table)[::-1]
    original_upsert = KeyedTable.upsert
    source_dir.mkdir()
    for file_index in (0, 1):
        write_parquet_file(
            source_dir / f"{file_index}.parquet", table, reversed_rows[file_index::3]
        )

    def upsert_with_crash(self, changes, version):
        if committed or version != 1:
            original_upsert(self, changes, version)
        if version == 1:
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_with_crash)
        job(spark, data_dir, str(tmp_path), str(source_dir))

    write_parquet_file(source_dir / "2.parquet", table, reversed_rows[2::3])
    assert_same_rows(
        rows(job(spark, data_dir, str(tmp_path), str(source_dir))),
        run_sql_statement(data_dir, statement),
    )


def view(number):
    return f"listener {number}", 1, 0, datetime(2016, 7, 1, tzinfo=UTC)


def response(number):
    return number, None, "tracks", "", json.dumps({"tracks": [{"id": number}]})


@pytest.mark.parametrize(
    "job, table, make_row, total",
    [
        (jobs.stream_latest_views, "affinity_log", view, "count(*)"),
        (
            jobs.stream_history_recommendations,
            "affinity_log",
            view,
            "count_if(feed_tracks = array(2))",
        ),
        (jobs.stream_catalogue_merge, "api_responses", response, "count(response_id)"),
        (
            jobs.stream_song_popularity,
            "star_ratings",
            lambda number: (number, number % 2, 3.0),
            "sum(n_rows)",
        ),
    ],
)
def test_restart_processes_appended_rows_exactly_once(
    spark, tmp_path, job, table, make_row, total
):
    similarity_lines = file_lines(
        "lists", "base/audio_track_similarity_cat_1_match.csv", "1 2"
    )
    folder = write_tables(tmp_path, tracks=[(1,), (2,)], file_lines=similarity_lines)
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()
    for new_indices in ([0], [1], [2, 3]):
        for file_index in new_indices:
            write_parquet_file(
                source_dir / f"{file_index}.parquet",
                table,
                [make_row(10 * file_index + n) for n in range(10)],
            )
        assert collect_sorted_tuples(
            job(spark, folder, f"{folder}/out").selectExpr(total)
        ) == [(10 * (new_indices[-1] + 1),)]


def test_single_file_table_is_split_into_micro_batches(spark, tmp_path):
    folder = write_tables(tmp_path, star_ratings=[(user, 1, 2.0) for user in range(10)])
    assert collect_sorted_tuples(
        jobs.stream_song_popularity(spark, folder, folder)
    ) == [(1, 10, 10, 2.0)]
    assert len(list(tmp_path.glob("song_popularity/layer-*"))) == 3


@pytest.mark.parametrize(
    "job, table, make_row, name",
    [
        (jobs.stream_latest_views, "affinity_log", view, "latest_views"),
        (jobs.stream_catalogue_merge, "api_responses", response, "live_catalogue"),
    ],
)
def test_micro_batch_reads_source_in_place_without_scanning_target_table(
    spark, tmp_path, job, table, make_row, name
):
    folder = write_tables(tmp_path, tracks=[])
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()
    for file_index in range(3):
        write_parquet_file(
            source_dir / f"{file_index}.parquet",
            table,
            map(make_row, range(file_index, 600, 3)),
        )
    job(spark, folder, folder)
    assert not (tmp_path / f"{table}_pieces").exists()
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob(f"{name}/*/part-*")
    }
    for path in original_files:
        path.write_bytes(b"made unreadable for the test")
    write_parquet_file(source_dir / "3.parquet", table, map(make_row, [600, 601]))
    job(spark, folder, folder)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.glob(f"{name}/*/part-*")) - set(original_files)
        )
        == 2
    )
    for path, content in original_files.items():
        path.write_bytes(content)
    assert job(spark, folder, folder).count() == 602


def test_evicted_track_reappears_only_with_newer_view(spark, tmp_path):
    def make_timestamp(day):
        return datetime(2016, 7, day, tzinfo=UTC)

    (tmp_path / "inbox").mkdir()
    batches = [
        [(1, 1), (2, 2), (3, 3), (4, 4), (4, 1)],
        [(1, 1), (5, 2), (4, 4)],
        [(1, 9), (3, 4)],
    ]
    for file_index, views in enumerate(batches):
        events = [("guest", track, 0, make_timestamp(day)) for track, day in views]
        write_parquet_file(
            tmp_path / f"inbox/{file_index}.parquet", "affinity_log", events
        )
    actual = jobs.stream_latest_views(spark, "", str(tmp_path), f"{tmp_path}/inbox")
    assert collect_sorted_tuples(actual) == [
        ("guest", 1, 1, make_timestamp(9)),
        ("guest", 2, 3, make_timestamp(4)),
        ("guest", 3, 4, make_timestamp(4)),
    ]


def test_invalid_responses_and_records_without_id_are_quarantined(spark, tmp_path):
    bodies = [
        '{"tracks": [{"id": 7}, {"kind": "track"}]}',
        '{"tracks": []}',
        "made up: no JSON",
    ]
    responses = [
        (response_id, None, "tracks", "", body)
        for response_id, body in enumerate(bodies)
    ]
    folder = write_tables(tmp_path, tracks=[(1,)], api_responses=responses)
    assert collect_sorted_tuples(
        jobs.stream_catalogue_merge(spark, folder, folder).select("id", "response_id")
    ) == [(1, None), (7, 0)]
    rejected_df = spark.read.parquet(f"{folder}/responses_refused").select(
        "response_id", "pos", "body"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (0, 1, bodies[0]),
        (1, None, bodies[1]),
        (2, None, bodies[2]),
    ]


def test_feeds_are_unchanged_when_similarity_lists_span_multiple_pages(
    spark, data_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actual = jobs.stream_history_recommendations(spark, data_dir, page_bytes=256)
    assert_same_rows(rows(actual), run_sql_statement(data_dir, "live_feeds"))

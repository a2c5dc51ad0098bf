"""Tests for reading from storage, persisting job output, and rerunning jobs."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from earshot import folders
from earshot.plans import catalogue, publishing, words
from earshot.sources.keyed_table import KeyedTable
from earshot.sources.lines import read_lines
from earshot.sources.output import Output, require_unique
from tests.support import (
    assert_same_rows,
    create_dataframe,
    report,
    rows,
    stored,
    collect_sorted_tuples,
    write_tables,
)


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    lines = [f"line {n} ，\r" if n % 7 else "" for n in range(300)]
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "long.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "short.txt").write_text("only\n")
    actual = [
        (Path(path).name, line_no, text)
        for path, line_no, text in collect_sorted_tuples(
            read_lines(spark, str(tmp_path))
        )
    ]
    assert actual == [
        *[("long.txt", *line) for line in enumerate(lines)],
        ("short.txt", 0, "only"),
    ]


def test_keyed_table_ignores_duplicate_and_incomplete_commits(
    spark, tmp_path, monkeypatch
):
    schema = "id long, name string"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], max_layers=2)
    assert rows(table.read()) == []
    table.upsert(create_dataframe(spark, [(1, "old"), (2, "kept")], schema))
    table.upsert(create_dataframe(spark, [(1, "repeated")], schema), version=0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(folders, "rename", Mock(side_effect=OSError("made-up crash")))
        table.upsert(create_dataframe(spark, [(2, "unfinished")], schema))
    assert collect_sorted_tuples(table.read()) == [(1, "old"), (2, "kept")]
    for change in [(1, "new"), (3, None), (1, "newest")]:
        table.upsert(create_dataframe(spark, [change], schema))
    assert (
        collect_sorted_tuples(table.read()) == [(1, "newest"), (2, "kept"), (3, None)]
        and table.version() == 3
    )


def test_small_upserts_and_compactions_do_not_read_large_base_layer(spark, tmp_path):
    schema = "id long, turn long"
    KeyedTable(spark, str(tmp_path), schema, ["id"]).upsert(
        spark.range(100_000).selectExpr("id", "-id as turn")
    )
    base_files = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    for path in base_files:
        path.write_bytes(b"made unreadable for the test")
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], max_layers=3)
    for version in range(1, 9):
        table.upsert(
            spark.range(version, 20, 1, 1).selectExpr("id", f"{version}L as turn")
        )
    for path, content in base_files.items():
        path.write_bytes(content)
    assert collect_sorted_tuples(table.read()) == [
        (key, min(key, 8) if key < 20 else -key) for key in range(100_000)
    ]
    # Only the base layer, the last compacted layer, the three layers it superseded and the latest layer remain.
    assert len(list(tmp_path.glob("layer-*"))) == 6


@pytest.mark.parametrize("bucket_by", [None, "id"])
def test_table_overwrite_requires_complete_write_and_unique_key(
    spark, tmp_path, bucket_by
):
    output = Output(spark, str(tmp_path))
    options = {"unique": [["id"]], "bucket_by": bucket_by}
    original_df = output.table("songs", spark.range(3), **options)
    for invalid_expr, error_pattern in [
        ("if(id = 90, raise_error('made-up failure'), id)", "made-up"),
        ("id % 9", "not unique"),
    ]:
        with pytest.raises(Exception, match=error_pattern):
            output.table(
                "songs",
                spark.range(0, 100, 1, 1).selectExpr(f"{invalid_expr} as id"),
                **options,
            )
        assert collect_sorted_tuples(original_df) == [(0,), (1,), (2,)] and [
            path.name for path in tmp_path.iterdir()
        ] == ["songs"]
    output.table("songs", original_df.selectExpr("id + 5 as id"), **options)
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/songs")) == [
        (5,),
        (6,),
        (7,),
    ]
    (backup_path,) = tmp_path.glob("_replaced/songs-*")
    assert collect_sorted_tuples(
        Output(spark, str(backup_path.parent)).read(backup_path.name)
    ) == [(0,), (1,), (2,)]


def test_require_unique_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="not unique"):
        require_unique(spark.range(3).selectExpr("id % 2 as id"), ["id"])


def test_backup_resumes_without_rewriting_committed_files(spark, data_dir, tmp_path):
    copied = rows(catalogue.catalogue_backup_resume(spark, data_dir, str(tmp_path)))
    assert {row.pop("copy_run") for row in copied} == {1, 2}
    assert_same_rows(copied, stored(data_dir, "tracks"))
    mtimes_before = get_part_file_mtimes(tmp_path)
    updated_dir = write_tables(
        tmp_path / "grown", tracks=[*stored(data_dir, "tracks"), {"id": -1000}]
    )
    backup = catalogue.catalogue_backup(spark, updated_dir, str(tmp_path))
    assert collect_sorted_tuples(backup.filter("copy_run = 3").select("id")) == [
        (-1000,)
    ]
    assert mtimes_before.items() <= get_part_file_mtimes(tmp_path).items()


def test_similarity_match_upsert_is_idempotent(spark, data_dir, tmp_path):
    first_run = rows(publishing.similarity_match_upsert(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        rows(publishing.similarity_match_upsert(spark, data_dir, str(tmp_path))),
        first_run,
    )


def test_catalogue_to_feed_resumes_after_last_completed_stage(
    spark, result, data_dir, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in",
        **{name: stored(data_dir, name) for name in ("tracks", "word_vectors")},
    )
    with pytest.raises(Exception, match="affinity_log"):
        publishing.catalogue_to_feed(spark, input_dir, str(tmp_path / "out"))
    mtimes_before = get_part_file_mtimes(tmp_path / "out")
    write_tables(input_dir, affinity_log=stored(data_dir, "affinity_log"))
    resumed = publishing.catalogue_to_feed(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(rows(resumed), result(publishing.catalogue_to_feed, data_dir))
    assert (
        mtimes_before
        and mtimes_before.items() <= get_part_file_mtimes(tmp_path / "out").items()
    )

"""End-to-end tests that each corpus pipeline stage's output propagates to the next stage."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    brute_force_near_duplicates,
    create_edge_case_documents,
    plain_secrets,
)
from tests.support import create_dataframe, rows, stored, collect_sorted_tuples


def test_documents_are_filtered_deduplicated_redacted_mixed_and_packed(
    spark, larger_dir, tmp_path
):
    chunks = rows(corpus_pipeline.run(spark, larger_dir, str(tmp_path)))
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(table.column_names == corpus_pipeline.COLUMNS for table in tables)
    filtered, deduplicated, redacted, mixed = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in tables
    )

    labels = stored(larger_dir, "labels")
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert (
        sorted(deduplicated)
        == [
            doc_id
            for doc_id, _, _, is_kept in brute_force_near_duplicates(filtered, 5, 80)
            if is_kept
        ]
        != sorted(filtered)
    )
    changed_ids = {
        doc_id for doc_id, text in deduplicated.items() if redacted[doc_id] != text
    }
    assert (
        changed_ids
        == {doc_id for doc_id, text in deduplicated.items() if plain_secrets(text)}
        != set()
    )
    assert not any(map(plain_secrets, redacted.values()))
    assert all(row["n_chars"] == len(row["text"]) for row in tables[-1].to_pylist())

    copy_counts = Counter(tables[-1]["doc_id"].to_pylist())
    word_counts = {
        doc_id: len(re.findall(r"(?a)\S+", text)) for doc_id, text in redacted.items()
    }
    assert mixed.items() <= redacted.items() and 1 < max(copy_counts.values()) <= 3
    assert sum(
        word_counts[doc_id] * count for doc_id, count in copy_counts.items()
    ) == pytest.approx(sum(word_counts.values()), rel=0.02)
    assert (
        Counter(chunk["doc_id"] for chunk in chunks if chunk["start"] == 0)
        == copy_counts
    )

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}
    assert corpus_pipeline.run(spark, larger_dir, str(tmp_path)).count() == len(chunks)
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")
    }


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_classifier", [None, 1, 2, 3, 4, 5, 6, 7, 8]),
        ("near_duplicates", [None, 1, 2, 3, 4, 5, 7, 8]),
        ("secret_scan", [None, 1, 2, 3, 4, 5, 6, 7, 8]),
        ("source_mix", [None, 4, 5, 6, 7, 8]),
        ("packing", [None, 1, 2, 3, 4, 5, 6, 7, 8]),
    ],
)
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, ids):
    create_dataframe(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    output_counts = Counter(
        collect_sorted_tuples(
            stage(spark, create_edge_case_documents(spark), str(tmp_path))
        )
    )
    input_counts = Counter(EDGE_CASE_ROWS)
    assert {row[0] for row in output_counts} == set(ids)
    if name == "packing":
        assert Counter(
            row[0] for row in output_counts.elements() if row[1] == 0
        ) == Counter(row[0] for row in EDGE_CASE_ROWS)
    elif name == "near_duplicates":
        assert output_counts <= Counter(set(EDGE_CASE_ROWS))
    else:
        assert (
            output_counts <= input_counts + input_counts + input_counts
            if name == "source_mix"
            else output_counts == input_counts
        )
    assert not rows(stage(spark, documents(spark, []), str(tmp_path)))

"""Round-trip tests for WARC archives. All pages and records are synthetic test data."""

import base64
import gzip
import hashlib
import zlib
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.errors import AnalysisException, PythonException

from earshot import folders
from earshot.llm import warc
from earshot.llm.warc_format import consume_records
from tests.support import create_dataframe, rows, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_HTML = "<p>é😀\x00</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\r\n"


def record(record_id, record_type, *concurrent_ids, block=b""):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <urn:{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{concurrent_headers}Content-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_each_record_is_a_gzip_member_and_captures_contain_full_http_exchange(
    spark, tmp_path
):
    pages_df = create_dataframe(
        spark,
        [
            (1, "https://example.org/a?b=1#c", EDGE_CASE_HTML),
            (2, "https://example.net", EDGE_CASE_HTML),
        ],
        PAGES_SCHEMA,
    )
    warc.write_archives(pages_df, f"{tmp_path}/out", pages_per_file=1)
    files = sorted((tmp_path / "out").glob("part-*.warc.gz"))
    records_per_member = [
        list(consume_records(bytearray(member)))
        for path in files
        for member in members(path.read_bytes())
    ]
    record_types = [warc_record["record_type"] for (warc_record,) in records_per_member]
    assert len(files) == 2 and record_types == [
        "request",
        "response",
        "metadata",
        "request",
        "revisit",
        "metadata",
    ]

    captures_df = warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/out"))
    first, second = rows(captures_df.orderBy(warc.page_id("metadata")))
    assert (
        first["requests"][0]["http_header"]
        == "GET /a?b=1 HTTP/1.1\r\nHost: example.org"
    )
    assert (first["response"]["payload"], second["response"]["payload"]) == (
        EDGE_CASE_HTML.encode(),
        b"",
    )
    assert second["response"]["refers_to"] == first["capture_id"]
    assert second["response"]["payload_digest"] == first["response"]["payload_digest"]


def test_records_are_linked_in_either_direction_and_across_files(spark, tmp_path):
    response = record("a", "response", "ask-a", block=bytes(range(256)))
    first_records = [record("info", "warcinfo"), response, record("b", "resource")]
    second_records = [
        record("ask-a", "request"),
        record("ask-b", "request", "b"),
        record("lost", "request", "absent"),
    ]
    notes_records = [
        record("note", "metadata", "a", "b"),
        record("more", "metadata", "a"),
        record("c", "revisit"),
        response,
    ]
    for name, records in {
        "first": first_records,
        "second": second_records,
        "notes": notes_records,
    }.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    result_df = captures_df.selectExpr(
        "capture_id",
        "response.payload",
        "requests.record_id as asked",
        "metadata.record_id",
    )
    assert collect_sorted_tuples(result_df) == [
        ("<urn:a>", bytes(range(256)), ["<urn:ask-a>"], ["<urn:more>", "<urn:note>"]),
        ("<urn:b>", b"", ["<urn:ask-b>"], ["<urn:note>"]),
        ("<urn:c>", b"", [], []),
    ]


@pytest.mark.parametrize(
    "content",
    [record("a", "response", block=b"x" * 50)[:-20], b"not an archive\r\n\r\n"],
)
def test_malformed_archive_raises(spark, tmp_path, content):
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match="WARC record"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_rename_failure_leaves_no_readable_partial_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        folders,
        "rename",
        Mock(wraps=folders.rename, side_effect=[DEFAULT, OSError("made-up stop")]),
    )
    with pytest.raises(OSError, match="made-up stop"):
        warc.write_archives(
            create_dataframe(spark, [(1, "", "a"), (2, "", "b")], PAGES_SCHEMA),
            f"{tmp_path}/out",
            pages_per_file=1,
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warc.read_records(spark, f"{tmp_path}/out")

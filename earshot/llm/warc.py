"""Web archives: writing pages as WARC files, reading records, and assembling them into captures."""

import gzip
import re
import string
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    get,
    length,
    regexp_extract,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from earshot import folders
from earshot.llm.tokens import iter_slices
from earshot.llm.totals import Batches
from earshot.llm.warc_format import (
    BLANK_LINE,
    compressed_record,
    labelled_digest,
    record_id,
    consume_records,
)
from earshot.operators.hot_keys import join_evenly
from earshot.operators.ordering import first_per_group
from earshot.scratch import materialize

RECORDS = pa.schema(
    {
        **dict.fromkeys(
            ("record_id", "record_type", "target_uri", "date"), pa.string()
        ),
        "concurrent_to": pa.list_(pa.string()),
        **dict.fromkeys(("refers_to", "header", "http_header"), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 100_000,
    captured_at: datetime | None = None,
) -> None:
    """Write ``pages`` (page_id, url, html) as a folder of ``.warc.gz`` files.

    Each page produces a request, a response with the UTF-8 html, and a metadata record with its id. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets the response and the others
    get revisit records. Null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort
    last. Duplicate rows produce the same record ids. Other columns are ignored; empty input gives an empty archive.

    Payloads may be any size; each task serializes about 1 MB at a time. Writes use Spark's commit protocol, so failed
    or retried tasks leave no partial or duplicate output, and the folder appears only once it is complete.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "struct(page_id is null as lacks_id, page_id, coalesce(nullif(url, ''), 'about:blank') as url) as page",
        "binary(coalesce(html, '')) as payload",
    ).withColumn("sha1", F.sha1("payload"))
    by_digest = payloads.where(length("payload") >= min_revisit_bytes).groupBy("sha1")
    originals = by_digest.agg(
        F.min("page").alias("original"), count("*").alias("pages")
    ).where("pages > 1")

    def serialize_pages(batches: Batches) -> Batches:
        for batch in batches:
            offset = 0
            for chunk in iter_slices(batch["payload"]):
                rows, offset = batch.slice(
                    offset, len(chunk)
                ).to_pylist(), offset + len(chunk)
                yield pa.record_batch(
                    {
                        "value": [
                            _strip_trailing_zero(_serialize_capture(date, **row))
                            for row in rows
                        ]
                    }
                )

    with_originals = join_evenly(
        payloads, materialize(originals.drop("pages")), "sha1", "left"
    )
    gzip_members = with_originals.withColumn("sha1", unhex("sha1")).mapInArrow(
        serialize_pages, "value binary"
    )
    with folders.replacing(pages.sparkSession, folder) as staging_dir:
        writer = gzip_members.selectExpr("string(value)").write.option(
            "maxRecordsPerFile", pages_per_file
        )
        writer.text(staging_dir, compression="none", lineSep="\0")
        for part_file in folders.glob_paths(
            pages.sparkSession, f"{staging_dir}/part-*.txt"
        ):
            folders.rename(
                pages.sparkSession, part_file, part_file.removesuffix(".txt") + _SUFFIX
            )


def _strip_trailing_zero(gzip_members: bytes) -> bytes:
    """Strip the final zero byte, which Spark's text writer restores as the line separator.

    A gzip member under 16 MB always ends in zero. If the data does not, an empty member is appended first.
    """
    return (
        gzip_members
        if gzip_members.endswith(b"\0")
        else gzip_members + gzip.compress(b"", mtime=0)
    )[:-1]


def _serialize_capture(
    date: str, sha1: bytes, page: dict[str, Any], payload: bytes, original: dict | None
) -> bytes:
    """Serialize a page's request, response (or revisit) and metadata records.

    The request and metadata records reference the response or revisit through ``WARC-Concurrent-To``.
    """

    def make_id(role: str, target_page: dict[str, Any]) -> str:
        return record_id(
            f"{role} {date} {target_page['page_id']} {sha1.hex()} {target_page['url']}"
        )

    def build_record(
        record_type: str,
        warc_id: str,
        content_type: str,
        block: bytes,
        extra: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": warc_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return compressed_record(
            {**fields, **extra, "Content-Type": content_type}, block
        )

    uri = quote(page["url"], safe=string.punctuation)
    capture_id = make_id("capture", page)
    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    metadata = b"" if page["lacks_id"] else f"page-id: {page['page_id']}\r\n".encode()
    kind = "response"
    headers = {"WARC-Payload-Digest": labelled_digest(sha1)}
    link = {"WARC-Concurrent-To": capture_id}
    if original not in (None, page):
        kind, payload = "revisit", b""
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_id("capture", original)
        headers["WARC-Refers-To-Target-URI"] = quote(
            original["url"], safe=string.punctuation
        )
        headers["WARC-Refers-To-Date"] = date
    return (
        build_record(
            "request",
            make_id("request", page),
            "application/http;msgtype=request",
            request,
            link,
        )
        + build_record(
            kind,
            capture_id,
            "application/http;msgtype=response",
            response.encode() + payload,
            headers,
        )
        + build_record(
            "metadata",
            make_id("metadata", page),
            "application/warc-fields",
            metadata,
            link,
        )
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder's ``.warc.gz`` files into a DataFrame with the ``RECORDS`` schema.

    Each file is streamed through a single task, regardless of size. Response digests are computed from the bytes
    read; other records keep their declared digest. A malformed or truncated record raises an error.
    """

    def parse(batches: Batches) -> Batches:
        buffer = bytearray()
        for batch in batches:
            buffer += BLANK_LINE.join([*batch.column(0).to_pylist(), b""])
            yield pa.RecordBatch.from_pylist(list(consume_records(buffer)), RECORDS)
        if buffer:
            raise ValueError(f"a WARC record is cut off: {bytes(buffer[:200])!r}")

    chunks = spark.read.text(
        folder, lineSep=BLANK_LINE.decode(), pathGlobFilter=f"*{_SUFFIX}"
    )
    return chunks.selectExpr("binary(value)").mapInArrow(
        parse, from_arrow_schema(RECORDS)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per response, revisit or resource: capture_id, response, and requests and metadata arrays.

    A request or metadata record belongs to a capture if either references the other as concurrent, even across
    files. Unmatched records, records of other types and records without an id are dropped. Records are deduplicated
    by id. All columns of ``records`` are nested, but only record_id, record_type and concurrent_to are required,
    so callers can drop the rest to reduce shuffle size.
    """
    nested = records.where("record_id is not null").select(
        "record_id", "record_type", struct("*").alias("record")
    )
    materialized = materialize(nested)
    captures = materialized.where("record_type in ('response', 'revisit', 'resource')")
    auxiliary = materialized.where("record_type in ('request', 'metadata')")

    inbound = auxiliary.select(
        explode("record.concurrent_to").alias("capture_id"), "record"
    )
    outbound_ids = captures.selectExpr(
        "record_id as capture_id", "explode(record.concurrent_to) as record_id"
    )
    outbound = outbound_ids.join(auxiliary, "record_id").select("capture_id", "record")
    primary = captures.selectExpr("record_id as capture_id", "record")
    # Deduplicate before the shuffle so that a heavily duplicated page does not create a skewed group.
    links = first_per_group(
        primary.union(inbound).union(outbound),
        ["capture_id", "record.record_id"],
        ["record.record_type"],
    )

    def filter_by_type(record_type: str) -> Column:
        return F.filter("records", lambda record: record.record_type == record_type)

    grouped = links.groupBy("capture_id").agg(
        sort_array(collect_list("record")).alias("records")
    )
    response = get(
        F.filter("records", lambda record: record.record_id == col("capture_id")), 0
    )
    return grouped.select(
        "capture_id",
        response.alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    ).where("response is not null")


def page_id(metadata: Column | str) -> Column:
    """Extract the page id that ``write_archives`` stored in a capture's metadata records, or null if absent."""
    metadata_text = array_join(
        transform(metadata, lambda record: record.payload.cast("string")), "\n"
    )
    return regexp_extract(metadata_text, r"(?m)^page-id: (-?\d+)", 1).try_cast("bigint")

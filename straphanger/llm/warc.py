"""Read and write WARC 1.1 web archives with per-record gzip compression.

An archive directory contains the ``.warc.gz`` files under ``warc/`` and a ``captures`` table with
the location of each record. See :mod:`straphanger.llm.capture_index` for lookups by URL.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    min_by,
    regexp_replace,
    sha2,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from straphanger.llm.corpus import join_annotations, join_skewed, deduplicate_by_id
from straphanger.llm.shared_files import qualify_path, new_file, open_file
from straphanger.llm.workspace import Workspace, store

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_READER = 16 << 20
_BYTES_PER_BATCH = 1 << 20
_ROWS_PER_BATCH = 4096

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "digest": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def target_uri() -> Column:
    """Return the WARC target URI for a page (``page_id``, ``url``).

    Whitespace and control characters are not valid in the header and are replaced with ``%20``.
    Pages without a URL fall back to ``urn:page:<id>``.
    """
    sanitized_url = regexp_replace(trim("url"), r"[\x00-\x20\x7F]", "%20")
    return when(sanitized_url != "", sanitized_url).otherwise(
        concat(lit("urn:page:"), "page_id")
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the captures table.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at
    least ``revisit_from_bytes`` are deduplicated: the page with the smallest ID is written as a
    response record and the others as revisit records. Files roll over on reaching ``file_bytes``.
    Page IDs follow the document ID rules in :mod:`straphanger.llm.corpus`. Empty input produces
    an archive with no WARC files. Raises an error if ``folder`` already contains an archive.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(pages, "page_id", "html")
    pages = pages.select("page_id", target_uri().alias("url"), payload)
    write_partition = partial(
        _write_files,
        folder=qualify_path(spark, f"{folder}/warc"),
        crawl=uuid.uuid4().hex,
        moment=(captured_at or datetime.now(UTC)).astimezone(UTC),
        file_bytes=file_bytes,
    )
    with Workspace(spark) as workspace:
        large_pages = pages.where(F.length("payload") >= revisit_from_bytes)
        digests = workspace.store(
            large_pages.withColumn("sha", sha2("payload", 256)).drop("payload")
        )
        originals = digests.groupBy("sha").agg(
            F.min("page_id").alias("refers_to"),
            min_by("url", "page_id").alias("original_url"),
        )
        revisits = join_skewed(digests, originals, "sha").where("page_id != refers_to")
        annotated_pages = join_annotations(
            pages, revisits.drop("url", "sha"), key="page_id"
        )
        return store(
            annotated_pages.mapInArrow(
                write_partition, from_arrow_schema(_CAPTURE_SCHEMA)
            ),
            f"{folder}/captures",
        )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records at ``filename``, ``offset`` and ``length``, using one range read each.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page ID), ``payload`` (null for
    revisit records), and the ``payload_bytes`` and ``payload_digest`` of the full payload. The job
    fails if a record is corrupt or does not match its digest.
    """
    warc_dir = qualify_path(captures.sparkSession, f"{folder}/warc")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        )
        for filename, file_locations in itertools.groupby(
            locations, lambda loc: loc["filename"]
        ):
            with open_file(warc_dir, filename) as file:
                chunks = itertools.groupby(
                    file_locations, lambda loc: loc["offset"] // _BYTES_PER_BATCH
                )
                for _, chunk in chunks:
                    gzip_members = (
                        file.read_at(loc["length"], loc["offset"]) for loc in chunk
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, gzip_members)), _RECORD_SCHEMA
                    )

    return (
        captures.select("filename", "offset", "length")
        .repartition(
            int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "filename",
            expr(f"offset div {_BYTES_PER_READER}"),
        )
        .sortWithinPartitions("filename", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _build_record(page: dict, digest: str, crawl: str, date: str) -> bytes:
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:crawl:{crawl}:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        warc_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:crawl:{crawl}:{page['refers_to']}>",
            "WARC-Refers-To-Target-URI": page["original_url"],
            "WARC-Refers-To-Date": date,
        }
    record = (
        _format_header("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )
    return gzip.compress(record, 6, mtime=0)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    crawl: str,
    moment: datetime,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    pages = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    captures = []
    for first_page in pages:
        with new_file(folder, ".warc.gz") as (filename, file):
            for page in itertools.chain([first_page], pages):
                digest, offset = _compute_digest(page["payload"]), file.tell()
                length = file.write(_build_record(page, digest, crawl, date))
                row = (
                    page["page_id"],
                    page["url"],
                    timestamp,
                    digest,
                    filename,
                    offset,
                    length,
                )
                captures.append(dict(zip(_CAPTURE_SCHEMA.names, row)))
                if len(captures) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)
                    captures = []
                if offset + length >= file_bytes:
                    break
    yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)


def _parse_record(member: bytes) -> dict:
    def parse_page_id(record_id: str | None) -> int | None:
        return record_id and int(record_id.rstrip(">").rpartition(":")[2])

    warc_headers, body = _split_header(gzip.decompress(member))
    http_headers, payload = _split_header(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": parse_page_id(warc_headers["WARC-Record-ID"]),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": parse_page_id(warc_headers.get("WARC-Refers-To")),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }

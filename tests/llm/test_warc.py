"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from straphanger.llm.capture_index import CaptureIndex, to_surt_key
from straphanger.llm.warc import read_records, target_uri, write_archive
from tests.support import collect_by_key, records

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, payload string, refers_to string"
)
HOT_URL = "http://example.org/hot"
EDGE_CASE_URLS = [
    None,
    "",
    " ",
    "no scheme",
    "http://例え.jp/あ",
    "http://a.b/x\r\nWARC-Type: x",
    "::",
]
SITES = [
    "example.org",
    "www.example.org",
    "m.example.org",
    "example-shop.org",
    "example.com",
]


def table(spark, pages):
    rows = [(page_id, url, html, "extra", "extra") for page_id, url, html in pages]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


@pytest.fixture(scope="module")
def pages():
    bodies = [None, "", "<p>é\r\n\r\nWARC/1.1</p>", "<p>same</p>", "long " * 500_000]
    urls = [
        *EDGE_CASE_URLS,
        *[HOT_URL] * 40,
        *(f"https://{site}/{n}" for site in SITES for n in range(10)),
    ]
    htmls = [*bodies, *bodies, *(f"<p>{n % 70}</p>" for n in range(len(urls)))]
    return {50 - i: page for i, page in enumerate(zip(urls, htmls))}


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    rows = [(page_id, *page) for page_id, page in pages.items()]
    pages_df = table(spark, [*rows, rows[2], (None, HOT_URL, "x")])
    archive_dir = tmp_path_factory.mktemp("warc")
    CaptureIndex.build(
        write_archive(pages_df, str(archive_dir), file_bytes=3000), str(archive_dir), 3
    )
    return pages_df, archive_dir


def test_all_pages_round_trip_through_index(spark, pages, archive):
    pages_df, archive_dir = archive
    captures_df = CaptureIndex(spark, str(archive_dir)).find_urls(
        pages_df.select(target_uri().alias("url"))
    )
    actual = collect_by_key(read_records(captures_df, str(archive_dir)), "page_id")
    assert set(actual) == set(pages)
    first_id_by_payload = {}
    for page_id, (_, html) in sorted(pages.items()):
        payload = (html or "").encode()
        row = actual[page_id]
        first_id = first_id_by_payload.setdefault(payload, page_id)
        expected = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        assert (row["record_type"], row["refers_to"], row["payload"]) == expected
        assert row["payload_bytes"] == len(payload)
        assert (
            row["payload_digest"]
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )


def test_output_files_are_standard_gzipped_warc(pages, archive):
    record_count = 0
    for path in (archive[1] / "warc").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(header.rpartition(b"\r\nContent-Length: ")[2])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and header.count(b"\r\nWARC-Type") == 1
            )
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
            record_count = record_count + 1
    assert record_count == len(pages)


def test_index_lookup_by_url_and_site(spark, archive):
    index = CaptureIndex(spark, str(archive[1]))
    urls = [
        (HOT_URL,),
        ("HTTPS://WWW.example.org/hot#top",),
        ("http://example.org/cold",),
        (None,),
    ]
    assert index.find_urls(spark.createDataFrame(urls, "url string")).count() == 40
    site_captures_df = index.find_sites(
        spark.createDataFrame([("example.org",)], "host string")
    )
    assert site_captures_df.count() == 40 + 30


def test_surt_keys_share_prefix_within_site(spark):
    expected_keys = {
        "http://www.Example.org:80/a?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "https://user@m.example.org:8080": "org,example,m:8080)/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", to_surt_key("url")).collect()) == expected_keys


def test_skips_dedup_below_revisit_threshold_and_detects_corruption(spark, tmp_path):
    pages_df = table(
        spark,
        [
            (1, HOT_URL, "ab"),
            (2, HOT_URL, "ab"),
            (3, HOT_URL, "abc"),
            (4, HOT_URL, "abc"),
        ],
    )
    captures_df = write_archive(pages_df, str(tmp_path), revisit_from_bytes=3)
    records_df = read_records(captures_df, str(tmp_path))
    assert dict(records_df.select("page_id", "refers_to").collect()) == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }
    for path in (tmp_path / "warc").iterdir():
        path.write_bytes(path.read_bytes()[:-8] + b"damaged!")
    with pytest.raises(PythonException, match="CRC check failed"):
        records(records_df)


def test_empty_input(spark, tmp_path):
    pages_df = table(spark, [])
    index = CaptureIndex.build(write_archive(pages_df, str(tmp_path)), str(tmp_path))
    urls_df = spark.createDataFrame([(HOT_URL,)], "url string")
    assert read_records(index.find_urls(urls_df), str(tmp_path)).count() == 0

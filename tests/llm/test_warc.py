"""Tests for writing and querying WARC archives. All pages and URLs are synthetic."""

import gzip
import re
from collections import Counter

import pytest

from fitloom.llm.capture_index import url_key
from fitloom.llm.warc import WebArchive
from fitloom.llm.warc_records import ArchiveError, WarcRecord
from fitloom.plans.bounded import create_small_dataframe
from tests.llm.corpora import generate_text

LARGE, SMALL = "é" * 50, "é" * 49 + "x"
TEXT_WITH_WARC_HEADER = (
    "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + generate_text(0, 30_000)
)
# Each entry pairs an input row with its expected (URL, record type, referenced page ID).
EDGE_CASE_PAGES = [
    ((9, "http://a.test/9", LARGE), ("http://a.test/9", "revisit", 2)),
    ((2, "http://b.test/2", LARGE), ("http://b.test/2", "response", None)),
    ((2, "http://b.test/2", LARGE), ("http://b.test/2", "response", None)),
    ((5, None, LARGE), ("about:blank", "revisit", 2)),
    ((None, "", LARGE), ("about:blank", "response", None)),
    (
        (3, "http://a.test/a b\r\nX: é", SMALL),
        ("http://a.test/a%20bX:%20é", "response", None),
    ),
    ((4, "no url", SMALL), ("no%20url", "response", None)),
    (
        (6, "http://a.test/" + "long" * 200, None),
        ("http://a.test/" + "long" * 200, "response", None),
    ),
    (
        (7, "http://ab.test/", TEXT_WITH_WARC_HEADER),
        ("http://ab.test/", "response", None),
    ),
]
SKEWED_PAGES = [
    (100 + i, "https://hot.test/" if i % 2 else f"http://s{i}.a.test/", f"page {i}")
    for i in range(200)
]


def create_pages_df(spark, rows):
    pages = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    return pages.selectExpr(
        "*", "'x' id", "1 digest", "2 payload", "3 uri", "4 original"
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = create_pages_df(spark, [page for page, _ in EDGE_CASE_PAGES] + SKEWED_PAGES)
    shards = (
        WebArchive(spark, archive_dir)
        .write(pages, file_bytes=4_000, block_lines=4)
        .collect()
    )
    assert len(shards) > 4 and min(shard.n_blocks for shard in shards) > 2
    return archive_dir, pages


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "HTTPS://user@WWW.Blog.Example.com:443/Post?b=2&a=1#top": "com,example,blog)/post?a=1&b=2",
        "example.com.:8080": "com,example:8080)/",
        "http://[::1]/?": "[::1])/",
    }
    assert (
        dict(
            create_small_dataframe(spark, zip(expected_keys), "url string")
            .select("url", url_key("url"))
            .collect()
        )
        == expected_keys
    )


def test_fetch_returns_each_page_once_with_full_payload(spark, stored):
    archive_dir, pages = stored
    expected = [
        (page[0], *metadata, (page[2] or "").encode())
        for page, metadata in EDGE_CASE_PAGES
    ]
    expected += [
        (page_id, url, "response", None, html.encode())
        for page_id, url, html in SKEWED_PAGES
    ]
    assert Counter(
        map(tuple, WebArchive(spark, archive_dir).fetch(pages).collect())
    ) == Counter(expected)


def test_url_and_domain_lookups_return_only_matching_pages(spark, stored):
    archive = WebArchive(spark, stored[0])
    urls = create_small_dataframe(
        spark,
        zip(["http://www.hot.test", "http://a.test/", "http://zzz.test/", "a"]),
        "url string",
    )
    assert sorted(row.page_id for row in archive.fetch(urls).collect()) == list(
        range(101, 300, 2)
    )
    domain_pages = archive.fetch_domains(
        create_small_dataframe(spark, [("a.test",), ("s0.a.test",)], "domain string")
    )
    assert sorted(row.page_id for row in domain_pages.collect()) == [
        3,
        6,
        9,
        *range(100, 300, 2),
    ]


def test_index_lookup_matches_full_scan(spark, stored):
    warc_text = b"".join(
        gzip.decompress(path.read_bytes())
        for path in stored[0].glob("records/*.warc.gz")
    ).decode()
    scanned = re.findall(r"\r\nWARC-Target-URI: (https?://([^/]*)[^\r]*)", warc_text)
    domains = ["hot.test", "b.test", "st", *(f"s{i}.a.test" for i in range(0, 210, 3))]
    expected = [
        url
        for url, host in scanned
        if any(f".{host}".endswith(f".{domain}") for domain in domains)
    ]
    actual = (
        WebArchive(spark, stored[0])
        .fetch_domains(create_small_dataframe(spark, zip(domains), "domain string"))
        .collect()
    )
    assert len(expected) > 130 and sorted(row.url for row in actual) == sorted(expected)


def test_files_contain_concatenated_warc_records(stored):
    records = []
    for path in stored[0].glob("records/*.warc.gz"):
        data = gzip.decompress(path.read_bytes())
        first_index = len(records)
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            records.append(dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode())))
            data = data[int(records[-1]["Content-Length"]) :]
            assert header.startswith(b"WARC/1.1\r\n") and data.startswith(b"\r\n\r\n")
            data = data[4:]
        assert records[first_index]["WARC-Type"] == "warcinfo"
    page_id_by_record_id = {
        record["WARC-Record-ID"]: record.get("WARC-Page-ID") for record in records
    }
    assert [
        page_id_by_record_id[record["WARC-Refers-To"]]
        for record in records
        if record["WARC-Type"] == "revisit"
    ] == ["2", "2"]


def test_corrupt_records_raise_archive_error():
    # The record is deliberately corrupt: its digest does not match its payload.
    record = WarcRecord.capture(
        {"id": 1, "uri": "x", "digest": "0" * 64, "size": 1, "payload": b"a"},
        "2024-01-01",
    )
    with pytest.raises(ArchiveError, match="digest"):
        WarcRecord.decompress(record.compress()).payload_for(record)
    with pytest.raises(ArchiveError, match="gzip"):
        WarcRecord.decompress(record.compress()[:-3])


def test_empty_input_produces_empty_archive(spark, stored):
    archive = WebArchive(spark)
    archive.write(create_pages_df(spark, []))
    assert archive.fetch(stored[1]).collect() == []

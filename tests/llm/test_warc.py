"""Tests for WARC archives. All pages and URLs are synthetic, and some data is deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfmeter.llm.warc.archive import WebArchive
from shelfmeter.llm.warc.index import capture_key
from shelfmeter.llm.warc.records import Page, build_page_record, parse_record
from tests.llm.made_up import EDGE_CASE_TEXTS, PAGES_SCHEMA, random_paragraphs
from tests.support import make_df, collect_sorted_rows

TIMESTAMP = datetime(2024, 3, 5, 10, tzinfo=UTC)
HOT_URL = "https://hot.example/"


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(1)
    hosts = [
        "example.org",
        "www.example.org",
        "a.example.org",
        "example.org:8080",
        "myexample.org",
        "example.organic",
    ]
    bodies = (
        [random_paragraphs(rng) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + ["\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    )
    urls = [f"https://{rng.choice(hosts)}/{rng.randrange(99)}" for _ in range(400)] + [
        HOT_URL
    ] * 200
    urls += [
        None,
        "",
        "no-scheme",
        "https://ü.example/ñ/𝒳",
        "https://ü.example/ñ/ｘ",
        "https://long.example/" + "x" * 100_000,
    ]
    rows = [
        (page_id, url, rng.choice(bodies))
        for page_id, url in zip(rng.sample(range(-9, 9999), len(urls)), urls)
    ]
    return [*rows, (2**40, "https://big.example/", "é" * 2_000_000)]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory) -> WebArchive:
    web_archive = WebArchive(spark, str(tmp_path_factory.mktemp("web archive")))
    web_archive.write(
        make_df(spark, PAGES_SCHEMA, pages),
        captured_at=TIMESTAMP,
        file_bytes=20_000,
        lines_per_block=16,
    )
    return web_archive


def test_pages_round_trip_with_duplicate_payloads_as_revisits(archive, pages):
    first_id_by_html = {
        html or "": page_id for page_id, _, html in sorted(pages, reverse=True)
    }
    expected = []
    for page_id, url, html in sorted(pages):
        payload = (html or "").encode()
        first_id = first_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        expected.append((page_id, url, len(payload), digest, *record_fields))
    columns = [
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_sorted_rows(archive.read_all(), *columns) == expected
    assert (
        collect_sorted_rows(
            archive.fetch(make_df(archive.spark, PAGES_SCHEMA, pages)), *columns
        )
        == expected
    )


def test_writes_standard_warc_files(archive, pages):
    records = []
    for path in Path(archive.folder, "records").iterdir():
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode().removesuffix("\r\n").split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                file.read(int(headers["Content-Length"]))
                assert (version, file.read(4), headers["WARC-Date"]) == (
                    b"WARC/1.1\r\n",
                    b"\r\n\r\n",
                    "2024-03-05T10:00:00Z",
                )
                records.append(headers)
    type_counts = Counter(record["WARC-Type"] for record in records)
    assert (
        type_counts["response"] + type_counts["revisit"] == len(pages)
        and type_counts["warcinfo"] > 8
    )
    digests = {
        record["WARC-Record-ID"]: record["WARC-Payload-Digest"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert all(
        digests[record["WARC-Refers-To"]] == record["WARC-Payload-Digest"]
        for record in records
        if record["WARC-Type"] == "revisit"
    )


def test_index_supports_lookup_by_url_variant_and_domain(spark, archive, pages):
    def get_matching_ids(pattern: str) -> list[tuple]:
        return sorted(
            (page_id,) for page_id, url, _ in pages if re.fullmatch(pattern, url or "")
        )

    lookup_df = make_df(
        spark,
        "url string",
        [
            ["HTTP://WWW.HOT.example#top"],
            [HOT_URL],
            ["https://absent.example/"],
            ["x://zzz"],
        ],
    )
    assert collect_sorted_rows(archive.fetch(lookup_df), "page_id") == get_matching_ids(
        HOT_URL
    )
    assert collect_sorted_rows(
        archive.fetch_domain("example.org"), "page_id"
    ) == get_matching_ids(r"https://(\w+\.)?example\.org[:/].*")


def test_capture_key_reverses_host(spark):
    urls = make_df(
        spark, "url string", [["https://www.News.example.org/a b/?z=1&y=2#top"], [None]]
    )
    assert collect_sorted_rows(urls.select(capture_key(F.col("url")))) == [
        (")/",),
        ("org,example,news)/a%20b?y=2&z=1",),
    ]


def test_lookup_reads_only_matching_block_and_record(spark, tmp_path):
    rows = [
        (page_id, f"https://example.org/{page_id:03}", f"page {page_id}")
        for page_id in range(300)
    ]
    archive = WebArchive(spark, str(tmp_path))
    archive.write(make_df(spark, PAGES_SCHEMA, rows).coalesce(1), lines_per_block=10)
    for path in [*tmp_path.glob("records/*.gz"), *tmp_path.glob("index/blocks/*.gz")]:
        content = path.read_bytes()
        path.write_bytes(bytes(len(content) // 3) + content[len(content) // 3 :])
    assert collect_sorted_rows(
        archive.fetch(make_df(spark, PAGES_SCHEMA, rows[-1:])), "payload"
    ) == [(b"page 299",)]
    with pytest.raises(PythonException):
        archive.read_all().collect()


def test_handles_small_payloads_ties_and_null_ids(spark, tmp_path):
    rows = [
        (1, "u://a", "abc"),
        (2, "u://b", "abc"),
        (3, "u://c", "long"),
        (3, "u://c", "long"),
        (4, "u://d\r\nX: y", "long"),
    ]
    rows += [
        (None, "u://e", "long"),
        (None, "u://f", "alone"),
        (None, "u://g", "alone"),
    ]
    archive = WebArchive(spark, str(tmp_path))
    archive.write(make_df(spark, PAGES_SCHEMA, rows), min_revisit_bytes=4)
    records = archive.read_all()
    assert records.count() == len(rows)
    revisits = collect_sorted_rows(
        records.filter("record_type = 'revisit'"),
        "page_id",
        "url",
        "refers_to",
        "refers_to_url",
    )
    assert revisits == [
        (None, "u://e", 3, "u://c"),
        (4, "u://d%0D%0AX:%20y", 3, "u://c"),
    ]
    with pytest.raises(FileExistsError):
        archive.write(make_df(spark, PAGES_SCHEMA, rows))


def test_write_can_be_retried_after_partial_failure(spark, tmp_path):
    def inject_failure(batches):
        yield from batches
        if TaskContext.get().partitionId() == 1:
            raise OSError("a made-up outage")

    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"https://example.org/{page_id}", str(page_id))
            for page_id in range(200)
        ],
    )
    archive = WebArchive(spark, str(tmp_path))
    with pytest.raises(PythonException):
        archive.write(
            pages.repartition(3).mapInArrow(inject_failure, PAGES_SCHEMA),
            file_bytes=3000,
        )
    archive.write(pages, file_bytes=3000)
    assert collect_sorted_rows(archive.read_all(), "page_id") == collect_sorted_rows(
        pages, "page_id"
    )


def test_parse_record_rejects_corrupted_records():
    record = build_page_record(
        Page(1, "u://a"),
        hashlib.sha1(b"payload").digest(),
        7,
        b"payload",
        None,
        "2024-03-05T10:00:00Z",
    )
    assert parse_record(record)[-1] == b"payload"
    for corrupted_record in (record[:-5], record.replace(b"payload", b"paylaod")):
        with pytest.raises(ValueError):
            parse_record(corrupted_record)

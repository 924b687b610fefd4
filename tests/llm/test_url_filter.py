"""Tests for URL filtering and canonicalization. All URLs are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmeter.llm.bloom import build_bloom_filter, may_contain
from shelfmeter.llm.url_filter import filter_urls
from shelfmeter.llm.urls import canonical_url
from tests.support import make_df, collect_sorted_rows

PAGES = "page_id bigint, url string"
RULE_COLUMNS = "host string, path string, verdict string"
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    long_path = "/de/" + "x" * 500_000
    cases = {
        "https://A.Example.NET/en/1?x=/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?to=/en/": ("example.net", "", None, "allow"),
        "https://example.net:8080/": ("example.net:8080", "/", None, "allow"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        f"ftp://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        "x://ÄB.org/fr/://net/\n": ("Äb.org", "/fr/://net/\n", "org/fr/", "allow"),
        "http://www.example.org/fr/listed": (
            "www.example.org",
            "/fr/listed",
            "org/fr/",
            "allow",
        ),
        "http://www.example.org/listed/#top": (
            "www.example.org",
            "/listed/",
            None,
            "block",
        ),
        ":///net/": ("", "/net/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = make_df(
        spark,
        "url string",
        [
            ["https://example.org/fr/listed"],
            ["https://example.org/listed"],
            [None],
            [""],
        ]
        * 2,
    )
    rules = make_df(
        spark, RULE_COLUMNS, RULES * 2 + [(None, "/", "block"), ("", "", "block")]
    )
    result_df = filter_urls(make_df(spark, PAGES, enumerate(cases)), rules, blocklist)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(cases.values())


def test_breaks_ties_by_longer_host_then_block_verdict(spark):
    rules = [
        ("a.example", "/", "allow"),
        ("example", "/ab", "block"),
        ("test", None, "allow"),
        ("TEST", "", None),
    ]
    pages = make_df(
        spark,
        PAGES,
        [(1, "http://a.example/abc"), (None, "http://x.test"), (None, "http://x.test")],
    )
    result_df = filter_urls(pages, make_df(spark, RULE_COLUMNS, rules))
    assert collect_sorted_rows(result_df, "page_id", "rule", "verdict") == [
        (None, "test", "block")
    ] * 2 + [(1, "a.example/", "allow")]


@pytest.mark.parametrize(
    "filter_bytes", [64, 1 << 20], ids=["a saturated filter", "a roomy filter"]
)
def test_exact_join_removes_bloom_filter_false_positives(spark, filter_bytes):
    rng = random.Random(1)
    urls = [
        f"https://site{rng.randrange(50)}.example/{rng.randrange(100)}"
        for _ in range(4000)
    ]
    urls += urls[:1] * 2000
    blocked_urls = set(rng.sample(urls, 1500))
    blocklist = make_df(spark, "url string", [[url] for url in blocked_urls])
    empty_rules = make_df(spark, RULE_COLUMNS, [])
    result_df = filter_urls(
        make_df(spark, PAGES, enumerate(urls)),
        empty_rules,
        blocklist,
        max_filter_bytes=filter_bytes,
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict") == [
        (n, "block" if url in blocked_urls else "allow") for n, url in enumerate(urls)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).select(F.xxhash64("id").alias("hash"))
    bloom_filter = build_bloom_filter(hashes)
    assert (
        bloom_filter.shape[1] * bloom_filter.itemsize == 64
        and bloom_filter.nbytes < 31_000
    )
    assert may_contain(bloom_filter, hashes.toArrow()["hash"].to_numpy()).all()
    assert (
        may_contain(
            bloom_filter, np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
        ).mean()
        < 0.01
    )


def test_equivalent_urls_have_same_canonical_url(spark):
    equivalent_urls = [
        "http://example.org/a/b?p=1&q=2",
        "HTTPS://reader@WWW.Example.org.:443//a//b/?q=2&utm_source=x&&p=1#top",
        "https://example.org:80/a/b?gclid=1&p=1&q=2",
    ]
    other_urls = [
        "http://example.org/A/b?p=1&q=2",
        "http://example.org:81/a/b",
        "http://m.example.org",
        "no scheme",
    ]
    result_df = make_df(
        spark, "url string", [[url] for url in equivalent_urls + other_urls]
    ).select(canonical_url(F.col("url")))
    assert Counter(row[0] for row in result_df.collect()) == {
        "example.org/a/b?p=1&q=2": 3,
        "example.org/A/b?p=1&q=2": 1,
        "example.org:81/a/b": 1,
        "m.example.org/": 1,
        None: 1,
    }

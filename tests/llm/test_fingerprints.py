import random

import pytest
from pyspark.errors import PythonException

from shelfmeter.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digest,
)
from tests.llm.brute_force import WHITESPACE
from tests.llm.made_up import EDGE_CASE_TEXTS, random_sentence, make_texts_df
from tests.support import make_df, collect_sorted_rows


def diff_texts(old: str | None, new: str | None) -> tuple:
    """Return the paragraph-level Jaccard similarity and the digests of the removed and added paragraphs."""
    before, after = (
        {line.strip(WHITESPACE) for line in (text or "").split("\n")} - {""}
        for text in (old, new)
    )
    similarity = len(before & after) / len(before | after) if before | after else 1.0
    return similarity, *(
        sorted(map(paragraph_digest, diff)) for diff in (before - after, after - before)
    )


def make_revision_pair(
    rng: random.Random, n_shared: int, n_removed: int, n_added: int
) -> tuple[str, str]:
    shared, removed, added = (
        [random_sentence(rng) for _ in range(count)]
        for count in (n_shared, n_removed, n_added)
    )
    return "\n".join(removed + shared), "\n".join(shared + added)


def test_compare_versions_recovers_exact_diff_and_cell_count_scales_with_diff_size(
    spark,
):
    rng = random.Random(1)
    sizes = [
        (40_000, 1, 1),
        (10, 5000, 7000),
        *((rng.randrange(30) for _ in range(3)) for _ in range(400)),
    ]
    pairs = [make_revision_pair(rng, *size) for size in sizes] + [
        (old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS[:10]
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string, later string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    actual = collect_sorted_rows(
        compare_versions(docs, ["later"]),
        "doc_id",
        "later.likeness",
        "later.removed",
        "later.added",
        "later.cells",
    )
    assert [row[1:4] for row in actual] == [diff_texts(*pair) for pair in pairs]
    assert actual[0][-1] == 32 and 12_000 < actual[1][-1] <= 4 * 1.4 * 12_000


def test_fingerprint_depends_only_on_paragraph_set(spark):
    texts = [
        "one\ntwo",
        "one\ntwo",
        " two\r\n\none\none",
        "one\nTwo",
        "one two",
        None,
        "",
        "\n \n",
    ]
    fingerprints = [
        row[1] for row in collect_sorted_rows(fingerprint(make_texts_df(spark, texts)))
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        5,
    ]


def test_compares_stored_fingerprints_without_source_text(spark):
    rng = random.Random(2)
    pairs = [
        make_revision_pair(rng, 500, 3, 2),
        make_revision_pair(rng, 5, 0, 0),
        make_revision_pair(rng, 5, 200, 200),
        ("a\nb", ""),
    ]
    old_df, new_df = (
        fingerprint(make_texts_df(spark, texts), cells=64) for texts in zip(*pairs)
    )
    joined = old_df.join(
        new_df.filter("doc_id < 3").withColumnRenamed("fingerprint", "later"),
        "doc_id",
        "left",
    )
    expected = [
        diff_texts(*pairs[0]),
        (1.0, [], []),
        (None, None, None),
        diff_texts(*pairs[3]),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            compare_fingerprints(joined, "fingerprint", "later", cells=64)
        )
    ] == expected
    with pytest.raises(PythonException, match="32 cells"):
        compare_fingerprints(joined, "fingerprint", "later").collect()
    with pytest.raises(ValueError):
        fingerprint(joined, cells=30)

import random
from collections import Counter

import numpy as np
import pytest

from shelfmeter.llm.line_dedup import build_line_index, dedup_lines, drop_indexed_lines
from shelfmeter.llm.perfect_hash import PerfectHash
from tests.llm.brute_force import remove_frequent_lines
from tests.llm.made_up import EDGE_CASE_TEXTS, random_sentence, make_texts_df
from tests.support import make_df, collect_sorted_rows

SCHEMA = "doc_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]
FOOTER = "This footer is on every page."


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    line_pool = (
        [random_sentence(rng) for _ in range(400)]
        + [FOOTER] * 100
        + ["", "short", "é" * 19, "é" * 20, "É" * 20] * 4
    )
    formatters = [str, str, str, str.upper, " {}\t\r".format, "\u00a0{}".format]

    def make_text(n_lines: int) -> str:
        return "\n".join(
            rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n_lines)
        )

    texts = (
        [make_text(rng.randint(1, 9)) for _ in range(300)]
        + EDGE_CASE_TEXTS * 3
        + [make_text(60_000)]
        + ["x" * 3_000_000] * 3
    )
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    return (
        rows
        + rows[:9]
        + [(None, make_text(30)), (None, None), (rows[0][0], make_text(30))]
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 1 << 20],
    ids=["probes go to the shards", "shards go to the documents"],
)
def test_line_dedup_matches_brute_force(spark, corpus, broadcast_bytes):
    docs = make_df(spark, SCHEMA, corpus)
    index = build_line_index(docs, lines_per_shard=100)
    assert index.n_shards > 3
    actual = drop_indexed_lines(
        docs, index, broadcast_bytes=broadcast_bytes, probes_per_task=3000
    )
    assert Counter(collect_sorted_rows(actual, *RESULT_COLUMNS)) == Counter(
        remove_frequent_lines(corpus)
    )


def test_line_shared_by_three_documents_is_kept_only_in_last_document(spark):
    rare_line = "A line that only two have."
    texts = [
        f"{FOOTER}\n{rare_line}\n{rare_line}",
        f" {FOOTER.upper()}\r",
        f"{FOOTER}\n\n{rare_line}\n{FOOTER}\n",
    ]
    assert collect_sorted_rows(
        dedup_lines(make_texts_df(spark, texts)), *RESULT_COLUMNS
    ) == [
        (0, f"{rare_line}\n{rare_line}", 3, 1),
        (1, "", 1, 1),
        (2, texts[2], 5, 0),
    ]


def test_custom_thresholds_are_applied_and_validated(spark, corpus):
    actual = dedup_lines(
        make_df(spark, SCHEMA, corpus[:300]), min_chars=0, min_documents=2
    )
    assert collect_sorted_rows(actual, *RESULT_COLUMNS) == sorted(
        remove_frequent_lines(corpus[:300], 0, 2)
    )
    with pytest.raises(ValueError):
        dedup_lines(make_df(spark, SCHEMA, []), min_documents=1)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    high, low = np.random.default_rng(count).integers(0, 2**64, (2, count), np.uint64)
    high[: count // 2] = 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * count + 256
    assert (perfect_hash.slots(low, high) < count).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(*np.ones((2, 2), np.uint64))

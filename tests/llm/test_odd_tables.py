"""Tests every operator and stage with empty input, null values and conflicting column names."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from shelfmeter.llm.byte_bpe import Vocabulary, round_trip
from shelfmeter.llm.fingerprints import fingerprint
from shelfmeter.llm.jaccard.join import jaccard_join
from shelfmeter.llm.line_dedup import build_line_index, dedup_lines, drop_indexed_lines
from shelfmeter.llm.mixing import plan_mix
from shelfmeter.llm.quality_classifier import fit_quality_model, score_quality
from shelfmeter.llm.quality_rules import apply_quality_rules
from shelfmeter.llm.queries import TRAINING_MIX, tokenizer_file
from shelfmeter.llm.token_counts import SubwordModel, count_tokens
from shelfmeter.llm.url_filter import filter_urls
from shelfmeter.llm.warc.archive import WebArchive
from shelfmeter.workspace import create_scratch_folder
from tests.llm.made_up import DOCUMENTS_SCHEMA
from tests.support import make_df, collect_sorted_rows

TEXT = "The river rose for three days, and the ferry stayed at its mooring."
ROWS_WITH_NULLS = (
    list(
        product([1, 2, 3, None], [TEXT, "", None], ["en", None], ["a", None], [7, None])
    )
    * 2
)

# Column names the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = """
    id locator row whole_row size key count digest set group cell tokens weight draw rate copies target tilt quality
    kept N_LINES n_dropped n_tokens n_words fingerprint host path verdict payload original c0 c1 _salt a.b a`b
""".split()


def add_page_columns(docs):
    return docs.select(
        "*",
        F.col("doc_id").alias("page_id"),
        F.col("source").alias("url"),
        F.col("text").alias("html"),
    )


def archived(docs):
    archive = WebArchive(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "web-archive")
    )
    archive.write(add_page_columns(docs))
    return archive.fetch(add_page_columns(docs)).drop("refers_to_url")


def filtered(docs):
    rules = make_df(
        docs.sparkSession,
        "host string, path string, verdict string",
        [("net", "/", "block")],
    )
    return filter_urls(add_page_columns(docs), rules, add_page_columns(docs))


OPERATORS = {
    "jaccard_join": jaccard_join,
    "round_trip": lambda docs: round_trip(
        docs, Vocabulary.from_tokens([bytes([byte]) for byte in range(256)])
    ),
    "dedup_lines": dedup_lines,
    "drop_indexed_lines": lambda docs: drop_indexed_lines(
        docs, build_line_index(docs), broadcast_bytes=-1
    ),
    "apply_quality_rules": apply_quality_rules,
    "count_tokens": lambda docs: count_tokens(
        docs, SubwordModel.from_file(tokenizer_file("word_bpe_49k.json"))
    ),
    "web_archive": archived,
    "score_quality": lambda docs: score_quality(docs, fit_quality_model(docs)),
    "plan_mix": lambda docs: plan_mix(docs, TRAINING_MIX),
    "filter_urls": filtered,
    "fingerprint": fingerprint,
}
STAGE_OPERATORS = {
    f"stage {name}": lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in STAGES
}
CASES = OPERATORS | STAGE_OPERATORS


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield (columns, rows) futures for the selected cases. Running them sequentially would leave most cores idle."""

    def run_case(
        name: str, rows: list, extra_columns: list[str]
    ) -> tuple[list[str], list[tuple]]:
        docs = make_df(spark.newSession(), DOCUMENTS_SCHEMA, rows).select(
            "*", *(F.lit("x").alias(column) for column in extra_columns)
        )
        result_df = CASES[name](docs)
        return result_df.columns, collect_sorted_rows(result_df)

    inputs = {
        "empty": ([], []),
        "plain": (ROWS_WITH_NULLS, []),
        "clashing": (ROWS_WITH_NULLS, CONFLICTING_COLUMN_NAMES),
    }
    selected_cases = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (name, scenario): pool.submit(run_case, name, *inputs[scenario])
        for name in selected_cases
        for scenario in inputs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_same_columns_and_no_rows(results, name):
    assert results[name, "empty"].result() == (results[name, "plain"].result()[0], [])


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_with_nulls_and_duplicates(results, name):
    assert len(results[name, "plain"].result()[1]) == len(ROWS_WITH_NULLS)


@pytest.mark.parametrize("name", CASES)
def test_extra_columns_are_unchanged_and_do_not_affect_results(results, name):
    (columns, rows), (wide_columns, wide_rows) = (
        results[name, scenario].result() for scenario in ("plain", "clashing")
    )
    # The join keeps an arbitrary row among those with the same ID and text.
    compared_columns = columns[:2] if name == "stage jaccard_join" else columns
    column_indices = [wide_columns.index(column) for column in compared_columns]
    assert Counter(
        tuple(row[index] for index in column_indices) for row in wide_rows
    ) == Counter(row[: len(column_indices)] for row in rows)
    assert {
        value
        for row in wide_rows
        for column, value in zip(wide_columns, row)
        if column not in columns
    } <= {"x"}
    if name in list(STAGE_OPERATORS)[:-1]:
        assert wide_columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMN_NAMES,
        ]

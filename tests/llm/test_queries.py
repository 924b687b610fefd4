"""Tests the predefined queries on the sample tables."""

import base64
import hashlib

import duckdb
import pytest
from tokenizers import Tokenizer

from shelfmeter.llm import queries
from tests.llm.brute_force import (
    compute_base_metrics,
    pack_token_ids,
    build_tiktoken_encoding,
    split_words,
)
from tests.support import read_table, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_table(folder, "documents")
        )
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.recurring_line_removal]
)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.load_reference_sql(query.__name__))
    result_df = query(spark, folder)
    assert result_df.columns == expected.columns and collect_sorted_rows(
        result_df
    ) == sorted(expected.fetchall())


def test_byte_bpe_round_trip(spark, folder, texts):
    encoded = build_tiktoken_encoding("byte_bpe_50k.tiktoken").encode_ordinary_batch(
        list(texts.values())
    )
    assert collect_sorted_rows(queries.byte_bpe_round_trip(spark, folder)) == [
        (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(text.encode()))
        for (doc_id, text), ids in zip(texts.items(), encoded)
    ]


def test_quality_rule_verdicts(spark, folder, texts):
    actual = collect_sorted_rows(queries.quality_rule_verdicts(spark, folder))
    assert [row[:7] for row in actual] == [
        (doc_id, *compute_base_metrics(text)) for doc_id, text in texts.items()
    ]


def test_document_token_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file("word_bpe_49k.json")))
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    assert collect_sorted_rows(queries.document_token_counts(spark, folder)) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]


def test_web_archive_round_trip(spark, folder):
    expected, first_id_by_payload = [], {}
    for page_id, payload in sorted(
        (row["page_id"], (row["html"] or "").encode())
        for row in read_table(folder, "pages")
    ):
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert (
        collect_sorted_rows(queries.web_archive_round_trip(spark, folder)) == expected
    )


def test_quality_scores(spark, folder, texts):
    predictions = dict(
        collect_sorted_rows(queries.quality_scores(spark, folder), "doc_id", "kept")
    )
    is_correct = [
        predictions[row["doc_id"]] == row["quality"]
        for row in read_table(folder, "labels")
    ]
    assert list(predictions) == list(texts) and sum(is_correct) > 0.95 * len(is_correct)


def test_source_mix(spark, folder, texts):
    plan = queries.source_mix(spark, folder)
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert collect_sorted_rows(plan, "doc_id", "size") == list(sizes.items())
    _, target_sizes, sampled_sizes = zip(
        *plan.groupBy("source", "target").sum("taken").collect()
    )
    assert sum(target_sizes) == pytest.approx(1.5 * sum(sizes.values()))
    assert sampled_sizes == pytest.approx(target_sizes, rel=0.05)

"""Tests the pipeline on a synthetic corpus with low-quality text, repeated footers, duplicates and near-duplicates."""

import hashlib
import random
from collections import Counter

import corpus_pipeline
from tests.llm.brute_force import (
    pack_token_ids,
    build_tiktoken_encoding,
    find_similarity_components,
    remove_frequent_lines,
    split_words,
)
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    random_low_quality_text,
    random_paragraphs,
)
from tests.support import make_df, collect_sorted_rows


def test_each_stage_processes_full_output_of_previous_stage(
    spark, tmp_path, monkeypatch
):
    rng, stage_inputs = random.Random(1), []
    clean_texts = [random_paragraphs(rng, 5) for _ in range(200)] + [
        random_paragraphs(rng, 2000)
    ]
    injected_texts = clean_texts[:10] + [
        f"{text} And so on." for text in clean_texts[10:20]
    ]
    injected_texts += [
        f"{random_paragraphs(rng)}\nThis footer is on a great many pages."
        for _ in range(30)
    ]
    rows = make_document_rows(
        clean_texts
        + injected_texts
        + [random_low_quality_text(rng) for _ in range(50)]
        + [None, ""]
    )
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def capture_input(stage):
        return lambda session, docs, folder: stage_inputs.append(
            collect_sorted_rows(docs)
        ) or stage(session, docs, folder)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokenized = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)),
        "doc_id",
        "token_ids",
        "decoded_sha256",
    )
    raw, filtered, cleaned, deduplicated, mixed = stage_inputs

    assert raw == rows and filtered == rows[: len(clean_texts + injected_texts)]
    texts = [row[:2] for row in remove_frequent_lines([row[:2] for row in filtered])]
    assert cleaned == [
        (doc_id, text, *rows[doc_id][2:4], len(text)) for doc_id, text in texts
    ]
    assert sum("This footer" in text for _, text in texts) == 1
    assert deduplicated == [
        cleaned[doc_id]
        for doc_id, _, component, _ in find_similarity_components(texts)
        if doc_id == component
    ]
    assert len(deduplicated) == len(cleaned) - 20

    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    sizes, sampled_sizes = (
        [len(split_words(row[1])) for row in table] for table in (deduplicated, mixed)
    )
    assert (
        sum(sizes) < sum(sampled_sizes)
        and abs(sum(sampled_sizes) - 1.5 * sum(sizes)) <= max(sizes) / 2
    )
    encoder = build_tiktoken_encoding("byte_bpe_50k.tiktoken")
    assert tokenized == [
        (
            doc_id,
            pack_token_ids(encoder.encode_ordinary(text)),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, *_ in mixed
    ]

"""Tests for the quality rules and the quality classifier. The low-quality text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmeter.llm.quality_classifier import (
    BAD,
    GOOD,
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from shelfmeter.llm.quality_rules import QualityRules, apply_quality_rules
from shelfmeter.llm.queries import read_table
from tests.llm.brute_force import compute_base_metrics
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    random_low_quality_text,
    random_paragraphs,
    make_texts_df,
    random_words,
)
from tests.support import collect_sorted_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
BODY = "The river rose for three days, and the ferry stayed at its mooring.\nNobody could recall a wetter spring."


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "é\t",
        "\n",
        "\n",
        "#*",
        "<$%&|> ",
        "\r",
        "\u00a0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([5, 40, 400]))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_paragraphs(rng, 12_000),
        "y" * 3_000_000,
        *(random_low_quality_text(rng) for _ in range(20)),
    ]
    texts += [
        " ".join(["a b c d e", *(f"w{n}" for n in range(filler_count)), "a b c d e"])
        for filler_count in (39, 40)
    ]
    actual = collect_sorted_rows(
        apply_quality_rules(make_texts_df(spark, texts)),
        "doc_id",
        *BASE_METRIC_COLUMNS,
        "kept",
    )
    assert [row[1:-1] for row in actual] == [
        compute_base_metrics(text) for text in texts
    ]
    assert [row[-2] for row in actual[-2:]] == [True, False]
    assert not any(failed and kept for *_, failed, kept in actual)


def test_each_rule_removes_matching_lines(spark):
    failures_by_line = {
        "a heading without an end": (1, 0, 0),
        "Buy!!! ### now $$$ *** cheap %%% &&&.": (1, 0, 0),
        "Home | News | About us | Jobs.": (0, 1, 0),
        "Read more...": (0, 1, 0),
        "© The Gazette. All Rights Reserved.": (0, 0, 1),
        "Home > Privacy policy > Cookies": (1, 1, 1),
        "  \t": (0, 0, 0),
        "She asked: “Is it over?”": (0, 0, 0),
        "雨が降った。": (0, 0, 0),
        f"The court found the privacy policy {' '.join(random_words(random.Random(1), 30))}.": (
            0,
            0,
            0,
        ),
    }
    result_df = apply_quality_rules(
        make_texts_df(spark, [f"{line}\n{BODY}" for line in failures_by_line])
    )
    actual = collect_sorted_rows(
        result_df,
        "doc_id",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "clean_text",
        "kept",
    )
    assert actual == [
        (doc_id, *failures, BODY if any(failures) else f"{line}\n{BODY}", True)
        for doc_id, (line, failures) in enumerate(failures_by_line.items())
    ]


def test_rejects_document_when_more_than_half_is_removed(spark):
    body_chars = len("".join(BODY.split()))
    docs = make_texts_df(
        spark, [f"{BODY}\n{'x' * body_chars}", f"{BODY}\n{'x' * (body_chars + 1)}"]
    )
    assert collect_sorted_rows(
        apply_quality_rules(docs), "removed_chars", "base_failed", "kept"
    ) == [
        (body_chars, False, True),
        (body_chars + 1, False, False),
    ]
    lenient_rules = QualityRules(
        max_loss_percent=60, menu_labels=(), boilerplate_phrases=()
    )
    assert collect_sorted_rows(apply_quality_rules(docs, lenient_rules), "kept") == [
        (True,),
        (True,),
    ]


def test_rules_match_manual_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labeled_df = (
        apply_quality_rules(docs).join(labels, "doc_id").filter("NOT base_failed")
    )
    retention_by_label = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] > 0.98 and retention_by_label[0] < 0.35


def test_expectation_maximization_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.8, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.85, 0.5])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD) * (rng.random((40_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.02
    )
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert np.mean((model.posterior(votes) >= 0.5) == is_good[:, 0]) > np.mean(
        majority_vote == is_good[:, 0]
    )


def test_classifier_matches_manual_labels_on_held_out_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out_df = docs.join(
        labels.select("doc_id", F.col("quality").alias("label")), "doc_id"
    )
    model = fit_quality_model(docs.join(held_out_df, "text", "left_anti"))
    retention_by_label = dict(
        score_quality(held_out_df, model)
        .groupBy("label")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert retention_by_label[1] > 0.98 and retention_by_label[0] < 0.3


def test_model_ignores_order_and_duplicates_and_rejects_unseen_low_quality_text(spark):
    rng = random.Random(2)
    texts = (
        [random_paragraphs(rng) for _ in range(500)]
        + [random_low_quality_text(rng) for _ in range(100)]
        + EDGE_CASE_TEXTS
    )
    model, retrained_model = (
        fit_quality_model(make_texts_df(spark, corpus), max_training_texts=400)
        for corpus in (texts, texts[::-1] + texts[599:600] * 900)
    )
    assert retrained_model.weights == pytest.approx(model.weights)
    good_texts = [random_paragraphs(rng, size) for size in [1] * 30 + [15_000]]
    bad_texts = [None, "", " \n", *(random_low_quality_text(rng) for _ in range(30))]
    assert collect_sorted_rows(
        drop_low_quality(make_texts_df(spark, good_texts + bad_texts), model)
    ) == list(enumerate(good_texts))


def test_retains_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    docs = make_texts_df(
        spark, [random_paragraphs(rng, rng.randint(1, 9)) for _ in range(200)]
    )
    assert drop_low_quality(docs, fit_quality_model(docs)).count() == 200

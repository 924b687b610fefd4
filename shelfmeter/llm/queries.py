"""Queries that run each corpus operator on a folder's `documents` or `pages` table and return per-row metrics."""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter.llm.byte_bpe import Vocabulary, round_trip
from shelfmeter.llm.jaccard.join import jaccard_join
from shelfmeter.llm.line_dedup import dedup_lines
from shelfmeter.llm.mixing import MixConfig, cyclic_weights, plan_mix
from shelfmeter.llm.quality_classifier import fit_quality_model, score_quality
from shelfmeter.llm.quality_rules import apply_quality_rules
from shelfmeter.llm.token_counts import SubwordModel, count_tokens
from shelfmeter.llm.warc.archive import WebArchive
from shelfmeter.workspace import create_scratch_folder

TRAINING_MIX = MixConfig(cyclic_weights([5, 2, 1]), volume=1.5, max_copies=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL that defines the expected result of the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join(_read_texts(spark, folder), count_links=False)


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_folder)
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return round_trip(_read_texts(spark, folder), vocabulary).select(
        "doc_id", "n_tokens", *digests
    )


def recurring_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its text after line deduplication."""
    deduped_df = dedup_lines(_read_texts(spark, folder))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts, `kept` flag and the SHA-256 of its cleaned text."""
    evaluated_df = apply_quality_rules(_read_texts(spark, folder))
    return evaluated_df.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop(
        "clean_text"
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and word-level BPE token counts, and whether it exceeds a 2,048-token context."""
    model = SubwordModel.from_file(
        tokenizer_file("word_bpe_49k.json", tokenizer_folder)
    )
    return count_tokens(_read_texts(spark, folder), model, limit=2048)


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look up every URL in the capture index and return the matching records' metadata."""
    pages = read_table(spark, folder, "pages")
    archive = WebArchive(spark, create_scratch_folder(spark, "web-archive"))
    archive.write(pages)
    return archive.fetch(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify each document with a quality model fitted to the corpus without manual labels."""
    docs = _read_texts(spark, folder)
    return score_quality(docs, fit_quality_model(docs))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to `TRAINING_MIX`."""
    return plan_mix(read_table(spark, folder, "documents"), TRAINING_MIX)

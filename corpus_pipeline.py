"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
preserve the input columns, regardless of their names. Every stage processes texts of any length without truncation,
accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter.llm.byte_bpe import Vocabulary, round_trip
from shelfmeter.llm.jaccard.join import drop_near_duplicates
from shelfmeter.llm.line_dedup import dedup_lines
from shelfmeter.llm.mixing import mix_documents
from shelfmeter.llm.quality_classifier import drop_low_quality, fit_quality_model
from shelfmeter.llm.queries import TRAINING_MIX, read_table, tokenizer_file
from shelfmeter.workspace import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the documents and drop the low-quality ones.

    Texts that are null or have no words are dropped. Scores equal to the threshold are kept, and duplicate rows
    get the same result.
    """
    return drop_low_quality(docs, fit_quality_model(docs))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the largest id, and update `n_chars`.

    All rows are retained, even if no text remains, and null texts become empty strings. Rows with the same id are
    treated as one document. Rows with a null id lose all duplicated lines.
    """
    reserved_cols = ("doc_id", "text", "n_chars")
    safe_names = [
        name.lower() if name.lower() in reserved_cols else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduplicated = dedup_lines(docs.toDF(*safe_names)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return deduplicated.select(*safe_names).toDF(*docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Null ids sort last, ties are broken by text hash, and identical rows are reduced to one. Texts that are null
    or have no words are not clustered and are all retained.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    A null source is treated as a separate source. Texts that are null or have no words are dropped, and duplicate
    rows are sampled the same number of times.
    """
    return mix_documents(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its `token_ids` and SHA-256 digests of the ids and the decoded bytes.

    Null texts have no tokens, and duplicate rows are preserved. Only `doc_id` and `source` are passed through.
    """
    vocabulary = Vocabulary.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    encoded = round_trip(docs.select("doc_id", "source", "text"), vocabulary)
    return encoded.select("doc_id", "n_tokens", *digests, "source", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_recurring_lines),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to shared scratch storage and reading it back."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs

"""Count the tokens in a corpus without encoding every document.

A subword model encodes each pre-token independently. Each distinct pre-token is therefore encoded only once,
and a document's token count is the sum of frequency times subword piece count over its pre-tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmeter.llm.batches import (
    as_strings,
    derive_columns,
    map_batches,
    slice_batches,
)
from shelfmeter.llm.tables import lookup_join, store
from shelfmeter.workspace import snapshot

# Sentinel for an added token, which always counts as one token. Real pre-tokens are never empty.
_ADDED = ""

# Characters below this code point (alphabets and punctuation) are candidates for the regex fast path.
_PLAIN_BELOW = 0x2100
_CHUNK_CHARS = 4096
_WORD_END = re.compile(r"[^\W_](?= )")

_MAX_COMMON_BYTES = 64
_COUNTER_MAX_ENTRIES = 500_000
_COUNTER_MAX_TEXT_BYTES = 64 << 20
_ENCODING_BATCH = 4096


@dataclass(frozen=True)
class SubwordModel:
    """A `tokenizers` config, split into pre-tokenization (`splitter`) and subword encoding (`cutter`) stages.

    The library's pre-tokenizer is slow because it tracks character offsets. If the config splits on a regex
    `pattern`, chunks containing only `plain` characters take a fast path that applies the regex directly. `plain`
    holds the characters for which both paths gave the same result on a probe string.
    """

    splitter: str
    cutter: str
    added_tokens: tuple[str, ...]
    pattern: str = ""
    plain: str = ""

    @classmethod
    def from_file(cls, path: str | Path) -> SubwordModel:
        """Load a tokenizer. It must start a new pre-token at each space after a word, as word and byte models do."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(f"the added tokens of {path} must match literally")
        pipeline = config["pre_tokenizer"] or {}
        first_step, *other_steps = pipeline.get("pretokenizers") or [pipeline]
        uses_regex = (
            first_step.get("type") == "Split" and "Regex" in first_step["pattern"]
        )
        split_stage, encode_stage = (
            (first_step, {"type": "Sequence", "pretokenizers": other_steps})
            if uses_regex
            else (pipeline, None)
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        model = cls(
            json.dumps(
                {
                    "normalizer": config["normalizer"],
                    "pre_tokenizer": split_stage or None,
                    "model": empty_model,
                }
            ),
            json.dumps({"pre_tokenizer": encode_stage, "model": config["model"]}),
            tuple(token["content"] for token in added_tokens),
            first_step["pattern"]["Regex"] if uses_regex else "",
        )
        pre_tokenizer = _PreTokenizer(model)
        if not pipeline or not pre_tokenizer.parts_at_blanks():
            raise ValueError(f"the tokenizer in {path} does not split texts at blanks")
        return replace(model, plain=pre_tokenizer.plain_characters())


def count_tokens(
    docs: DataFrame,
    model: SubwordModel,
    *,
    limit: int = 2048,
    common_pre_tokens: int = 250_000,
) -> DataFrame:
    """Return each document's `doc_id`, the `n_bytes` and `n_tokens` of its `text`, and an `over_limit` flag.

    No special tokens are added, and one that appears literally in the text counts as a single token. Piece counts
    for up to `common_pre_tokens` of the most frequent pre-tokens are broadcast for a map-side join. The rest are
    joined afterwards, so this setting never affects the result.

    Null text is treated as empty, with 0 bytes and tokens. Text is never truncated. Each input row produces one
    output row, even if its id is duplicated or null. Empty input gives empty output. Other columns are ignored.
    """
    piece_table = store(piece_counts(docs, model))
    partial_df = _join_common(
        docs.select("doc_id", "text"),
        model,
        _most_common_pre_tokens(piece_table.rows, common_pre_tokens),
    )
    partial_df = snapshot(partial_df.withColumn("row", F.monotonically_increasing_id()))
    rare_df = lookup_join(
        partial_df.select("row", F.inline("rare")), piece_table, ["pre_token"]
    )
    rare_totals_df = rare_df.groupBy("row").agg(
        F.sum(F.col("frequency").cast("bigint") * F.col("pieces")).alias("rare_tokens")
    )
    n_tokens = F.col("common_tokens") + F.zeroifnull("rare_tokens")
    totals_df = partial_df.join(rare_totals_df, "row", "left")
    return totals_df.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
    )


def piece_counts(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each distinct `pre_token` in the corpus with its number of `occurrences` and subword `pieces`."""
    broadcast_config = docs.sparkSession.sparkContext.broadcast(model.cutter)
    pre_tokenizer = _PreTokenizer(model)

    def count_pre_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        counts, text_bytes = Counter(), 0
        for batch_slice in slice_batches(batches, ["text"]):
            counts.update(
                chain.from_iterable(
                    map(pre_tokenizer.pre_tokens, as_strings(batch_slice["text"]))
                )
            )
            text_bytes += batch_slice.nbytes
            if (
                len(counts) > _COUNTER_MAX_ENTRIES
                or text_bytes > _COUNTER_MAX_TEXT_BYTES
            ):
                yield list(counts), list(counts.values())
                counts, text_bytes = Counter(), 0
        yield list(counts), list(counts.values())

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or Tokenizer.from_str(broadcast_config.value)
            for start in range(0, len(batch), _ENCODING_BATCH):
                batch_slice = batch.slice(start, _ENCODING_BATCH)
                pre_tokens = batch_slice["pre_token"].to_pylist()
                n_pieces = Counter(
                    tokenizer.encode(
                        pre_tokens, is_pretokenized=True, add_special_tokens=False
                    ).word_ids
                )
                yield *batch_slice.columns, [
                    1 if text == _ADDED else n_pieces[i]
                    for i, text in enumerate(pre_tokens)
                ]

    partial_counts_df = map_batches(
        docs.select("text"), "pre_token string, occurrences bigint", count_pre_tokens
    )
    occurrences_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(
        occurrences_df, "pre_token string, occurrences bigint, pieces int", count_pieces
    )


def _most_common_pre_tokens(pieces_df: DataFrame, capacity: int) -> dict[str, int]:
    """Return piece counts for up to `capacity` short pre-tokens, using a histogram to pick the frequency cutoff."""
    short_df = pieces_df.filter(F.octet_length("pre_token") <= _MAX_COMMON_BYTES)
    frequency_bucket = F.floor(8 * F.log2("occurrences"))
    is_common = F.lit(False)
    for bucket, bucket_size in sorted(
        short_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (capacity := capacity - bucket_size) < 0:
            break
        is_common = frequency_bucket >= bucket
    common_table = short_df.filter(is_common).select("pre_token", "pieces").toArrow()
    return dict(
        zip(common_table["pre_token"].to_pylist(), common_table["pieces"].to_pylist())
    )


def _join_common(
    docs: DataFrame, model: SubwordModel, common_piece_counts: dict[str, int]
) -> DataFrame:
    """Replace `text` with its byte size, the token count of common pre-tokens, and the frequencies of `rare` ones."""
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(common_piece_counts)
    pre_tokenizer = _PreTokenizer(model)

    def count_common_tokens(texts: pa.Array) -> tuple:
        get_piece_count = broadcast_counts.value.get
        totals = []
        rare_per_doc = []
        for text in as_strings(texts):
            total, rare_entries = 0, []
            for entry in Counter(pre_tokenizer.pre_tokens(text)).items():
                if (n_pieces := get_piece_count(entry[0])) is None:
                    rare_entries.append(entry)
                else:
                    total += n_pieces * entry[1]
            totals.append(total)
            rare_per_doc.append(rare_entries)
        return totals, rare_per_doc

    with_size_df = docs.withColumn(
        "n_bytes", F.zeroifnull(F.octet_length("text")).cast("bigint")
    )
    return derive_columns(
        with_size_df,
        ["text"],
        "common_tokens bigint, rare array<struct<pre_token string, frequency int>>",
        count_common_tokens,
    )


class _PreTokenizer:
    """Splits text into normalized pre-tokens."""

    def __init__(self, model: SubwordModel) -> None:
        self._tokenizer = Tokenizer.from_str(model.splitter)
        longest_first = sorted(model.added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._pattern = regex.compile(model.pattern)
        self._unusual = re.compile(
            f"[^{re.escape(model.plain)}]" if model.plain else ""
        )
        self._lowers = self._normalize("A") == "a"

    def pre_tokens(self, text: str) -> Iterator[str]:
        return chain.from_iterable(self._by_passage(text))

    def parts_at_blanks(self) -> bool:
        parts = ["One", " two's", "  3", " \n (four)."]
        return self._by_library("".join(parts)) == list(
            chain.from_iterable(map(self._by_library, parts))
        )

    def plain_characters(self) -> str:
        """Return the characters that are safe for the regex fast path.

        Combining marks and Hangul letters are excluded because their normalization depends on adjacent characters.
        """
        characters = (
            chr(code) for code in range(_PLAIN_BELOW if self._pattern.pattern else 0)
        )
        candidates = (
            c
            for c in characters
            if unicodedata.category(c)[0] != "M"
            and "HANGUL" not in unicodedata.name(c, "")
        )
        probes = {c: f"{c}Aa{c}a a{c} 1{c}{c}1 !{c}! '{c}" for c in candidates}
        return "".join(
            c
            for c, probe in probes.items()
            if self._by_pattern(probe) == self._by_library(probe)
        )

    def _by_passage(self, text: str) -> Iterator[list[str]]:
        parts = self._added.split(text)
        yield [_ADDED] * (len(parts) - 1)
        for part in parts:
            start = 0
            while start < len(part):
                boundary = _WORD_END.search(part, start + _CHUNK_CHARS)
                chunk = part[start : boundary.end() if boundary else None]
                yield (
                    self._by_library(chunk)
                    if self._unusual.search(chunk)
                    else self._by_pattern(chunk)
                )
                start += len(chunk)

    def _by_pattern(self, chunk: str) -> list[str]:
        return self._pattern.findall(
            chunk.lower() if self._lowers else chunk, concurrent=False
        )

    def _by_library(self, chunk: str) -> list[str]:
        return [
            text
            for text, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                self._normalize(chunk)
            )
        ]

    def _normalize(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

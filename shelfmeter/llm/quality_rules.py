"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmeter.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    run_starts,
    segment_sums,
)
from shelfmeter.llm.batches import as_bytes, as_lists, derive_columns
from shelfmeter.llm.words import Words

_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5

# Terminal punctuation and any closing quotes before whitespace or end of line. CJK terminators need no whitespace.
_SENTENCE_END = r"""(?:[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？])"""
_MENU_SEPARATOR = r"\s[|>»›•·/]\s"

_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, n_punctuation_lines bigint, n_navigation_lines bigint,
    n_boilerplate_lines bigint, removed_chars bigint, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line fails the *punctuation* rule if more than `max_trailing_words` follow its last sentence, if it has no
    sentence terminator, or if its ASCII punctuation exceeds both `max_free_marks` and `max_mark_percent` of its
    word characters. It is *navigation* if it matches one of `menu_labels`, or if it has multiple separators and
    averages at most `max_words_per_menu_item`. It is *boilerplate* if it contains one of `boilerplate_phrases` and
    has at most `max_boilerplate_words`; longer lines are treated as prose that mentions the phrase.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_loss_percent: int = 50
    max_trailing_words: int = 8
    max_free_marks: int = 12
    max_mark_percent: int = 20
    max_words_per_menu_item: int = 3
    max_boilerplate_words: int = 30
    menu_labels: tuple[str, ...] = (
        "back to top",
        "contact us",
        "home",
        "log in",
        "next page",
        "previous page",
        "read more",
        "sign in",
        "sign up",
        "skip to content",
    )
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "released under",
        "subscribe to our newsletter",
        "terms of use",
        "uses cookies",
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Replace `text` with quality metrics, a `kept` flag, and `clean_text`, which omits the failing lines.

    Words are delimited by ASCII whitespace. The original text is used to compute `n_words`, `word_chars` (code
    points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words in repeated 5-grams). `base_failed` is set if there are too few words or too many
    repeated ones. Three columns count the lines that fail each rule, and `removed_chars` counts their word
    characters. `kept` is true unless `base_failed` is set or the document loses more than `max_loss_percent` of
    its word characters.

    Null text is treated as empty: all counts are 0 and `kept` is false. Blank lines never fail a rule, and text is
    never truncated. Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Other columns pass through unless their names collide with an output column.
    """
    return derive_columns(
        docs, ["text"], _RESULT_SCHEMA, lambda texts: _evaluate_rules(texts, rules)
    )


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> tuple:
    words = Words(texts)
    lines_per_doc = pc.split_pattern(as_bytes(texts).view(pa.large_string()), "\n")
    lines = lines_per_doc.flatten()
    doc_offsets = lengths_to_offsets(lines_per_doc.value_lengths().to_numpy())
    line_words = Words(lines)
    line_chars = line_words.code_points()

    failures = [
        failed & (line_words.counts > 0)
        for failed in _line_failures(lines, line_words, line_chars, rules)
    ]
    is_removed = np.logical_or.reduce(failures)
    clean_lines = as_lists(
        lines.filter(~is_removed),
        lengths_to_offsets(segment_sums(~is_removed, doc_offsets)),
    )
    word_chars = segment_sums(line_chars, doc_offsets)
    removed_chars = segment_sums(line_chars * is_removed, doc_offsets)

    repeat_counts = words.count_words(words.in_repeated_window(_WINDOW_WORDS))
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * words.counts
    )
    return (
        words.counts,
        word_chars,
        words.count_bytes(words.among(_SYMBOLS)),
        _count_duplicate_lines(lines, doc_offsets, line_words.counts > 0),
        repeat_counts,
        base_failed,
        ~base_failed & (100 * removed_chars <= rules.max_loss_percent * word_chars),
        *(segment_sums(failed, doc_offsets) for failed in failures),
        removed_chars,
        pc.binary_join(clean_lines, pa.scalar("\n", pa.large_string())),
    )


def _line_failures(
    lines: pa.Array, words: Words, char_counts: np.ndarray, rules: QualityRules
) -> list[np.ndarray]:
    """Return per-line failure masks for the punctuation, navigation and boilerplate rules."""
    punct_counts = words.count_bytes(words.among(string.punctuation))
    is_unterminated = ~_matches(
        lines, rf"{_SENTENCE_END}\s*(?:\S+(?:\s+|$)){{0,{rules.max_trailing_words}}}$"
    )
    has_excess_punct = (punct_counts > rules.max_free_marks) & (
        100 * punct_counts > rules.max_mark_percent * char_counts
    )

    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators > 1) & (
        words.counts - n_separators
        <= rules.max_words_per_menu_item * (n_separators + 1)
    )
    is_menu_label = _matches(
        lines, rf"(?i)^\PL*{_phrases_to_pattern(rules.menu_labels)}\PL*$"
    )

    has_phrase = _matches(
        lines, rf"(?i){_phrases_to_pattern(rules.boilerplate_phrases)}"
    )
    return [
        is_unterminated | has_excess_punct,
        is_menu | is_menu_label,
        has_phrase & (words.counts <= rules.max_boilerplate_words),
    ]


def _phrases_to_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex matching any of `phrases`. If there are none, use a newline, which never matches a line."""
    return "(?:" + ("|".join(map(re.escape, phrases)) or r"\n") + ")"


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_duplicate_lines(
    lines: pa.Array, doc_offsets: np.ndarray, line_mask: np.ndarray
) -> np.ndarray:
    line_codes = lines.dictionary_encode().indices.to_numpy()
    doc_line_keys = np.sort(
        (segment_ids(doc_offsets) * len(lines) + line_codes)[line_mask]
    )
    return np.bincount(
        doc_line_keys[~run_starts(doc_line_keys)] // len(lines),
        minlength=len(doc_offsets) - 1,
    )

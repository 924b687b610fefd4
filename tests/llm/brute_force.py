"""Reference implementations of the operators, using pure Python or third-party libraries."""

import base64
import re
import string
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import tiktoken

from shelfmeter.llm.byte_bpe import SPLIT_PATTERN
from shelfmeter.llm.queries import tokenizer_file

WHITESPACE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def find_similarity_components(
    rows: list[tuple], width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Return (id, shingle count, connected component id, link count) for each (id, text) row."""
    sets = [shingles(text, width) for _, text in rows]
    link_counts = Counter()
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            link_counts.update((left, right))
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return [
        (doc_id, len(sets[i]), component_ids[i], link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def remove_frequent_lines(
    rows: list[tuple], min_chars: int = 20, min_documents: int = 3
) -> list[tuple]:
    """Return (id, deduplicated text, line count, dropped line count) for each (id, text) row."""

    def normalize(line: str) -> str:
        return line.strip(WHITESPACE).translate(_LOWER)

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            ids_by_line[normalize(line)] |= {doc_id} - {None}
    owners = {
        key: max(ids)
        for key, ids in ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_documents
    }
    result = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if owners.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def compute_base_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams, and flag failures."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = tokenizer_file(name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)

"""Synthetic texts and pages for tests, including deliberately low-quality ones."""

import random

from pyspark.sql import DataFrame

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

_SYLLABLES = "an be ci do en fa gu hi jo ka lé mi no pü qua ri so ta ul ve".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\n\x0b\x0c\r ",
    "word",
    "Word",
    "two words",
    "one two three four five",
    "ONE  two\tthree\nfour\rfive",
    "one two three four five six",
    "la la la la la la la la la la la la",
    "ÄÖÜ äöü ẞ İ ǅ ΣΑΣ",
    "no\u00a0break em\u2003space line\u2028separator next\u0085line unit\x1fseparator",
    "nul\x00byte \ufeffmark \ufffd e\u0301 \u2581under",
    "漢字だけの文。한국어 🙂👩‍👩‍👧 𝒳",
    "it's They'RE we'll 'd 12345 3.14   \n\n  end ",
    "a <|endoftext|> b<|startoftext|><|ENDOFTEXT|> <unk> ⁇",
]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(rng: random.Random) -> str:
    return " ".join(random_words(rng, rng.randint(5, 14))).capitalize() + "."


def random_paragraphs(rng: random.Random, count: int = 3) -> str:
    return "\n".join(
        " ".join(random_sentence(rng) for _ in range(rng.randint(2, 5)))
        for _ in range(count)
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return edited


def random_low_quality_text(rng: random.Random) -> str:
    words = random_paragraphs(rng).split()
    return rng.choice(
        [
            " ".join(word + rng.choice(["###", "$$", "<>", "@@@"]) for word in words),
            " ".join(word.upper() + "!!!" for word in words),
            " | ".join(words),
            " ".join(words[:3] * 30),
            " ".join(str(rng.randrange(10**6)) for _ in words),
        ]
    )


def make_texts_df(spark, texts) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def make_document_rows(texts, sources=("a", "b", None)) -> list[tuple]:
    return [
        (n, text, "en", sources[n % len(sources)], len(text or ""))
        for n, text in enumerate(texts)
    ]

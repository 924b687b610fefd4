"""Tests encoding and token counting against the reference library for each vocabulary format."""

import json
import random

import pytest
import sentencepiece
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shelfmeter.llm.byte_bpe import Vocabulary, decode, encode, round_trip
from shelfmeter.llm.queries import tokenizer_file
from shelfmeter.llm.token_counts import SubwordModel, count_tokens, piece_counts
from tests.llm.brute_force import pack_token_ids, build_tiktoken_encoding
from tests.llm.made_up import EDGE_CASE_TEXTS, random_paragraphs, make_texts_df
from tests.support import make_df, collect_sorted_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    unicode_ranges = [range(0x80)] * 6 + [
        range(0x80, 0x530),
        range(0x2000, 0x2070),
        range(0x3000, 0x3100),
        range(0x1F600, 0x1F650),
    ]
    fragments = [" ", " ", "  ", "\n", "'s", "'LL", "the", "Σ", "<|endoftext|>"]

    def random_fragment() -> str:
        return (
            rng.choice(fragments)
            if rng.random() < 0.4
            else chr(rng.choice(rng.choice(unicode_ranges)))
        )

    random_texts = [
        "".join(random_fragment() for _ in range(rng.choice([3, 30, 300])))
        for _ in range(600)
    ]
    unicode_texts = [
        " a".join(map(chr, code_points))
        for code_points in (range(0xD800), range(0xE000, 0x34000))
    ]
    long_texts = [
        random_paragraphs(rng, 15_000),
        "ab" * 20_000,
        " " * 9000 + "x",
        "".join(random_texts),
    ]
    return EDGE_CASE_TEXTS * 2 + random_texts + unicode_texts + long_texts


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, texts, name):
    actual = collect_sorted_rows(
        round_trip(
            make_texts_df(spark, texts), Vocabulary.from_rank_file(tokenizer_file(name))
        )
    )
    encoded = build_tiktoken_encoding(name).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    expected = [
        (n, len(ids), pack_token_ids(ids), (texts[n] or "").encode())
        for n, ids in enumerate(encoded)
    ]
    assert [
        row[0]
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ] == []


def test_sentencepiece_model_scores_tokens_by_negative_rank():
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=Vocabulary.from_tokens([*SINGLE_BYTES, b"bc", b"ab"]).model
    )
    assert [processor.get_score(rank) for rank in (0, 97, 256, 257)] == [
        0,
        -97,
        -256,
        -257,
    ]
    assert processor.encode("abcab") == [97, 256, 257]


def test_encode_and_decode_run_independently(spark):
    vocabulary = Vocabulary.from_tokens([*SINGLE_BYTES, b"aa", b"xyz"])
    encoded_df = encode(make_texts_df(spark, ["aaa", "xyz", "xyzz", None]), vocabulary)
    expected = [[256, 97], [257], list(b"xyzz"), []]
    assert collect_sorted_rows(encoded_df) == [
        (n, len(ids), pack_token_ids(ids)) for n, ids in enumerate(expected)
    ]
    assert collect_sorted_rows(
        decode(encoded_df, vocabulary), "doc_id", "decoded"
    ) == list(enumerate([b"aaa", b"xyz", b"xyzz", b""]))
    assert collect_sorted_rows(
        decode(
            make_df(spark, "token_ids binary", [[None], [pack_token_ids([0xC3])]]),
            vocabulary,
        )
    ) == [(b"",), (b"\xc3",)]
    with pytest.raises(PythonException):
        decode(
            make_df(spark, "token_ids binary", [[pack_token_ids([258])]]), vocabulary
        ).collect()


def test_rejects_invalid_vocabularies(tmp_path):
    for tokens in (SINGLE_BYTES[1:], [*SINGLE_BYTES, b"a"]):
        with pytest.raises(ValueError):
            Vocabulary.from_tokens(tokens)
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        Vocabulary.from_rank_file(tmp_path / "ranks")


@pytest.mark.parametrize(
    "name, common",
    [
        ("word_bpe_49k.json", 0),
        ("word_bpe_49k.json", 3000),
        ("byte_bpe_50k.json", 10**6),
    ],
)
def test_token_counts_match_reference_regardless_of_broadcast_size(
    spark, texts, name, common
):
    path = tokenizer_file(name)
    non_null_texts = [text or "" for text in texts]
    result_df = count_tokens(
        make_texts_df(spark, texts),
        SubwordModel.from_file(path),
        limit=5,
        common_pre_tokens=common,
    )
    counts = map(
        len,
        Tokenizer.from_file(str(path)).encode_batch_fast(
            non_null_texts, add_special_tokens=False
        ),
    )
    assert collect_sorted_rows(result_df) == [
        (n, len(non_null_texts[n].encode()), count, count > 5)
        for n, count in enumerate(counts)
    ]


def test_each_distinct_pre_token_is_tokenized_once(spark):
    model = SubwordModel.from_file(tokenizer_file("word_bpe_49k.json"))
    result_df = piece_counts(
        make_texts_df(spark, ["The cat, the CAT", "the"] * 10), model
    )
    assert collect_sorted_rows(result_df) == [
        (",", 10, 1),
        ("cat", 20, 1),
        ("the", 30, 1),
    ]


def test_rows_with_duplicate_or_null_ids_are_counted_separately(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(1, "a b"), (1, "a b"), (1, "c"), (None, "a b c"), (None, None)],
    )
    result_df = count_tokens(
        docs,
        SubwordModel.from_file(tokenizer_file("word_bpe_49k.json")),
        common_pre_tokens=0,
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == [
        (None, 0),
        (None, 3),
        (1, 1),
        (1, 2),
        (1, 2),
    ]


def test_rejects_tokenizer_that_does_not_split_on_whitespace(tmp_path):
    config = json.loads(tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8"))
    (tmp_path / "whole.json").write_text(json.dumps({**config, "pre_tokenizer": None}))
    with pytest.raises(ValueError, match="blanks"):
        SubwordModel.from_file(tmp_path / "whole.json")

"""Byte-level BPE using a SentencePiece model built directly from a table of token ranks.

SentencePiece merges the adjacent pieces whose concatenation has the highest score, leftmost first. With one
character per byte, the negated rank as the score and no normalization, this equals rank-based byte-level BPE.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from shelfmeter.llm.arrays import lengths_to_offsets
from shelfmeter.llm.batches import (
    as_strings,
    derive_columns,
    pack_binary,
    unpack_binary,
)

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes map to their Latin-1 characters, except for space and control characters, which SentencePiece treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(0x21)} | {
    byte: byte for byte in range(0x21, 0x100)
}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}

# Enum values from the SentencePiece model format, and a name for the required unknown piece that no bytes map to.
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2
_UNKNOWN_PIECE = "⁇"

_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 130


@dataclass(frozen=True)
class Vocabulary:
    """A serialized SentencePiece model whose piece ids are the token ranks, and its pre-tokenization pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_tokens(
        cls, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from tokens in rank order. They must include all 256 single-byte tokens."""
        if (
            len(set(tokens)) < len(tokens)
            or sum(len(token) == 1 for token in tokens) < 256
        ):
            raise ValueError(
                "the tokens must be distinct and include all 256 single bytes"
            )
        pieces = [
            _encode_piece(_token_to_piece(token), -rank, _NORMAL)
            for rank, token in enumerate(tokens)
        ]
        trainer_spec = _encode_varint_field(3, _BPE) + _encode_varint_field(
            4, len(tokens) + 1
        )
        # Disable the dummy prefix, whitespace trimming and whitespace escaping.
        normalizer_spec = (
            _encode_bytes_field(1, b"identity")
            + _encode_varint_field(3, False)
            + _encode_varint_field(4, False)
            + _encode_varint_field(5, False)
        )
        trailing_fields = [
            _encode_piece(_UNKNOWN_PIECE, 0, _UNKNOWN),
            _encode_bytes_field(2, trainer_spec),
            _encode_bytes_field(3, normalizer_spec),
        ]
        return cls(b"".join(pieces + trailing_fields), pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line. Ranks must be contiguous and start at 0."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token)) for token, rank in entries
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"the ranks in {path} do not run from 0 without gaps")
        return cls.from_tokens([token for _, token in ranked_tokens], pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `text` with `n_tokens` and `token_ids`, packed as little-endian unsigned 32-bit integers.

    No special tokens are added or recognized. Null text is treated as empty and yields no tokens. Texts are never
    truncated. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    Other columns pass through, unless their names collide with an output column.
    """
    codec = _Codec(docs, vocabulary)
    return derive_columns(
        docs, ["text"], "n_tokens bigint, token_ids binary", codec.encode
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `token_ids`, as written by `encode`, with the `decoded` bytes.

    Null is treated as empty, and an out-of-vocabulary id raises an error. Other columns are handled as in `encode`.
    """
    codec = _Codec(encoded_df, vocabulary)
    return derive_columns(
        encoded_df, ["token_ids"], "decoded binary", lambda ids: [codec.decode(ids)]
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, returning the output columns of both `encode` and `decode`."""
    codec = _Codec(docs, vocabulary)

    def encode_and_decode(texts: pa.Array) -> tuple:
        counts, ids = codec.encode(texts)
        return counts, ids, codec.decode(ids)

    return derive_columns(
        docs,
        ["text"],
        "n_tokens bigint, token_ids binary, decoded binary",
        encode_and_decode,
    )


class _Codec:
    """Tokenizer that loads the model lazily in each task and keeps a bounded cache of token ids per pre-token."""

    def __init__(self, df: DataFrame, vocabulary: Vocabulary) -> None:
        self._model = df.sparkSession.sparkContext.broadcast(vocabulary.model)
        self._pattern = regex.compile(vocabulary.pattern)
        self._processor: sentencepiece.SentencePieceProcessor | None = None
        self._tokens: pa.Array | None = None
        self._whole: dict[str, bytes] = {}
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def _load(self) -> None:
        if self._processor is None:
            self._processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._model.value
            )
            pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
            tokens = [
                piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces
            ]
            self._tokens = pa.array(tokens, pa.large_binary())
            # A pre-token in the vocabulary encodes as a single token, even if no sequence of merges produces it.
            token_strings = (token.decode(errors="surrogateescape") for token in tokens)
            self._whole = {
                text: struct.pack("<I", rank) for rank, text in enumerate(token_strings)
            }

    def encode(self, texts: pa.Array) -> tuple[list[int], pa.Array]:
        self._load()
        if not self._known or self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = dict(self._whole), 0
        pre_tokenized = [self._pre_tokens(text) for text in as_strings(texts)]
        self._learn(
            [
                token
                for token in set(chain.from_iterable(pre_tokenized))
                if token not in self._known
            ]
        )
        ids = [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        return [len(packed) // 4 for packed in ids], pa.array(ids, pa.large_binary())

    def _pre_tokens(self, text: str) -> list[str]:
        if self._pattern.groups:
            return [
                match[0] for match in self._pattern.finditer(text, concurrent=False)
            ]
        return self._pattern.findall(text, concurrent=False)

    def _learn(self, pre_tokens: list[str]) -> None:
        if pre_tokens:
            ids = self._processor.encode(
                [_token_to_piece(token.encode()) for token in pre_tokens], num_threads=1
            )
            flat_ids = np.fromiter(chain.from_iterable(ids), "<u4")
            self._known.update(
                zip(
                    pre_tokens,
                    pack_binary(
                        flat_ids, lengths_to_offsets(list(map(len, ids)))
                    ).to_pylist(),
                )
            )
            self._known_bytes += (
                _CACHE_ENTRY_BYTES * len(ids)
                + sum(map(len, pre_tokens))
                + flat_ids.nbytes
            )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        self._load()
        ids, row_offsets = unpack_binary(token_ids, "<u4")
        data, token_offsets = unpack_binary(self._tokens.take(ids))
        return pack_binary(data, token_offsets[row_offsets])


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_piece(text: str, score: float, piece_type: int) -> bytes:
    return _encode_bytes_field(
        1,
        _encode_bytes_field(1, text.encode())
        + _encode_varint(2 << 3 | 5)
        + struct.pack("<f", score)
        + _encode_varint_field(3, piece_type),
    )


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_bytes_field(field_number: int, payload: bytes) -> bytes:
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    """Encode an integer as a Protocol Buffers varint: seven bits per byte, least significant first."""
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

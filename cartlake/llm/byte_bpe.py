"""Byte-level BPE backed by a SentencePiece model built directly from a rank file.

Each byte maps to one character, each token becomes a piece whose score is its negated rank, and normalisation is
disabled. SentencePiece then merges the adjacent pair of lowest rank first, leftmost on ties, which is byte-level BPE.
"""

import base64
import codecs
import struct
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cartlake.llm.arrays import (
    Batches,
    to_binary_array,
    chunk_bounds,
    concat_lists,
    list_offsets,
    lengths_to_offsets,
    raw_bytes,
    slice_batches,
)
from cartlake.llm.steps import share, select_texts
from cartlake.llm.tokenizing import TextEncoder

# Standard pre-tokens: English contractions, letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One character per byte value, none of which has a special meaning in SentencePiece.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_BYTE_BY_CODEPOINT = {ord(char): byte for byte, char in enumerate(_ALPHABET)}

_ID_BATCH_SIZE = 2**19


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised model. Piece ids equal token ranks, and the required unknown piece comes last."""
    if sorted(ranks.values()) != list(range(len(ranks))) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            "ranks must run from 0 without gaps, and every single byte must have one"
        )
    # Field numbers and enum values follow SentencePiece's ModelProto.
    pieces = [
        _encode_protobuf_message({1: _token_to_piece(token), 2: -float(ranks[token])})
        for token in sorted(ranks, key=ranks.get)
    ]
    unknown_piece = _encode_protobuf_message({1: "<unk>", 3: 2})
    bpe_trainer = _encode_protobuf_message({3: 2, 4: len(ranks) + 1, 40: len(ranks)})
    identity_normalizer = _encode_protobuf_message(
        {1: "identity", 3: False, 4: False, 5: False}
    )
    encoded_pieces = b"".join(
        _encode_protobuf_message({1: piece}) for piece in [*pieces, unknown_piece]
    )
    return encoded_pieces + _encode_protobuf_message(
        {2: bpe_trainer, 3: identity_normalizer}
    )


def _encode_protobuf_message(fields: Mapping[int, int | float | str | bytes]) -> bytes:
    """Encode numbered fields in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            ]
    return b"".join(parts)


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _ALPHABET)[0]


class ByteBpe(TextEncoder):
    """Byte-level BPE encoder that encodes each match of `pattern` separately. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__(len(ranks), by_word=pattern == SPLIT_PATTERN)
        self.model = build_sentencepiece_model(ranks)
        self._pattern = pattern

    @cached_property
    def _splitter(self) -> Split:
        """Pre-tokeniser that keeps each match. Its regex engine classifies letters and digits as tiktoken does."""
        return Split(Regex(self._pattern), "removed", invert=True)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(list(range(self.vocabulary_size)))

    @cached_property
    def _unreachable(self) -> dict[str, list[int]]:
        """Tokens that BPE merges cannot produce. They are still emitted when a pre-token matches exactly."""
        merged = self._processor.encode(self._pieces, num_threads=1)
        return {
            piece: [rank]
            for rank, piece in enumerate(self._pieces)
            if merged[rank] != [rank]
        }

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        return pa.array(
            [
                piece.translate(_BYTE_BY_CODEPOINT).encode("latin-1")
                for piece in self._pieces
            ]
        )

    def tokenize(self, texts: list[str]) -> pa.ListArray:
        matches = [
            [match for match, _ in self._splitter.pre_tokenize_str(text)]
            for text in texts
        ]
        pre_tokens = [
            _token_to_piece(match.encode())
            for text_matches in matches
            for match in text_matches
        ]
        merged = self._processor.encode(pre_tokens, num_threads=1) if pre_tokens else []
        ids = pa.array(
            map(self._unreachable.get, pre_tokens, merged), pa.list_(pa.int32())
        )
        return concat_lists(
            ids, lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        data, offsets = raw_bytes(self._token_bytes.take(ids.flatten()))
        return to_binary_array(data, offsets[list_offsets(ids)])


def encode_documents(
    docs: DataFrame, encoder: ByteBpe, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full text, without a shuffle.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text has no
    tokens. `with_decoded` adds the `decoded` column (see `decode_documents`) in the same pass.
    """
    shared_encoder = share(docs.sparkSession, encoder)

    def encode(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            tokens = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": shared_encoder.value.encode(batch["text"]),
                }
            )
            yield (
                tokens.append_column(
                    "decoded", shared_encoder.value.decode(tokens["ids"])
                )
                if with_decoded
                else tokens
            )

    return select_texts(docs).mapInArrow(
        encode, "doc_id BIGINT, ids ARRAY<INT>" + ", decoded BINARY" * with_decoded
    )


def decode_documents(tokens: DataFrame, encoder: ByteBpe) -> DataFrame:
    """Decode `ids` into the binary column `decoded`, which is valid UTF-8 if the ids encode a complete text.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    shared_encoder = share(tokens.sparkSession, encoder)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start, end in chunk_bounds(np.diff(list_offsets(ids)), _ID_BATCH_SIZE):
                yield shared_encoder.value.decode(ids[start:end])

    return tokens.withColumn("decoded", decode("ids"))

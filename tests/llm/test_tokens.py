"""Tests for tokenisation and the token store."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlake.llm import byte_bpe, queries, tokenizing
from cartlake.llm.rans import FrequencyTable
from cartlake.llm.token_store import read_tokens, write_tokens
from cartlake.llm.tokenizing import JsonTokenizer, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_texts_by_id
from tests.support import make_df, values

# Characters likely to expose word-boundary bugs in pre-tokenisation.
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("aZs't ,.\n\t\r1!é́  \u0085\u001cß日\U0001f642"), max_size=25
)
SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def byte_encoder():
    return queries.byte_encoder()


@pytest.fixture(scope="module")
def byte_library():
    ranks = byte_bpe.read_ranks(resolve_vocabulary_path(queries.BYTE_RANKS))
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def word_encoder():
    return JsonTokenizer(resolve_vocabulary_path(queries.WORD_TOKENIZER), by_word=True)


@pytest.fixture(scope="module")
def word_library():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.WORD_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=8))
def test_per_word_encoding_matches_reference_tokenizers(
    byte_encoder, byte_library, word_encoder, word_library, texts
):
    column = pa.array(["skipped", *texts])[1:]
    assert word_encoder.encode(column).to_pylist() == list(map(word_library, texts))
    assert byte_encoder.encode(column).to_pylist() == list(
        map(byte_library.encode_ordinary, texts)
    )
    assert byte_encoder.decode(byte_encoder.encode(column)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_letter_and_digit_classes_match_tiktoken_in_all_unicode_planes(
    byte_encoder, byte_library
):
    # Regex engines use different Unicode versions. The apostrophe joins the preceding pre-token only after a symbol.
    code_points = [
        *range(0x80, 0xD800, 7),
        *range(0xE000, 0x40000, 7),
        *range(0x40000, 0x110000, 997),
    ]
    texts = [f"{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points]
    assert byte_encoder.encode(pa.array(texts)).to_pylist() == list(
        map(byte_library.encode_ordinary, texts)
    )


def test_full_cache_does_not_change_token_ids(word_encoder, word_library, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 200)
    for text in EDGE_CASE_TEXTS[1:8] * 2:
        assert word_encoder.encode(pa.array([text])).to_pylist() == [word_library(text)]


def test_sentencepiece_scores_are_negated_ranks(byte_encoder):
    model = SentencePieceProcessor(model_proto=byte_encoder.model)
    assert [model.get_score(rank) for rank in (0, 300, 50_000)] == [0, -300, -50_000]


def test_token_unreachable_by_merges_matches_only_whole_pre_tokens():
    encoder = byte_bpe.ByteBpe(SINGLE_BYTE_VOCAB | {b"abc": 256}, pattern=r"(\w)+|\W")
    assert encoder.encode(pa.array(["abc abcd"])).to_pylist() == [[256, *b" abcd"]]
    with pytest.raises(ValueError, match="without gaps"):
        byte_bpe.ByteBpe(SINGLE_BYTE_VOCAB | {b"ab": 300})


def test_encodes_and_decodes_edge_case_rows(spark, byte_encoder, byte_library):
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    round_trip_df = byte_bpe.decode_documents(
        byte_bpe.encode_documents(documents(spark, rows), byte_encoder), byte_encoder
    )
    assert values(round_trip_df) == [
        (doc_id, byte_library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    null_tokens_df = make_df(
        spark,
        "ids ARRAY<INT>",
        [(None,), ([None, *byte_library.encode_ordinary("a")],)],
    )
    assert values(
        byte_bpe.decode_documents(null_tokens_df, byte_encoder), "decoded"
    ) == [(b"",), (b"a",)]


def test_sample_digests_match_tiktoken(spark, sample_dir, byte_library):
    def build_expected_row(doc_id, text):
        ids = byte_library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    expected = sorted(
        build_expected_row(*row) for row in load_texts_by_id(sample_dir).items()
    )
    assert values(queries.byte_bpe_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize("count", [0, 1, 511, 512, 200_001])
@pytest.mark.parametrize("vocabulary", [1, 3, 70_000])
def test_rans_round_trips_and_compresses_close_to_entropy(count, vocabulary):
    symbols = (np.random.default_rng(0).zipf(1.3, count) % vocabulary).astype(np.uint32)
    counts = np.bincount(symbols, minlength=vocabulary)
    table = FrequencyTable.from_counts(counts)
    states, words = table.encode(symbols)
    assert np.array_equal(
        FrequencyTable.from_bytes(table.to_bytes()).decode(states, words, count),
        symbols,
    )
    assert 32 * len(words) <= 1.01 * np.log2(count / counts[symbols]).sum() + 32


def test_rans_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="lacks"):
        FrequencyTable.from_counts(np.array([5, 0])).encode(np.array([0, 1]))


def test_stored_sample_tokens_match_reference_tokenizer(
    spark, sample_dir, word_library
):
    expected, start = [], 0
    for doc_id, text in sorted(load_texts_by_id(sample_dir).items()):
        ids = np.array([*word_library(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.token_store_round_trip(spark, sample_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_token_store_reads_edge_cases_in_order_and_by_range_and_detects_corruption(
    spark, tmp_path, word_encoder, word_library
):
    store_dir = str(tmp_path / "a store")
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS + ["more words"] * 80),
        (2**60, "last"),
    ]
    write_tokens(
        documents(spark, rows), store_dir, word_encoder, end_id=70_000, block_tokens=16
    )
    stored = values(read_tokens(spark, store_dir), "start", "doc_id", "ids")
    expected_ids = [[*word_library(text), 70_000] for _, text in rows]
    assert [doc_id for _, doc_id, _ in stored] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(packed_ids, "<u4").tolist() for *_, packed_ids in stored
    ] == expected_ids
    assert [start for start, *_ in stored] == np.cumsum(
        [0, *map(len, expected_ids[:-1])]
    ).tolist()
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), store_dir, word_encoder, end_id=1)

    # Simulate corruption of the last block.
    *_, last_part = parts = sorted(Path(store_dir).glob("*.rans"))
    last_part.write_bytes(last_part.read_bytes()[:-6] + b"damage")
    assert len(parts) > 1 and values(
        read_tokens(spark, store_dir, between=(-9, 0)), "doc_id"
    ) == [(-5,), (-5,), (0,)]
    with pytest.raises(Exception, match="fails its checksum"):
        read_tokens(spark, store_dir).collect()

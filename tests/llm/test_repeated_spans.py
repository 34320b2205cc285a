import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import segment_routing
from cartlake.llm.repeated_spans import find_repeated_spans, remove_spans
from cartlake.llm.suffix_automaton import SuffixAutomaton
from cartlake.llm.words import split_words
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_unique_text
from tests.support import values

PASSAGES_STRATEGY = st.lists(
    st.tuples(st.integers(-2, 3), st.text("abc", min_size=1, max_size=14)),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(PASSAGES_STRATEGY, PASSAGES_STRATEGY)
def test_matching_statistics_match_brute_force_over_lower_doc_ids(
    reference_passages, query_passages
):
    def to_columns(passages):
        return pa.array([" ".join(text) for _, text in passages]), np.array(
            [doc_id for doc_id, _ in passages]
        )

    def get_longest_match_length(doc_id, text):
        earlier_text = "|".join(
            ref_text for ref_id, ref_text in reference_passages if ref_id < doc_id
        )
        return max(
            length
            for length in range(len(text) + 1)
            if text[len(text) - length :] in earlier_text
        )

    texts, doc_ids = to_columns(query_passages)
    actual = SuffixAutomaton(*to_columns(reference_passages)).matching_statistics(
        split_words(texts), doc_ids
    )
    assert list(actual) == [
        get_longest_match_length(doc_id, text[: end + 1])
        for doc_id, text in query_passages
        for end in range(len(text))
    ]


def make_corpus_with_repeated_spans():
    rng, texts = random.Random(3), []
    for i in range(150):
        words = generate_unique_text("boilerplate", 20) if i % 3 == 0 else []
        for part in range(rng.randint(1, 5)):
            source = rng.choice(texts or [[]])
            start = rng.randint(0, len(source))
            words += generate_unique_text(f"{i} {part}", rng.choice([0, 1, 90]))
            words += source[start : start + rng.choice([12, 13, 14, 300])]
        texts.append(words)
    texts += [
        ["la"] * 12,
        ["la"] * 400,
        ["la"] * 13,
        generate_unique_text("twice", 20) * 2,
    ]
    rows = list(
        zip(rng.sample(range(-(2**61), 2**61), len(texts)), map(" ".join, texts))
    )
    return (
        rows
        + rows[:5]
        + [(rows[6][0], rows[7][1])]
        + list(enumerate(EDGE_CASE_TEXTS + [LONG_TEXT[-500:]]))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", [0, 30_000])
def test_span_removal_matches_brute_force(spark, broadcast_bytes):
    rows = make_corpus_with_repeated_spans()
    docs = documents(spark, rows)
    spans = find_repeated_spans(docs, shard_segments=4, broadcast_bytes=broadcast_bytes)
    trimmed = values(remove_spans(docs, spans), "doc_id", "text")
    assert sorted(
        (doc_id, brute_force.words(text)) for doc_id, text in trimmed
    ) == brute_force.remove_repeated_spans(rows, 13)


def test_preserves_whitespace_extra_columns_and_null_id_rows(spark):
    rows = [
        (1, "x y z"),
        (2, " a  b x y z\n\nc\td "),
        (3, "x\ny z e"),
        (4, "f x y z\n"),
        (5, "x y z x y z"),
    ]
    docs = documents(spark, rows + [(6, None), (None, "x y z")])
    trimmed_df = remove_spans(
        docs, find_repeated_spans(docs, min_words=3), count_column="removed"
    )
    assert trimmed_df.columns == [*docs.columns, "removed"]
    assert values(
        trimmed_df.filter("spans = 'extra'"), "doc_id", "text", "removed"
    ) == [
        (None, "x y z", 0),
        (1, "x y z", 0),
        (2, " a  b\n\nc\td ", 3),
        (3, "e", 3),
        (4, "f", 3),
        (5, "", 6),
        (6, None, 0),
    ]


def test_multi_shuffle_routing_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    passages = [generate_unique_text(f"passage {i}", 13 + 9 * i) for i in range(30)]
    texts = [
        generate_unique_text(i, 150)
        + rng.choice(passages)
        + generate_unique_text(f"end {i}", 20)
        for i in range(90)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    docs = documents(spark, rows)
    monkeypatch.setattr(segment_routing, "_FAN_OUT", 9)
    trimmed = values(remove_spans(docs, find_repeated_spans(docs)), "doc_id", "text")
    assert [
        (doc_id, brute_force.words(text)) for doc_id, text in trimmed
    ] == brute_force.remove_repeated_spans(rows, 13)

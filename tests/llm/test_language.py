import pytest

from cartlake.llm import queries
from cartlake.llm.language import count_contexts, identify_languages
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table
from tests.support import records, values

LABELLED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
TRAINING_TEXTS = {
    "de": ["über die brücke", "der die das", "d"],
    "en": ["over the bridge"] + ["this and that"] * 2,
}


def train_language_model(spark, order):
    rows = [(1, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return count_contexts(
        documents(
            spark,
            rows + [(2, None, "fr"), (3, "", "es"), (4, "zzz", None)],
            LABELLED_DOCS_SCHEMA,
        ),
        order,
    )


@pytest.mark.parametrize(("order", "broadcast_grams"), [(3, 10**6), (6, 150)])
def test_code_lengths_match_brute_force(spark, order, broadcast_grams):
    texts = [*EDGE_CASE_TEXTS[:8], "die brücke and the bridge", "d"]
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)),
        train_language_model(spark, order),
        broadcast_grams,
    )
    for row, text in zip(records(predictions_df.orderBy("doc_id")), texts, strict=True):
        expected = {
            lang: brute_force.ppm_code_length(corpus, text or "", order)
            for lang, corpus in TRAINING_TEXTS.items()
        }
        assert dict(row["bits"]) == pytest.approx(expected)


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    long_text = "this and that " * 20_000 + "über die brücke " * 60_000
    rows = [
        (None, "the bridge"),
        (1, None),
        (2, ""),
        (3, "42 %"),
        (4, "das"),
        (4, "das"),
        (5, long_text),
    ]
    predictions = values(
        identify_languages(documents(spark, rows), train_language_model(spark, 3)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[:2] for row in predictions] == [
        (None, "en"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "de"),
        (5, "de"),
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_docs = documents(
        spark, [(1, "same", "b"), (1, "same", "a")], LABELLED_DOCS_SCHEMA
    )
    assert values(
        identify_languages(tied_docs, count_contexts(tied_docs)), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert values(
        identify_languages(tied_docs, count_contexts(tied_docs.limit(0))),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    predictions = records(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.98 * len(is_correct) > 0
    )

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartlake.llm import queries
from cartlake.llm.factorisation_machine import FactorisationMachine, SparseRows
from cartlake.llm.quality import TrainingConfig, quality_score, train_quality_model
from cartlake.llm.steps import bounded_sample
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table
from tests.support import make_df, records, values

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_linear_time_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=(5, 30)), np.ones((5, 30)))
    indices = rng.permutation(30)[:12]
    feature_values = rng.normal(size=12)
    weights = model.parameters[0, indices] * feature_values
    factors = (model.parameters[1:, indices] * feature_values).T
    expected = weights.sum() + sum(a @ b for a, b in combinations(factors, 2))
    assert list(
        model.logits(SparseRows(indices, feature_values, np.array([0, 0, 12])))
    ) == pytest.approx([0, expected])


def test_learns_xor_interaction_between_words_and_metadata(spark):
    rows = [
        (doc_id, ["alpha", "omega"][doc_id % 2], [None, "forum"][doc_id // 2 % 2])
        for doc_id in range(200)
    ]
    docs = documents(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    metadata = [col("source")]
    labels = [(doc_id, int(doc_id % 4 in (1, 2))) for doc_id in range(200)]
    model = train_quality_model(
        docs,
        make_df(spark, LABELS_SCHEMA, labels),
        metadata,
        TrainingConfig(max_rows=100, epochs=1),
    )
    assert (
        values(docs.select("doc_id", F.round(quality_score(docs, model, metadata))))
        == labels
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir):
    predictions = {
        row["doc_id"]: row
        for row in records(queries.document_quality(spark, sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in table(sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[row["doc_id"]]["predicted"] == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.9

    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", F.abs(queries.is_held_out().cast("int") - col("quality"))
    )
    docs = docs.drop("lang", "source").repartition(3)
    retrained_scores = dict(
        values(
            docs.select("doc_id", queries.train_and_score_quality(docs, flipped_labels))
        )
    )
    assert retrained_scores == pytest.approx(
        {doc_id: row["score"] for doc_id, row in predictions.items()}, abs=1e-4
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0), (1, 1), (1, 0), (9, 1), (3, None), (4, 7), (None, 1), (99, 0)]],
)
def test_edge_case_rows_get_valid_probabilities(spark, labels):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "")])
    model = train_quality_model(
        docs,
        make_df(spark, LABELS_SCHEMA, labels),
        training=TrainingConfig(epochs=1, steps=5),
    )
    scored = values(docs.select("text", quality_score(docs, model)))
    assert (
        len(scored) == len(EDGE_CASE_TEXTS) + 2
        and len({score for text, score in scored if not text}) == 1
    )
    assert all(0 <= score <= 1 if labels else score == 0.5 for _, score in scored)


def test_bounded_sample_is_independent_of_partitioning(spark):
    ids = spark.range(5000)
    assert values(bounded_sample(ids, 50)) == values(
        bounded_sample(ids.repartition(7), 50)
    )
    assert (
        bounded_sample(ids, 50).count() == 50
        and bounded_sample(ids, 5000).count() == 5000
    )

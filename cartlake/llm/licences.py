"""Licence notice detection: classify paragraphs, then confirm the predictions by template matching.

The classifier is a multinomial logistic regression over binary unigram and bigram features. Its `unknown` class is
trained on background paragraphs from the corpus, hard negatives and licences from other families, and is
calibrated on held-out examples.

Scanning uses only built-in Spark functions. Only in-vocabulary n-grams are shuffled, never the document text.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exp,
    explode,
    from_json,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm import licence_notices
from cartlake.llm.licence_notices import UNKNOWN
from cartlake.llm.steps import bounded_sample, select_texts
from cartlake.operators.joins import null_safe_join

BACKGROUND_DOCUMENTS = 300
LINE_BREAK = "\n"

# Stop words. Unigrams and bigrams made up only of these are uninformative and are dropped.
FUNCTION_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()

_FIRST_WORD = r"([\p{L}\p{N}]+)"
_LAST_WORD = r"(?<![\p{L}\p{N}])([\p{L}\p{N}]++)[^\p{L}\p{N}]*+$"
_SENTENCE_START = r"^[^\p{L}\p{N}]*+\p{Lu}\P{Ll}*+\p{Ll}"
_SENTENCE_END = r"[.!?][^\p{L}\p{N}.!?]*+$"


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier and the templates that confirm its predictions.

    `weights` has one row per n-gram in `vocabulary` and one column per family. The weights and vocabulary scale
    with the labelled examples rather than the corpus.
    """

    families: list[str]
    vocabulary: list[str]
    weights: np.ndarray
    bias: np.ndarray
    templates: list[tuple[str, list[str]]]


def train_licence_model(
    docs_df: DataFrame,
    examples: Iterable[tuple[str, str]] | None = None,
    templates: Iterable[tuple[str, str]] | None = None,
    background_documents: int = BACKGROUND_DOCUMENTS,
) -> LicenceModel:
    """Train the classifier. `examples` and `templates` are (family, text) pairs, with defaults from `licence_notices`.

    Up to `background_documents` documents are sampled from `docs_df`, which may be empty. Their paragraphs are added
    as `unknown` examples unless they share a bigram with a template.
    """
    spark = docs_df.sparkSession
    example_ngrams = _with_ngrams(
        spark, list(examples or licence_notices.generate_examples())
    )
    template_ngrams = _with_ngrams(
        spark, list(templates or licence_notices.templates())
    )
    template_bigrams = [
        (family, [ngram for ngram in ngrams if " " in ngram] or ngrams)
        for family, ngrams in template_ngrams
    ]
    vocabulary = sorted(
        {ngram for _, ngrams in example_ngrams + template_ngrams for ngram in ngrams}
    )
    families = [UNKNOWN, *sorted({family for family, _ in example_ngrams} - {UNKNOWN})]

    notice_ngrams = {ngram for _, ngrams in template_bigrams for ngram in ngrams}
    background = _sample_background_ngrams(docs_df, vocabulary, background_documents)
    negatives = [
        (UNKNOWN, ngrams) for ngrams in background if notice_ngrams.isdisjoint(ngrams)
    ]
    ngram_to_idx = {ngram: idx for idx, ngram in enumerate(vocabulary)}
    rows = [
        (families.index(family), [ngram_to_idx[ngram] for ngram in ngrams])
        for family, ngrams in example_ngrams + negatives
    ]
    weights, bias = _fit(
        [row for idx, row in enumerate(rows) if idx % 5], len(vocabulary), len(families)
    )
    return LicenceModel(
        families, vocabulary, *_calibrate(rows[::5], weights, bias), template_bigrams
    )


def find_notices(
    docs_df: DataFrame,
    model: LicenceModel,
    paragraph_break: str = LINE_BREAK,
    min_match: float = 0.7,
) -> DataFrame:
    """Find paragraphs whose predicted class is a known licence family.

    Returns `doc_id`, `paragraph` (zero-based), `family`, its `probability`, `template_match` (the fraction of bigrams
    from the family's best-matching template found in the paragraph) and `confirmed` (whether `template_match` is at
    least `min_match`). `paragraph_break` is a regular expression.

    When splitting on `LINE_BREAK`, a passage wrapped over any number of lines is also scored as a single paragraph,
    indexed by its first line. It is reported if it matches a template better than its individual lines do.
    """
    spark = docs_df.sparkSession
    passage_keys = ["doc_id", "version", "passage"]
    paragraph_keys = [*passage_keys, "paragraph", "unwrapped"]
    weights_df = _create_literal_df(
        spark,
        zip(model.vocabulary, model.weights.tolist()),
        "ngram STRING, weights ARRAY<DOUBLE>",
    )
    candidates_df = _build_candidate_passages(docs_df, model, paragraph_break)
    ngrams_df = _extract_ngrams(candidates_df, paragraph_keys).join(
        broadcast(weights_df), "ngram", "left_semi"
    )
    # Count each n-gram once. A single shuffle by passage covers deduplication, aggregation and candidate selection.
    features_df = (
        ngrams_df.repartition(*passage_keys)
        .distinct()
        .join(broadcast(weights_df), "ngram")
    )
    logits = (
        F.sum(col("weights")[class_idx]) + bias
        for class_idx, bias in enumerate(model.bias.tolist())
    )
    scored_df = features_df.groupBy(*paragraph_keys).agg(
        array(*logits).alias("logits"), collect_list("ngram").alias("ngrams")
    )

    predictions_df = scored_df.withColumn("top", array_max("logits")).select(
        *paragraph_keys,
        "ngrams",
        element_at(
            lit(model.families), array_position("logits", col("top")).cast("int")
        ).alias("family"),
        (
            1
            / aggregate(
                "logits", lit(0.0), lambda acc, logit: acc + exp(logit - col("top"))
            )
        ).alias("chance"),
    )
    family_templates = [
        (name, [bigrams for family, bigrams in model.templates if family == name])
        for name in model.families[1:]
    ]
    templates_df = _create_literal_df(
        spark, family_templates, "family STRING, templates ARRAY<ARRAY<STRING>>"
    )

    def match_template(template: Column) -> Column:
        overlap = array_intersect(template, "ngrams")
        return struct(
            try_divide(size(overlap), size(template)).alias("share"),
            overlap.alias("pairs"),
        )

    relevant_df = predictions_df.filter((col("family") != UNKNOWN) | col("unwrapped"))
    best_match = array_max(transform("templates", match_template))
    matches_df = relevant_df.join(broadcast(templates_df), "family", "left").withColumn(
        "match", best_match
    )
    notices_df = _select_most_complete_matches(
        matches_df, passage_keys, min_match
    ).select(
        "doc_id",
        "paragraph",
        "family",
        F.round("chance", 6).alias("probability"),
        zeroifnull("match.share").alias("template_match"),
    )
    return notices_df.withColumn("confirmed", col("template_match") >= min_match)


def scan_licences(
    docs_df: DataFrame, model: LicenceModel, paragraph_break: str = LINE_BREAK
) -> DataFrame:
    """Return the most probable confirmed licence for each document.

    The columns are `doc_id`, `licence`, its `probability` and `template_match`, and all confirmed `families`.
    Documents with no confirmed notice, including null or empty texts, get `unknown` and null for both scores.
    Ties go to the family that sorts last. Rows with the same id, including null, are aggregated together.
    """
    confirmed_df = find_notices(docs_df, model, paragraph_break).filter("confirmed")
    licences_df = confirmed_df.groupBy("doc_id").agg(
        F.max(struct("probability", "template_match", "family")).alias("best"),
        sort_array(collect_set("family")).alias("families"),
    )
    return null_safe_join(
        select_texts(docs_df).select("doc_id").distinct(),
        licences_df,
        ["doc_id"],
        "left",
    ).select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("licence"),
        "best.probability",
        "best.template_match",
        coalesce("families", array()).alias("families"),
    )


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so that no Python worker is needed."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"ARRAY<STRUCT<{schema}>>"))
    )


def _split_paragraphs(docs_df: DataFrame, paragraph_break: str) -> DataFrame:
    texts_df = select_texts(docs_df).withColumn("version", xxhash64("text"))
    return texts_df.select(
        "doc_id",
        "version",
        posexplode(split("text", paragraph_break)).alias("paragraph", "text"),
    )


def _build_candidate_passages(
    docs_df: DataFrame, model: LicenceModel, paragraph_break: str
) -> DataFrame:
    """Return one row per `paragraph`, plus an `unwrapped` row with the joined `text` of each multi-line `passage`."""
    if paragraph_break != LINE_BREAK:
        paragraphs_df = _split_paragraphs(docs_df, paragraph_break)
        return paragraphs_df.withColumns(
            {"passage": col("paragraph"), "unwrapped": lit(False)}
        )
    template_bigrams = sorted(
        {bigram for _, bigrams in model.templates for bigram in bigrams}
    )

    def mark_passage_end(line: Column, idx: Column) -> Column:
        return when(
            _is_line_continuation(line, get("lines", idx + 1), template_bigrams), None
        ).otherwise(idx + 1)

    def slice_passage(end: Column, idx: Column) -> Column:
        start = zeroifnull(get("ends", idx - 1))
        return struct(
            start.alias("passage"),
            F.slice("lines", start + 1, end - start).alias("lines"),
        )

    keys = ["doc_id", "version"]
    lines = split("text", LINE_BREAK).alias("lines")
    texts_df = select_texts(docs_df).select(
        "doc_id", xxhash64("text").alias("version"), lines
    )
    boundaries_df = texts_df.withColumn(
        "ends", array_compact(transform("lines", mark_passage_end))
    )
    passages_df = boundaries_df.select(
        *keys, inline_outer(transform("ends", slice_passage))
    )
    unwrapped_text = when(size("lines") > 1, array_join("lines", " "))
    candidates_df = passages_df.select(
        *keys,
        "passage",
        posexplode(concat(array(unwrapped_text), "lines")).alias("place", "text"),
    )
    return candidates_df.filter(isnotnull("text")).withColumns(
        {
            "paragraph": col("passage") + greatest(col("place") - 1, lit(0)),
            "unwrapped": col("place") == 0,
        }
    )


def _is_line_continuation(
    line: Column, next_line: Column, template_bigrams: list[str]
) -> Column:
    """Return whether a sentence or a template bigram continues from `line` to `next_line`."""
    last_word = regexp_extract(_normalise_text(line), _LAST_WORD, 1)
    first_word = regexp_extract(_normalise_text(next_line), _FIRST_WORD, 1)
    sentence_continues = ~line.rlike(_SENTENCE_END) & (
        ~next_line.rlike(_SENTENCE_START) | last_word.isin(FUNCTION_WORDS)
    )
    both_have_words = line.rlike(_FIRST_WORD) & next_line.rlike(_FIRST_WORD)
    return both_have_words & (
        sentence_continues
        | concat(last_word, lit(" "), first_word).isin(template_bigrams)
    )


def _select_most_complete_matches(
    matches_df: DataFrame, passage_keys: Sequence[str], min_match: float
) -> DataFrame:
    """Drop `unknown` candidates, passages that match no better than one of their lines, and fragment lines.

    A fragment can be misclassified as another family, e.g. the end of "GNU Affero General Public License, version 3".
    A line is a fragment if it only partially matches a template and its passage either has a better match that
    overlaps it, or has a different class and is not a confirmed notice.
    """
    match_ratio = zeroifnull("match.share")
    is_unwrapped = col("unwrapped")
    is_unknown = col("family") == UNKNOWN
    passage_match = when(
        is_unwrapped, struct("family", match_ratio.alias("share"), "match.pairs")
    )
    candidates_df = matches_df.withColumns(
        {
            "best_line": F.max(when(~is_unwrapped, match_ratio)).over(
                Window.partitionBy(*passage_keys, "family")
            ),
            "whole": F.max(passage_match).over(Window.partitionBy(*passage_keys)),
        }
    )
    passage_matches_better = (col("whole.share") > match_ratio) & arrays_overlap(
        "whole.pairs", "match.pairs"
    )
    is_spurious_match = (col("whole.family") != col("family")) & (
        col("whole.share") < min_match
    )
    is_fragment = (match_ratio < 1) & (passage_matches_better | is_spurious_match)
    is_redundant = when(is_unwrapped, col("best_line") >= match_ratio).otherwise(
        is_fragment
    )
    return candidates_df.filter(~(is_unknown | is_redundant).eqNullSafe(True))


def _normalise_text(text: Column) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _extract_ngrams(paragraphs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode `text` into unigrams and bigrams, returning `keys` and `ngram` without deduplicating."""

    def is_content_word(column_name: str) -> Column:
        return ~col(column_name).isin("", *FUNCTION_WORDS)

    words = split(_normalise_text(col("text")), r"[^\p{L}\p{N}]+")
    adjacent_words = inline_outer(
        arrays_zip("words", F.slice("words", 2, size("words")))
    ).alias("word", "next")
    pairs_df = paragraphs_df.select(*keys, words.alias("words")).select(
        *keys, adjacent_words
    )
    is_valid_bigram = (
        (is_content_word("word") | is_content_word("next"))
        & (col("word") != "")
        & (col("next") != "")
    )
    ngrams = array(
        when(is_content_word("word"), col("word")),
        when(is_valid_bigram, concat("word", lit(" "), "next")),
    )
    return pairs_df.select(*keys, explode(ngrams).alias("ngram"))


def _with_ngrams(
    spark: SparkSession, examples: list[tuple[str, str]]
) -> list[tuple[str, list[str]]]:
    """Replace each example's text with its distinct n-grams, using the same tokenisation as at inference time."""
    texts_df = _create_literal_df(
        spark, enumerate(text for _, text in examples), "number INT, text STRING"
    )
    ngrams_df = (
        _extract_ngrams(texts_df, ["number"])
        .groupBy("number")
        .agg(sort_array(collect_set("ngram")))
    )
    return [(examples[idx][0], ngrams) for idx, ngrams in sorted(ngrams_df.collect())]


def _sample_background_ngrams(
    docs_df: DataFrame, vocabulary: list[str], max_documents: int
) -> list[list[str]]:
    """Return the in-vocabulary n-grams of each sampled paragraph, deduplicating identical sets within a document."""
    sampled_ids_df = bounded_sample(docs_df.select("doc_id").dropna(), max_documents)
    sample_df = (
        select_texts(docs_df)
        .join(broadcast(sampled_ids_df), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    ngrams_df = _extract_ngrams(
        _split_paragraphs(sample_df.toDF("doc_id", "text"), LINE_BREAK),
        ["doc_id", "paragraph"],
    )
    vocabulary_df = _create_literal_df(
        docs_df.sparkSession, zip(vocabulary, vocabulary), "ngram STRING, known STRING"
    )
    by_paragraph = ngrams_df.join(broadcast(vocabulary_df), "ngram", "left").groupBy(
        "doc_id", "paragraph"
    )
    ngram_sets_df = (
        by_paragraph.agg(sort_array(collect_set("known")).alias("ngrams"))
        .select("doc_id", "ngrams")
        .distinct()
    )
    return [ngrams for _, ngrams in sorted(ngram_sets_df.collect())]


class _SparseExamples:
    """(class index, feature indices) rows, stored as labels and a sparse binary matrix in COO format."""

    def __init__(self, rows: list[tuple[int, list[int]]]):
        self.labels = np.array([label for label, _ in rows])
        self.rows = np.repeat(
            np.arange(len(rows)), [len(features) for _, features in rows]
        )
        self.features = np.array(
            [feature for _, features in rows for feature in features], np.intp
        )

    def logits(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        class_scores = [
            np.bincount(self.rows, class_weights[self.features], len(self.labels))
            for class_weights in weights.T
        ]
        return bias + np.column_stack(class_scores)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(
    rows: list,
    num_features: int,
    num_classes: int,
    num_steps: int = 150,
    learning_rate: float = 1.0,
    weight_decay: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the log loss with AdaGrad and an L2 penalty on the weights. The last parameter row is the bias."""
    examples = _SparseExamples(rows)
    parameters = np.zeros((num_features + 1, num_classes))
    grad_sq_sum = np.ones((num_features + 1, num_classes))
    for _ in range(num_steps):
        errors = (
            _softmax(examples.logits(parameters[:-1], parameters[-1]))
            - np.eye(num_classes)[examples.labels]
        )
        weight_grads = np.column_stack(
            [
                np.bincount(
                    examples.features, class_errors[examples.rows], num_features
                )
                for class_errors in errors.T
            ]
        )
        gradient = np.vstack(
            [weight_grads + weight_decay * parameters[:-1], errors.sum(axis=0)]
        )
        grad_sq_sum += gradient**2
        parameters -= learning_rate * gradient / np.sqrt(grad_sq_sum)
    return parameters[:-1], parameters[-1]


def _calibrate(
    rows: list, weights: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the temperature scaling and `unknown` bias shift that minimise log loss on the held-out `rows`."""
    examples = _SparseExamples(rows)
    logits = examples.logits(weights, bias)
    unknown_mask = np.eye(len(bias))[0]
    # Platt's label smoothing keeps the temperature finite when every row is classified correctly.
    targets = (np.eye(len(bias))[examples.labels] * len(rows) + 1 / len(bias)) / (
        len(rows) + 1
    )

    def compute_log_loss(params: tuple[float, float]) -> float:
        temperature, shift = params
        return -(
            targets
            * np.log(_softmax(logits / temperature + shift * unknown_mask) + 1e-300)
        ).sum()

    temperature, shift = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=compute_log_loss
    )
    return weights / temperature, bias / temperature + shift * unknown_mask

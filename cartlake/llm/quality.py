"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

The model learns pairwise feature interactions, such as between a word and the symbol ratio, but scores a document
in time linear in its length. The hash space fixes the model size, so it is broadcast and no text is shuffled.
"""

import copy
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.arrays import (
    Batches,
    to_list_array,
    list_offsets,
    matrix_to_list_array,
    raw_bytes,
    slice_batches,
    segment_sums,
)
from cartlake.llm.factorisation_machine import FactorisationMachine, SparseRows
from cartlake.llm.steps import (
    bounded_sample,
    share,
    append_to_working_table,
    select_texts,
    sanitize_text,
)
from cartlake.llm.words import to_multisets, split_words, hash_words
from cartlake.sources import scratch

MIN_QUALITY_SCORE = 0.7
MAX_TRAINING_ROWS = 20_000

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "upper_case_words",
    "sentence_ends",
    "digits",
    "symbols",
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Per epoch, each task runs `steps` updates on its partition, then the models are averaged."""

    max_rows: int = MAX_TRAINING_ROWS
    hashed_features: int = 2**16
    rank: int = 8
    tasks: int = 6
    epochs: int = 3
    steps: int = 120
    batch_rows: int = 32
    rate: float = 0.1
    decay: float = 1e-3


@dataclass
class QualityModel:
    """A picklable trained model, with the mean and standard deviation used to standardise the text statistics."""

    machine: FactorisationMachine
    hashed_features: int
    mean: np.ndarray
    spread: np.ndarray

    def rows(self, feature_batch: pa.RecordBatch) -> SparseRows:
        """Build one sparse row per document: hashed features, then standardised statistics and a bias term."""
        statistics = (
            feature_batch["statistics"]
            .flatten()
            .to_numpy()
            .reshape(len(feature_batch), -1)
        )
        dense = np.column_stack(
            [
                np.clip((statistics - self.mean) / self.spread, -4, 4),
                np.ones(len(feature_batch)),
            ]
        )
        offsets = list_offsets(feature_batch["features"])
        width = dense.shape[1]
        insert_positions = np.repeat(offsets[1:], width)
        dense_indices = np.tile(
            self.hashed_features + np.arange(width), len(feature_batch)
        )
        return SparseRows(
            np.insert(
                feature_batch["features"].flatten().to_numpy(),
                insert_positions,
                dense_indices,
            ).astype(np.intp),
            np.insert(
                feature_batch["values"].flatten().to_numpy(),
                insert_positions,
                dense.ravel(),
            ),
            offsets + width * np.arange(len(offsets)),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on at most `training.max_rows` documents, using `labels` with `doc_id` and a `quality` of 0 or 1.

    `metadata` holds expressions over `docs` that are treated as categorical features, with null as its own category.
    Labels other than 0 or 1 and labels with no matching document are ignored. Multiple labels for an id are averaged,
    and documents are deduplicated by id. With no labels, the model scores every document 0.5.
    """
    spark = docs.sparkSession
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )

    def build_examples(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            feature_batch = _extract_features(batch, training.hashed_features)
            yield feature_batch.append_column("doc_id", batch["doc_id"]).append_column(
                "label", batch["label"]
            )

    with scratch.scope(spark):
        sampled_labels = bounded_sample(
            append_to_working_table(
                valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            ),
            training.max_rows,
        )
        sampled_docs = select_texts(docs, _metadata_hashes(metadata)).join(
            broadcast(sampled_labels), "doc_id"
        )
        schema = "features ARRAY<INT>, values ARRAY<FLOAT>, statistics ARRAY<DOUBLE>, doc_id BIGINT, label DOUBLE"
        examples = append_to_working_table(
            sampled_docs.mapInArrow(build_examples, schema).dropDuplicates(["doc_id"])
        )

        machine = FactorisationMachine.untrained(
            training.hashed_features + len(STATISTICS) + 1, training.rank
        )
        model = QualityModel(
            machine, training.hashed_features, *_compute_scaling_params(examples)
        )
        for epoch in range(training.epochs):
            model.machine = _train_epoch(examples, model, training, epoch)
    return model


def quality_score(
    docs: DataFrame, model: QualityModel, metadata: Sequence[Column] = ()
) -> Column:
    """Return a column over `docs` with the probability that each full text is high quality.

    Pass the same `metadata` as in training. Rows are scored independently, regardless of id. Null text is treated as empty.
    """
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf("double")
    def score(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        batches = slice_batches(
            [pa.record_batch({"text": texts, "metadata": metadata_hashes})]
        )
        scores = [
            local_model.machine.probabilities(
                local_model.rows(_extract_features(batch, local_model.hashed_features))
            )
            for batch in batches
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score(sanitize_text(col("text")), _metadata_hashes(metadata))


def _metadata_hashes(metadata: Sequence[Column]) -> Column:
    hashes = (
        xxhash64(lit(index), column.cast("string"))
        for index, column in enumerate(metadata)
    )
    return array(*hashes).cast("array<bigint>").alias("metadata")


def _extract_features(docs: pa.RecordBatch, hashed_features: int) -> pa.RecordBatch:
    """Extract each document's hashed `features`, their `values`, and the text statistics listed in `STATISTICS`."""
    words = split_words(docs["text"])
    hashes = hash_words(words)
    offsets = list_offsets(words)
    features, counts, bag_offsets = to_multisets(hashes % hashed_features, offsets)
    # Each document's word vector has unit L2 norm, and each metadata feature gets the same weight of 1.
    values = np.sqrt(
        counts / np.repeat(np.diff(offsets), np.diff(bag_offsets)), dtype=np.float32
    )
    metadata_offsets = list_offsets(docs["metadata"])
    insert_positions = np.repeat(bag_offsets[1:], np.diff(metadata_offsets))
    features = np.insert(
        features.astype(np.int32),
        insert_positions,
        docs["metadata"].flatten().to_numpy() % hashed_features,
    )
    return pa.record_batch(
        {
            "features": to_list_array(features, bag_offsets + metadata_offsets),
            "values": to_list_array(
                np.insert(values, insert_positions, 1), bag_offsets + metadata_offsets
            ),
            "statistics": matrix_to_list_array(
                _compute_statistics(docs["text"], words, hashes, counts, bag_offsets)
            ),
        }
    )


def _compute_statistics(
    texts: pa.Array,
    words: pa.ListArray,
    hashes: np.ndarray,
    counts: np.ndarray,
    bag_offsets: np.ndarray,
) -> np.ndarray:
    offsets = list_offsets(words)
    word_bytes, word_offsets = raw_bytes(words.flatten())
    word_count = np.diff(offsets)
    byte_count = np.diff(word_offsets[offsets])
    # Smooth the denominators so that very short texts do not produce extreme ratios.
    smoothed_word_count = word_count + 10
    smoothed_byte_count = byte_count + 50

    def compute_byte_ratio(target_bytes: bytes) -> np.ndarray:
        positions = np.flatnonzero(
            np.isin(np.arange(256), list(target_bytes))[word_bytes]
        )
        return (
            np.diff(np.searchsorted(positions, word_offsets[offsets]))
            / smoothed_byte_count
        )

    repeats_previous = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    repeats_previous[offsets] = False
    max_term_frequency = np.ones(len(word_count))
    max_term_frequency[word_count > 0] = np.maximum.reduceat(
        counts, bag_offsets[:-1][word_count > 0]
    )
    statistics = {
        "words": np.log1p(word_count),
        "word_length": np.log(smoothed_byte_count / smoothed_word_count),
        "line_length": np.log1p(
            word_count / (pc.count_substring(texts, "\n").to_numpy() + 1)
        ),
        "distinct_words": 1 - (word_count - np.diff(bag_offsets)) / smoothed_word_count,
        "commonest_word": (max_term_frequency - 1) / smoothed_word_count,
        "doubled_words": segment_sums(repeats_previous, offsets) / smoothed_word_count,
        "upper_case_words": segment_sums(
            np.asarray(pc.utf8_is_upper(words.flatten())), offsets
        )
        / smoothed_word_count,
        "sentence_ends": segment_sums(
            word_bytes[word_offsets[1:] - 1] == ord("."), offsets
        )
        / smoothed_word_count,
        "digits": compute_byte_ratio(b"0123456789"),
        "symbols": compute_byte_ratio(b"!#$%&*+/<=>@[\\]^_`{|}~"),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def _compute_scaling_params(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    agg_exprs = (
        array(*(zeroifnull(agg_fn(column)) for column in columns))
        for agg_fn in (avg, stddev_pop)
    )
    # Round away differences caused by summation order. The lower bound avoids dividing by zero for constant features.
    mean, stddev = np.round(examples.agg(*agg_exprs).first(), 4)
    return mean, np.maximum(stddev, 0.02)


def _train_epoch(
    examples: DataFrame, model: QualityModel, training: TrainingConfig, epoch: int
) -> FactorisationMachine:
    """Train one epoch. Per-task models are averaged by feature in a shuffle, so the driver collects only one model."""
    broadcast_model = share(examples.sparkSession, model)
    state_columns = [
        f"{prefix}_{row}"
        for prefix in ("parameter", "effort")
        for row in range(training.rank + 1)
    ]

    def train_partition(group: pa.Table) -> pa.Table:
        feature_batch = group.sort_by("doc_id").combine_chunks().to_batches()[0]
        rows = broadcast_model.value.rows(feature_batch)
        labels = feature_batch["label"].to_numpy()
        machine = copy.deepcopy(broadcast_model.value.machine)
        rng = np.random.default_rng(epoch)
        for _ in range(training.steps):
            batch_indices = rng.choice(
                len(labels), min(len(labels), training.batch_rows), replace=False
            )
            machine.learn(
                rows.take(batch_indices),
                labels[batch_indices],
                training.rate,
                training.decay,
            )
        feature_indices = np.arange(machine.effort.shape[1])
        return pa.table(
            [feature_indices, *machine.parameters, *machine.effort],
            ["feature", *state_columns],
        )

    examples_with_task = examples.withColumn(
        "task", pmod(xxhash64("doc_id"), training.tasks).cast("int")
    )
    groups = examples_with_task.repartitionById(training.tasks, "task").groupBy("task")
    task_models = groups.applyInArrow(
        train_partition,
        ", ".join(["feature BIGINT", *(f"{name} FLOAT" for name in state_columns)]),
    )
    averaged = (
        task_models.groupBy("feature")
        .agg(*(avg(name).cast("float").alias(name) for name in state_columns))
        .toArrow()
    )
    broadcast_model.destroy()
    if not averaged.num_rows:
        return FactorisationMachine(
            np.zeros_like(model.machine.parameters), model.machine.effort
        )
    state_matrix = np.stack([averaged[name].to_numpy() for name in state_columns]).take(
        np.argsort(averaged["feature"]), axis=1
    )
    return FactorisationMachine(*np.split(state_matrix, 2))

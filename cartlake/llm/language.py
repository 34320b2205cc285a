"""Language identification using prediction by partial matching (PPM): pick the language with the shortest encoding.

Each language has a tree of byte contexts up to a maximum order, counted over all its training texts. A byte is
encoded in the longest context in which it was observed, after an escape from each longer one. Escapes use method C
(PPMC), with exclusion of bytes ruled out by a longer context. Counts are not updated during scoring or pruned.

An n-gram is a context plus the next byte, packed into an integer with a leading 1 bit that marks its length.
Dropping an n-gram's last byte gives its context, and dropping its first byte gives its parent in the tree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_set,
    count,
    element_at,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.arrays import (
    Batches,
    lookup_sorted,
    matrix_to_list_array,
    raw_bytes,
    slice_batches,
    segment_sums,
)
from cartlake.llm.steps import (
    broadcast_sequentially,
    append_to_working_table,
    select_texts,
)

UNDETERMINED = "und"
ORDER = 3
BROADCAST_GRAMS = 2**21

# Left-pads contexts at the start of a text. This byte never occurs in UTF-8.
_PADDING = 0xFF
# Modulus (a prime above 2**16) and multiplier for hashing byte pairs to shards.
_SHARD_PRIME, _SHARD_MULTIPLIER = 65537, 40503


def count_contexts(labelled_df: DataFrame, order: int = ORDER) -> DataFrame:
    """Count byte n-grams per `lang` and return the model as a persisted table: `lang`, `order`, `gram`, `count`.

    Every byte is counted, and rows are not deduplicated. Rows with null or empty text, or a null language, are
    ignored. `order` is the maximum context length, from 2 to 6 bytes.
    """
    if not 2 <= order <= 6:
        raise ValueError("contexts are 2 to 6 bytes long")

    def count_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            for lang in pc.unique(batch["lang"]):
                ngrams, _ = _grams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                ngrams, counts = pc.value_counts(ngrams).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    texts_df = select_texts(labelled_df, col("lang").cast("string")).filter(
        isnotnull("lang")
    )
    max_order_df = texts_df.mapInArrow(
        count_ngrams, "lang STRING, gram BIGINT, count BIGINT"
    )
    max_order_df = max_order_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )

    def extract_suffix(context_length: int) -> Column:
        ngram = col("gram") % _marker(context_length) + _marker(context_length)
        return struct(lit(context_length).alias("order"), ngram.alias("gram"))

    suffixes_df = max_order_df.select(
        "lang", "count", inline(array(*map(extract_suffix, range(order + 1))))
    )
    return append_to_working_table(
        suffixes_df.groupBy("lang", "order", "gram").agg(F.sum("count").alias("count"))
    )


def identify_languages(
    docs_df: DataFrame, model_df: DataFrame, broadcast_grams: int = BROADCAST_GRAMS
) -> DataFrame:
    """Predict the language of each document.

    Returns `doc_id`, `lang_pred`, `score` and `bits`, a map from language to the code length of the full text.
    The score is the predicted language's posterior probability under a uniform prior. Ties go to the language that
    sorts first. Texts that are null or contain no letters get `und` with score 0, as do all texts if the model is
    empty. Rows are deduplicated on id (which may be null) and text.

    A model with more than `broadcast_grams` n-grams is sharded, with one pass per shard. The per-shard code lengths
    sum exactly to the total.
    """
    languages, order, model_size = model_df.agg(
        sort_array(collect_set("lang")), F.max("order"), count("*")
    ).first()
    num_shards = model_size // broadcast_grams + 1
    texts_df = select_texts(docs_df).withColumns(
        {"version": xxhash64("text"), "has_letter": col("text").rlike(r"\p{L}")}
    )

    def iter_shard_trees() -> Iterator[tuple[int, list[_ContextTree]]]:
        for shard in range(num_shards):
            ngrams = model_df.filter(
                (col("order") < 2)
                | (_context_shard(shiftright("gram", 8), num_shards) == shard)
            ).toArrow()
            yield shard, [
                _ContextTree(ngrams.filter(pc.field("lang") == lang))
                for lang in languages
            ]

    def score_shard(shard_broadcast: Broadcast) -> DataFrame:
        def score_batches(batches: Batches) -> Batches:
            shard, trees = shard_broadcast.value
            for batch in slice_batches(batches):
                ngrams, offsets = _grams(batch["text"], order or ORDER)
                encoded = pa.array(ngrams).dictionary_encode()
                ngrams = encoded.dictionary.to_numpy()
                indices = encoded.indices.to_numpy().astype(np.intp)
                in_shard = _context_shard(ngrams >> 8, num_shards) == shard
                ngram_bits = np.zeros(len(ngrams))
                bits = np.zeros((len(batch), len(trees)))
                for lang_idx, tree in enumerate(trees):
                    ngram_bits[in_shard] = tree.code_lengths(ngrams[in_shard], order)
                    bits[:, lang_idx] = segment_sums(ngram_bits[indices], offsets)
                yield batch.drop_columns("text").append_column(
                    "bits", matrix_to_list_array(bits)
                )

        return texts_df.mapInArrow(
            score_batches,
            "doc_id BIGINT, version BIGINT, has_letter BOOLEAN, bits ARRAY<DOUBLE>",
        )

    shard_scores_df = broadcast_sequentially(
        docs_df.sparkSession, iter_shard_trees(), score_shard
    )
    total_bits = array(
        *(num_shards * avg(col("bits")[lang_idx]) for lang_idx in range(len(languages)))
    )
    scored_df = shard_scores_df.groupBy("doc_id", "version", "has_letter").agg(
        total_bits.cast("array<double>").alias("bits")
    )

    lang_names = lit(languages).cast("array<string>")
    is_identifiable = col("has_letter") & lit(bool(languages))
    predicted_lang = element_at(
        lang_names, array_position("bits", col("shortest")).cast("int")
    )
    normaliser = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, col("shortest") - bits)
    )
    return scored_df.withColumn("shortest", array_min("bits")).select(
        "doc_id",
        when(is_identifiable, predicted_lang)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(is_identifiable, 1 / normaliser).otherwise(0.0).alias("score"),
        map_from_arrays(lang_names, "bits").alias("bits"),
    )


def _marker(order):
    return 1 << 8 * (order + 1)


def _context_shard(context, num_shards: int):
    """Hash a context to a shard by its last two bytes, which all its backoff contexts share except orders 0 and 1."""
    return context % 2**16 * _SHARD_MULTIPLIER % _SHARD_PRIME % num_shards


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with the preceding `order` bytes (no length marker). Return the n-grams and per-text offsets."""
    data, offsets = raw_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, strides=1) & (_marker(order) - 1)
    for position in range(order):
        pad_indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[pad_indices] |= int.from_bytes(
            bytes([_PADDING] * (order - position))
        ) * _marker(position)
    return ngrams, offsets


class _ContextTree:
    """The PPM model for one language, with n-gram and escape code lengths precomputed from its counts."""

    def __init__(self, ngram_counts: pa.Table):
        ngram_counts = ngram_counts.sort_by("gram")
        orders, self._grams, counts = (
            ngram_counts[name].to_numpy().astype(np.int64)
            for name in ("order", "gram", "count")
        )
        self._contexts, context_idx, distinct_counts = np.unique(
            self._grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + distinct_counts
        self._gram_bits = np.log2(totals[context_idx] / counts)

        # After an escape, the backoff context excludes bytes seen in this one. At order -1, all 256 bytes have count 1.
        parent_idx, _ = lookup_sorted(
            self._grams, self._grams % _marker(orders - 1) + _marker(orders - 1)
        )
        excluded = np.bincount(context_idx, np.where(orders > 0, counts[parent_idx], 1))
        backoff_totals = np.zeros(len(totals))
        backoff_totals[context_idx] = np.where(
            orders > 0, totals[context_idx[parent_idx]], 256
        )
        self._escape_bits = np.log2(totals / distinct_counts) + np.log2(
            (backoff_totals - excluded) / backoff_totals
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for context_length in range(order, -1, -1):
            suffixes = ngrams[pending] % _marker(context_length) + _marker(
                context_length
            )
            ngram_idx, is_seen = lookup_sorted(self._grams, suffixes)
            bits[pending[is_seen]] += self._gram_bits[ngram_idx[is_seen]]
            pending = pending[~is_seen]
            context_idx, needs_escape = lookup_sorted(
                self._contexts, suffixes[~is_seen] >> 8
            )
            bits[pending[needs_escape]] += self._escape_bits[context_idx[needs_escape]]
        bits[pending] += 8
        return bits

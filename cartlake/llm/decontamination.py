"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item inside a long document has near-zero Jaccard similarity, so plain MinHash misses it. Items are therefore
partitioned by shingle count, and documents are split into blocks matching each partition's upper size bound.
If a fraction t of an item's q shingles occurs anywhere in a document, then under each hash function the item's
MinHash matches that of a block of u shingles with probability at least t * q / (q + u), which exceeds t / 3. Pairs
with enough matches for that bound become candidates, and are verified against the full document's exact shingles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from cartlake.llm.arrays import (
    Batches,
    chunk_bounds,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    segment_sums,
)
from cartlake.llm.steps import (
    collect_in_blocks,
    broadcast_sequentially,
    select_texts,
    sanitize_text,
)
from cartlake.llm.words import (
    to_multisets,
    min_matching_hashes,
    extract_normalized_words,
    hash_shingles,
)

ITEM_BLOCK_BYTES = 2**24

_FILTER_BITS = 22


@dataclass(frozen=True)
class ContainmentConfig:
    """Leak detection settings. `miss` bounds the false negative probability for a leak exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 64
    miss: float = 1e-6

    def __post_init__(self):
        if not min_matching_hashes(self.hashes, self.threshold / 3, self.miss):
            raise ValueError("this threshold and chance of a miss need more hashes")

    def shingles_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return hash_shingles(extract_normalized_words(texts), self.shingle_words)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment`, the fraction of the item's distinct shingles in the document.

    `benchmark` has an integer `item_id` and a `text` column. Case, punctuation and whitespace are ignored. Documents
    and items that are null or shorter than a shingle never match, since so few words are not evidence of a leak.
    Null ids are preserved, and each id pair is reported once, with its highest containment.

    No text is shuffled. Items are indexed and broadcast in blocks of `block_bytes`, with one scan of `docs` per block.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text(col("text")).alias("text")
    )

    def search(index: Broadcast) -> DataFrame:
        def scan(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                yield from index.value.leaks(batch)

        return select_texts(docs).mapInArrow(
            scan, "doc_id BIGINT, item_id BIGINT, containment DOUBLE"
        )

    blocks = collect_in_blocks(
        items, "item_id", octet_length("text") + 12 * config.hashes, block_bytes
    )
    matches = broadcast_sequentially(
        docs.sparkSession, (_ItemIndex(block, config) for block in blocks), search
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop documents that contain a leak. Rows with the same id, including null, are kept or dropped together."""
    contaminated_ids = find_leaks(docs, benchmark, config).select("doc_id").distinct()
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


class _ItemIndex:
    """Index of a block of items: their shingles and sorted MinHash values per size partition and hash function."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self._rule = config
        self._ids = items["item_id"].combine_chunks()
        self._shingles, _, self._offsets = to_multisets(
            *config.shingles_of(items["text"].combine_chunks())
        )
        self._multipliers = (
            mix64(np.arange(1, config.hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )

        self._sizes = np.diff(self._offsets)
        upper_sizes = 1 << np.frexp(self._sizes - 1)[1].astype(np.int64)
        match_probs, inverse = np.unique(
            config.threshold * self._sizes / (self._sizes + upper_sizes),
            return_inverse=True,
        )
        self._needed = np.array(
            [
                min_matching_hashes(config.hashes, prob, config.miss)
                for prob in match_probs
            ]
        )[inverse]

        non_empty = np.flatnonzero(self._sizes).astype(np.int32)
        shingles32 = self._shingles.astype(np.uint32)
        minima = np.stack(
            [
                np.minimum.reduceat(shingles32 * factor, self._offsets[non_empty])
                for factor in self._multipliers
            ]
        )
        self._may_be_minimum = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_minimum[minima % 2**_FILTER_BITS] = True
        self._partitions = {}
        for upper_size in np.unique(upper_sizes[non_empty]):
            mask = upper_sizes[non_empty] == upper_size
            self._partitions[upper_size] = (
                np.sort(minima[:, mask]),
                non_empty[mask][np.argsort(minima[:, mask])],
            )

    def leaks(self, docs: pa.RecordBatch) -> Batches:
        """Yield the candidate document-item pairs whose exact containment meets the threshold."""
        shingles, offsets = self._rule.shingles_of(docs["text"])
        rows, items = self._candidates(shingles.astype(np.uint32), offsets)
        candidate_rows = np.unique(rows)
        lengths = np.diff(offsets)[candidate_rows]
        # Salt shingles with a hash of the row index so all candidate documents can share one sorted lookup array.
        doc_keys = np.sort(
            shingles[concat_ranges(offsets[candidate_rows], lengths)]
            + np.repeat(mix64(candidate_rows.view(np.uint64)), lengths)
        )
        for start, end in chunk_bounds(self._sizes[items], 2**20):
            row_idx = rows[start:end]
            item_idx = items[start:end]
            sizes = self._sizes[item_idx]
            item_keys = self._shingles[
                concat_ranges(self._offsets[item_idx], sizes)
            ] + np.repeat(mix64(row_idx.view(np.uint64)), sizes)
            containment = (
                segment_sums(
                    lookup_sorted(doc_keys, item_keys)[1], lengths_to_offsets(sizes)
                )
                / sizes
            )
            pairs = {
                "doc_id": docs["doc_id"].take(row_idx),
                "item_id": self._ids.take(item_idx),
                "containment": containment,
            }
            yield pa.record_batch(pairs).filter(containment >= self._rule.threshold)

    def _candidates(
        self, shingles32: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and item indices of pairs that match under enough hash functions, across all blocks."""
        matches = [np.empty(0, np.int64)]
        for block_size, (item_minima, items) in self._partitions.items():
            block_counts = -(-np.diff(offsets) // block_size)
            rows = np.repeat(np.arange(len(block_counts)), block_counts)
            starts = offsets[rows] + concat_ranges(0, block_counts) * block_size
            for multiplier, sorted_minima, item_idx in zip(
                self._multipliers, item_minima, items
            ):
                minima = np.minimum.reduceat(shingles32 * multiplier, starts)
                hits = np.flatnonzero(
                    self._may_be_minimum[minima & (2**_FILTER_BITS - 1)]
                )
                first = np.searchsorted(sorted_minima, minima[hits])
                counts = (
                    np.searchsorted(sorted_minima, minima[hits], side="right") - first
                )
                matches.append(
                    np.unique(
                        np.repeat(rows[hits], counts) << 32
                        | item_idx[concat_ranges(first, counts)]
                    )
                )
        pairs, match_counts = np.unique(np.concatenate(matches), return_counts=True)
        rows, items = np.divmod(pairs, 2**32)
        is_candidate = match_counts >= self._needed[items]
        return rows[is_candidate], items[is_candidate]

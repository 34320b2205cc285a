"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingle multisets.

1. Compute a BagMinHash signature for each text, and keep one representative per distinct multiset.
2. Assign texts to the same LSH bucket when their signatures match on an entire band.
3. Compare each text with the pivot (best-connected member) of each of its buckets. This resolves a group of
   duplicates in linear time.
4. In large buckets that still contain many clusters, such as pages built from one template, use shingle counts to
   prune members with too much unique text to match any other member.
5. Split buckets that still contain multiple clusters into tiles of bounded size. Use signatures to find members that
   could connect two clusters, and fetch and compare only their texts. A tile emits one edge per merge, not per pair.

Every edge is verified against both full multisets. Buckets are never truncated and need not fit in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    negative,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.arrays import (
    Batches,
    to_binary_array,
    chunk_bounds,
    list_offsets,
    matrix_to_list_array,
    mix64,
    parent_indices,
    raw_bytes,
    slice_batches,
)
from cartlake.llm.bag_minhash import compute_signatures
from cartlake.llm.steps import append_to_working_table, materialize_result, select_texts
from cartlake.llm.words import (
    multisets_to_sets,
    to_multisets,
    min_matching_hashes,
    hash_shingles,
    split_words,
)
from cartlake.operators.components import connected_components
from cartlake.operators.joins import null_safe_join, join_on_id

# Allowed false negative rate of the signature filter for a pair exactly at the threshold.
_SCREENING_MISS = 1e-7
# Minimum shingle count charged per text when sizing tiles, which bounds the number of texts in a tile.
_LEAST_LOAD = 256
_SHINGLES_AT_ONCE = 2048
# Tolerance, in shingles, so that rounding errors never prune a pair exactly at the threshold.
_ROUNDING_MARGIN = 1e-3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_slots) ** bands. With the defaults,
    this is 3e-6 at the threshold and 4e-13 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    tile_shingles: int = 2**18

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    def bags_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return to_multisets(
            *hash_shingles(
                split_words(pc.utf8_lower(texts)), self.shingle_words, keep_short=True
            )
        )


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, the lowest id in its connected component of near duplicates.

    Case and whitespace are ignored. A text shorter than a shingle counts as one shingle, and all texts without
    words, including nulls, are duplicates of each other. Duplicate rows are collapsed and null ids are dropped.
    An id with multiple texts can match through any of them and is assigned the lowest of their cluster ids.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _assign_clusters(
            select_texts(docs).filter(isnotnull("doc_id")), config
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all columns, for the lowest id in each cluster. All rows with a null id are kept."""
    canonical_ids = (
        find_duplicate_clusters(docs, config)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    canonical_docs = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    ranked = canonical_docs.withColumn(
        "copy",
        row_number().over(Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))),
    )
    return (
        ranked.filter("copy = 1").select("row.*").union(docs.filter(isnull("doc_id")))
    )


def _assign_clusters(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    signatures = append_to_working_table(_compute_signatures(texts, config))
    signature_aggs = (
        first(name).alias(name) for name in ("weight", "buckets", "sketch")
    )
    representatives = append_to_working_table(
        signatures.groupBy("bag").agg(F.min("doc_id").alias("node"), *signature_aggs)
    )

    node_buckets = representatives.select("node", explode("buckets").alias("bucket"))
    members = append_to_working_table(
        join_on_id(
            node_buckets,
            node_buckets.groupBy("bucket").count().filter("count > 1"),
            "bucket",
        )
    )
    nodes = append_to_working_table(
        members.groupBy("node").agg(F.sum("count").alias("neighbours"))
    )
    candidates = append_to_working_table(
        texts.toDF("node", "text").join(nodes, "node", "left_semi")
    )

    pivot_agg = F.min(struct(negative("neighbours"), "node"))["node"].alias("pivot")
    pivots = members.join(nodes, "node").groupBy("bucket").agg(pivot_agg)
    non_pivots = append_to_working_table(
        join_on_id(members, pivots, "bucket").filter("node != pivot")
    )
    pivot_edges = append_to_working_table(
        _verify_pairs(
            non_pivots.selectExpr("node AS a", "pivot AS b").distinct(),
            candidates,
            config,
        )
    )

    labelled_nodes = append_to_working_table(
        representatives.join(_propagate_labels(nodes, pivot_edges), "node")
    )
    unresolved = _find_unresolved_members(
        non_pivots.select("bucket", "node"), labelled_nodes, config
    )
    if not (large_bucket_members := unresolved.filter("rows > 1")).isEmpty():
        pruned = _find_unresolved_members(
            _prune_candidates(large_bucket_members, candidates, config),
            labelled_nodes,
            config,
        )
        unresolved = unresolved.filter("rows = 1").unionByName(pruned)
    tile_edges = append_to_working_table(
        _find_edges_in_tiles(
            append_to_working_table(_filter_by_signature(_tiles(unresolved), config)),
            candidates,
            config,
        )
    )
    components = connected_components(
        nodes.select("node"), pivot_edges.union(tile_edges)
    )

    bag_clusters = representatives.join(components, "node", "left").select(
        "bag", coalesce("component", "node").alias("class_id")
    )
    doc_clusters = null_safe_join(
        signatures.select("doc_id", "bag"), bag_clusters, ["bag"]
    )
    return doc_clusters.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's 128-bit multiset digest (`bag`), `weight`, LSH `buckets` and `sketch` (one byte per slot)."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            elements, counts, offsets = config.bags_of(batch["text"])
            signatures = compute_signatures(elements, counts, offsets, config.slots)
            slot_hashes = mix64(signatures + np.arange(config.slots, dtype=np.uint64))
            multisets = np.split(
                np.column_stack([elements.view(np.int64), counts]), offsets[1:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bag": [
                        xxhash.xxh3_128_digest(multiset.tobytes())
                        for multiset in multisets
                    ],
                    "weight": [multiset[:, 1].sum() for multiset in multisets],
                    "buckets": matrix_to_list_array(
                        slot_hashes.reshape(len(batch), config.bands, -1)
                        .sum(2)
                        .view(np.int64)
                    ),
                    "sketch": to_binary_array(
                        signatures.astype(np.uint8),
                        np.arange(len(offsets)) * config.slots,
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id BIGINT, bag BINARY, weight BIGINT, buckets ARRAY<BIGINT>, sketch BINARY",
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`a`, `b`) whose exact weighted Jaccard similarity meets the threshold."""

    def iter_multisets(column: pa.Array) -> zip:
        elements, counts, offsets = config.bags_of(column)
        return zip(np.split(elements, offsets[1:-1]), np.split(counts, offsets[1:-1]))

    def verify_batches(batches: Batches) -> Batches:
        for batch in slice_batches(slice_batches(batches, "text_a"), "text_b"):
            is_match = []
            for (elements_a, counts_a), (elements_b, counts_b) in zip(
                iter_multisets(batch["text_a"]), iter_multisets(batch["text_b"])
            ):
                _, indices_a, indices_b = np.intersect1d(
                    elements_a, elements_b, assume_unique=True, return_indices=True
                )
                overlap = np.minimum(counts_a[indices_a], counts_b[indices_b]).sum()
                union = counts_a.sum() + counts_b.sum() - overlap
                is_match.append(overlap / max(union, 1) >= config.threshold)
            yield batch.select(["a", "b"]).filter(np.array(is_match))

    # `b` may be the pivot of a huge group. Join it last, when its rows are wide enough for Spark to split the skewed partition.
    with_texts = join_on_id(
        join_on_id(pairs, texts.toDF("a", "text_a"), "a"),
        texts.toDF("b", "text_b"),
        "b",
    )
    return with_texts.mapInArrow(verify_batches, "a BIGINT, b BIGINT")


def _propagate_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Set each node's `label` to the lowest node id within three hops. Equal labels imply the same cluster."""
    adjacency = (
        nodes.selectExpr("node", "node AS other")
        .union(links)
        .union(links.select("b", "a"))
    )
    labels = adjacency.groupBy("node").agg(F.min("other").alias("label"))
    for _ in range(2):
        neighbour_labels = join_on_id(adjacency, labels.toDF("other", "label"), "other")
        labels = neighbour_labels.groupBy("node").agg(F.min("label").alias("label"))
    return labels


def _find_unresolved_members(
    members: DataFrame, labelled_nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return members of multi-label buckets, with the dominant label (`commonest`) and tile grid size (`rows`, `columns`)."""
    load = least(greatest("weight", lit(_LEAST_LOAD)), lit(config.tile_shingles))
    label_loads = (
        members.join(labelled_nodes, "node")
        .groupBy("bucket", "label")
        .agg(F.sum(load).alias("load"))
    )
    bucket_stats = label_loads.groupBy("bucket").agg(
        F.max(struct("load", "label"))["label"].alias("commonest"),
        ceil((F.sum("load") - F.max("load")) / config.tile_shingles).alias("rows"),
        ceil(F.sum("load") / config.tile_shingles).alias("columns"),
    )
    return append_to_working_table(
        join_on_id(members, bucket_stats.filter("rows > 0"), "bucket").join(
            labelled_nodes, "node"
        )
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `bucket` and `node` of members that may match a member with another label, with no false negatives.

    A text's shingles are either `shared` with another label or exclusive to its `own`. The similarity of x and y is
    at most shared(x) / (weight(x) + own(y)), so the `slack` of x is the largest own(y) that still allows a match.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            elements, offsets = multisets_to_sets(*config.bags_of(batch["text"]))
            parent_rows = batch.select(["node", "label"]).take(parent_indices(offsets))
            yield parent_rows.append_column(
                "element", pa.array(elements.view(np.int64))
            )

    member_texts = append_to_working_table(
        texts.join(members.select("node", "label").distinct(), "node").distinct()
    )
    shingles = member_texts.mapInArrow(
        explode_shingles, "node BIGINT, label BIGINT, element BIGINT"
    )
    shingle_flags = shingles.groupBy("element").agg(
        (F.min("label") != F.max("label")).alias("is_shared")
    )
    shared_shingles = join_on_id(
        shingles,
        append_to_working_table(shingle_flags.filter("is_shared")),
        "element",
        "left_semi",
    )
    member_bounds = append_to_working_table(
        members.join(
            shared_shingles.groupBy("node").agg(count("*").alias("shared")), "node"
        ).select(
            "bucket",
            "node",
            (col("label") != col("commonest")).alias("is_probe"),
            greatest(col("weight") - col("shared"), lit(0)).alias("own"),
            (col("shared") / config.threshold - col("weight") + _ROUNDING_MARGIN).alias(
                "slack"
            ),
        )
    )
    bucket_bounds = member_bounds.groupBy("bucket").agg(
        F.min("own").alias("least_own"),
        F.max(when(col("is_probe"), col("slack"))).alias("most_slack"),
    )
    candidates = join_on_id(member_bounds, bucket_bounds, "bucket").filter(
        "least_own <= slack AND (is_probe OR own <= most_slack)"
    )
    return candidates.select("bucket", "node").distinct()


def _tiles(searched: DataFrame) -> DataFrame:
    """Split each bucket into tiles so that any two members with different labels share a `tile` as probe and target.

    Members with the bucket's dominant label are never probes, which avoids pairing that duplicate group with itself.
    """

    def replicate_to_tiles(
        df: DataFrame, is_probe: bool, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            "bucket",
            pmod(xxhash64("node"), hash_axis).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
            struct(
                "node",
                "label",
                lit(is_probe).alias("is_probe"),
                "weight",
                "buckets",
                "sketch",
            ).alias("member"),
        )

    probes = replicate_to_tiles(
        searched.filter("label != commonest"), True, "rows", "columns"
    )
    tile_members = probes.unionByName(
        replicate_to_tiles(searched, False, "columns", "rows")
    )
    tiles = tile_members.groupBy(struct("bucket", "rows", "columns").alias("tile"))
    return tiles.agg(collect_list("member").alias("members"))


def _filter_by_signature(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the `tile`, `node`, `label` and `is_probe` of members whose signature allows a match with another label.

    Each pair is considered only in the first bucket it shares.
    """
    min_matches = min_matching_hashes(config.slots, config.threshold, _SCREENING_MISS)

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            labels, is_probe, weights = (
                np.asarray(members[name]) for name in ("label", "is_probe", "weight")
            )
            buckets = members["buckets"].flatten().to_numpy().reshape(-1, config.bands)
            sketches = raw_bytes(members["sketch"])[0].reshape(-1, config.slots)
            is_candidate = np.zeros(len(members), bool)
            for tile, (start, end) in zip(
                batch["tile"].to_pylist(), pairwise(list_offsets(batch["members"]))
            ):
                earlier_buckets = buckets[
                    :, : np.argmax(buckets[start] == tile["bucket"])
                ]
                targets = start + np.flatnonzero(~is_probe[start:end])
                for probe in start + np.flatnonzero(is_probe[start:end]):
                    max_similarity = np.minimum(
                        weights[targets] / weights[probe],
                        weights[probe] / weights[targets],
                    )
                    candidates = targets[
                        (labels[targets] != labels[probe])
                        & (max_similarity >= config.threshold)
                    ]
                    candidates = candidates[
                        (earlier_buckets[candidates] != earlier_buckets[probe]).all(
                            axis=1
                        )
                    ]
                    candidates = candidates[
                        (sketches[candidates] == sketches[probe]).sum(
                            axis=1, dtype=np.int16
                        )
                        >= min_matches
                    ]
                    is_candidate[candidates], is_candidate[probe] = (
                        True,
                        len(candidates) > 0,
                    )
            member_tiles = batch["tile"].take(pc.list_parent_indices(batch["members"]))
            yield members.select(["node", "label", "is_probe"]).append_column(
                "tile", member_tiles
            ).filter(is_candidate)

    tile_type = tiles.schema["tile"].dataType.simpleString()
    return tiles.mapInArrow(
        filter_batches, f"node BIGINT, label BIGINT, is_probe BOOLEAN, tile {tile_type}"
    )


def _find_edges_in_tiles(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect all labels that have matching texts within a tile."""

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_start, chunk_end in chunk_bounds(batch["size"].to_numpy(), 2**21):
                tiles = batch["members"][chunk_start:chunk_end]
                labels, is_probe, member_texts = tiles.flatten().flatten()
                labels = np.array(labels)
                is_probe = np.asarray(is_probe)
                elements, offsets = multisets_to_sets(*config.bags_of(member_texts))
                edges = []
                for start, end in pairwise(list_offsets(tiles)):
                    probes = np.flatnonzero(is_probe[start:end])
                    sizes = np.diff(offsets[start : end + 1])
                    overlaps = _count_overlaps(
                        elements[offsets[start] : offsets[end]], sizes, probes
                    )
                    is_match = (
                        overlaps / np.maximum(sizes[probes, None] + sizes - overlaps, 1)
                        >= config.threshold
                    )
                    edges += _merge_labels(labels[start:end], probes, is_match)
                yield pa.record_batch(
                    list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
                )

    deduplicated = candidates.groupBy("node", "tile", "label").agg(
        F.max("is_probe").alias("is_probe")
    )
    members = collect_list(struct("label", "is_probe", "text")).alias("members")
    size = F.sum(octet_length("text")).alias("size")
    tiles = (
        deduplicated.join(texts, "node")
        .repartition("tile")
        .groupBy("tile")
        .agg(members, size)
    )
    return tiles.mapInArrow(find_edges, "a BIGINT, b BIGINT").distinct()


def _count_overlaps(
    elements: np.ndarray, sizes: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the elements each probe shares with each set by multiplying incidence matrices."""
    order = np.argsort(elements)
    equals_next = np.diff(elements[order]) == 0
    is_repeat = np.append(False, equals_next)
    is_shared = np.append(False, equals_next) | np.append(equals_next, False)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared])
    overlaps = np.zeros((len(probes), len(sizes)))
    for start, end in chunk_bounds(~is_repeat[is_shared], _SHINGLES_AT_ONCE):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += incidence[probes] @ incidence.T
    return overlaps


def _merge_labels(
    labels: np.ndarray, probes: np.ndarray, is_match: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that form a spanning forest of the matches, updating `labels` in place as they merge."""
    for probe, match_mask in zip(probes, is_match):
        for other_label in set(labels[match_mask].tolist()) - {labels[probe]}:
            yield labels[probe], other_label
            labels[labels == other_label] = labels[probe]

import random

import numpy as np
import pytest

from cartlake.llm import near_duplicates, queries
from cartlake.llm.arrays import mix64, lengths_to_offsets
from cartlake.llm.bag_minhash import compute_signatures
from cartlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    generate_unique_text,
    load_texts_by_id,
)
from tests.support import values


def sign(*bags, slots):
    elements = mix64(
        np.array([element + 1 for bag in bags for element in bag], np.uint64)
    )
    weights = np.array([weight for bag in bags for weight in bag.values()], np.int64)
    return compute_signatures(
        elements, weights, lengths_to_offsets([len(bag) for bag in bags]), slots
    )


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ({0: 1, 1: 1, 2: 1}, {1: 1, 2: 1, 3: 1}),
        ({0: 5}, {0: 7}),
        ({0: 3, 1: 40, 2: 1}, {0: 11, 1: 33}),
        ({0: 700_000_001, 1: 5}, {0: 900_000_000}),
        (dict.fromkeys(range(3000), 2), dict.fromkeys(range(500, 3000), 3)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(ours, theirs):
    overlap = sum(
        min(weight, theirs.get(element, 0)) for element, weight in ours.items()
    )
    expected = overlap / (sum(ours.values()) + sum(theirs.values()) - overlap)
    signature_a, signature_b = sign(ours, theirs, slots=8192)
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.02)


def test_signatures_are_independent_of_batching():
    bags = [{0: 1}, {}, dict.fromkeys(range(40_000), 1), {0: 9, 5: 2}]
    assert np.array_equal(
        sign(*bags, slots=64), np.vstack([sign(bag, slots=64) for bag in bags])
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    clusters = dict(
        values(queries.near_duplicate_classes(spark, sample_dir), "doc_id", "class_id")
    )
    assert clusters == brute_force.duplicate_classes(load_texts_by_id(sample_dir))
    assert len(set(clusters.values())) < len(clusters)


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_duplicates_in_oversized_buckets(spark):
    rng = random.Random(1)
    prefix = generate_unique_text("common", 100)
    # These texts share most LSH buckets, but only pairs with near-identical suffixes meet the threshold.
    texts = [prefix + generate_unique_text(i // 2, 16) + [str(i)] for i in range(60)]
    texts += [prefix + generate_unique_text(f"alone {i}", 16) for i in range(20)]
    # Randomly edited variants of one text; only some pairs meet the threshold.
    for i in range(150):
        texts.append(generate_unique_text("cloud", 100))
        for position in rng.sample(range(100), rng.choice([2, 2, 3])):
            texts[-1][position] = f"edit{i}"
    chain_words = generate_unique_text("chain", 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [["la"] * 50, ["la"] * 58, ["la"] * 300] + [
        generate_unique_text("copy", 30)
    ] * 60
    # Boundary cases: similarity of exactly 0.8, and just below.
    texts += [
        generate_unique_text("edge", 12),
        generate_unique_text("edge", 14),
        generate_unique_text("below", 83),
        generate_unique_text("below", 104),
    ]
    texts = dict(zip(rng.sample(range(-100, 2**62), len(texts)), map(" ".join, texts)))
    clusters_df = find_duplicate_clusters(
        documents(spark, texts.items()), SimilarityConfig(tile_shingles=4096)
    )
    assert dict(values(clusters_df)) == brute_force.duplicate_classes(texts)


def test_pages_sharing_a_template_skip_pairwise_comparison(spark, monkeypatch):
    template = generate_unique_text("template", 100)
    texts = [template + generate_unique_text(i, 20) for i in range(400)]
    texts += [page + ["again"] for page in texts[:3]]
    texts, tiled_row_counts, original_tiles = (
        dict(enumerate(map(" ".join, texts))),
        [],
        near_duplicates._tiles,
    )

    def tiles_spy(df):
        tiled_row_counts.append(df.count())
        return original_tiles(df)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    clusters_df = find_duplicate_clusters(
        documents(spark, texts.items()), SimilarityConfig(tile_shingles=4096)
    )
    assert dict(values(clusters_df)) == {doc_id: doc_id % 400 for doc_id in texts}
    assert tiled_row_counts == [0]


def test_pruning_oversized_buckets_preserves_matches_at_threshold(spark):
    rng = random.Random(2)
    template = generate_unique_text("template", 104)
    # The template alone has 100 shingles, so appending 25 words gives a similarity to it of exactly 0.8.
    texts = [template] + [
        template + generate_unique_text(f"page {i}", 18 + i % 12) for i in range(48)
    ]
    texts += [
        template[start:] + generate_unique_text(f"cut {start}", rng.randrange(15))
        for start in range(0, 40, 2)
    ]
    texts += [template + ["la"] * length for length in (40, 75, 200)]
    for i in range(12):
        page = template + generate_unique_text(f"twins {i}", 75 + i % 2)
        texts += [page[:144], page]
    texts = dict(zip(rng.sample(range(2**40), len(texts)), map(" ".join, texts)))
    rows = [*texts.items(), *list(texts.items())[::7]]
    # A tile fits only one text, so any bucket with two probing members counts as oversized.
    clusters_df = find_duplicate_clusters(
        documents(spark, rows), SimilarityConfig(tile_shingles=256)
    )
    assert dict(values(clusters_df)) == brute_force.duplicate_classes(texts)


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "two other words"),
    ]
    rows += [
        (7, LONG_TEXT),
        (7, LONG_TEXT),
        (8, LONG_TEXT + " more"),
        (9, LONG_TEXT[: len(LONG_TEXT) // 2]),
    ]
    rows += [
        (None, "Two words"),
        (None, "Two words"),
        (10, "only here"),
        (10, "two other words"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, None, 1, 4, 6, 7, 9)
    ]

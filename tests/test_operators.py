import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlake.operators.baskets import (
    build_distinct_baskets,
    count_frequent_pairs,
    count_partners,
)
from cartlake.operators.components import connected_components
from cartlake.operators.itemsets import find_frequent_itemsets
from cartlake.operators.joins import null_safe_join, join_on_id
from cartlake.operators.ordered import scan_in_order
from cartlake.operators.pagerank import basket_pagerank
from cartlake.operators.picking import latest_per_key, top_per_group
from cartlake.operators.sessions import with_session_start
from tests import brute_force
from tests.support import make_timestamp, get_final_plan, make_df, settings, values

SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return build_distinct_baskets(
        make_df(spark, "basket BIGINT, item BIGINT", rows), "basket", "item"
    )


def generate_random_baskets(seed):
    """Generate small baskets sharing a popular item, large overlapping baskets, and duplicates of both."""
    rng = random.Random(seed)
    small = [[0, *rng.choices(range(60), k=rng.randint(0, 3))] for _ in range(80)]
    large = [rng.sample(range(80), rng.randint(6, 40)) for _ in range(7)]
    return small + large + small[:10] + large[:2] + [large[0], [999]]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "join",
    [lambda a, b: join_on_id(a, b, "key"), lambda a, b: null_safe_join(a, b, ["key"])],
)
def test_skew_join_splits_hot_key_between_two_aggregations(spark, join):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 1, id) AS key", "id AS value"
    )
    joined_df = join(
        skewed_df, skewed_df.groupBy("key").agg(F.min("value").alias("least"))
    )
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.sum(col("value") - col("least")))
        )


def test_null_keys_match_only_in_null_safe_join(spark):
    keys_df = make_df(spark, "key BIGINT", [(None,), (0,), (-(2**63),)])
    assert values(join_on_id(keys_df, keys_df, "key")) == [(-(2**63),), (0,)]
    assert values(null_safe_join(keys_df, keys_df, ["key"])) == [
        (None,),
        (-(2**63),),
        (0,),
    ]


def test_latest_per_key_returns_entire_latest_row(spark):
    rows = [(1, 2, None), (1, 1, "old"), (1, None, "x"), (2, None, "y")]
    versions_df = make_df(spark, "key INT, version INT, note STRING", rows)
    latest_df = latest_per_key(
        versions_df, ["key"], ["version"], F.count("*").alias("versions")
    )
    assert values(latest_df) == [(1, 2, None, 3), (2, None, "y", 1)]


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(0, 1000, numPartitions=4).selectExpr("id < 900 AS hot", "id"),
        ["hot"],
        ["id"],
        2,
    )
    assert values(top_df) == [
        (False, 900, 1),
        (False, 901, 2),
        (True, 0, 1),
        (True, 1, 2),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("grouped", [True, False])
def test_ordered_scan_across_partitions_matches_sequential_scan(spark, grouped):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "z"] if grouped else ["all"]
    # The long run of nulls forces values to propagate across entire partitions.
    rows = [
        (rng.choice(keys), step, None if 200 < step < 700 else rng.randint(-9, 9))
        for step in range(900)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        _, steps, amounts = zip(*group)
        for index, step in enumerate(steps):
            before, after = (
                [x for x in frame if x is not None]
                for frame in (amounts[:index], amounts[index + 1 :])
            )
            nearest = (before[-1] if before else None, after[0] if after else None)
            expected.append(
                (step, index + 1, sum(before) + (amounts[index] or 0), *nearest)
            )

    scanned_df = scan_in_order(
        make_df(spark, "key STRING, step INT, amount INT", rows),
        ["key"] if grouped else [],
        ["step"],
        sums={"number": lit(1), "so_far": "amount"},
        previous={"before": "amount"},
        following={"after": "amount"},
    )
    assert values(scanned_df, "step", "number", "so_far", "before", "after") == sorted(
        expected
    )
    partition_sizes = [
        spark.read.parquet(file).count() for file in scanned_df.inputFiles()
    ]
    assert max(partition_sizes) < len(rows) / 5


def test_session_continues_when_gap_equals_timeout(spark):
    times = [
        make_timestamp(minutes=1),
        make_timestamp(minutes=31),
        make_timestamp(minutes=61, microseconds=1),
        make_timestamp(minutes=89),
        make_timestamp(minutes=119),
    ]
    events_df = make_df(
        spark,
        "visitor INT, time TIMESTAMP",
        [(1, time) for time in times] + [(2, make_timestamp(minutes=45))],
    )
    starts = [
        start
        for *_, start in values(with_session_start(events_df, "visitor", "time", 1800))
    ]
    assert starts == [times[0]] * 2 + [times[2]] * 3 + [make_timestamp(minutes=45)]


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    nodes = [*range(-5, 1500), 2**62]
    edges = [
        *pairwise(range(600)),
        *((700, leaf) for leaf in range(650, 1100)),
        (-5, 2**62),
        (-1, -1),
        (3, 2),
    ]
    edges += [
        (rng.randrange(1100, 1500), rng.randrange(1100, 1500)) for _ in range(220)
    ]
    components_df = connected_components(
        make_df(spark, "node BIGINT", [(node,) for node in nodes]),
        make_df(spark, "a BIGINT, b BIGINT", edges),
    )
    assert values(components_df) == brute_force.find_connected_components(nodes, edges)


def test_connected_components_when_edges_exceed_task_memory_limit(spark):
    nodes = range(60)
    edges = [*pairwise(range(40)), (50, 51)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        components_df = connected_components(
            spark.range(60).toDF("node"),
            make_df(spark, "a INT, b INT", edges),
            edges_in_memory=16,
        )
    assert values(components_df) == brute_force.find_connected_components(nodes, edges)


@pytest.mark.parametrize(
    ("minimum", "tile"), [(1, 4), (2, 4), (3, 4), (5, 7), (3, 512)]
)
def test_pair_counts_are_exact_for_any_min_support_and_tile_size(spark, minimum, tile):
    baskets = generate_random_baskets(minimum)
    expected = [
        (*pair, count)
        for pair, count in brute_force.count_item_pairs(baskets).items()
        if count >= minimum
    ]
    assert values(
        count_frequent_pairs(make_baskets_df(spark, baskets), minimum, tile)
    ) == sorted(expected)


@pytest.mark.parametrize("tile", [4, 512])
def test_partner_counts_are_exact_for_any_tile_size(spark, tile):
    baskets = generate_random_baskets(9)
    expected = Counter(
        item for pair in brute_force.count_item_pairs(baskets) for item in pair
    )
    assert values(count_partners(make_baskets_df(spark, baskets), tile)) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("minimum", [2, 6])
def test_frequent_itemsets_match_brute_force(spark, minimum):
    rng = random.Random(minimum)
    baskets = [sorted(rng.sample(range(9), rng.randint(1, 6))) for _ in range(50)] + [
        [1, 2, 3, 4, 5]
    ] * 6
    support = Counter(
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in combinations(basket, size)
    )
    expected = [
        (list(subset), count)
        for subset, count in sorted(support.items())
        if count >= minimum
    ]
    assert (
        values(find_frequent_itemsets(make_baskets_df(spark, baskets), minimum))
        == expected
    )


def test_frequent_itemsets_handle_basket_with_1000_frequent_items(spark):
    baskets = [range(1000), *([item] for item in range(1000)), [7, 8, 999]]
    itemsets_df = find_frequent_itemsets(make_baskets_df(spark, baskets), 2).filter(
        "size(items) > 1"
    )
    assert values(itemsets_df) == [
        ([7, 8], 2),
        ([7, 8, 999], 2),
        ([7, 999], 2),
        ([8, 999], 2),
    ]


def test_oversized_basket_avoids_pair_explosion(spark):
    """Enumerating the basket's twenty billion pairs would not finish within this test's runtime."""
    size = 200_000
    small_df = make_df(
        spark, "basket BIGINT, item BIGINT", [(1, 1), (1, 2), (2, 1), (2, 2), (2, -1)]
    )
    baskets_df = build_distinct_baskets(
        small_df.union(spark.range(size).selectExpr("0", "id")), "basket", "item"
    )
    assert values(count_frequent_pairs(baskets_df, 3)) == [(1, 2, 3)]
    assert values(count_partners(baskets_df).groupBy("partners").count()) == [
        (2, 1),
        (size - 1, size - 2),
        (size, 2),
    ]


@pytest.mark.parametrize(
    "baskets",
    [
        generate_random_baskets(11),
        [*pairwise(range(12)), *((100, leaf) for leaf in range(101, 140))],
        [[1, 2]],
        [[1], [2]],
    ],
    ids=["mixed", "chain and star", "one pair", "no pairs"],
)
def test_pagerank_matches_exact_solution_within_tolerance(spark, baskets):
    expected = brute_force.compute_centrality(baskets)
    actual = values(basket_pagerank(make_baskets_df(spark, baskets)))
    assert [(item, strength) for item, strength, _ in actual] == [
        (item, row[1]) for item, row in expected.items()
    ]
    assert [score for *_, score in actual] == pytest.approx(
        [row[2] for row in expected.values()], rel=1e-3
    )

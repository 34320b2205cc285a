"""Exact co-occurrence counts over baskets of any size.

A basket table has `basket_id`, `items` (sorted and distinct) and `copies`, the number of baskets with
exactly those items. Three techniques avoid quadratic work on skewed data:

- Identical baskets are deduplicated and weighted by their count.
- A small basket, with at most `tile_size` items, produces a bounded number of pairs per item.
- An item's largest baskets are handled by lookup instead of pair enumeration. The remainder of each large
  basket is split into tiles, which are distributed across the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
)

from cartlake.operators.joins import join_on_id
from cartlake.operators.picking import top_per_group
from cartlake.session import get_shuffle_partitions
from cartlake.sources.scratch import materialize

TILE_SIZE = 512
# Excluding fewer baskets than the minimum support allows is still exact, and keeps each item's exclusion list short.
_MAX_EXCLUDED_BASKETS = 100


def build_distinct_baskets(
    line_items_df: DataFrame, basket_col: str, item_col: str
) -> DataFrame:
    """Build a basket table from line items. A basket must fit in one row, as a cart does in its source document."""
    baskets_df = line_items_df.groupBy(basket_col).agg(
        sort_array(collect_set(item_col)).alias("items")
    )
    return baskets_df.groupBy("items").agg(
        F.min(basket_col).alias("basket_id"), count("*").alias("copies")
    )


def explode_baskets(baskets_df: DataFrame) -> DataFrame:
    """Return one row per basket and `item`, with the basket's `size` and `copies`."""
    with_size_df = baskets_df.withColumn("size", array_size("items"))
    return with_size_df.select(
        "basket_id", "size", "copies", explode("items").alias("item")
    )


def compute_item_totals(baskets_df: DataFrame) -> DataFrame:
    """Return each item's basket count (`baskets`) and total co-occurrences with other items (`strength`)."""
    strength = F.sum(col("copies") * (col("size") - 1))
    return (
        explode_baskets(baskets_df)
        .groupBy("item")
        .agg(F.sum("copies").alias("baskets"), strength.alias("strength"))
    )


def count_frequent_pairs(
    baskets_df: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs `item < partner` whose co-occurrence count (`together`) is at least `min_support`.

    Uses prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Up to `min_support - 1`
    of each item's largest baskets are excluded from candidate generation. A frequent pair must share a basket
    that is excluded for neither item, so it is generated from that basket and its count is completed by lookup.
    """
    small_df, large_df = _split_by_size(baskets_df, tile_size)
    if large_df.isEmpty():
        return _count_pairs(_explode_ascending_pairs(small_df)).filter(
            col("together") >= min_support
        )

    memberships_df = explode_baskets(large_df)
    cumulative_copies = F.sum("copies").over(Window.partitionBy("item").orderBy("rank"))
    excluded_df = materialize(
        _get_largest_baskets(
            memberships_df, min(min_support - 1, _MAX_EXCLUDED_BASKETS)
        )
        .withColumn("copies_so_far", cumulative_copies)
        .filter(col("copies_so_far") < min_support)
        .select("item", "basket_id", "copies")
    )
    remaining_df = _remove_memberships(memberships_df, excluded_df)
    partial_counts_df = materialize(
        _count_pairs(
            _explode_ascending_pairs(small_df).union(
                _explode_tile_pairs(_tiles(remaining_df, remaining_df, tile_size))
            )
        )
    )

    def find_excluded_cooccurrences(excluded_col: str, other_col: str) -> DataFrame:
        candidates_df = join_on_id(
            partial_counts_df.drop("together"),
            excluded_df.withColumnRenamed("item", excluded_col),
            excluded_col,
        )
        return candidates_df.join(
            memberships_df.withColumnRenamed("item", other_col),
            ["basket_id", other_col],
            "left_semi",
        )

    uncounted_df = (
        find_excluded_cooccurrences("item", "partner")
        .unionByName(find_excluded_cooccurrences("partner", "item"))
        .distinct()
    )
    total_counts_df = _count_pairs(
        partial_counts_df.withColumnRenamed("together", "copies").unionByName(
            uncounted_df.drop("basket_id")
        )
    )
    return total_counts_df.filter(col("together") >= min_support)


def count_partners(baskets_df: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count each item's distinct co-occurring items (`partners`), omitting items that have none.

    Partners in an item's largest basket are counted from its size; only partners outside it are enumerated.
    """
    small_df, large_df = _split_by_size(baskets_df, tile_size)
    distinct_pairs_df = (
        _explode_ascending_pairs(small_df).select("item", "partner").distinct()
    )
    symmetric_pairs_df = distinct_pairs_df.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)"
    )
    if large_df.isEmpty():
        return symmetric_pairs_df.groupBy("item").agg(count("*").alias("partners"))

    memberships_df = explode_baskets(large_df)
    largest_df = materialize(
        _get_largest_baskets(memberships_df, 1).select("item", "basket_id", "size")
    )
    other_large_pairs_df = _explode_tile_pairs(
        _tiles(_remove_memberships(memberships_df, largest_df), large_df, tile_size)
    ).select("item", "partner")
    outside_largest_df = join_on_id(
        symmetric_pairs_df.unionByName(other_large_pairs_df).distinct(),
        largest_df,
        "item",
        "left",
    ).join(
        memberships_df.withColumnRenamed("item", "partner"),
        ["basket_id", "partner"],
        "left_anti",
    )
    partial_counts_df = outside_largest_df.select(
        "item", lit(1).alias("partners")
    ).union(largest_df.select("item", col("size") - 1))
    return partial_counts_df.groupBy("item").agg(F.sum("partners").alias("partners"))


def _split_by_size(
    baskets_df: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split baskets into small (at most `tile_size` items) and large."""
    is_small = array_size("items") <= tile_size
    return baskets_df.filter(is_small), baskets_df.filter(~is_small)


def _get_largest_baskets(memberships_df: DataFrame, limit: int) -> DataFrame:
    return top_per_group(memberships_df, ["item"], [desc("size"), "basket_id"], limit)


def _remove_memberships(memberships_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    remaining_df = memberships_df.join(excluded_df, ["basket_id", "item"], "left_anti")
    return remaining_df.groupBy("basket_id", "copies").agg(
        sort_array(collect_list("item")).alias("items")
    )


def _tiles(items_df: DataFrame, partners_df: DataFrame, tile_size: int) -> DataFrame:
    """Pair each block of a basket's items with each block of its partners, and repartition the tiles evenly."""
    block = explode(
        expr(
            f"transform(sequence(1, size(items), {tile_size}), start -> slice(items, start, {tile_size}))"
        )
    )
    tiles_df = items_df.select("basket_id", "copies", block.alias("items")).join(
        partners_df.select("basket_id", block.alias("partners")), "basket_id"
    )
    # Tiles are small but expensive to process, so the partition count must not be derived from data size.
    num_partitions = get_shuffle_partitions(items_df.sparkSession)
    return tiles_df.repartition(
        num_partitions, "basket_id", get("items", 0), get("partners", 0)
    ).drop("basket_id")


def _explode_ascending_pairs(baskets_df: DataFrame) -> DataFrame:
    exploded_df = baskets_df.select(
        "copies", "items", posexplode("items").alias("place", "item")
    )
    return exploded_df.selectExpr(
        "copies", "item", "explode(slice(items, place + 2, size(items))) AS partner"
    )


def _explode_tile_pairs(tiles_df: DataFrame) -> DataFrame:
    exploded_df = tiles_df.select("copies", "partners", explode("items").alias("item"))
    return exploded_df.select("copies", "item", explode("partners").alias("partner"))


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    ascending_pairs_df = pairs_df.filter(col("item") < col("partner"))
    return ascending_pairs_df.groupBy("item", "partner").agg(
        F.sum("copies").alias("together")
    )

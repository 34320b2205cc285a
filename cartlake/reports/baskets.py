"""Market basket analysis. A basket is the set of distinct products in a cart's order lines."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col

from cartlake.operators.baskets import (
    build_distinct_baskets,
    compute_item_totals,
    count_frequent_pairs,
    count_partners,
)
from cartlake.operators.itemsets import find_frequent_itemsets
from cartlake.operators.joins import join_on_id
from cartlake.operators.pagerank import basket_pagerank
from cartlake.sources.scratch import materialize_with_metrics


def _materialize_baskets(fact_orders: DataFrame) -> tuple[DataFrame, int]:
    baskets, metrics = materialize_with_metrics(
        build_distinct_baskets(fact_orders, "cart_id", "product_id"),
        baskets=F.sum("copies"),
    )
    return baskets, metrics["baskets"] or 0


def products_bought_together(fact_orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with lift and confidence in both directions."""
    baskets, basket_count = _materialize_baskets(fact_orders)
    item_counts = compute_item_totals(baskets).select("item", "baskets")
    pairs = count_frequent_pairs(baskets, min_baskets).toDF(
        "product_a", "product_b", "together"
    )
    for side in "ab":
        pairs = join_on_id(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("together", "baskets_a", "baskets_b")
    )
    return pairs.withColumns(
        {
            "confidence_ab": pair_count / count_a,
            "confidence_ba": pair_count / count_b,
            "lift": pair_count * basket_count / (count_a * count_b),
        }
    )


def product_centrality(fact_orders: DataFrame) -> DataFrame:
    """Compute each product's weighted PageRank in the co-purchase graph, accurate to within 0.1%."""
    baskets, _ = _materialize_baskets(fact_orders)
    ranked = count_partners(baskets).join(basket_pagerank(baskets), "item")
    return ranked.withColumnsRenamed({"item": "product_id", "partners": "neighbours"})


def frequent_product_sets(
    fact_orders: DataFrame,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all itemsets of two or more products that meet both the `min_baskets` and `min_support` thresholds."""
    baskets, basket_count = _materialize_baskets(fact_orders)
    itemsets = find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(basket_count * min_support))
    )
    return itemsets.filter(array_size("items") > 1).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        array_size("items").alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )

"""Product recommendations based on category affinity and association rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    negative,
    sequence,
    when,
)

from cartlake.operators.baskets import (
    build_distinct_baskets,
    compute_item_totals,
    count_frequent_pairs,
)
from cartlake.operators.joins import null_safe_join, join_on_id
from cartlake.operators.ordered import scan_in_order
from cartlake.operators.picking import top_per_group
from cartlake.session import run_concurrently, get_shuffle_partitions
from cartlake.sources.scratch import materialize

# Smoothing prior: pseudo-purchases added per user, distributed by global product popularity.
PRIOR_PURCHASES = 5
# Minimum support: the number of baskets two products must share to form an association rule.
RULE_BASKETS = 5

# Products are ranked by buyer count, with one ranking per category and one global ranking.
_RANKING_KEY = ["whole_shop", "category"]
_POSITIONS_PER_CHUNK = 1024
_PURCHASE_KEY = ["user_id", "product_id"]


def product_recommendations(fact_orders: DataFrame, count: int = 10) -> DataFrame:
    """Recommend new products to every user and flag those in their latest cart as a `hit`.

    For users with multiple carts, the latest cart is held out so that hits are measured on unseen data.
    """
    latest_cart = when(F.min("cart_id") < F.max("cart_id"), F.max("cart_id")).alias(
        "latest_cart"
    )
    sales = materialize(
        join_on_id(
            fact_orders, fact_orders.groupBy("user_id").agg(latest_cart), "user_id"
        ).select(
            "cart_id",
            *_PURCHASE_KEY,
            "category",
            col("cart_id").eqNullSafe(col("latest_cart")).alias("held_out")
        )
    )
    hits = (
        sales.filter("held_out")
        .select(*_PURCHASE_KEY, lit(True).alias("hit"))
        .distinct()
    )
    flagged = (
        recommend(sales.filter("NOT held_out"), count)
        .join(hits, _PURCHASE_KEY, "left")
        .fillna({"hit": False})
    )
    return flagged.select("user_id", "rank", "product_id", "score", "hit")


def recommend(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products that each user has not yet purchased.

    Each purchase distributes one unit of affinity across its category's products, weighted by popularity. Association
    rules also score co-purchased products by confidence. A product's score is the greater of its affinity and its
    highest rule confidence. Pruning is exact: it only skips candidates that cannot reach a user's top `count`.
    """
    purchases, rules = run_concurrently(
        sales.sparkSession,
        lambda: materialize(sales.select(*_PURCHASE_KEY, "category").distinct()),
        lambda: materialize(_mine_association_rules(sales)),
    )

    # Union in purchased products with a null score, which marks them for exclusion.
    candidates = (
        _score_by_category_affinity(purchases, count)
        .unionByName(_score_by_rules(purchases, rules, count))
        .unionByName(purchases.select(*_PURCHASE_KEY), allowMissingColumns=True)
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter("NOT is_owned")
        .drop("is_owned")
    )
    return top_per_group(candidates, ["user_id"], [desc("score"), "product_id"], count)


def _mine_association_rules(sales: DataFrame) -> DataFrame:
    """Return `item` -> `product_id` rules with their confidence (`share`) and global position (`place`)."""
    baskets = materialize(build_distinct_baskets(sales, "cart_id", "product_id"))
    directed_pairs = count_frequent_pairs(baskets, RULE_BASKETS).selectExpr(
        "together", "stack(2, item, partner, partner, item) AS (item, product_id)"
    )
    rules = join_on_id(directed_pairs, compute_item_totals(baskets), "item").selectExpr(
        "item", "product_id", "together / strength AS share", "-together AS descending"
    )
    return scan_in_order(
        rules, [], ["item", "descending", "product_id"], sums={"place": lit(1)}
    )


def _score_by_rules(purchases: DataFrame, rules: DataFrame, count: int) -> DataFrame:
    """Score candidates from each purchase's top `count` rules, plus one rule per other purchase by that user."""
    rule_bounds = (
        rules.groupBy("item")
        .agg(F.min("place"), F.max("place"))
        .toDF("product_id", "top", "end")
    )
    ranges = join_on_id(
        join_on_id(purchases, rule_bounds, "product_id"),
        purchases.groupBy("user_id").count(),
        "user_id",
    )
    ranges = ranges.select(
        "user_id",
        "top",
        least(col("top") + col("count") + (count - 2), "end").alias("last"),
    )
    return join_on_id(_explode_positions(ranges), rules, "place").select(
        *_PURCHASE_KEY, col("share").alias("score")
    )


def _score_by_category_affinity(purchases: DataFrame, count: int) -> DataFrame:
    """Score each user's possible top products by category affinity, at a cost linear in the number of purchases.

    Scores decrease down each popularity ranking, so a user's top new products are within the first `count`
    positions plus one for each product they already purchased in that ranking.
    """
    expanded = purchases.withColumn("whole_shop", explode(lit([False, True])))
    expanded = expanded.withColumn(
        "category", when(~col("whole_shop"), col("category"))
    )
    rankings = _index_rankings(expanded)
    ranking_stats = rankings.groupBy(*_RANKING_KEY).agg(
        F.min("place").alias("top"),
        F.max("place").alias("bottom"),
        F.sum("buyers").alias("chart_purchases"),
    )
    positions = rankings.select("place", "product_id", "buyers")

    buyers = col("buyers")
    affinity = when(col("whole_shop"), 0.0).otherwise(
        col("owned") * (buyers / col("chart_purchases"))
    )
    score = affinity + PRIOR_PURCHASES * (buyers / max(purchases.count(), 1))

    # The score at the cutoff position of any ranking is a lower bound for all of that user's recommendations.
    # The window that computes it holds only one row per ranking.
    purchase_counts = expanded.groupBy("user_id", *_RANKING_KEY).agg(
        F.count("*").alias("owned")
    )
    cutoff = col("top") + col("owned") + (count - 1)
    min_score = F.max(when(cutoff <= col("bottom"), score).otherwise(0.0)).over(
        Window.partitionBy("user_id")
    )
    ranges = null_safe_join(purchase_counts, ranking_stats, _RANKING_KEY).withColumn(
        "place", least(cutoff, "bottom")
    )
    ranges = join_on_id(ranges, positions, "place").select(
        "user_id",
        "whole_shop",
        "owned",
        "chart_purchases",
        "top",
        col("place").alias("last"),
        min_score.alias("floor"),
    )
    candidates = join_on_id(_explode_positions(ranges), positions, "place").filter(
        score >= col("floor")
    )
    return candidates.select(*_PURCHASE_KEY, score.alias("score"))


def _index_rankings(purchases: DataFrame) -> DataFrame:
    """Order each ranking by popularity and assign a global position (`place`) across all rankings."""
    popularity = purchases.groupBy(*_RANKING_KEY, "product_id").agg(
        F.count("*").alias("buyers")
    )
    order = [*_RANKING_KEY, "descending_buyers", "product_id"]
    return scan_in_order(
        popularity.withColumn("descending_buyers", negative("buyers")),
        [],
        order,
        sums={"place": lit(1)},
    )


def _explode_positions(ranges: DataFrame) -> DataFrame:
    """Return one row per `place` from `top` to `last`, repartitioning in chunks to avoid skew from heavy buyers."""
    chunks = ranges.withColumn(
        "start", explode(sequence("top", "last", lit(_POSITIONS_PER_CHUNK)))
    )
    end = least(col("start") + (_POSITIONS_PER_CHUNK - 1), "last")
    repartitioned = chunks.repartition(
        get_shuffle_partitions(ranges.sparkSession), "user_id", "start"
    )
    return repartitioned.withColumn("place", explode(sequence("start", end)))

"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
)

from cartlake.operators.joins import join_on_id
from cartlake.reports.measures import lines_with_order_times

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard deviations.
BUYER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the error in a product's estimated count is at most 0.035% of all lines.
TRACKED_PRODUCTS = 10_000


def build_buyer_sketches(fact_orders: DataFrame, cart_dates: DataFrame) -> DataFrame:
    """Compute an exact line count and a HyperLogLog sketch of buyers for each category and month."""
    lines = lines_with_order_times(fact_orders, cart_dates)
    return lines.groupBy(
        "category", trunc("order_day", "month").alias("order_month")
    ).agg(
        count("*").alias("lines"),
        hll_sketch_agg("user_id", BUYER_SKETCH_BITS).alias("buyer_sketch"),
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers by category and month, by category, by month and overall."""
    levels = lit(["category_month", "category", "month", "total"])
    buyer_cube = sketches.cube("category", "order_month").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("lines").alias("lines"),
        hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
    )
    return buyer_cube.select("level", "category", "order_month", "lines", "buyers")


def approx_cart_value_quantiles(
    bronze_cart_header: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 of the cart header's discounted total for each buyer country."""
    carts = bronze_cart_header.filter(isnotnull("discountedTotal"))
    carts_with_country = join_on_id(
        carts, dim_users.select("user_id", "country"), "user_id", "left"
    )
    estimates = percentile_approx(
        "discountedTotal", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return carts_with_country.groupBy("country").agg(
        count("*").alias("carts"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_best_sellers(
    bronze_cart_items: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find products estimated to account for at least `min_share` of all cart lines, in a single pass.

    The default includes every product with at least 0.5% of the lines and none with less than 0.4%.
    """
    max_products = min(int(1 / min_share) + 1, TRACKED_PRODUCTS)
    summary = bronze_cart_items.filter(isnotnull("product_id")).agg(
        expr(f"approx_top_k(product_id, {max_products}, {TRACKED_PRODUCTS})").alias(
            "leaders"
        ),
        count("*").alias("total_lines"),
    )
    top_products = summary.select(
        inline("leaders").alias("product_id", "estimated_lines"), "total_lines"
    )
    return top_products.filter(col("estimated_lines") >= min_share * col("total_lines"))

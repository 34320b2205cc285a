"""Test that approximate reports match exact results within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from cartlake.plans.sql import BRONZE_CART_ITEMS, GOLD_FACT_ORDERS
from cartlake.reports import estimates, queries
from cartlake.reports.sql import DATED_SALES
from tests import brute_force
from tests.support import make_timestamp, run_sql, values


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_distinct_buyers_within_tolerance_at_every_grouping_level(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        f"""WITH {DATED_SALES}
            SELECT ['category_month', 'category', 'month', 'total'][grouping(category, order_month) + 1] AS level,
                   category, order_month, count(*) AS lines, count(DISTINCT user_id) AS buyers
            FROM dated GROUP BY CUBE (category, order_month) HAVING lines > 0""",
    )
    actual = {
        row[:4]: row[4]
        for row in values(queries.approx_distinct_buyers(spark, data_dir))
    }
    assert actual == pytest.approx(
        {row[:4]: row[4] for row in expected}, rel=0.05, abs=2
    )


def test_buyer_sketches_stay_small_and_merge_overlapping_groups(spark):
    sales_df = spark.range(600_000).selectExpr(
        "id AS cart_id", "id DIV 3 AS user_id", "string(id % 2) AS category"
    )
    sketches_df = estimates.build_buyer_sketches(
        sales_df, sales_df.select("cart_id", lit(make_timestamp()).alias("order_date"))
    )
    assert all(
        len(sketch) < 20_000 for (sketch,) in values(sketches_df, "buyer_sketch")
    )
    buyer_counts = [
        count for (count,) in values(estimates.roll_up_buyers(sketches_df), "buyers")
    ]
    assert buyer_counts == pytest.approx([200_000] * 6, rel=0.05)


def test_cart_value_quantiles(spark, data_dir):
    totals_by_country = defaultdict(list)
    for country, value in query_exact_rows(
        data_dir,
        """SELECT address.country, discountedTotal FROM landing_carts LEFT JOIN landing_users u ON u.id = userId
           WHERE discountedTotal IS NOT NULL""",
    ):
        totals_by_country[country].append(value)
    actual = values(queries.approx_cart_value_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        country: len(amounts) for country, amounts in totals_by_country.items()
    }
    for country, count, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in totals_by_country[country]
            assert (
                sum(value < estimate for value in totals_by_country[country])
                <= (probability + 0.002) * count
            )
            assert (
                sum(value <= estimate for value in totals_by_country[country])
                >= (probability - 0.002) * count
            )


def test_best_sellers(spark, data_dir):
    item_rows = query_exact_rows(
        data_dir,
        f"SELECT product_id FROM ({BRONZE_CART_ITEMS}) WHERE product_id IS NOT NULL",
    )
    line_counts = Counter(product_id for (product_id,) in item_rows)
    actual = values(queries.approx_best_sellers(spark, data_dir))
    assert {
        product_id
        for product_id, count in line_counts.items()
        if count >= 0.005 * len(item_rows)
    } <= {row[0] for row in actual}
    for product_id, estimate, total in actual:
        assert total == len(item_rows)
        assert line_counts[product_id] >= 0.004 * total
        assert abs(estimate - line_counts[product_id]) <= 0.001 * total


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(0, 1_000_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS product_id"
    )
    assert values(estimates.approx_best_sellers(items_df)) == [
        (-1, pytest.approx(5000, abs=1000), 1_000_000)
    ]


def test_product_centrality(spark, data_dir):
    carts = query_exact_rows(
        data_dir, f"SELECT list(product_id) FROM ({GOLD_FACT_ORDERS}) GROUP BY cart_id"
    )
    expected = [
        (product_id, neighbours, strength, pytest.approx(score, rel=1e-3))
        for product_id, (neighbours, strength, score) in brute_force.compute_centrality(
            items for (items,) in carts
        ).items()
    ]
    actual_df = queries.product_centrality(spark, data_dir)
    assert actual_df.columns == ["product_id", "neighbours", "strength", "score"]
    assert values(actual_df) == expected

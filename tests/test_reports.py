"""Boundary-case tests for the reports, with hand-calculated expected values."""

from datetime import date

import pytest

from cartlake.plans.shop import Shop
from cartlake.reports import customers, products, sales, sql
from tests.support import assert_matches_sql, make_timestamp, make_df, values


def make_fact_and_checkout_log(spark, *carts):
    """Build a fact table and checkout log from single-line carts given as (user, days since 2026-01-01, net)."""
    line_items = [
        {
            "cart_id": cart_id,
            "user_id": user,
            "product_id": cart_id,
            "quantity": 1,
            "discounted_total": net,
        }
        for cart_id, (user, _, net) in enumerate(carts)
    ]
    dates = [
        (cart_id, make_timestamp(days=day)) for cart_id, (_, day, _) in enumerate(carts)
    ]
    return make_df(spark, "fact_orders", line_items), make_df(
        spark, "cart_dates", dates * 2
    )


def test_sales_trend_compares_with_previous_nonempty_period(spark):
    input_dfs = make_fact_and_checkout_log(
        spark, (1, 0, 10.10), (1, 200, 4.05), (2, 201, 1.0)
    )
    assert values(sales.sales_trend(*input_dfs, grains=["quarter"])) == [
        ("quarter", date(2026, 1, 1), 1, 10.10, None),
        ("quarter", date(2026, 7, 1), 2, 5.05, -5.05),
    ]
    with pytest.raises(ValueError, match="fortnight"):
        sales.sales_trend(*input_dfs, grains=["fortnight"])


def test_rolling_windows_span_28_days_for_buyers_and_7_for_net(spark):
    dashboard_df = sales.daily_sales_dashboard(
        *make_fact_and_checkout_log(spark, (1, 0, 1.0), (1, 1, 2.0), (2, 30, 4.0))
    )
    _, active_buyers, net = zip(
        *values(dashboard_df, "order_day", "buyers_28d", "net_7d")
    )
    assert list(active_buyers) == [1] * 29 + [0, 1]
    assert list(net) == [1.0] + [3.0] * 6 + [2.0] + [0.0] * 22 + [4.0]


def test_anomaly_detection_flags_outage_and_spike_but_not_weekends(spark):
    carts_by_day = {day: 90 if day % 7 in (2, 3) else 30 for day in range(60)} | {
        20: 0,
        33: 75,
        40: 40,
    }
    input_dfs = make_fact_and_checkout_log(
        spark,
        *((1, day, 1.0) for day, count in carts_by_day.items() for _ in range(count))
    )
    assert values(sales.unusual_sales_days(*input_dfs)) == [
        (date(2026, 1, 21), 0, 30.0, "slump"),
        (date(2026, 2, 3), 75, 30.0, "surge"),
    ]


def test_abc_class_ends_at_exact_cumulative_share_threshold(spark):
    fact_df, _ = make_fact_and_checkout_log(
        spark, (1, 0, 0.80), (1, 0, 0.15), (1, 0, 0.05), (1, 0, 0.0), (1, 0, -3.0)
    )
    classes = values(
        products.product_revenue_pareto(fact_df),
        "rank",
        "cumulative_share",
        "abc_class",
    )
    assert classes == [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C")]


def test_tied_buyers_get_equal_rfm_scores(spark):
    input_dfs = make_fact_and_checkout_log(
        spark, (1, 0, 5.0), (2, 0, 5.0), (3, 0, 5.0), (4, 1, 6.0), (5, 9, 7.0)
    )
    scores = values(
        customers.customer_rfm_scores(*input_dfs),
        "user_id",
        "recency_days",
        "r_score",
        "f_score",
        "m_score",
    )
    assert scores == [
        (1, 9, 1, 1, 1),
        (2, 9, 1, 1, 1),
        (3, 9, 1, 1, 1),
        (4, 8, 4, 1, 4),
        (5, 0, 5, 1, 5),
    ]


def test_top_customers_excludes_buyers_missing_from_user_dimension(spark):
    fact_df, _ = make_fact_and_checkout_log(
        spark, (9, 0, 99.0), (3, 0, 5.0), (2, 0, 5.0), (1, 0, 1.0)
    )
    users_df = make_df(spark, "dim_users", [(1,), (2,), (3,)])
    assert values(
        customers.top_customers(fact_df, users_df, count=2), "rank", "user_id"
    ) == [(1, 2), (2, 3)]


def test_product_reports_on_line_grain_fact_match_reference_sql(spark, awkward_dir):
    shop = Shop(spark, awkward_dir)
    for report_df, expected_sql in (
        (sales.sales_by_product(shop.fact_orders), sql.SALES_BY_PRODUCT),
        (sales.revenue_by_category(shop.fact_orders), sql.REVENUE_BY_CATEGORY),
        (products.product_revenue_pareto(shop.fact_orders), sql.PRODUCT_REVENUE_PARETO),
        (
            products.top_products_per_category(shop.fact_orders, shop.catalogue),
            sql.TOP_PRODUCTS_PER_CATEGORY,
        ),
    ):
        assert_matches_sql(report_df, awkward_dir, expected_sql)

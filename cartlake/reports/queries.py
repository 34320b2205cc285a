"""Entry points that run each report on a directory of raw tables. See the report functions for output details."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.shop import Shop
from cartlake.reports import baskets, customers, estimates, products, sales
from cartlake.sources.scratch import materialize


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and carts by product. Unknown products are dropped afterwards, which is cheaper."""
    shop = Shop(spark, data_dir)
    return sales.sales_by_product(shop.order_lines).join(
        shop.catalogue, "product_id", "left_semi"
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, gross revenue, discounts and net revenue by category."""
    return sales.revenue_by_category(Shop(spark, data_dir).fact_by_product)


def discount_band_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discount amounts by category and discount band."""
    return sales.discount_band_analysis(Shop(spark, data_dir).fact_orders)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate carts and net revenue by day, week and month, with the period-over-period change."""
    shop = Shop(spark, data_dir)
    return sales.sales_trend(shop.fact_orders, shop.cart_dates)


def daily_sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily carts, buyers, new buyers and net revenue, with rolling revenue and active buyer counts."""
    shop = Shop(spark, data_dir)
    return sales.daily_sales_dashboard(shop.fact_orders, shop.cart_dates)


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose cart count is an outlier for that weekday."""
    shop = Shop(spark, data_dir)
    return sales.unusual_sales_days(shop.fact_orders, shop.cart_dates)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over category, buyer country and month for ad hoc analysis."""
    shop = Shop(spark, data_dir)
    return sales.sales_cube(shop.fact_orders, shop.dim_users, shop.cart_dates)


def sales_by_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute users, buyers, net revenue and the top category for each one-degree grid cell."""
    shop = Shop(spark, data_dir)
    return sales.sales_by_map_cell(shop.fact_orders, shop.dim_users)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 users in the user dimension by net spend."""
    shop = Shop(spark, data_dir)
    return customers.top_customers(shop.fact_orders, shop.dim_users)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each buyer's carts chronologically, with the time since the previous cart and cumulative spend."""
    shop = Shop(spark, data_dir)
    return customers.customer_order_history(shop.fact_orders, shop.cart_dates)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    shop = Shop(spark, data_dir)
    return customers.customer_rfm_scores(shop.fact_orders, shop.cart_dates)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention for each cohort, defined by first purchase month."""
    shop = Shop(spark, data_dir)
    return customers.cohort_retention(shop.fact_orders, shop.cart_dates)


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, buyers and median spend by gender and 10-year age band."""
    shop = Shop(spark, data_dir)
    return customers.sales_by_demographics(shop.fact_orders, shop.dim_users)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared email address, phone number or device to identify unique customers."""
    return customers.linked_accounts(Shop(spark, data_dir).bronze_users)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five products and their share of its net revenue."""
    shop = Shop(spark, data_dir)
    return products.top_products_per_category(shop.fact_by_product, shop.catalogue)


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes."""
    return products.product_revenue_pareto(Shop(spark, data_dir).fact_by_product)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per product, flagging those that are sold out or have no recent sales."""
    shop = Shop(spark, data_dir)
    return products.stock_cover(shop.fact_orders, shop.cart_dates, shop.catalogue)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs found in at least three carts, with confidence and lift, for cross-selling."""
    return baskets.products_bought_together(Shop(spark, data_dir).fact_orders)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return baskets.product_centrality(Shop(spark, data_dir).fact_orders)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent product itemsets as candidates for bundles."""
    return baskets.frequent_product_sets(Shop(spark, data_dir).fact_orders)


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 cart values for each buyer country."""
    shop = Shop(spark, data_dir)
    return estimates.approx_cart_value_quantiles(
        shop.bronze_cart_header, shop.dim_users
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products in cart lines, in a single pass with bounded memory."""
    return estimates.approx_best_sellers(Shop(spark, data_dir).bronze_cart_items)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one sketch per category and month, then merge them to estimate distinct buyers at each level."""
    shop = Shop(spark, data_dir)
    return estimates.roll_up_buyers(
        materialize(estimates.build_buyer_sketches(shop.fact_orders, shop.cart_dates))
    )

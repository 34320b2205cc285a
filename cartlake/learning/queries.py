"""Queries that train each model on a folder of raw tables. See the underlying functions for output definitions."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.learning import customers, demand, recommendations, text, themes
from cartlake.operators.joins import join_on_id
from cartlake.plans.shop import Shop


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per buyer, evaluated against the buyer's held-out latest cart."""
    return recommendations.product_recommendations(Shop(spark, data_dir).fact_orders)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by purchase frequency, volume and spend."""
    return customers.customer_segments(Shop(spark, data_dir).fact_orders)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each existing buyer's probability of a repeat purchase after the cut-off."""
    shop = Shop(spark, data_dir)
    return customers.repeat_purchase_model(shop.fact_orders, shop.cart_dates)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category four weeks ahead, with a backtest on the last four weeks."""
    shop = Shop(spark, data_dir)
    return demand.category_demand_forecast(shop.fact_orders, shop.cart_dates)


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in order line quantity per percentage point of discount, by category."""
    return demand.discount_response_model(Shop(spark, data_dir).fact_orders)


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from review comments, to impute missing ratings and detect inconsistent ones."""
    return text.review_rating_model(Shop(spark, data_dir).products)


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product text, to impute missing categories and flag miscategorised products."""
    return text.product_category_model(Shop(spark, data_dir).products)


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring positive and negative themes from each category's review comments."""
    return themes.review_themes(Shop(spark, data_dir).reviews)


def category_review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each category's distinctive positive and negative themes from the longer review form submissions."""
    shop = Shop(spark, data_dir)
    reviews = join_on_id(shop.raw("product_reviews"), shop.catalogue, "product_id")
    return themes.review_themes(
        reviews.withColumnRenamed("rating", "product_rating"), distinctive=True
    )

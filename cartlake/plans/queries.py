"""Queries that compute each layer's tables and intermediate steps from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cartlake import schemas
from cartlake.functions.json_values import key_count
from cartlake.operators.picking import deduplicate_fetches
from cartlake.plans import bronze, gold, landing, silver
from cartlake.plans.shop import Shop
from cartlake.sources.raw import read_raw


def landing_split_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents from valid API responses, including superseded versions."""
    elements_df = landing.explode_responses(
        deduplicate_fetches(read_raw(spark, data_dir, "api_responses"))
    )
    return landing.filter_documents(elements_df).withColumn(
        "key_count", key_count("document")
    )


def landing_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed documents per entity."""
    shop = Shop(spark, data_dir)
    return landing.count_documents(
        {entity: shop.landed(entity) for entity in schemas.ENTITIES}
    )


def bronze_cart_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per cart, with totals as reported by the source."""
    return Shop(spark, data_dir).bronze_cart_header


def bronze_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cart line, including duplicates."""
    return Shop(spark, data_dir).bronze_cart_items


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, typed product master."""
    return bronze.products(Shop(spark, data_dir).products)


def bronze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product review, with its date parsed."""
    return bronze.reviews(Shop(spark, data_dir).products)


def bronze_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, hashing PII fields and excluding the password and bank details."""
    return Shop(spark, data_dir).bronze_users


def bronze_user_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's employer, job title and work city."""
    return bronze.user_companies(Shop(spark, data_dir).users)


def bronze_user_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home city, country and coordinates."""
    return bronze.user_locations(Shop(spark, data_dir).users)


def silver_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked user profiles with employer and home location."""
    return silver.user_profiles_from_documents(Shop(spark, data_dir).users)


def silver_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and rating count for each reviewed product."""
    return silver.review_metrics(bronze_reviews(spark, data_dir))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewed products with their review metrics."""
    return silver.products_from_documents(Shop(spark, data_dir).products)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines that have a user id and a known product, enriched with cart totals, category and brand."""
    return Shop(spark, data_dir).silver_orders


def gold_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension: name, demographics, employer and home location."""
    return Shop(spark, data_dir).dim_users


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: category, brand, price, stock and review metrics."""
    return Shop(spark, data_dir).dim_products


def gold_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table, with one row per cart line."""
    return Shop(spark, data_dir).fact_orders


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table, with net sales and discount amounts per order line."""
    return gold.fact_sales(Shop(spark, data_dir).fact_orders)


def masked_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only each user's id and eight hashed identifiers, for matching against other masked datasets."""
    return bronze_users(spark, data_dir).select("user_id", *bronze.MASKED_COLUMNS)


def product_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's numeric attributes with standardized names and types."""
    numeric_cols = [
        "price",
        "discount_percentage",
        "product_rating",
        "quantity_in_stock",
        "minimum_order_quantity",
    ]
    return bronze_products(spark, data_dir).select("product_id", *numeric_cols)


def product_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's creation and last update timestamps, parsed from ISO-8601 strings."""
    return bronze_products(spark, data_dir).select(
        "product_id", "created_at", "updated_at"
    )


def product_packaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's dimensions, barcode and QR code, flattened from their nested structs."""
    packaging_cols = [
        "product_width",
        "product_height",
        "product_depth",
        "bar_code",
        "qr_code",
    ]
    return bronze_products(spark, data_dir).select("product_id", *packaging_cols)


def product_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first two tags."""
    return bronze_products(spark, data_dir).select("product_id", "tag_1", "tag_2")


def product_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's image list as a single string."""
    return bronze_products(spark, data_dir).select("product_id", "product_image")


def user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's display name."""
    return gold_dim_users(spark, data_dir).select("user_id", "full_name")

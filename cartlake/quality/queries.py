"""Entry points that run the shop's data quality checks and audits on a directory of raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from cartlake.plans.shop import Shop
from cartlake.quality import audits, carts, checks, profiles
from cartlake.quality.checks import Relationship
from cartlake.sources import files, scratch
from cartlake.sources.raw import read_feeds, read_raw

DeclaredColumns = Mapping[str, Sequence[str]]

UNIQUE_COLUMNS = {
    "landing_carts": ["id"],
    "landing_products": ["sku"],
    "landing_users": ["username"],
    "cart_dates": ["cart_id"],
    "cart_feed": ["id"],
}
REQUIRED_COLUMNS = {
    "landing_carts": ["id", "userId", "products", "total"],
    "landing_products": ["title", "category", "brand", "price"],
    "landing_users": ["email", "lastName", "address.country"],
    "cart_dates": ["order_date"],
}


def check_unique(
    spark: SparkSession, data_dir: str, columns: DeclaredColumns = UNIQUE_COLUMNS
) -> DataFrame:
    """Find duplicate values in columns declared unique."""
    return checks.find_duplicate_values(
        {table: read_raw(spark, data_dir, table) for table in columns}, columns
    )


def check_not_null(
    spark: SparkSession, data_dir: str, columns: DeclaredColumns = REQUIRED_COLUMNS
) -> DataFrame:
    """Find records with nulls in required columns, identified by `id` or, failing that, the table's first column."""
    tables = {table: read_raw(spark, data_dir, table) for table in columns}
    id_columns = {
        table: "id" if "id" in df.columns else df.columns[0]
        for table, df in tables.items()
    }
    return checks.find_missing_values(tables, columns, id_columns)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a missing user, product, dimension row or cart."""
    shop = Shop(spark, data_dir)
    landed_ids = shop.products.select("id")
    dim_ids = shop.dim_products.select("product_id")
    rules = {
        "cart_user": Relationship(shop.carts.select("userId"), shop.users.select("id")),
        "line_product": Relationship(
            shop.bronze_cart_items.select("product_id"), landed_ids
        ),
        "fact_dim_product": Relationship(
            shop.order_lines.select("product_id"), dim_ids, among=landed_ids
        ),
        "date_cart": Relationship(
            shop.cart_dates.select("cart_id"), shop.carts.select("id")
        ),
    }
    return checks.find_orphan_keys(rules)


def validate_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split carts into valid and quarantined outputs and return one row per cart and violated rule."""
    root = scratch.new_scratch_path(spark, "carts")
    valid_path = files.join(root, "sound")
    quarantine_path = files.join(root, "quarantine")
    invalid_df = carts.quarantine_invalid_carts(
        Shop(spark, data_dir).carts, valid_path, quarantine_path
    )
    return invalid_df.select(
        col("id").alias("cart_id"), explode("broken_rules").alias("rule")
    )


def ingest_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion outcome and document counts for each stored API response."""
    return audits.ingest_response_audit(read_raw(spark, data_dir, "api_responses"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines and revenue dropped between landing and the star schema, by reason."""
    shop = Shop(spark, data_dir)
    return audits.layer_reconciliation(shop.carts, shop.products, shop.users)


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date strings that bronze silently parses to null and the range of the parsed values."""
    shop = Shop(spark, data_dir)
    return audits.date_parse_audit(shop.products, shop.users)


def pii_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose hashed email address also appears in plaintext in a review."""
    shop = Shop(spark, data_dir)
    return audits.pii_exposure_audit(shop.bronze_users, shop.reviews)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories and brands that differ from the most frequent spelling only by case or whitespace."""
    return audits.label_variants(Shop(spark, data_dir).catalogue)


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of delivered, duplicate and late documents for each feed."""
    return audits.feed_delivery_audit(read_feeds(spark, data_dir))


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and lengths for every column of the orders fact table."""
    return profiles.profile_columns(Shop(spark, data_dir).fact_orders)


def landing_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths in the raw landing files to identify optional, new and mixed-type fields."""
    return profiles.profile_json_paths(read_raw(spark, data_dir, "landing_files"))

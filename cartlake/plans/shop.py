"""Lazy DataFrames for every layer of a shop, defined over its raw tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.flatten import project
from cartlake.plans import bronze, gold, silver
from cartlake.sources.raw import read_raw


class Shop:
    """Builds queries directly on a directory of raw tables, reading only the fields each query needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, table)

    def landed(self, entity: str) -> DataFrame:
        return self.raw(f"landing_{entity}")

    @cached_property
    def carts(self) -> DataFrame:
        return self.landed("carts")

    @cached_property
    def products(self) -> DataFrame:
        return self.landed("products")

    @cached_property
    def users(self) -> DataFrame:
        return self.landed("users")

    @cached_property
    def cart_dates(self) -> DataFrame:
        return self.raw("cart_dates")

    @cached_property
    def catalogue(self) -> DataFrame:
        """Product lookup table for reports, with bronze column names. Includes products without reviews."""
        attributes = {name: name for name in ("title", "category", "brand")}
        return project(
            self.raw("landing_products"),
            {"product_id": "id", **attributes, "quantity_in_stock": "stock"},
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """Bronze reviews with their product's category."""
        return bronze.reviews(self.products, ["category"])

    @cached_property
    def bronze_cart_header(self) -> DataFrame:
        return bronze.cart_header(self.carts)

    @cached_property
    def bronze_cart_items(self) -> DataFrame:
        return bronze.cart_items(self.carts)

    @cached_property
    def bronze_users(self) -> DataFrame:
        return bronze.users(self.users)

    @cached_property
    def order_lines(self) -> DataFrame:
        """Cart lines with a non-null `user_id`, before unknown products are filtered out."""
        return self.bronze_cart_items.filter("user_id IS NOT NULL")

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.orders_from_documents(self.carts, self.catalogue)

    @cached_property
    def dim_users(self) -> DataFrame:
        return gold.dim_users(silver.user_profiles_from_documents(self.users))

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(silver.products_from_documents(self.products))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return gold.fact_orders(self.silver_orders)

    @cached_property
    def fact_by_product(self) -> DataFrame:
        return gold.fact_by_product(self.order_lines, self.catalogue)

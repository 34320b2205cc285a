"""Gold layer: a star schema with one fact table and two dimensions, using source ids as natural keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartlake import schemas
from cartlake.functions.columns import full_name, total
from cartlake.functions.money import to_cents, from_cents, total_amount
from cartlake.operators.flatten import cast_to_schema, project


def dim_users(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the user dimension with name, demographics, employer and home location."""
    users_df = profiles.withColumn("full_name", full_name("first_name", "last_name"))
    return cast_to_schema(users_df, schemas.GOLD["dim_users"], keep)


def dim_products(products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the product dimension. Products without reviews are absent, although their sales are in the fact table."""
    return cast_to_schema(products, schemas.GOLD["dim_products"], keep)


def fact_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the order fact table, with one row per cart line.

    `line_total`, `discounted_total` and `quantity` are additive. `total`, `discountedtotal`,
    `totalproducts` and `totalquantity` are cart-level values repeated on each line, so do not sum them.
    """
    return cast_to_schema(orders, schemas.GOLD["fact_orders"], keep)


def fact_by_product(order_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sum the order fact's additive measures per product, preserving their column names.

    Replaces an unmaterialized fact table in reports that only aggregate by product, category or brand.
    Lines are aggregated before the catalogue join, so even a best-selling product shuffles only one row per task.
    """
    amount_aggs = [
        total_amount(name).alias(name) for name in ("line_total", "discounted_total")
    ]
    sales_df = order_lines.groupBy("product_id").agg(
        total("quantity").alias("quantity"), *amount_aggs
    )
    return sales_df.join(
        catalogue.select("product_id", "category", "brand"), "product_id"
    )


def fact_sales(fact_orders_df: DataFrame) -> DataFrame:
    """Build the sales fact table, with each order line's net sales and discount amounts calculated in cents."""
    net_cents = to_cents("discounted_total")
    columns = {
        "cart_id": "cart_id",
        "user_key": "user_id",
        "product_key": "product_id",
        "sales_amount": from_cents(net_cents),
        "quantity_sold": "quantity",
        "discount_amount": from_cents(to_cents("line_total") - net_cents),
        "total_products": "totalproducts",
        "total_quantity": "totalquantity",
    }
    return project(fact_orders_df, columns)


class GoldTable(NamedTuple):
    source: str
    shape: Callable[..., DataFrame]


TABLES = {
    "dim_users": GoldTable("silver_user_profiles", dim_users),
    "dim_products": GoldTable("silver_products", dim_products),
    "fact_orders": GoldTable("silver_orders", fact_orders),
}

"""Backfill order lines for late-arriving products, which land after the carts that reference them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, min_by, struct

from cartlake import schemas
from cartlake.operators.joins import join_on_id
from cartlake.plans import gold, silver
from cartlake.session import run_concurrently
from cartlake.sources import files
from cartlake.sources.keyed import KeyedTable

_LINE_KEY = ["cart_id", "line_no"]
_PENDING_LINES_SCHEMA = """
    cart_id BIGINT, line_no INT, user_id BIGINT, total DOUBLE, discountedTotal DOUBLE, totalProducts BIGINT,
    totalQuantity BIGINT, product_id BIGINT, title STRING, price DOUBLE, quantity BIGINT, line_total DOUBLE,
    discounted_total DOUBLE, discount_pct DOUBLE, category STRING, brand STRING, released_at TIMESTAMP,
    released_by BIGINT"""


class LateProductBackfill:
    """Maintains an order fact table and a table of pending and released lines for late-arriving products."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        fact_schema = f"{schemas.GOLD['fact_orders']}, line_no INT"
        self.fact = KeyedTable(
            spark, files.join(root, "fact_orders"), fact_schema, _LINE_KEY
        )
        self.held = KeyedTable(
            spark, files.join(root, "held_lines"), _PENDING_LINES_SCHEMA, ["product_id"]
        )

    def load(self, carts_df: DataFrame, catalogue_df: DataFrame) -> None:
        """Overwrite the fact table with lines that match the catalogue, and store unmatched lines as pending."""
        lines_df = silver.order_lines(carts_df).filter(isnotnull("product_id"))
        run_concurrently(
            self.spark,
            partial(
                self.fact.overwrite,
                _to_fact_orders(silver.with_category_and_brand(lines_df, catalogue_df)),
            ),
            partial(
                self.held.overwrite,
                join_on_id(lines_df, catalogue_df, "product_id", "left_anti"),
            ),
        )

    def release(self, product_feed_df: DataFrame) -> None:
        """Upsert these products' pending lines into the fact table, enriched from each product's earliest arrival.

        The fact table is written first and is keyed by line. If the job fails before the lines are marked as
        released, a retry overwrites them instead of creating duplicates.
        """
        arrival = struct(
            col("landed_at").alias("released_at"), col("fetch_seq").alias("released_by")
        )
        first_arrivals_df = product_feed_df.groupBy(col("id").alias("product_id")).agg(
            F.min(arrival).alias("arrival"),
            min_by(struct("category", "brand"), arrival).alias("product"),
        )
        is_earliest = isnull("released_at") | (
            col("arrival") < struct("released_at", "released_by")
        )
        released_df = (
            join_on_id(self.held.read(), first_arrivals_df, "product_id")
            .filter(is_earliest)
            .drop("category", "brand", "released_at", "released_by")
            .select("*", "product.*", "arrival.*")
        )
        self.fact.replace(_to_fact_orders(released_df))
        self.held.replace(released_df)


def _to_fact_orders(lines_df: DataFrame) -> DataFrame:
    return gold.fact_orders(silver.to_orders_schema(lines_df, ["line_no"]), ["line_no"])

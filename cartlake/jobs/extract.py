"""Export the star schema as a flat CSV extract for dashboard tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.flatten import cast_to_schema
from cartlake.operators.joins import join_on_id
from cartlake.reports.measures import order_times
from cartlake.sources import tables

EXTRACT_SCHEMA = """
    cart_id BIGINT, user_id BIGINT, product_id BIGINT, order_day DATE, title STRING, category STRING, brand STRING,
    quantity INT, line_total DOUBLE, discounted_total DOUBLE, full_name STRING, company_name STRING, country STRING,
    avg_rating DOUBLE"""

# RFC 4180 quoting: quotes are escaped by doubling, and there is no other escape character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sales(gold_root: str, cart_dates: DataFrame, extract_root: str) -> None:
    """Overwrite the extract with one record per sale in the gold layer.

    Sales with an unknown user, product or date are kept. Nulls are written as empty fields and empty strings as `""`.
    """

    def read_gold(table: str) -> DataFrame:
        return tables.read_table(cart_dates.sparkSession, gold_root, table)

    sales = read_gold("fact_orders").join(order_times(cart_dates), "cart_id", "left")
    sales = join_on_id(sales, read_gold("dim_users"), "user_id", "left")
    sales = join_on_id(
        sales,
        read_gold("dim_products").select("product_id", "avg_rating"),
        "product_id",
        "left",
    )
    cast_to_schema(sales, EXTRACT_SCHEMA).write.options(**_CSV_OPTIONS).csv(
        extract_root, mode="overwrite"
    )


def read_extract(spark: SparkSession, extract_root: str) -> DataFrame:
    """Read the CSV extract, preserving the exported values exactly."""
    # Spark reads `""` as null, so map it to a sentinel while parsing and convert it back afterwards.
    sentinel = uuid.uuid4().hex
    records = spark.read.options(**_CSV_OPTIONS).csv(
        extract_root, EXTRACT_SCHEMA, multiLine=True, emptyValue=sentinel
    )
    return records.replace(sentinel, "")

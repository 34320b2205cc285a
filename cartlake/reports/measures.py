"""Measure definitions shared by all sales reports.

Gross revenue sums line totals and net revenue sums discounted line totals, each rounded to cents first.
Cart header totals are never summed because they repeat on every line. A cart's order time is its earliest
entry in the checkout log, and time-based reports exclude carts without one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, isnotnull

from cartlake.functions.columns import total
from cartlake.functions.dates import utc_day
from cartlake.functions.money import from_cents, total_cents


def units() -> Column:
    return total("quantity").alias("units")


def gross_cents() -> Column:
    return total_cents("line_total").alias("gross_cents")


def net_cents() -> Column:
    return total_cents("discounted_total").alias("net_cents")


def count_distinct_carts() -> Column:
    return countDistinct("cart_id").alias("carts")


def sum_measures(*measures: str) -> list[Column]:
    """Return sum expressions that roll up measures from a finer grain, preserving their column names."""
    return [total(name).alias(name) for name in measures]


def cents_to_amounts(df: DataFrame) -> DataFrame:
    """Convert each `<name>_cents` column to a currency amount named `<name>`, preserving column order."""
    columns = [
        (
            from_cents(name).alias(name.removesuffix("_cents"))
            if name.endswith("_cents")
            else name
        )
        for name in df.columns
    ]
    return df.select(*columns)


def order_times(cart_dates: DataFrame) -> DataFrame:
    """Return the earliest `ordered_at` and `order_day` per dated cart, so duplicate entries cannot fan out joins."""
    dated_entries = cart_dates.filter(isnotnull("order_date"))
    earliest_times = dated_entries.groupBy("cart_id").agg(
        F.min("order_date").alias("ordered_at")
    )
    return earliest_times.withColumn("order_day", utc_day("ordered_at"))


def lines_with_order_times(fact_orders: DataFrame, cart_dates: DataFrame) -> DataFrame:
    return fact_orders.join(order_times(cart_dates), "cart_id")


def compute_cart_totals(fact_orders: DataFrame) -> DataFrame:
    """Return one row per cart with `user_id`, `units` and `net_cents`."""
    return fact_orders.groupBy("cart_id").agg(
        F.min("user_id").alias("user_id"), units(), net_cents()
    )


def cart_totals_with_order_times(
    fact_orders: DataFrame, cart_dates: DataFrame
) -> DataFrame:
    """Join cart totals to order times. Both sides are already partitioned by `cart_id`, so this adds no shuffle."""
    return compute_cart_totals(fact_orders).join(order_times(cart_dates), "cart_id")


def compute_buyer_totals(fact_orders: DataFrame) -> DataFrame:
    """Return one row per buyer with `carts`, `units` and `net_cents`."""
    return (
        compute_cart_totals(fact_orders)
        .groupBy("user_id")
        .agg(count("*").alias("carts"), *sum_measures("units", "net_cents"))
    )

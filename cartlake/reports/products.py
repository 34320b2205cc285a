"""Product reports: revenue rankings, ABC analysis and stock cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    negative,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from cartlake.operators.joins import null_safe_join
from cartlake.operators.ordered import scan_in_order
from cartlake.operators.picking import top_per_group
from cartlake.reports.measures import (
    cents_to_amounts,
    lines_with_order_times,
    net_cents,
    units,
)
from cartlake.sources.scratch import materialize, materialize_with_metrics

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
COVER_WINDOW_DAYS = 30


def top_products_per_category(
    fact_orders: DataFrame, catalogue: DataFrame, count: int = 5
) -> DataFrame:
    """Return each category's top products by net revenue and their revenue share, breaking ties by lowest ID."""
    product_totals = materialize(
        fact_orders.groupBy("category", "product_id").agg(units(), net_cents())
    )
    category_totals = product_totals.groupBy("category").agg(
        F.sum("net_cents").alias("category_total")
    )
    top_products = top_per_group(
        product_totals, ["category"], [desc("net_cents"), "product_id"], count
    )
    products_with_titles = top_products.join(
        catalogue.select("product_id", "title"), "product_id"
    )
    share = try_divide("net_cents", "category_total").alias("category_share")
    return cents_to_amounts(
        null_safe_join(products_with_titles, category_totals, ["category"]).select(
            "category", "rank", "product_id", "title", "units", "net_cents", share
        )
    )


def product_revenue_pareto(fact_orders: DataFrame) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes by the share of higher-ranked products."""
    product_revenue, metrics = materialize_with_metrics(
        fact_orders.groupBy("product_id").agg(net_cents()).filter(col("net_cents") > 0),
        net=F.sum("net_cents"),
    )
    ranked = scan_in_order(
        product_revenue.withColumn("descending_net", negative("net_cents")),
        [],
        ["descending_net", "product_id"],
        sums={"rank": lit(1), "cumulative": "net_cents"},
    )
    total_net = metrics["net"] or 1
    scaled_prior_net = (col("cumulative") - col("net_cents")).cast(
        "decimal(22,0)"
    ) * 100
    total_decimal = lit(total_net).cast("decimal(22,0)")
    abc_class = when(scaled_prior_net < total_decimal * CLASS_A_PERCENT, "A").when(
        scaled_prior_net < total_decimal * CLASS_B_PERCENT, "B"
    )
    return cents_to_amounts(
        ranked.select(
            "product_id",
            "rank",
            "net_cents",
            (col("cumulative") / total_net).alias("cumulative_share"),
            abc_class.otherwise("C").alias("abc_class"),
        )
    )


def stock_cover(
    fact_orders: DataFrame, cart_dates: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute days of stock cover per product from its sales rate in the 30 days up to the shop's latest sale."""
    daily_sales, metrics = materialize_with_metrics(
        lines_with_order_times(fact_orders, cart_dates)
        .groupBy("product_id", "order_day")
        .agg(units()),
        last_day=F.max(unix_date("order_day")),
    )
    is_recent = lit(metrics["last_day"]) - unix_date("order_day") < COVER_WINDOW_DAYS
    demand = daily_sales.groupBy("product_id").agg(
        F.sum(when(is_recent, col("units"))).alias("units_30d"),
        F.max("order_day").alias("last_sold"),
    )
    stock = col("quantity_in_stock").cast("bigint")
    units_sold = zeroifnull("units_30d")
    days_of_cover = when(
        (stock > 0) & (units_sold > 0), stock * float(COVER_WINDOW_DAYS) / units_sold
    )
    state = (
        when(stock.isNull(), "unknown")
        .when(stock <= 0, "sold_out")
        .when(units_sold <= 0, "idle")
        .otherwise("selling")
    )
    return catalogue.join(demand, "product_id", "left").select(
        "product_id",
        stock.alias("quantity_in_stock"),
        units_sold.alias("units_30d"),
        "last_sold",
        days_of_cover.alias("days_of_cover"),
        state.alias("stock_state"),
    )

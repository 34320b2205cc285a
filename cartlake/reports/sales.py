"""Sales reports by product, category, discount, location and time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    dayofweek,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    negative,
    percentile,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from cartlake.functions.money import from_cents
from cartlake.operators.joins import join_on_id
from cartlake.reports.measures import (
    cents_to_amounts,
    cart_totals_with_order_times,
    count_distinct_carts,
    gross_cents,
    net_cents,
    order_times,
    sum_measures,
    units,
)

GRAINS = ("day", "week", "month", "quarter", "year")
DISCOUNT_BAND_WIDTH = 5
COMPARED_WEEKS_EACH_SIDE = 3


def sales_by_product(fact_orders: DataFrame) -> DataFrame:
    """Aggregate units, gross and net revenue, and distinct carts for each product with sales."""
    return cents_to_amounts(
        fact_orders.groupBy("product_id").agg(
            units(), gross_cents(), net_cents(), count_distinct_carts()
        )
    )


def revenue_by_category(fact_orders: DataFrame) -> DataFrame:
    """Aggregate units, gross revenue, discounts and net revenue by category."""
    discount = (gross_cents() - net_cents()).alias("discount_cents")
    return cents_to_amounts(
        fact_orders.groupBy("category").agg(
            units(), gross_cents(), discount, net_cents()
        )
    )


def revenue_by_category_and_country(
    fact_orders: DataFrame, dim_users: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Aggregate sales by category and buyer country, including the number of lines for reviewed products."""
    reviewed_products = dim_products.select("product_id", lit(True).alias("reviewed"))
    lines = join_on_id(fact_orders, reviewed_products, "product_id", "left")
    lines = join_on_id(lines, dim_users.select("user_id", "country"), "user_id", "left")
    return cents_to_amounts(
        lines.groupBy("category", "country").agg(
            count("*").alias("lines"),
            count_distinct_carts(),
            count("reviewed").alias("reviewed_lines"),
            units(),
            net_cents(),
        )
    )


def discount_band_analysis(fact_orders: DataFrame) -> DataFrame:
    """Aggregate sales and discount amounts by category and discount band (five percentage points wide)."""
    band = floor(floor("discount_pct") / DISCOUNT_BAND_WIDTH) * DISCOUNT_BAND_WIDTH
    return cents_to_amounts(
        fact_orders.groupBy("category", band.alias("band")).agg(
            count("*").alias("lines"),
            units(),
            gross_cents(),
            (gross_cents() - net_cents()).alias("discount_cents"),
            net_cents(),
            (units() / count("*")).alias("units_per_line"),
        )
    )


def sales_trend(
    fact_orders: DataFrame, cart_dates: DataFrame, grains: Sequence[str] = GRAINS[:3]
) -> DataFrame:
    """Compute each period's carts, net revenue and change from the last period with sales. Weeks start on Monday."""
    if not grains or set(grains) - set(GRAINS):
        raise ValueError(f"grains must be among {GRAINS}, not {grains}")
    carts_by_day = cart_totals_with_order_times(fact_orders, cart_dates).groupBy(
        "order_day"
    )
    daily_totals = carts_by_day.agg(
        count("*").alias("carts"), *sum_measures("net_cents")
    )
    period_starts = [
        col("order_day") if grain == "day" else trunc("order_day", grain)
        for grain in grains
    ]
    periods = (
        daily_totals.withColumns(dict(zip(grains, period_starts)))
        .unpivot(["carts", "net_cents"], list(grains), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(*sum_measures("carts", "net_cents"))
    )
    previous_net = lag("net_cents").over(
        Window.partitionBy("grain").orderBy("period_start")
    )
    return cents_to_amounts(
        periods.withColumn("net_change_cents", col("net_cents") - previous_net)
    )


def daily_sales_dashboard(fact_orders: DataFrame, cart_dates: DataFrame) -> DataFrame:
    """Compute carts, buyers, new buyers and net revenue per calendar day, with 7-day revenue and exact 28-day buyers.

    A buyer is active from each purchase date until the next, for at most 28 days. These intervals never
    overlap, so the active buyer count is a running sum of interval starts minus ends, which avoids exploding
    each buyer into 28 windows. Every window partition has at most one row per calendar day.
    """
    buyer_days = cart_totals_with_order_times(fact_orders, cart_dates).groupBy(
        "user_id", "order_day"
    )
    buyer_days = buyer_days.agg(count("*").alias("carts"), *sum_measures("net_cents"))
    buyer_window = Window.partitionBy("user_id").orderBy("order_day")
    active_intervals = buyer_days.withColumns(
        {
            "is_new": isnull(lag("order_day").over(buyer_window)).cast("bigint"),
            "spell_end": least(
                lead("order_day").over(buyer_window), date_add("order_day", 28)
            ),
        }
    )
    measures = ("carts", "buyers", "new_buyers", "net_cents", "spells_ended")
    events = active_intervals.selectExpr(
        f"""stack(2, order_day, carts, 1L, is_new, net_cents, 0L,
                     spell_end, 0L, 0L, 0L, 0L, 1L) AS (day, {", ".join(measures)})"""
    )
    daily_totals = events.groupBy("day").agg(*sum_measures(*measures))

    # Fill the date gap after each day with events, up to the last day with a sale.
    last_sale_day = F.max(when(col("carts") > 0, col("day"))).over(Window.partitionBy())
    fill_end = least(
        date_sub(lead("day").over(Window.orderBy("day")), 1), last_sale_day
    )
    calendar = _fill_missing_days(daily_totals, fill_end, measures)
    day_window = Window.orderBy("order_day")
    return cents_to_amounts(
        calendar.select(
            "order_day",
            "carts",
            "buyers",
            "new_buyers",
            "net_cents",
            try_divide(from_cents("net_cents"), "carts").alias("avg_cart_net"),
            F.sum("net_cents")
            .over(day_window.rowsBetween(-6, 0))
            .alias("net_7d_cents"),
            F.sum(col("buyers") - col("spells_ended"))
            .over(day_window)
            .alias("buyers_28d"),
        )
    )


def unusual_sales_days(
    fact_orders: DataFrame, cart_dates: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Find days with an anomalous cart count (`surge` or `slump`), such as during a promotion or an outage.

    The baseline is the same-weekday median over a centered seven-week window, which tracks trend and weekly
    seasonality and is robust to the outlier itself. A day must differ from it by at least a ratio of `factor`
    and by more than four Poisson standard deviations. The windows have at most one row per calendar day.
    """
    daily_counts = (
        cart_totals_with_order_times(fact_orders, cart_dates)
        .groupBy(col("order_day").alias("day"))
        .count()
    )
    fill_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    calendar = _fill_missing_days(
        daily_counts.withColumnRenamed("count", "carts"), fill_end, ["carts"]
    )

    weekday_window = Window.partitionBy(dayofweek("order_day")).orderBy("order_day")
    baseline_window = weekday_window.rowsBetween(
        -COMPARED_WEEKS_EACH_SIDE, COMPARED_WEEKS_EACH_SIDE
    )
    carts = col("carts")
    baseline = col("usual_carts")
    anomaly_type = when(carts >= baseline * factor, "surge").when(
        carts * factor <= baseline, "slump"
    )
    return (
        calendar.select(
            "order_day",
            "carts",
            percentile("carts", 0.5).over(baseline_window).alias("usual_carts"),
        )
        .withColumn("kind", anomaly_type)
        .filter(isnotnull("kind") & (F.abs(carts - baseline) > 4 * sqrt(baseline + 1)))
    )


def _fill_missing_days(
    daily_totals: DataFrame, fill_end: Column, measures: Sequence[str]
) -> DataFrame:
    """Return one row per `order_day` from each `day` through its `fill_end`, with zero `measures` on added days."""
    is_original_day = col("order_day") == col("day")
    return (
        daily_totals.withColumn("quiet_until", fill_end)
        .filter(col("day") <= col("quiet_until"))
        .withColumn("order_day", explode(sequence("day", "quiet_until")))
        .withColumns(
            {name: when(is_original_day, col(name)).otherwise(0) for name in measures}
        )
    )


def sales_cube(
    fact_orders: DataFrame, dim_users: DataFrame, cart_dates: DataFrame
) -> DataFrame:
    """Build a sales cube over category, buyer country and month, with exact distinct cart and buyer counts.

    `cube` with two distinct counts would shuffle each line 24 times. A cart has one month and one buyer,
    and a buyer has one country, so rolling up one dimension at a time makes both counts additive.
    """

    def expand_for_rollup(df: DataFrame, dimension: str, flag_column: str) -> DataFrame:
        expanded = df.withColumn(flag_column, explode(lit([True, False])))
        return expanded.withColumn(dimension, when(col(flag_column), col(dimension)))

    lines = fact_orders.select(
        "cart_id", "user_id", "category", "quantity", "discounted_total"
    ).repartition("cart_id")
    per_cart = (
        expand_for_rollup(lines, "category", "by_category")
        .groupBy("cart_id", "user_id", "by_category", "category")
        .agg(units(), net_cents())
        .join(order_times(cart_dates), "cart_id", "left")
        .withColumn("order_month", trunc("order_day", "month"))
    )
    per_buyer = (
        expand_for_rollup(per_cart, "order_month", "by_month")
        .groupBy("user_id", "by_category", "category", "by_month", "order_month")
        .agg(count("*").alias("carts"), *sum_measures("units", "net_cents"))
    )
    buyers_with_country = join_on_id(
        per_buyer, dim_users.select("user_id", "country"), "user_id", "left"
    )
    return cents_to_amounts(
        expand_for_rollup(buyers_with_country, "country", "by_country")
        .groupBy(
            "by_category",
            "by_country",
            "by_month",
            "category",
            "country",
            "order_month",
        )
        .agg(
            *sum_measures("carts"),
            count("*").alias("buyers"),
            *sum_measures("units", "net_cents"),
        )
    )


def sales_by_map_cell(fact_orders: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Compute users, buyers, net revenue and the top category on a one-degree grid of valid home coordinates."""
    cell_keys = ["cell_lat", "cell_lng"]
    user_cells = dim_users.filter(
        col("lat").between(-90, 90) & col("lng").between(-180, 180)
    ).select(
        "user_id",
        *(
            floor(axis).cast("int").alias(name)
            for axis, name in zip(("lat", "lng"), cell_keys)
        ),
    )
    user_counts = user_cells.groupBy(*cell_keys).agg(count("*").alias("users"))
    spend = fact_orders.groupBy("user_id", "category").agg(net_cents())

    # The `user_id` grouping set counts each buyer once; the `category` grouping set is used to rank categories.
    sales = (
        join_on_id(spend, user_cells, "user_id")
        .groupingSets(
            [[*cell_keys, "user_id"], [*cell_keys, "category"]],
            *cell_keys,
            "user_id",
            "category",
        )
        .agg(*sum_measures("net_cents"))
    )
    category_sort_key = when(
        isnotnull("category"), struct(negative("net_cents"), "category")
    )
    per_cell = sales.groupBy(*cell_keys).agg(
        count("user_id").alias("buyers"),
        F.sum(when(isnotnull("user_id"), col("net_cents"))).alias("net_cents"),
        min_by("category", category_sort_key).alias("top_category"),
    )
    return cents_to_amounts(
        user_counts.join(per_cell, cell_keys, "left").fillna(0, ["buyers", "net_cents"])
    )

"""Customer reports: spend, order history, segmentation, retention and account linking."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    months_between,
    row_number,
    trunc,
    unix_date,
    when,
)

from cartlake.functions.dates import seconds_between
from cartlake.functions.masking import is_non_empty_digest
from cartlake.operators.components import connected_components
from cartlake.operators.joins import null_safe_join
from cartlake.operators.ordered import scan_in_order
from cartlake.reports.measures import (
    cents_to_amounts,
    compute_buyer_totals,
    cart_totals_with_order_times,
    sum_measures,
)
from cartlake.sources.scratch import materialize, materialize_with_metrics

SCORE_LEVELS = 5
PLAUSIBLE_AGES = (0, 120)
LINKING_COLUMNS = ("email_address", "phone_number", "mac_address")


def top_customers(
    fact_orders: DataFrame, dim_users: DataFrame, count: int = 25
) -> DataFrame:
    """Return the top `count` users in `dim_users` by net spend, breaking ties by lowest user ID."""
    sort_keys = [desc("net_cents"), "user_id"]
    top_buyers = (
        compute_buyer_totals(fact_orders)
        .join(dim_users, "user_id")
        .orderBy(*sort_keys)
        .limit(count)
    )
    rank = row_number().over(Window.orderBy(*sort_keys))
    return cents_to_amounts(
        top_buyers.select(
            rank.alias("rank"), "user_id", "full_name", "country", "carts", "net_cents"
        )
    )


def customer_order_history(fact_orders: DataFrame, cart_dates: DataFrame) -> DataFrame:
    """Number each buyer's carts chronologically, with whole seconds since the previous cart and cumulative spend."""
    carts = cart_totals_with_order_times(fact_orders, cart_dates).select(
        "cart_id", "user_id", "ordered_at", "net_cents"
    )
    history = scan_in_order(
        carts,
        ["user_id"],
        ["ordered_at", "cart_id"],
        sums={"order_no": lit(1), "lifetime_net_cents": "net_cents"},
        previous={"previous_at": "ordered_at"},
    )
    gap_seconds = seconds_between("previous_at", "ordered_at").alias("gap_seconds")
    spend_columns = ["net_cents", "lifetime_net_cents"]
    return cents_to_amounts(
        history.select(
            "cart_id", "user_id", "ordered_at", "order_no", gap_seconds, *spend_columns
        )
    )


def customer_rfm_scores(fact_orders: DataFrame, cart_dates: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are based on the fraction of buyers who rank strictly lower. Exact thresholds come from a histogram
    of each measure. At most 15 are collected to the driver; buyers are then scored without a sort or a join.
    """
    buyers, metrics = materialize_with_metrics(
        cart_totals_with_order_times(fact_orders, cart_dates)
        .groupBy("user_id")
        .agg(
            F.max(unix_date("order_day")).alias("last_day"),
            F.count("*").alias("carts"),
            *sum_measures("net_cents"),
        ),
        buyers=F.count("user_id"),
        last_day=F.max("last_day"),
    )
    score_names = {"last_day": "r_score", "carts": "f_score", "net_cents": "m_score"}
    histogram = (
        buyers.unpivot([], list(score_names), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    level = expr(f"{SCORE_LEVELS} * (up_to - count) DIV {metrics['buyers'] or 1}")
    thresholds = (
        scan_in_order(histogram, ["measure"], ["value"], sums={"up_to": "count"})
        .groupBy("measure", level.alias("level"))
        .agg(F.min("value").alias("start"))
        .collect()
    )

    def compute_score(measure: str) -> Column:
        candidates = [
            when(col(measure) >= row.start, row.level + 1)
            for row in thresholds
            if row.measure == measure
        ]
        return reduce(greatest, candidates, lit(1))

    recency = lit(metrics["last_day"]) - col("last_day")
    scores = [
        compute_score(measure).alias(name) for measure, name in score_names.items()
    ]
    return cents_to_amounts(
        buyers.select(
            "user_id", recency.alias("recency_days"), "carts", "net_cents", *scores
        )
    )


def cohort_retention(fact_orders: DataFrame, cart_dates: DataFrame) -> DataFrame:
    """Compute monthly active buyers, retention and net revenue for each cohort, defined by first purchase month.

    Both windows run over monthly aggregates, so each partition has at most one row per calendar month.
    """
    carts = cart_totals_with_order_times(fact_orders, cart_dates)
    monthly_spend = carts.groupBy(
        "user_id", trunc("order_day", "month").alias("month")
    ).agg(*sum_measures("net_cents"))
    cohorts = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("buyers"), *sum_measures("net_cents"))
        .withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", col("buyers") / col("cohort_size"))
    )
    return cents_to_amounts(
        cohorts.select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            "retention",
            "net_cents",
        )
    )


def sales_by_demographics(fact_orders: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Aggregate users, buyers, carts, net revenue and exact median buyer spend by gender and 10-year age band."""
    group_keys = ["gender", "age_band"]
    age_band = when(
        col("age").between(*PLAUSIBLE_AGES), floor(col("age") / 10) * 10
    ).cast("int")
    users = materialize(
        dim_users.join(compute_buyer_totals(fact_orders), "user_id", "left").select(
            "user_id", "gender", age_band.alias("age_band"), "carts", "net_cents"
        )
    )
    totals = users.groupBy(*group_keys).agg(
        F.count("*").alias("users"),
        F.count("carts").alias("buyers"),
        *sum_measures("carts", "net_cents"),
    )
    buyers = users.filter(isnotnull("carts")).drop("carts")
    ranked = scan_in_order(
        buyers, group_keys, ["net_cents", "user_id"], sums={"place": lit(1)}
    )
    is_median_row = (2 * col("place") - col("buyers")).between(0, 2)
    medians = (
        null_safe_join(
            ranked,
            totals.select(*group_keys, "buyers"),
            group_keys,
            "left_semi",
            is_median_row,
        )
        .groupBy(*group_keys)
        .agg(avg("net_cents").alias("median_buyer_net_cents"))
    )
    return cents_to_amounts(null_safe_join(totals, medians, group_keys, "left"))


def linked_accounts(bronze_users: DataFrame) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email address, phone number or device.

    Matching uses the hashed identifiers. Each account is linked only to the lowest user ID with the same
    identifier, so a placeholder value shared by millions of accounts adds just one edge per account.
    """
    join_keys = ["field", "value"]
    identifiers = materialize(
        bronze_users.unpivot("user_id", list(LINKING_COLUMNS), *join_keys).filter(
            is_non_empty_digest("value")
        )
    )
    identifier_stats = identifiers.groupBy(*join_keys).agg(
        F.min("user_id").alias("b"), F.count("*").alias("holders")
    )
    edges = null_safe_join(
        identifiers, identifier_stats.filter(col("holders") > 1), join_keys
    ).withColumnRenamed("user_id", "a")
    components = connected_components(
        bronze_users.select(col("user_id").alias("node")), edges
    )
    return components.withColumnsRenamed(
        {"node": "user_id", "component": "group_id", "size": "group_size"}
    )

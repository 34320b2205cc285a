"""Product change history (SCD Type 2) and point-in-time price lookups for cart lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from cartlake.operators.ordered import scan_in_order
from cartlake.operators.picking import deduplicate_fetches
from cartlake.plans import bronze

TRACKED_FIELDS = ("price", "category", "brand")
PRICE_TOLERANCE = 0.005


def product_versions(
    landed_df: DataFrame, feed_df: DataFrame, *fields: str
) -> DataFrame:
    """Return deduplicated product versions. Landing versions have null `fetch_seq` and `fetched_at` and sort first."""
    fetched_df = deduplicate_fetches(
        feed_df.select("id", "fetch_seq", "fetched_at", *fields)
    )
    versions_df = fetched_df.unionByName(
        landed_df.select("id", *fields), allowMissingColumns=True
    )
    return versions_df.withColumnRenamed("id", "product_id")


def product_change_history(landed_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of price, category and brand. Reverting to an earlier value starts a new period."""
    versions_df = product_versions(landed_df, feed_df, *TRACKED_FIELDS)
    tracked_values = struct(*TRACKED_FIELDS)
    with_previous_df = scan_in_order(
        versions_df, ["product_id"], ["fetch_seq"], previous={"before": tracked_values}
    )
    changes_df = with_previous_df.filter(
        ~tracked_values.eqNullSafe(col("before"))
    ).drop("before")
    periods_df = scan_in_order(
        changes_df,
        ["product_id"],
        ["fetch_seq"],
        sums={"period_no": lit(1)},
        following={"valid_to": "fetched_at"},
    )
    return periods_df.select(
        "product_id",
        col("period_no").cast("int"),
        *TRACKED_FIELDS,
        col("fetched_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def cart_price_as_of(
    cart_feed_df: DataFrame, landed_products_df: DataFrame, product_feed_df: DataFrame
) -> DataFrame:
    """Return each cart line in the feed with the list price in effect when the cart was fetched.

    The as-of join unions lines and price versions into one sorted timeline per product and forward-fills
    the latest price. A regular join would pair every line with every version of its product, which is
    expensive for popular products.
    """
    lines_df = bronze.explode_cart_lines(
        deduplicate_fetches(cart_feed_df), ["fetch_seq", "fetched_at"]
    ).select(
        "fetch_seq",
        "line_no",
        "cart_id",
        "product_id",
        "price",
        "fetched_at",
        lit(True).alias("is_line"),
    )
    price_source = when(isnull("fetch_seq"), "landing").otherwise("feed")
    list_prices_df = product_versions(
        landed_products_df, product_feed_df, "price"
    ).select(
        "product_id",
        "fetch_seq",
        "fetched_at",
        lit(False).alias("is_line"),
        struct("price", price_source.alias("source")).alias("listing"),
    )
    timeline_df = scan_in_order(
        lines_df.unionByName(list_prices_df, allowMissingColumns=True),
        ["product_id"],
        ["fetched_at", "is_line", "fetch_seq", "line_no"],
        previous={"in_force": "listing"},
    )
    is_mismatch = F.abs(col("price") - col("in_force.price")) > PRICE_TOLERANCE
    return timeline_df.filter("is_line").select(
        "fetch_seq",
        "line_no",
        "cart_id",
        "product_id",
        "price",
        col("in_force.price").alias("list_price"),
        coalesce("in_force.source", lit("none")).alias("price_source"),
        is_mismatch.eqNullSafe(True).alias("mismatch"),
    )

"""Audits of dropped records, nulled values and PII exposure across the layers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    negative,
    pmod,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.functions.dates import (
    is_late,
    parse_date,
    parse_timestamp,
    to_run_date,
    seconds_between,
    utc_midnight,
)
from cartlake.functions.masking import digest
from cartlake.operators.joins import null_safe_join, join_on_id
from cartlake.operators.picking import deduplicate_fetches
from cartlake.plans import bronze, landing
from cartlake.reports.measures import (
    cents_to_amounts,
    count_distinct_carts,
    gross_cents,
    net_cents,
    units,
)
from cartlake.session import get_shuffle_partitions
from cartlake.sources.scratch import materialize

FACT_EXCLUSION_REASONS = ("no_user", "no_product_id", "unknown_product")


def ingest_response_audit(responses: DataFrame) -> DataFrame:
    """Report each response's outcome and its counts of rejected, replaced and landed elements."""
    parsed = landing.parse_responses(responses).selectExpr(
        "fetch_seq", "entity", "outcome", "elements.id AS ids"
    )
    parsed = materialize(deduplicate_fetches(parsed))
    valid_ids = array_compact("ids")
    sizes = {"elements": array_size("ids"), "documents": array_size(valid_ids)}
    response_counts = parsed.withColumns(
        {name: zeroifnull(size).cast("bigint") for name, size in sizes.items()}
    )
    documents = parsed.withColumn("id", explode(valid_ids))
    latest_fetches = documents.groupBy("entity", "id").agg(
        F.max("fetch_seq").alias("fetch_seq")
    )
    landed_count = zeroifnull("count")
    return response_counts.join(
        latest_fetches.groupBy("fetch_seq").count(), "fetch_seq", "left"
    ).select(
        "fetch_seq",
        "entity",
        "outcome",
        "elements",
        (col("elements") - col("documents")).alias("rejected"),
        (col("documents") - landed_count).alias("replaced"),
        landed_count.alias("landed"),
    )


def layer_reconciliation(
    carts: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate landed cart lines by the first reason, if any, that they fail to join the full star schema."""
    has_reviews = zeroifnull(array_size("reviews.rating")) > 0
    known_products = products.select(
        col("id").alias("product_id"), has_reviews.alias("reviewed")
    )
    known_users = users.select(
        col("id").alias("user_id"), lit(True).alias("known_user")
    )
    lines = join_on_id(
        bronze.explode_cart_lines(carts), known_products, "product_id", "left"
    )
    lines = join_on_id(lines, known_users, "user_id", "left")
    status = (
        when(isnull("user_id"), "no_user")
        .when(isnull("product_id"), "no_product_id")
        .when(isnull("reviewed"), "unknown_product")
        .when(isnull("known_user"), "unknown_user")
        .when(~col("reviewed"), "unreviewed_product")
        .otherwise("complete")
    )
    grouped = lines.withColumn("fate", status).groupBy(
        "fate", (~col("fate").isin(*FACT_EXCLUSION_REASONS)).alias("in_fact")
    )
    return cents_to_amounts(
        grouped.agg(
            count("*").alias("lines"),
            count_distinct_carts(),
            units(),
            gross_cents(),
            net_cents(),
        )
    )


def date_parse_audit(products: DataFrame, users: DataFrame) -> DataFrame:
    """Report, per date field, the strings that bronze parses to null and the range of the parsed values."""
    product_dates = products.selectExpr(
        "stack(2, 'createdAt', meta.createdAt, 'updatedAt', meta.updatedAt) AS (field, text)"
    )
    review_dates = products.select(
        lit("reviewDate").alias("field"), explode("reviews.date").alias("text")
    )
    timestamps = product_dates.unionByName(review_dates).withColumn(
        "parsed", parse_timestamp("text")
    )
    birth_dates = users.select(
        lit("birthDate").alias("field"), col("birthDate").alias("text")
    )
    dates = timestamps.unionByName(
        birth_dates.withColumn("parsed", utc_midnight(parse_date("text")))
    )
    outcome = (
        when(isnull("text"), "missing")
        .when(isnull("parsed"), "failed")
        .otherwise("parsed")
    )
    invalid_text = when(isnull("parsed"), col("text"))
    return dates.groupBy(
        "field", outcome.alias("outcome"), invalid_text.alias("bad_text")
    ).agg(
        count("*").alias("occurrences"),
        F.min("parsed").alias("earliest"),
        F.max("parsed").alias("latest"),
    )


def pii_exposure_audit(bronze_users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find users whose masked email can be re-identified by hashing the plaintext emails in reviews."""
    reviews_with_email = reviews.filter(col("reviewer_email") != "")
    exposures = reviews_with_email.groupBy(
        digest("reviewer_email").alias("email_address")
    ).agg(count("*").alias("reviews"), countDistinct("product_id").alias("products"))
    # Salt the join key, with one salt value per shuffle partition, to avoid skew when many accounts share an email.
    salt = pmod(
        xxhash64("user_id"), get_shuffle_partitions(reviews.sparkSession)
    ).alias("part")
    users = bronze_users.select("user_id", "email_address", salt)
    salted_keys = users.groupBy("email_address", "part").count()
    salted_keys = salted_keys.withColumn(
        "accounts", F.sum("count").over(Window.partitionBy("email_address"))
    ).drop("count")
    return null_safe_join(
        users, exposures.join(salted_keys, "email_address"), ["email_address", "part"]
    ).drop("part")


def label_variants(catalogue: DataFrame) -> DataFrame:
    """Find categories and brands that differ from the most frequent spelling only by case or whitespace.

    Reports compare strings exactly, so each variant forms a separate group until it is corrected.
    """
    label_keys = ["field", "folded"]
    spellings = (
        catalogue.unpivot([], ["category", "brand"], "field", "spelling")
        .filter(isnotnull("spelling"))
        .groupBy("field", "spelling")
        .agg(count("*").alias("products"))
        .withColumn("folded", lower(trim(regexp_replace("spelling", r"\s+", " "))))
    )
    most_frequent = min_by("spelling", struct(negative("products"), "spelling"))
    joined = null_safe_join(
        spellings,
        spellings.groupBy(*label_keys).agg(most_frequent.alias("usual_spelling")),
        label_keys,
    )
    return joined.filter("spelling != usual_spelling").select(
        "field", "spelling", "usual_spelling", "products"
    )


def feed_delivery_audit(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report distinct, duplicate and late document counts and the maximum delay per entity and run date."""
    delivery_dfs = (
        feed.select(lit(entity).alias("entity"), "fetch_seq", "fetched_at", "landed_at")
        for entity, feed in feeds.items()
    )
    deliveries = reduce(DataFrame.unionByName, delivery_dfs)
    fetches = deliveries.groupBy(*deliveries.columns).count()
    return fetches.groupBy("entity", to_run_date("landed_at").alias("run_date")).agg(
        count("*").alias("documents"),
        F.sum(col("count") - 1).alias("repeats"),
        count_if(is_late("fetched_at", "landed_at")).alias("late_documents"),
        F.max(seconds_between("fetched_at", "landed_at")).alias(
            "longest_delay_seconds"
        ),
    )

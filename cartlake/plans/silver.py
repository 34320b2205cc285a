"""Silver layer: denormalized user, product and order tables.

Each table can be built in two ways. The base functions join stored bronze tables, so duplicate keys in
bronze fan out in the join. The `*_from_documents` functions take one nested document per id and produce
the same rows without self-joins.

Bronze tables from `buckets.read_cobucketed_tables` use bucketed joins, which give the same rows without
shuffling the tables.
"""

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    avg,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from cartlake import schemas
from cartlake.functions.masking import pack_digest, unpack_digest
from cartlake.operators.flatten import cast_to_schema, project
from cartlake.operators.joins import join_on_id
from cartlake.plans import bronze

# "left" keeps unmatched rows, with nulls in the right-side columns.
JoinKind = Literal["inner", "left"]

_EMPLOYER_AND_HOME_COLUMNS = (
    "company_city",
    "company_name",
    "job_title",
    "home_city",
    "country",
    "lat",
    "lng",
)
_CART_TOTALS = ("total", "discountedTotal", "totalProducts", "totalQuantity")


def _get_join_keys(keys: Sequence[str], *dfs: DataFrame) -> list[str]:
    """Return `keys`, plus the bucket column if every DataFrame has it. Equal keys always share a bucket."""
    return (
        [*keys, schemas.BUCKET]
        if all(schemas.BUCKET in df.columns for df in dfs)
        else list(keys)
    )


def user_profiles(
    users: DataFrame,
    companies: DataFrame,
    locations: DataFrame,
    how: JoinKind = "inner",
) -> DataFrame:
    """Join masked users with their company and home location. Both joins reuse one partitioning by user.

    Hash digests make up most of a user row and compress poorly, so they are packed as binary for the shuffle.
    """
    digest_columns = [name for name in bronze.MASKED_COLUMNS if name in users.columns]
    profiles = users.withColumns({name: pack_digest(name) for name in digest_columns})
    for df, city_alias in ((companies, "company_city"), (locations, "home_city")):
        profiles = profiles.join(
            df.withColumnRenamed("city", city_alias),
            _get_join_keys(["user_id"], users, df),
            how,
        )
    columns = [*users.drop(schemas.BUCKET).columns, *_EMPLOYER_AND_HOME_COLUMNS]
    return profiles.withColumns(
        {name: unpack_digest(name) for name in digest_columns}
    ).select(*columns)


def user_profiles_from_documents(
    users: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    employer = bronze.EMPLOYER_FIELDS
    home = bronze.HOME_FIELDS
    fields = (
        employer | home | {"company_city": employer["city"], "home_city": home["city"]}
    )
    return project(
        users,
        bronze.user_fields()
        | {name: fields[name] for name in _EMPLOYER_AND_HOME_COLUMNS},
        keep_columns,
    )


def review_metrics(reviews: DataFrame) -> DataFrame:
    """Compute the average and count of non-null ratings for each reviewed product."""
    rating = col("product_rating")
    keys = _get_join_keys(["product_id"], reviews)
    return reviews.groupBy(keys).agg(
        avg(rating).alias("avg_rating"), count(rating).alias("review_count")
    )


def products(
    master: DataFrame, reviews: DataFrame, how: JoinKind = "inner"
) -> DataFrame:
    """Join the product master with review metrics. An inner join drops products without reviews."""
    joined = master.join(
        review_metrics(reviews), _get_join_keys(["product_id"], master, reviews), how
    )
    return joined.drop(schemas.BUCKET).fillna({"review_count": 0})


def products_from_documents(
    documents: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    # Reference only the rating field so that nested schema pruning skips the review text.
    reviewed = documents.filter(array_size("reviews.rating") > 0)
    with_ratings = reviewed.withColumn(
        "ratings", array_compact(col("reviews.rating").try_cast("array<int>"))
    )
    rating_count = array_size("ratings").cast("bigint")
    rating_sum = aggregate(
        "ratings", lit(0).cast("bigint"), lambda acc, rating: acc + rating
    )
    metrics = {
        "avg_rating": try_divide(rating_sum, rating_count),
        "review_count": rating_count,
    }
    return (
        bronze.products(with_ratings, [*keep_columns, "ratings"])
        .withColumns(metrics)
        .drop("ratings")
    )


def orders(
    headers: DataFrame, items: DataFrame, master: DataFrame, how: JoinKind = "inner"
) -> DataFrame:
    """Enrich cart lines with cart totals and the product's category and brand.

    Carts with a null user id are dropped. An inner join also drops lines with no matching product.
    """
    join_keys = _get_join_keys(list(bronze.CART_KEYS), headers, items)
    lines = headers.join(items, join_keys)
    if schemas.BUCKET in join_keys:
        return to_orders_schema(
            lines.join(
                _build_bucketed_product_lookup(items, master),
                ["product_id", schemas.BUCKET],
                how,
            )
        )
    return to_orders_schema(with_category_and_brand(lines, master, how))


def _build_bucketed_product_lookup(items: DataFrame, master: DataFrame) -> DataFrame:
    """Replicate each master row's category and brand to every `items` bucket that contains the product.

    The lookup is shuffled instead of the lines, regardless of catalogue size. A hot key is looked up once per bucket.
    """
    product_buckets = items.select("product_id", schemas.BUCKET).distinct()
    attributes = master.select("product_id", struct("category", "brand").alias("class"))
    # Group by a derived key, or Spark would reuse the product_id partitioning for the join and shuffle the lines.
    grouped = product_buckets.unionByName(attributes, allowMissingColumns=True).groupBy(
        bitwise_not("product_id").alias("key")
    )
    lookup = grouped.agg(
        collect_list(schemas.BUCKET).alias("buckets"),
        collect_list("class").alias("classes"),
    )
    product_id = bitwise_not("key").alias("product_id")
    return lookup.select(
        product_id, explode("buckets").alias(schemas.BUCKET), inline("classes")
    )


def orders_from_documents(
    carts: DataFrame, master: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    return to_orders_schema(
        with_category_and_brand(order_lines(carts, keep_columns), master), keep_columns
    )


def order_lines(carts: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Explode carts with a non-null user id into numbered lines with cart totals, preserving source types."""
    return bronze.explode_cart_lines(
        carts.filter(isnotnull("userId")), [*keep_columns, *_CART_TOTALS]
    )


def with_category_and_brand(
    lines: DataFrame, master: DataFrame, how: JoinKind = "inner"
) -> DataFrame:
    """Add category and brand from the product master. Title and price still come from the line."""
    return join_on_id(
        lines, master.select("product_id", "category", "brand"), "product_id", how
    )


def to_orders_schema(lines: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Cast lines enriched with category and brand to the `silver_orders` schema."""
    return cast_to_schema(lines, schemas.SILVER["silver_orders"], keep_columns)


class SilverTable(NamedTuple):
    inputs: tuple[str, ...]
    combine: Callable[..., DataFrame]


TABLES = {
    "silver_user_profiles": SilverTable(
        ("bronze_users", "bronze_user_companies", "bronze_user_locations"),
        user_profiles,
    ),
    "silver_products": SilverTable(("bronze_products", "bronze_reviews"), products),
    "silver_orders": SilverTable(
        ("bronze_cart_header", "bronze_cart_items", "bronze_products"), orders
    ),
}

"""Bronze layer: seven flat, typed tables with PII fields masked.

The table transformations do not filter, deduplicate, recompute values or shuffle. Each accepts `keep`,
the names of extra columns to pass through, such as a feed's `fetch_seq` or a `run_date`.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, transform, when

from cartlake.functions.columns import ColumnOrName, format_array, element, to_int
from cartlake.functions.dates import parse_date, parse_timestamp, to_run_date
from cartlake.functions.masking import digest
from cartlake.operators.flatten import cast_to_schema, explode_fields, project
from cartlake.operators.picking import deduplicate_fetches
from cartlake.schemas import BRONZE, EMAIL_MASKED

# Field mappings in this module map bronze column names to source fields.
CART_KEYS = {"cart_id": "id", "user_id": "userId"}
LINE_FIELDS = {
    "product_id": "id",
    "title": "title",
    "price": "price",
    "quantity": "quantity",
    "line_total": "total",
    "discounted_total": "discountedTotal",
    "discount_pct": "discountPercentage",
}
REVIEW_FIELDS = {
    "product_rating": "rating",
    "comment": "comment",
    "review_date": "date",
    "reviewer_name": "reviewerName",
    "reviewer_email": "reviewerEmail",
}
EMPLOYER_FIELDS = {
    "company_name": "company.name",
    "job_title": "company.title",
    "city": "company.address.city",
}
HOME_FIELDS = {
    "city": "address.city",
    "country": "address.country",
    "lat": "address.coordinates.lat",
    "lng": "address.coordinates.lng",
}
MASKED_COLUMNS = (
    "email_address",
    "phone_number",
    "ip_address",
    "mac_address",
    "ssn",
    "ein",
    "user_agent",
    "crypto_wallet_hash",
)


def deduplicate_with_run_date(feed: DataFrame) -> DataFrame:
    """Deduplicate fetches and derive `run_date` from the arrival time, even for late-arriving documents."""
    return deduplicate_fetches(feed).withColumn("run_date", to_run_date("landed_at"))


def cart_header(carts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per cart, with totals as reported by the source."""
    total_fields = {
        "total": "total",
        "discountedTotal": "discountedTotal",
        "totalProducts": to_int("totalProducts"),
        "totalQuantity": to_int("totalQuantity"),
    }
    return project(carts, CART_KEYS | total_fields, keep)


def explode_cart_lines(carts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode carts into one row per line with its `line_no`, using bronze column names and source types."""
    return explode_fields(
        project(carts, CART_KEYS, [*keep, "products"]),
        "products",
        LINE_FIELDS,
        "line_no",
    )


def numbered_cart_items(carts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return `cart_items` with `line_no` to distinguish identical lines within a cart."""
    return explode_cart_lines(carts, keep).withColumn("quantity", to_int("quantity"))


def cart_items(carts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per cart line. A product listed twice produces two rows."""
    return numbered_cart_items(carts, keep).drop("line_no")


def products(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the product master, excluding the description, reviews and all but the first two tags."""
    fields = {
        "product_id": "id",
        "title": "title",
        "category": "category",
        "price": "price",
        "discount_percentage": "discountPercentage",
        "product_rating": "rating",
        "quantity_in_stock": to_int("stock"),
        "tag_1": element("tags", 0),
        "tag_2": element("tags", 1),
        "brand": "brand",
        "product_sku": "sku",
        "weight": "weight",
        "product_width": "dimensions.width",
        "product_height": "dimensions.height",
        "product_depth": "dimensions.depth",
        "warranty_information": "warrantyInformation",
        "shipping_information": "shippingInformation",
        "availability_status": "availabilityStatus",
        "return_policy": "returnPolicy",
        "minimum_order_quantity": to_int("minimumOrderQuantity"),
        "created_at": parse_timestamp("meta.createdAt"),
        "updated_at": parse_timestamp("meta.updatedAt"),
        "bar_code": "meta.barcode",
        "qr_code": "meta.qrCode",
        "product_image": format_array("images"),
        "product_thumbnail": "thumbnail",
    }
    return project(documents, fields, keep)


def explode_reviews(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode products into one row per review with its `review_no`, using bronze column names and source types."""
    product_reviews_df = project(documents, {"product_id": "id"}, [*keep, "reviews"])
    return explode_fields(product_reviews_df, "reviews", REVIEW_FIELDS, "review_no")


def reviews(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per review. The reviewer's email address is not masked here; see `mask_review_emails`."""
    typed_cols = {
        "product_rating": to_int("product_rating"),
        "review_date": parse_timestamp("review_date"),
    }
    return explode_reviews(documents, keep).drop("review_no").withColumns(typed_cols)


def mask_review_emails(bronze_reviews: DataFrame) -> DataFrame:
    """Hash `reviewer_email` in rows not yet flagged as masked, then flag every row as masked."""
    is_masked = (
        col(EMAIL_MASKED) if EMAIL_MASKED in bronze_reviews.columns else lit(False)
    )
    masked_email = when(is_masked, col("reviewer_email")).otherwise(
        digest("reviewer_email")
    )
    return bronze_reviews.withColumns(
        {"reviewer_email": masked_email, EMAIL_MASKED: lit(True)}
    )


def user_fields() -> dict[str, ColumnOrName]:
    return {
        "user_id": "id",
        "first_name": "firstName",
        "last_name": "lastName",
        "maiden_name": "maidenName",
        "age": to_int("age"),
        "gender": "gender",
        "user_name": "username",
        "role": "role",
        "birth_date": parse_date("birthDate"),
        "image": "image",
        "email_address": digest("email"),
        "phone_number": digest("phone"),
        "ip_address": digest("ip"),
        "mac_address": digest("macAddress"),
        "ssn": digest("ssn"),
        "ein": digest("ein"),
        "user_agent": digest("userAgent"),
        "blood_group": "bloodGroup",
        "height": "height",
        "weight": "weight",
        "eye_color": "eyeColor",
        "hair_color": "hair.color",
        "hair_type": "hair.type",
        "university": "university",
        "crypto_coin": "crypto.coin",
        "crypto_wallet_hash": digest("crypto.wallet"),
        "crypto_network": "crypto.network",
    }


def users(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per user, hashing eight PII fields and excluding the password and bank details."""
    return project(documents, user_fields(), keep)


def user_companies(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each user's employer. Users without one are kept, with null employer columns."""
    return project(documents, {"user_id": "id"} | EMPLOYER_FIELDS, keep)


def user_locations(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each user's home location, excluding the street address."""
    return project(documents, {"user_id": "id"} | HOME_FIELDS, keep)


class BronzeTable(NamedTuple):
    entity: str
    flatten: Callable[..., DataFrame]


TABLES = {
    "bronze_cart_header": BronzeTable("carts", cart_header),
    "bronze_cart_items": BronzeTable("carts", cart_items),
    "bronze_products": BronzeTable("products", products),
    "bronze_reviews": BronzeTable("products", reviews),
    "bronze_users": BronzeTable("users", users),
    "bronze_user_companies": BronzeTable("users", user_companies),
    "bronze_user_locations": BronzeTable("users", user_locations),
}


def get_entity_tables(entity: str) -> list[str]:
    return [table for table, spec in TABLES.items() if spec.entity == entity]


def mask_documents(
    entity: str, documents: DataFrame, mask_reviews: bool, keep: Sequence[str] = ()
) -> DataFrame:
    """Prepare an entity's documents for its bronze tables, masking or dropping the PII those tables must not expose.

    Cache this result to build all the tables from a single source scan; see `build_table_from_masked`.
    """
    if entity == "users":
        company_address = struct("company.address.city").alias("address")
        company = struct("company.name", "company.title", company_address)
        home_address = struct("address.city", "address.country", "address.coordinates")
        return project(
            documents,
            user_fields() | {"id": "id", "company": company, "address": home_address},
            keep,
        )
    if entity == "products" and mask_reviews:
        masked_reviews = transform(
            "reviews",
            lambda review: review.withField(
                "reviewerEmail", digest(review.reviewerEmail)
            ),
        )
        return documents.withColumns(
            {"reviews": masked_reviews, EMAIL_MASKED: lit(True)}
        )
    return documents


def build_table_from_masked(
    table: str, masked_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a bronze table from the output of `mask_documents` for its entity."""
    if table == "bronze_users":
        return cast_to_schema(masked_df, BRONZE[table], keep)
    table_df = TABLES[table].flatten(masked_df, keep)
    has_masked_emails = table == "bronze_reviews" and EMAIL_MASKED in masked_df.columns
    return (
        table_df.withColumn(EMAIL_MASKED, lit(True)) if has_masked_emails else table_df
    )

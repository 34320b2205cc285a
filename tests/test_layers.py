"""Tests for bronze, silver and gold transformations on sample documents. Personal data and secrets are synthetic."""

import hashlib

import pytest
from pyspark.sql.types import StructType

from cartlake import schemas
from cartlake.plans import bronze, gold, silver
from cartlake.plans.shop import Shop
from cartlake.sources import scratch
from tests.support import cart, get_final_plan, make_df, line, records, values


@pytest.fixture
def carts(spark):
    documents = [
        cart(1, 7, line(10), line(10), line(11), line(99)),
        cart(2, None, line(10)),
        cart(3, 7),
        cart(4, 7, products=None),
        cart(2**40, 7, products=[None], totalQuantity=2**31),
    ]
    return make_df(spark, "landing_carts", documents)


@pytest.fixture
def products(spark):
    documents = [
        {
            "id": 10,
            "title": "listed",
            "category": "tea",
            "reviews": [{"rating": 5}, {"rating": 2}, {"rating": None}],
        },
        {"id": 11, "category": "pans", "reviews": []},
        {"id": 12, "reviews": [None]},
    ]
    return make_df(spark, "landing_products", documents)


@pytest.mark.parametrize("table", bronze.TABLES)
def test_bronze_tables_match_declared_schemas(spark, table):
    entity, flatten = bronze.TABLES[table]
    flattened_df = flatten(make_df(spark, schemas.DOCUMENTS[entity], []))
    assert (
        flattened_df.schema.simpleString()
        == StructType.fromDDL(schemas.BRONZE[table]).simpleString()
    )


def test_produces_one_header_per_cart_and_one_row_per_line_item(carts):
    headers = values(bronze.cart_header(carts), "cart_id", "totalQuantity")
    assert headers == [(1, 4), (2, 1), (3, 0), (4, 0), (2**40, None)]
    items = values(bronze.cart_items(carts), "cart_id", "product_id")
    assert items == [(1, 10), (1, 10), (1, 11), (1, 99), (2, 10), (2**40, None)]


def test_bronze_hashes_or_drops_sensitive_user_fields(spark):
    fields_to_hash = {
        field: f"secret {field}"
        for field in ("email", "phone", "ip", "macAddress", "ssn", "ein", "userAgent")
    }
    fields_to_drop = {
        "password": "secret",
        "bank": {"iban": "secret"},
        "address": {"address": "secret street"},
    }
    users_df = make_df(
        spark,
        "landing_users",
        [{"id": 1, "crypto": {"wallet": "secret"}} | fields_to_hash | fields_to_drop],
    )
    for flatten in (bronze.users, bronze.user_companies, bronze.user_locations):
        assert "secret" not in str(records(flatten(users_df)))
    assert [
        len(digest)
        for digest in values(bronze.users(users_df), *bronze.MASKED_COLUMNS)[0]
    ] == [64] * 8


def test_orders_require_user_id_and_drop_unmatched_products_by_default(carts, products):
    inputs = (
        bronze.cart_header(carts),
        bronze.cart_items(carts),
        bronze.products(products),
    )
    matched_rows = [
        (10, "product 10", "tea"),
        (10, "product 10", "tea"),
        (11, "product 11", "pans"),
    ]
    assert (
        values(silver.orders(*inputs), "product_id", "title", "category")
        == matched_rows
    )
    left_join_rows = [(None, None, None), *matched_rows, (99, "product 99", None)]
    assert (
        values(silver.orders(*inputs, how="left"), "product_id", "title", "category")
        == left_join_rows
    )


def test_products_require_a_review_by_default_but_allow_null_ratings(products):
    inputs = bronze.products(products), bronze.reviews(products)
    columns = "product_id", "avg_rating", "review_count"
    assert values(silver.products(*inputs), *columns) == [(10, 3.5, 2), (12, None, 0)]
    assert values(silver.products(*inputs, how="left"), *columns) == [
        (10, 3.5, 2),
        (11, None, 0),
        (12, None, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_digests_are_shuffled_as_binary_and_arbitrary_strings_round_trip(spark):
    digest = hashlib.sha256(b"secret").hexdigest()
    ssn_values = [
        digest,
        digest.upper(),
        f"{digest}\n",
        digest[:32],
        "0" * 64,
        "\0" * 32,
        "李",
        "",
        None,
    ]
    users_df = make_df(
        spark,
        "bronze_users",
        [{"user_id": user_id, "ssn": ssn} for user_id, ssn in enumerate(ssn_values)],
    )
    user_detail_dfs = (
        make_df(spark, table, [(0,)])
        for table in ("bronze_user_companies", "bronze_user_locations")
    )
    profiles_df = silver.user_profiles(
        scratch.materialize(users_df), *user_detail_dfs, how="left"
    )
    assert values(profiles_df, "user_id", "ssn") == list(enumerate(ssn_values))
    assert "unhex(email_address" in get_final_plan(profiles_df).split("Exchange")[1]


def test_full_name_is_null_when_a_name_part_is_null(spark):
    names = [(1, "Ann", "Lee"), (2, "Ann", None), (3, "", "Lee")]
    profiles_df = silver.user_profiles_from_documents(
        make_df(spark, "landing_users", names)
    )
    assert values(gold.dim_users(profiles_df), "user_id", "full_name") == [
        (1, "Ann Lee"),
        (2, None),
        (3, " Lee"),
    ]


@pytest.mark.parametrize("table", silver.TABLES)
def test_silver_from_documents_equals_silver_from_bronze(spark, awkward_dir, table):
    shop = Shop(spark, awkward_dir)
    from_documents_df = {
        "silver_user_profiles": silver.user_profiles_from_documents(shop.users),
        "silver_products": silver.products_from_documents(shop.products),
        "silver_orders": shop.silver_orders,
    }[table]
    input_tables, transform = silver.TABLES[table]
    from_bronze_df = transform(
        *(
            flatten(getattr(shop, entity))
            for entity, flatten in map(bronze.TABLES.get, input_tables)
        )
    )
    assert from_bronze_df.dtypes == from_documents_df.dtypes
    assert values(from_bronze_df) == values(from_documents_df)

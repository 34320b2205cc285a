import json

import pytest
from pyspark.sql.functions import spark_partition_id

from cartlake.quality import audits, carts, checks, profiles
from tests.support import make_timestamp, cart, make_df, line, records, values


def test_each_rule_flags_only_its_own_violation(spark):
    invalid_carts = {
        "no_user": cart(1, None, line(1)),
        "no_lines": cart(2, 7),
        "missing_value": cart(3, 7, line(None)),
        "line_total": cart(4, 7, line(1) | {"price": 10.02}),
        "line_discount": cart(5, 7, line(1) | {"discountPercentage": 1.0}),
        "cart_total": cart(6, 7, line(1), total=10.02),
        "cart_discounted": cart(7, 7, line(1), discountedTotal=9.98),
        "cart_quantity": cart(8, 7, line(1), totalQuantity=2),
        "cart_count": cart(9, 7, line(1), totalProducts=2),
    }
    within_tolerance = cart(10, 7, line(1), total=10.01)
    checked_df = carts.with_rule_violations(
        make_df(spark, "landing_carts", [*invalid_carts.values(), within_tolerance])
    )
    assert [rules for _, rules in values(checked_df, "id", "broken_rules")] == [
        *([rule] for rule in invalid_carts),
        [],
    ]


def test_quarantine_routes_each_cart_unchanged_to_exactly_one_output(spark, tmp_path):
    landing_df = make_df(
        spark, "landing_carts", [cart(1, 7, line(1, 3, 19.99, 12.5)), cart(2, None)]
    )
    quarantine_df = carts.quarantine_invalid_carts(
        landing_df, str(tmp_path / "sound"), str(tmp_path / "quarantine")
    )
    valid_cart, invalid_cart = records(landing_df)
    assert records(spark.read.parquet(str(tmp_path / "sound"))) == [valid_cart]
    assert records(quarantine_df) == [
        invalid_cart | {"broken_rules": ["no_user", "no_lines"]}
    ]


def test_rejects_unknown_column_check(spark):
    with pytest.raises(ValueError, match="positive"):
        checks.count_failures(spark.range(1), "id", ["unique", "positive"])


def test_json_profile_handles_deep_nesting_and_arbitrary_keys(spark):
    bodies = [
        '{"a b": [[1, "2"], []], "Id": null}',
        '{"id": 1, "Id": true}',
        '{"deep":' * 40 + "0" + "}" * 40,
    ]
    files_df = make_df(
        spark,
        "landing_files",
        [
            (str(n), "carts", make_timestamp(days=n), body)
            for n, body in enumerate(bodies)
        ],
    )
    actual = values(
        profiles.profile_json_paths(files_df),
        "path",
        "kind",
        "occurrences",
        "files",
        "first_seen",
        "mixed",
    )
    assert [row for row in actual if not row[0].startswith("deep")] == [
        ("Id", "boolean", 1, 1, make_timestamp(days=1), False),
        ("Id", "null", 1, 1, make_timestamp(), False),
        ("a b", "array", 1, 1, make_timestamp(), False),
        ("a b[]", "array", 2, 1, make_timestamp(), False),
        ("a b[][]", "number", 1, 1, make_timestamp(), True),
        ("a b[][]", "string", 1, 1, make_timestamp(), True),
        ("id", "number", 1, 1, make_timestamp(days=1), False),
    ]
    assert (
        ".".join(["deep"] * 40),
        "number",
        1,
        1,
        make_timestamp(days=2),
        False,
    ) in actual


def test_json_profile_infers_string_type_regardless_of_content(spark):
    body = json.dumps(
        {
            'k":': ["{", '"', "\\", "7", "true", "null", "", "x" * 21_000_000],
            "n": [1, 2.5, 10**50],
        }
    )
    profile_df = profiles.profile_json_paths(
        make_df(spark, "landing_files", [("1", "carts", make_timestamp(), body)])
    )
    assert values(
        profile_df.filter("kind != 'array'"), "path", "kind", "occurrences", "files"
    ) == [
        ('k":[]', "string", 8, 1),
        ("n[]", "number", 3, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_pii_audit_spreads_skewed_email_across_partitions(spark):
    # The email addresses are synthetic.
    users_df = spark.range(3000).selectExpr(
        "id AS user_id", "sha2(IF(id % 3 = 0, 'all', string(id)), 256) email_address"
    )
    reviews_df = make_df(
        spark, "bronze_reviews", [{"product_id": 1, "reviewer_email": "all"}]
    )
    partition_sizes_df = (
        audits.pii_exposure_audit(users_df, reviews_df)
        .groupBy("accounts", spark_partition_id())
        .count()
    )
    assert all(
        accounts == 1000 and row_count < 500
        for accounts, _, row_count in partition_sizes_df.collect()
    )

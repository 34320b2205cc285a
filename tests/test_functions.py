import hashlib
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import isnotnull, parse_json

from cartlake.functions import columns, dates, json_values, masking, money, text
from cartlake.operators.documents import with_json_views
from tests.support import make_df, records


def evaluate(spark, data_type, inputs, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_to_cents_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    amounts = [
        1.005,
        2.675,
        -0.125,
        0.29,
        0.1 + 0.2,
        1.0049999999999997,
        -0.004,
        99999999999.995,
    ]
    amounts += [rng.randint(-(10**9), 10**9) / 1000 for _ in range(5000)]
    expected = [
        int((Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP))
        for amount in amounts
    ]
    assert evaluate(spark, "DOUBLE", [*amounts, None], money.to_cents("value")) == [
        *expected,
        None,
    ]


def test_total_amount_is_exact_and_returns_zero_for_all_nulls(spark):
    assert evaluate(spark, "DOUBLE", [0.1] * 1000, money.total_amount("value")) == [
        100.0
    ]
    assert evaluate(spark, "DOUBLE", [None], money.total_amount("value")) == [0.0]


def test_parse_timestamp_converts_iso_8601_to_utc(spark):
    expected = {
        "2025-05-01T10:20:30.123Z": utc_datetime(2025, 5, 1, 10, 20, 30, 123000),
        "2025-05-01T10:20:30.123456789Z": utc_datetime(2025, 5, 1, 10, 20, 30, 123456),
        "2025-05-01T10:20:30,5Z": utc_datetime(2025, 5, 1, 10, 20, 30, 500000),
        "2025-05-01T01:00:00+02:00": utc_datetime(2025, 4, 30, 23),
        "2025-05-01T01:00:00-0330": utc_datetime(2025, 5, 1, 4, 30),
        "2025-05-01T01:00+02": utc_datetime(2025, 4, 30, 23),
        "\t2025-03-09T02:30:00 ": utc_datetime(2025, 3, 9, 2, 30),
        "2025-05-01": utc_datetime(2025, 5, 1),
        "20250101T103000Z": utc_datetime(2025, 1, 1, 10, 30),
        "2025-01-01T10Z": utc_datetime(2025, 1, 1, 10),
    } | dict.fromkeys(
        [
            "2025-02-30T00:00:00Z",
            "2025-05-01T25:00:00",
            "2025",
            "10:30",
            "31/07/2025 14:02",
            "",
            None,
        ]
    )
    assert evaluate(spark, "STRING", expected, dates.parse_timestamp("value")) == list(
        expected.values()
    )


def test_parse_date_accepts_unpadded_month_and_day(spark):
    expected = {"1990-3-7": date(1990, 3, 7), " 2000-02-29 ": date(2000, 2, 29)}
    expected |= dict.fromkeys(
        [
            "1900-2-29",
            "90-3-7",
            "19900-3-7",
            "1990-3",
            "17/03/1981",
            "1996-5-30 junk",
            "",
            None,
        ]
    )
    assert evaluate(spark, "STRING", expected, dates.parse_date("value")) == list(
        expected.values()
    )


def test_run_date_and_utc_hour_ignore_session_timezone(spark):
    timestamps = [
        utc_datetime(2026, 1, 1, 0, 10),
        utc_datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    assert evaluate(spark, "TIMESTAMP", timestamps, dates.to_run_date("value")) == [
        20260101,
        19691231,
    ]
    assert evaluate(spark, "TIMESTAMP", timestamps, dates.utc_hour("value")) == [
        utc_datetime(2026, 1, 1),
        utc_datetime(1969, 12, 31, 23),
    ]


@pytest.mark.parametrize("run_date", [20260230, 2026011, 0])
def test_run_date_start_rejects_invalid_dates(run_date):
    with pytest.raises(ValueError):
        dates.run_date_start(run_date)


def test_digest_hashes_text_without_normalization(spark):
    texts = ["a@example.test", " A@example.test", "", "李"]
    expected = [hashlib.sha256(value.encode()).hexdigest() for value in texts]
    assert evaluate(spark, "STRING", [*texts, None], masking.digest("value")) == [
        *expected,
        None,
    ]


def test_array_indexing_and_formatting_handle_nulls_and_short_arrays(spark):
    arrays = [["a", "b"], ["a", None], ["a"], [], None]
    assert evaluate(spark, "ARRAY<STRING>", arrays, columns.element("value", 1)) == [
        "b",
        None,
        None,
        None,
        None,
    ]
    formatted = evaluate(spark, "ARRAY<STRING>", arrays, columns.format_array("value"))
    assert formatted == ["[a, b]", "[a, null]", "[a]", "[]", None]


def test_json_parsing_requires_single_well_formed_object(spark):
    # The malformed inputs are synthetic.
    valid_bodies = ['{"id": 1}', '\n {\n"id": 1\n}\n', "{}"]
    invalid_bodies = [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}]',
        '{"id": 1},{"id": 2}',
        "{'id': 1}",
        '{"id": NaN}',
        "[]",
        "",
        None,
    ]
    input_df = make_df(
        spark,
        "body STRING",
        [(body,) for body in [*valid_bodies, *invalid_bodies, "null", '"{}"', "7"]],
    )
    parsed_df = with_json_views(input_df, "body", parsed="STRUCT<id: INT>")
    assert {
        row.body
        for row in parsed_df.filter(isnotnull("parsed")).select("body").collect()
    } == set(valid_bodies)


def test_parse_strict_integer_accepts_only_integer_literals(spark):
    ids = [
        "9007199254740993",
        "-3",
        '"7"',
        "7.5",
        "true",
        "null",
        "99999999999999999999",
    ]
    actual = evaluate(
        spark, "STRING", ids, json_values.parse_strict_integer(parse_json("value"))
    )
    assert actual == [9007199254740993, -3, None, None, None, None, None]


def test_failed_cast_nulls_only_the_invalid_field(spark):
    document = '{"a": "1.5", "b": "NaN", "items": [{"n": "two", "x": "Infinity"}, null, {"n": "2", "x": 1}], "z": 0}'
    input_df = make_df(spark, "body STRING", [(document,)])
    schema = "a DOUBLE, b DOUBLE, items ARRAY<STRUCT<n: INT, x: DOUBLE>>"
    parsed_df = with_json_views(
        input_df, "body", typed=json_values.stringify_numeric_types(schema)
    )
    typed_df = parsed_df.select(
        json_values.cast_numeric_fields("typed", schema).alias("typed")
    ).select("typed.*")
    assert records(typed_df) == [
        {
            "a": 1.5,
            "b": None,
            "items": [{"n": None, "x": None}, None, {"n": 2, "x": 1.0}],
        }
    ]


def test_numeric_cast_accepts_only_quoted_or_unquoted_json_numbers(spark):
    expected = {
        '"31.0"': (31, 31.0),
        "31.0": (31, 31.0),
        '"-2e2"': (-200, -200.0),
        "2.5": (None, 2.5),
    }
    expected |= {'"9007199254740993"': (2**53 + 1, 2.0**53), "1e19": (None, 1e19)}
    expected |= dict.fromkeys(
        ['"12d"', '"5F"', "true", '"0x10"', '""', "[1]", "1e400"], (None, None)
    )
    input_df = make_df(
        spark,
        "sent STRING, body STRING",
        [(literal, f'{{"n": {literal}, "x": {literal}}}') for literal in expected],
    )
    parsed_df = with_json_views(
        input_df,
        "body",
        texts=json_values.stringify_numeric_types("n BIGINT, x DOUBLE"),
    )
    typed_df = parsed_df.select(
        "sent", json_values.cast_numeric_fields("texts", "n BIGINT, x DOUBLE")
    )
    assert {
        literal: tuple(numbers) for literal, numbers in typed_df.collect()
    } == expected


def test_tokenization_and_bigrams(spark):
    assert evaluate(spark, "STRING", ["Café isn't 5★", "!"], text.words("value")) == [
        ["café", "isn't", "5"],
        [],
    ]
    bigrams = evaluate(
        spark, "ARRAY<STRING>", [["a", "b", "c"], ["a"], []], text.bigrams("value")
    )
    assert bigrams == [["a b", "b c"], [], []]

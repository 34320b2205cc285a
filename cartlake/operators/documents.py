"""Strict parsing of JSON text that may be truncated or malformed.

Text is parsed into VARIANT. That parser rejects some valid JSON: duplicate keys, strings of 20 million
characters, or a thousand levels of nesting. Rejected input therefore falls back to a parser without those limits.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
    zip_with,
)

from cartlake.functions.columns import ColumnOrName, as_column
from cartlake.functions.json_values import (
    JSON_PARSE_OPTIONS,
    JSON_STRING,
    is_json_object,
    to_single_line,
    parse_strict_integer,
)

# Values that VARIANT may not preserve: numbers with an exponent or over 38 digits, and unpaired surrogates.
_INEXACT_NUMBER = r"[:,\[]\s*+-?(?:[\d.]++[eE]|[\d.]{39})"
_LONE_SURROGATE = (
    r"\\u[dD](?:[89abAB]..(?!\\u[dD][c-fC-F])|(?<!\\u[dD][89abAB]..\\u[dD])[c-fC-F])"
)
_UP_TO_PUNCTUATION = rf'(?:[^"\[\]{{}},]++|{JSON_STRING})*+[\[\]{{}},]'


def with_json_views(rows: DataFrame, text: ColumnOrName, **views: str) -> DataFrame:
    """Parse `text` as JSON and add one column per entry in `views`, which maps column names to struct schemas.

    A view is null unless the text is exactly one JSON object. Unknown keys are ignored, duplicate keys resolve to
    their last value, and a value that cannot be cast sets only its own field to null.
    """
    text = as_column(text)
    parsed_df = _with_variant(rows, text).withColumn(
        "_refused", isnull("_parsed") & is_json_object(text)
    )

    def build_view(schema: str) -> Column:
        fallback = when(col("_refused"), from_json(text, schema, JSON_PARSE_OPTIONS))
        return fallback.otherwise(try_variant_get("_parsed", "$", schema))

    return parsed_df.withColumns(
        {name: build_view(schema) for name, schema in views.items()}
    ).drop("_parsed", "_refused")


def with_array_elements(
    rows: DataFrame, text: ColumnOrName, key: ColumnOrName
) -> DataFrame:
    """Add the array under a top-level key as `elements`, each with its integer `id`, if any, and its `document`.

    `document` is the element's JSON on a single line, with every value preserved exactly. `elements` is null if
    there is no such array. Also adds `is_object`, which indicates whether the text is exactly one JSON object.
    """
    text, key = as_column(text), as_column(key)
    parsed_df = _with_variant(
        rows, when(~(text.rlike(_INEXACT_NUMBER) | text.rlike(_LONE_SURROGATE)), text)
    )
    parsed_df = parsed_df.withColumn(
        "_members", try_variant_get("_parsed", "$", "MAP<STRING, VARIANT>")
    )
    parsed_df = parsed_df.withColumn(
        "_refused", isnull("_members") & is_json_object(text)
    )

    def build_element_struct(element: Column) -> Column:
        element_id = parse_strict_integer(try_variant_get(element, "$.id", "variant"))
        return struct(element_id.alias("id"), to_json(element).alias("document"))

    variant_elements = transform(
        try_variant_get(try_element_at("_members", key), "$", "ARRAY<VARIANT>"),
        build_element_struct,
    )
    elements = when(col("_refused"), _extract_raw_elements(text, key)).otherwise(
        variant_elements
    )
    output_columns = {
        "elements": elements,
        "is_object": isnotnull("_members") | col("_refused"),
    }
    return parsed_df.withColumns(output_columns).drop("_parsed", "_members", "_refused")


def _with_variant(rows: DataFrame, text: Column) -> DataFrame:
    """Add the VARIANT column `_parsed`, which is null unless the text parses as exactly one JSON value.

    Spark's parsers stop after the first value and ignore trailing content. The text is therefore wrapped in an
    array with its own hash as a sentinel. Finding that hash as the second element proves nothing trails the value.
    """
    sentinel = xxhash64("_text")
    wrapped = try_parse_json(
        concat(lit("["), "_text", lit(","), sentinel.cast("string"), lit("]"))
    )
    validated_value = when(
        try_variant_get("_sealed", "$[1]", "bigint") == sentinel,
        variant_get("_sealed", "$[0]", "variant"),
    )
    # The generator blocks predicate pushdown, which would otherwise make each filter parse the text again.
    wrapped_df = rows.withColumn("_text", text).withColumn(
        "_sealed", explode_outer(array(wrapped))
    )
    return wrapped_df.withColumn("_parsed", validated_value).drop("_text", "_sealed")


def _extract_raw_elements(text: Column, key: Column) -> Column:
    """Extract the array elements under `key` directly from the raw text of a valid JSON object."""

    def has_key(member: Column) -> Column:
        wrapped_key = concat(lit("["), regexp_extract(member, JSON_STRING, 0), lit("]"))
        return get(from_json(wrapped_key, "ARRAY<STRING>"), 0) == key

    def build_element_struct(element: Column) -> Column:
        element_id = when(
            element.startswith("{"),
            from_json(element, "id BIGINT", JSON_PARSE_OPTIONS)["id"],
        )
        return struct(element_id.alias("id"), to_single_line(element).alias("document"))

    last_member = try_element_at(
        F.filter(_split_json_container(text), has_key), lit(-1)
    )
    array_text = regexp_extract(last_member, rf"(?s)^{JSON_STRING}\s*:\s*(\[.*)", 1)
    return _evaluate_once(
        array_text,
        lambda value: when(
            value != "", transform(_split_json_container(value), build_element_struct)
        ),
    )


def _split_json_container(container: Column) -> Column:
    """Split the text of a valid JSON array or object on its top-level commas."""

    def scan_token(state: Column, token: Column) -> Column:
        """Track nesting depth, recording in `ends` the positions of tokens ending in a top-level bracket or comma."""
        delimiter = right(token, lit(1))
        position = state["place"] + 1
        depth = state["depth"] + when(delimiter.isin("[", "{"), 1).when(
            delimiter == ",", 0
        ).otherwise(-1)
        boundaries = when(
            greatest(depth, state["depth"]) == 1, array_append(state["ends"], position)
        )
        return struct(
            depth.alias("depth"),
            position.alias("place"),
            boundaries.otherwise(state["ends"]).alias("ends"),
        )

    def split_tokens(tokens: Column) -> Column:
        def extract_child(start: Column, end: Column) -> Column:
            child = regexp_replace(
                array_join(F.slice(tokens, start + 1, end - start), ""), r".\z", ""
            )
            return btrim(child, lit(" \t\r\n"))

        initial_state = expr(
            "named_struct('depth', 0, 'place', 0, 'ends', CAST(array() AS ARRAY<INT>))"
        )
        boundaries = aggregate(tokens, initial_state, scan_token)["ends"]
        return _evaluate_once(
            boundaries,
            lambda positions: zip_with(
                positions, F.slice(positions, 2, size(positions)), extract_child
            ),
        )

    children = _evaluate_once(
        regexp_extract_all(container, lit(_UP_TO_PUNCTUATION), 0), split_tokens
    )
    return F.filter(children, lambda child: child != "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, bound as a lambda argument so it is evaluated once however often it is referenced."""
    return transform(array(value), func)[0]

"""Extract the path and kind of every value in an arbitrarily nested JSON object using only built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count_if,
    flatten,
    from_json,
    left,
    lit,
    ltrim,
    map_entries,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from cartlake.functions.json_values import JSON_PARSE_OPTIONS, JSON_STRING
from cartlake.sources.scratch import materialize_with_metrics

# Integers of up to 64 bits, integers of up to 38 digits, and all other numbers.
NUMBER_KINDS = ("integer", "long_integer", "fraction")

_LEVELS_PER_PASS = 5
# Group 1 captures everything before the next string that is not an object key.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{JSON_STRING}(?=\s*+:))*+){JSON_STRING}'


def with_json_paths(
    df: DataFrame,
    json_col: str,
    format_key: Callable[[Column], Column] = lambda key: key,
) -> DataFrame:
    """Replace `json_col` with `found`, an array with one `kind.path` per value, e.g. `fraction.products[].price`.

    `json_col` must contain a valid JSON object. A kind is `object`, `array`, `string`, `boolean`, `null` or one of
    `NUMBER_KINDS`. `format_key` converts a key to a path segment. Each pass parses a few nesting levels within the
    row, and only deeper documents need another pass. Spark cannot parse values nested more than 1000 levels deep,
    so these are reported as `null`.
    """

    def parse_children(parent: Column) -> Column:
        def build_child(segment: Column, value: Column) -> Column:
            return struct(
                concat(parent["path"], segment).alias("path"), value.alias("text")
            )

        entries = map_entries(
            from_json(parent["text"], "MAP<STRING, STRING>", JSON_PARSE_OPTIONS)
        )
        object_children = transform(
            entries,
            lambda entry: build_child(
                concat(lit("."), format_key(entry["key"])), entry["value"]
            ),
        )
        elements = from_json(parent["text"], "ARRAY<STRING>", JSON_PARSE_OPTIONS)
        array_children = transform(
            elements, lambda element: build_child(lit("[]"), element)
        )
        return coalesce(
            when(parent["text"].startswith("{"), object_children).otherwise(
                array_children
            ),
            array(),
        )

    # Parsing strips quotes, so replace every string value with "s" to keep strings distinguishable from other types.
    normalized_json = regexp_replace(
        ltrim(json_col, lit(" \t\r\n")), _NEXT_STRING_VALUE, '$1"s"'
    )
    root = struct(lit("").alias("path"), normalized_json.alias("text"))
    pending_df = df.withColumns(
        {"found": array().cast("array<string>"), "_nested": array(root)}
    ).drop(json_col)
    next_level = flatten(transform("_nested", parse_children))
    column_updates = {
        "found": concat(
            "found",
            transform(
                "_level",
                lambda node: concat(_infer_json_kind(node["text"]), node["path"]),
            ),
        ),
        "_nested": F.filter(
            "_level", lambda node: left(node["text"], lit(1)).isin("{", "[")
        ),
    }
    finished_df = pending_df.limit(0)
    is_finished = size("_nested") == 0
    while True:
        for _ in range(_LEVELS_PER_PASS):
            pending_df = pending_df.withColumn("_level", next_level).withColumns(
                column_updates
            )
        parsed_df, pending_metrics = materialize_with_metrics(
            pending_df.drop("_level"), documents=count_if(~is_finished)
        )
        finished_df = finished_df.unionByName(parsed_df.filter(is_finished))
        pending_df = parsed_df.filter(~is_finished)
        if not pending_metrics["documents"]:
            return finished_df.drop("_nested")


def split_kind_and_path(entry_col: str) -> list[Column]:
    """Split an element of `found` into `kind` and `path` columns."""
    parts = split(entry_col, r"\.", 2)
    return [parts[0].alias("kind"), parts[1].alias("path")]


def _infer_json_kind(text: Column) -> Column:
    first_char = left(text, lit(1))
    return (
        when(text.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(~text.rlike(r"^-?\d{1,38}$"), "fraction")
        .when(text.try_cast("bigint").isNotNull(), "integer")
        .otherwise("long_integer")
    )

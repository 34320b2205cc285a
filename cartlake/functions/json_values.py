"""Typed access to JSON strings and the VARIANT values parsed from them."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    rlike,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegralType

from cartlake.functions.columns import ColumnOrName

# Restrict Spark's JSON reader to standard JSON and lift its size and nesting limits.
JSON_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_INTEGER = "-?(0|[1-9][0-9]*)"
_JSON_NUMBER = rf"^{JSON_INTEGER}(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_NUMBER_TYPE = re.compile(r"\b(INT|BIGINT|DOUBLE)\b", re.IGNORECASE)


def is_json_object(text: ColumnOrName) -> Column:
    """Check that a string is exactly one JSON object, appending its hash as a sentinel to detect trailing content."""
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(wrapped, "ARRAY<STRUCT<_seal: BIGINT>>", JSON_PARSE_OPTIONS)
    return coalesce(
        rlike(text, lit(r"^\s*\{")) & (get(parsed, 1)["_seal"] == sentinel), lit(False)
    )


def parse_strict_integer(value: ColumnOrName) -> Column:
    """Extract a 64-bit integer from a VARIANT. Fractional values, quoted numbers and booleans return null."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def extract_json_number(text: ColumnOrName, key: str) -> Column:
    """Extract the number at a top-level key of a JSON object. Quoted numbers and booleans return null."""
    return from_json(text, f"{key} DOUBLE", JSON_PARSE_OPTIONS)[key]


def to_single_line(text: ColumnOrName) -> Column:
    """Strip line breaks and indentation. Safe for valid JSON, where they only occur between tokens."""
    return regexp_replace(text, r"[\r\n]\s*", "")


def key_count(text: ColumnOrName) -> Column:
    """Count the distinct top-level keys of a JSON object string. Returns null if nesting exceeds 1,000 levels."""
    return array_size(array_distinct(json_object_keys(text)))


def stringify_numeric_types(schema: str) -> str:
    """Return a DDL schema as a struct type with its numeric types replaced by STRING."""
    return f"STRUCT<{_NUMBER_TYPE.sub('STRING', schema)}>"


def cast_numeric_fields(struct_col: str, schema: str) -> Column:
    """Recursively cast the fields of a `stringify_numeric_types(schema)` column to their declared numeric types.

    Only values matching the JSON number grammar are cast, whether quoted or not. Other values, numbers that
    overflow their type, and fractional values in integer fields become null.
    """
    return F.expr(_build_cast_expr(struct_col, DataType.fromDDL(schema)))


def _build_cast_expr(expr: str, data_type: DataType, depth: int = 0) -> str:
    if not _NUMBER_TYPE.search(data_type.simpleString()):
        return expr
    is_number = f"{expr} RLIKE r'{_JSON_NUMBER}'"
    double_expr = f"try_cast({expr} AS DOUBLE)"
    if isinstance(data_type, DoubleType):
        return f"IF({is_number} AND abs({double_expr}) < double('Infinity'), {double_expr}, NULL)"
    if isinstance(data_type, IntegralType):
        integer_expr = f"try_cast(try_cast({expr} AS DECIMAL(38, 0)) AS {data_type.simpleString()})"
        return f"IF({is_number} AND {double_expr} % 1 = 0, {integer_expr}, NULL)"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item{depth} -> {_build_cast_expr(f'item{depth}', data_type.elementType, depth + 1)})"
    fields = (
        f"'{field.name}', {_build_cast_expr(f'{expr}.{field.name}', field.dataType, depth)}"
        for field in data_type
    )
    return f"IF({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"

"""Landing layer: parse raw API responses and landing files into documents."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    to_json,
    when,
)

from cartlake import schemas
from cartlake.functions.json_values import (
    JSON_INTEGER,
    extract_json_number,
    stringify_numeric_types,
    parse_strict_integer,
    cast_numeric_fields,
)
from cartlake.operators.documents import with_array_elements, with_json_views
from cartlake.operators.picking import latest_per_key

HTTP_OK = 200

# Numeric field per entity that is shown alongside each landed document for spot checks.
CHECK_FIELDS = {"carts": "total", "products": "price", "users": "age"}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses, adding an `outcome` and an `elements` array with each element's `id` and `document` text.

    `outcome` is the first match among `bad_status`, `bad_body` (not a complete JSON object), `no_array`
    (no array under the entity's key) and `ok`. `elements` is null unless the outcome is `ok`. `id` is null
    for any element that is not an object with an integer id.
    """
    is_http_ok = col("status").eqNullSafe(HTTP_OK)
    failure_reason = (
        when(~is_http_ok, "bad_status")
        .when(~col("is_object"), "bad_body")
        .when(isnull("elements"), "no_array")
    )
    parsed_df = with_array_elements(responses, when(is_http_ok, col("body")), "entity")
    return parsed_df.withColumn("outcome", failure_reason.otherwise("ok")).drop(
        "is_object"
    )


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per array element, keeping a single row for responses with no elements.

    `position` is 1-based and null when there are no elements. `document` is the element as single-line
    JSON, and `failed_body` holds the response body when the outcome is not `ok`.
    """
    response_cols = [
        "fetch_seq",
        "entity",
        "fetched_at",
        "status",
        "outcome",
        "failed_body",
    ]
    parsed_df = parse_responses(responses).withColumn(
        "failed_body", when(col("outcome") != "ok", col("body"))
    )
    elements_df = parsed_df.select(*response_cols, posexplode_outer("elements"))
    return elements_df.select(
        *response_cols, (col("pos") + 1).alias("position"), "col.*"
    )


def filter_documents(elements_df: DataFrame) -> DataFrame:
    """Filter the output of `explode_responses` to documents with a valid id."""
    return elements_df.filter(isnotnull("id")).select(
        "entity", "id", "fetch_seq", "fetched_at", "position", "document"
    )


def deduplicate_documents(elements_df: DataFrame) -> DataFrame:
    """Keep the latest document per entity and id, taking the last occurrence within the most recent response."""
    return latest_per_key(
        filter_documents(elements_df), ["entity", "id"], ["fetch_seq", "position"]
    ).drop("position")


def with_check_value(documents: DataFrame) -> DataFrame:
    """Extract the entity's check field from `document` into `check_value`, or null if it is not numeric."""
    check_values = [
        when(col("entity") == entity, extract_json_number("document", key))
        for entity, key in CHECK_FIELDS.items()
    ]
    return documents.withColumn("check_value", coalesce(*check_values))


def with_id_and_outcome(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` as a single document and add its `id` and an `outcome` of `malformed`, `no_id` or `ok`."""
    parsed_df = with_json_views(df, json_col, head="STRUCT<id: VARIANT>")
    return _with_outcome(parsed_df.withColumn("id", parse_strict_integer("head.id")))


def parse_landing_files(landing_files: DataFrame) -> DataFrame:
    """Parse landing files, adding `outcome`, `id` and one struct column per entity.

    For a valid file, the column named after its entity holds all fields of that entity's declared schema. Quoted
    numbers are coerced to numeric values, including the id.
    """
    view_schemas = {
        entity: stringify_numeric_types(schema)
        for entity, schema in schemas.DOCUMENTS.items()
    }
    parsed_df = with_json_views(
        landing_files, "body", head="STRUCT<id: VARIANT>", **view_schemas
    )
    quoted_id = regexp_extract(to_json("head.id"), f'^"({JSON_INTEGER})"$', 1).try_cast(
        "bigint"
    )
    typed_cols = {
        entity: when(
            isnotnull("id") & (col("entity") == entity),
            cast_numeric_fields(entity, schema),
        )
        for entity, schema in schemas.DOCUMENTS.items()
    }
    return _with_outcome(
        parsed_df.withColumn("id", coalesce(parse_strict_integer("head.id"), quoted_id))
    ).withColumns(typed_cols)


def _with_outcome(parsed_df: DataFrame) -> DataFrame:
    outcome = (
        when(isnull("head"), "malformed").when(isnull("id"), "no_id").otherwise("ok")
    )
    return parsed_df.withColumn("outcome", outcome).drop("head")


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return files that contain no valid document, with their raw body and rejection reason."""
    return parsed_df.filter(col("outcome") != "ok").select(
        "object_key", "entity", "modified_at", "body", col("outcome").alias("reason")
    )


def count_documents(documents_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Count documents per entity."""
    count_dfs = [
        df.agg(lit(entity).alias("entity"), count("*").alias("documents"))
        for entity, df in documents_by_entity.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)

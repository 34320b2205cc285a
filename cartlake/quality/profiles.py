"""Data profiling for tables and raw JSON files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    get,
    inline,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType

from cartlake.functions.columns import total
from cartlake.functions.json_values import is_json_object
from cartlake.operators.json_paths import (
    NUMBER_KINDS,
    split_kind_and_path,
    with_json_paths,
)

# All columns are unpivoted into these typed slots. Integers get their own so that 64-bit ids do not lose precision.
_VALUE_SLOTS = {"whole": "bigint", "fraction": "double", "text": "string"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, numeric min/max/mean and maximum string length.

    A single scan counts value frequencies for every column, and all statistics are derived from those counts.
    """
    cells = array(
        *(
            _build_cell_struct(index, field.name, field.dataType)
            for index, field in enumerate(df.schema)
        )
    )
    frequencies = df.select(inline(cells)).groupBy("column", *_VALUE_SLOTS).count()
    # Add an uncounted placeholder row per column so that an empty table still reports all its columns.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS column"
    )
    numeric_value = coalesce("fraction", "whole")
    count = col("count")
    has_value = numeric_value.isNotNull() | isnotnull("text")
    profile = (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column")
        .agg(
            total(count).alias("row_count"),
            total(when(~has_value, count)).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            (F.sum(numeric_value * count) / F.sum(when(has_value, count))).alias(
                "mean_value"
            ),
            F.max(length("text")).alias("max_length"),
        )
    )
    return profile.select(
        get(lit(df.columns), col("column")).alias("column_name"), *profile.columns[1:]
    )


def _build_cell_struct(index: int, name: str, dtype: DataType) -> Column:
    target_slot = (
        "whole"
        if isinstance(dtype, IntegralType)
        else "fraction" if isinstance(dtype, NumericType) else "text"
    )
    slots = [
        (col(name) if slot == target_slot else lit(None)).cast(slot_type).alias(slot)
        for slot, slot_type in _VALUE_SLOTS.items()
    ]
    return struct(lit(index).alias("column"), *slots)


def profile_json_paths(landing_files: DataFrame) -> DataFrame:
    """List every JSON path and type in each entity's files, with the time it was first seen.

    Paths look like `products[].price`, and `mixed` flags those with more than one non-null type.
    """
    valid_files = landing_files.filter(is_json_object("body")).select(
        "entity", "modified_at", "body"
    )
    normalized = transform(
        "found",
        lambda entry: regexp_replace(entry, f"^({'|'.join(NUMBER_KINDS)})", "number"),
    )
    with_paths = (
        with_json_paths(valid_files, "body")
        .withColumn("found", normalized)
        .withColumn("size", size("found"))
    )
    # Append each file's distinct entries to its full list so both counts are partially aggregated before the shuffle.
    exploded = posexplode_outer(concat("found", array_distinct("found"))).alias(
        "place", "entry"
    )
    entries = with_paths.select("entity", "modified_at", "size", exploded).filter(
        isnotnull("entry")
    )
    counts = entries.groupBy("entity", "entry").agg(
        count_if(col("place") < col("size")).alias("occurrences"),
        count_if(col("place") >= col("size")).alias("files"),
        F.min("modified_at").alias("first_seen"),
    )
    profile = counts.select(
        "entity",
        *reversed(split_kind_and_path("entry")),
        "occurrences",
        "files",
        "first_seen",
    )
    type_count = count_if(col("kind") != "null").over(
        Window.partitionBy("entity", "path")
    )
    return profile.withColumn("mixed", type_count > 1)

"""Load landing data into typed tables, inferring a schema that preserves every field."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    explode,
    flatten,
    inline,
    lit,
    replace,
    size,
    struct,
    url_encode,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cartlake import schemas
from cartlake.functions.json_values import (
    JSON_PARSE_OPTIONS,
    is_json_object,
    to_single_line,
)
from cartlake.jobs.landing_files import QUARANTINE
from cartlake.operators.json_paths import (
    NUMBER_KINDS,
    split_kind_and_path,
    with_json_paths,
)
from cartlake.session import cached, default_settings, run_concurrently
from cartlake.sources import files, scratch, tables
from cartlake.sources.landing import read_files

# Keys that differ only by case are distinct fields. Reading a table with such fields also requires this setting.
CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}

_NUMBER_TYPES = (LongType(), DecimalType(38, 0), DoubleType())


def load_landing(
    spark: SparkSession, landing_root: str, output_root: str, json_lines: bool = False
) -> dict[str, int]:
    """Run `load_files` on a landing area with one document per file (any layout), or per line if `json_lines`."""
    return load_files(read_files(spark, landing_root, json_lines), output_root)


def load_files(landing_files: DataFrame, output_root: str) -> dict[str, int]:
    """Write the JSON object bodies to a new table per entity. Return the per-entity and `unreadable` counts.

    The nested schema is inferred from all of an entity's documents. Numeric fields get the narrowest type that fits
    their values, and mixed-type fields keep each value as raw text. Quoted numbers, dates and empty strings remain
    strings. Unreadable files are written to `_quarantine`.
    """
    spark = landing_files.sparkSession
    flagged_df = landing_files.withColumn("readable", is_json_object("body"))
    with scratch.scope(spark), cached(flagged_df), default_settings(
        spark, CASE_SENSITIVE
    ):
        group_key = when(col("readable"), col("entity")).otherwise("unreadable")
        counts = dict(flagged_df.groupBy(group_key).count().collect())
        documents = flagged_df.filter("readable").select(
            "entity", to_single_line("body").alias("body")
        )
        paths_df = with_json_paths(documents, "body", _escape_key).select(
            "entity", explode("found").alias("entry")
        )
        json_types = defaultdict(lambda: defaultdict(set))
        for entity, json_type, path in (
            paths_df.distinct()
            .select("entity", *split_kind_and_path("entry"))
            .collect()
        ):
            json_types[entity][f".{path}"].add(json_type)

        def load_entity(entity: str) -> None:
            # Only the file-based JSON reader preserves the exact text of a number parsed into a string field.
            jsonl_path = scratch.new_scratch_path(spark, "lines")
            documents.filter(col("entity") == entity).select("body").write.text(
                jsonl_path
            )
            df = (
                spark.read.schema(_build_schema(json_types[entity]))
                .options(**JSON_PARSE_OPTIONS)
                .json(jsonl_path)
            )
            tables.write_table(df, files.join(output_root, entity))

        unreadable_df = flagged_df.filter("NOT readable").drop("readable")
        write_quarantine = partial(
            tables.write_table, unreadable_df, files.join(output_root, QUARANTINE)
        )
        run_concurrently(
            spark,
            write_quarantine,
            *(partial(load_entity, entity) for entity in schemas.ENTITIES),
        )
    return {name: counts.get(name, 0) for name in (*schemas.ENTITIES, "unreadable")}


def profile_fields(spark: SparkSession, output_root: str) -> DataFrame:
    """Return the data type, non-null count and numeric range of every populated leaf field in each entity's table."""

    def compute_row_stats(entity: str) -> DataFrame:
        df = spark.read.parquet(files.join(output_root, entity))
        leaf_stats = _summarise_leaf_fields(array(struct("*")), df.schema, "")
        return df.select(lit(entity).alias("entity"), inline(array(*leaf_stats)))

    with default_settings(spark, CASE_SENSITIVE):
        fields = reduce(
            DataFrame.union, map(compute_row_stats, schemas.ENTITIES)
        ).groupBy("entity", "path", "data_type")
        profile_df = fields.agg(
            count("*").alias("documents"),
            F.sum("value_count").alias("value_count"),
            F.min(array_min("numbers")).alias("min_value"),
            F.max(array_max("numbers")).alias("max_value"),
        )
        return scratch.materialize(profile_df.filter("value_count > 0"))


def _escape_key(key: Column) -> Column:
    """URL-encode a JSON key so that it contains no path separators."""
    return replace(url_encode(key), lit("."), lit("%2E"))


def _build_schema(types_by_path: Mapping[str, set[str]]) -> StructType:
    children = defaultdict(list)
    for parent, _, key in (
        path.rpartition(".")
        for path in sorted(types_by_path)
        if not path.endswith("[]")
    ):
        children[parent].append(key)

    def build_struct(path: str) -> StructType:
        return StructType(
            [
                StructField(unquote_plus(key), infer_type(f"{path}.{key}"))
                for key in children[path]
            ]
        )

    def infer_type(path: str) -> DataType:
        json_types = types_by_path.get(path, set()) - {"null"}
        if json_types == {"object"} and children[path]:
            return build_struct(path)
        if json_types == {"array"}:
            return ArrayType(infer_type(f"{path}[]"))
        if json_types and json_types.issubset(NUMBER_KINDS):
            return _NUMBER_TYPES[max(map(NUMBER_KINDS.index, json_types))]
        # Parquet does not support empty structs, so objects that are always empty are stored as maps.
        if json_types == {"object"}:
            return MapType(StringType(), StringType())
        return BooleanType() if json_types == {"boolean"} else StringType()

    return (
        build_struct("") if children[""] else StructType().add("_no_fields", "string")
    )


def _summarise_leaf_fields(
    values: Column, data_type: DataType, path: str
) -> Iterator[Column]:
    """Yield a summary struct for each leaf field of a row. `values` is an array of all the row's values at `path`."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _summarise_leaf_fields(
                values.getField(field.name), field.dataType, f"{path}.{field.name}"
            )
    elif isinstance(data_type, ArrayType):
        yield from _summarise_leaf_fields(
            flatten(array_compact(values)), data_type.elementType, f"{path}[]"
        )
    elif not isinstance(data_type, MapType):
        type_name = (
            "integer"
            if isinstance(data_type, (LongType, DecimalType))
            else data_type.simpleString()
        )
        yield struct(
            lit(path[1:]).alias("path"),
            lit(type_name).alias("data_type"),
            size(array_compact(values)).alias("value_count"),
            (values if isinstance(data_type, NumericType) else array())
            .cast("array<double>")
            .alias("numbers"),
        )

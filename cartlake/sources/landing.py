"""Readers and writers for the landing area: one folder of raw JSON per entity, with optional subfolders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, split, url_decode

from cartlake import schemas
from cartlake.functions.json_values import (
    JSON_PARSE_OPTIONS,
    stringify_numeric_types,
    cast_numeric_fields,
)
from cartlake.operators.documents import with_json_views
from cartlake.sources import files

UNREADABLE_IN = "unreadable_in"

# Writer options for compressed JSON Lines. Gzip is not splittable, so limit the number of records per file.
GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "25000"}

_CORRUPT_RECORD_COLUMN = "_unfit_text"


def read_documents(
    spark: SparkSession, root: str, entity: str, multi_line: bool = False
) -> DataFrame:
    """Read an entity's folder with its declared schema.

    Files are JSON Lines unless `multi_line` is set, in which case each holds one document with any formatting.
    Spark's JSON reader parses the documents that match the schema. Only mismatches, such as those with a
    quoted number, incur a second, lenient parse. Text that is not a JSON object produces a row with the
    source file path in `unreadable_in`, which is otherwise null.
    """
    schema = schemas.DOCUMENTS[entity]
    reader = spark.read.schema(f"{schema}, {_CORRUPT_RECORD_COLUMN} STRING").options(
        **JSON_PARSE_OPTIONS, recursiveFileLookup=True
    )
    raw_df = reader.json(
        files.join(root, entity),
        multiLine=multi_line,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    with_path_df = raw_df.withColumn("_file", col("_metadata.file_path"))
    reparsed_df = with_json_views(
        with_path_df, _CORRUPT_RECORD_COLUMN, _lenient=stringify_numeric_types(schema)
    )
    column_exprs = [
        f"IF({_CORRUPT_RECORD_COLUMN} IS NULL, {name}, _lenient.{name}) AS {name}"
        for name in raw_df.drop(_CORRUPT_RECORD_COLUMN).columns
    ]
    unreadable_expr = f"IF({_CORRUPT_RECORD_COLUMN} IS NOT NULL AND _lenient IS NULL, _file, NULL) AS {UNREADABLE_IN}"
    return reparsed_df.withColumn(
        "_lenient", cast_numeric_fields("_lenient", schema)
    ).selectExpr(*column_exprs, unreadable_expr)


def read_lines(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Read an entity's JSON Lines as raw text, with columns `entity` and `document`."""
    lines = spark.read.text(files.join(root, entity), recursiveFileLookup=True)
    return lines.select(lit(entity).alias("entity"), col("value").alias("document"))


def write_lines(
    documents: DataFrame, root: str, entity: str, mode: str = "errorifexists"
) -> None:
    """Write one entity's `document` column as JSON Lines, with multiple documents per file."""
    documents.filter(col("entity") == entity).select("document").write.mode(mode).text(
        files.join(root, entity)
    )


def read_files(spark: SparkSession, root: str, json_lines: bool = False) -> DataFrame:
    """Read a landing area as raw text, with columns `object_key`, `entity`, `modified_at` and `body`.

    Returns one row per file, including empty files, or one row per non-blank line if `json_lines` is set.
    """
    root_depth = files.qualify_path(spark, root).count("/")

    def read_entity(entity: str) -> DataFrame:
        raw_df = spark.read.text(
            files.join(root, entity), wholetext=not json_lines, recursiveFileLookup=True
        )
        text_df = raw_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_modification_time modified_at",
            "value body",
        )
        if not json_lines:
            # Spark lists zero-byte files but returns no rows for them.
            non_empty_files = spark.read.load(
                files.join(root, entity), "binaryFile", recursiveFileLookup=True
            )
            empty_files = files.get_input_files(raw_df).subtract(
                non_empty_files.select("_metadata.file_path")
            )
            text_df = text_df.unionByName(
                empty_files.withColumn("body", lit("")), allowMissingColumns=True
            )
        decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
        object_key = split(decoded_path, "/", root_depth + 2)[root_depth + 1]
        return text_df.select(
            object_key.alias("object_key"),
            lit(entity).alias("entity"),
            "modified_at",
            "body",
        )

    available_entities = [
        entity for entity in files.names(spark, root) if entity in schemas.ENTITIES
    ]
    if not available_entities:
        raise FileNotFoundError(
            f"{root} has no folder of {', '.join(schemas.ENTITIES)}"
        )
    landing_df = reduce(DataFrame.unionByName, map(read_entity, available_entities))
    return landing_df.filter(col("body").rlike(r"\S")) if json_lines else landing_df

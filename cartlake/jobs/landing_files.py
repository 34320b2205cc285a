"""Jobs for a landing area that was written as one file per document."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from cartlake import schemas
from cartlake.functions.json_values import to_single_line
from cartlake.operators.picking import latest_per_key
from cartlake.plans import landing
from cartlake.session import run_concurrently
from cartlake.sources import files, scratch, tables
from cartlake.sources.landing import write_lines

QUARANTINE = "_quarantine"
PARSED_FILES_DIR = "_kept_files"


def read_with_quarantine(landing_files: DataFrame, quarantine_folder: str) -> DataFrame:
    """Append rejected files to a quarantine table and return the `parse_landing_files` result for all files.

    The result is materialized so that each file is parsed once. Only rejected files retain their `body`.
    """
    parsed = landing.parse_landing_files(landing_files)
    materialized = scratch.materialize(
        parsed.withColumn("body", when(col("outcome") != "ok", col("body")))
    )
    tables.write_table(
        landing.get_rejected_files(materialized), quarantine_folder, "append"
    )
    return materialized


def compact(landing_files: DataFrame, target_root: str) -> DataFrame:
    """Compact the files into JSON Lines under a new root, keeping the latest file per entity and id.

    Rejected files go to `_quarantine`, and the source is not modified. Returns the stored manifest of
    retained files: `entity`, `id`, `object_key`, the number of `copies`, and the written `document`.
    """
    spark = landing_files.sparkSession
    classified = landing.with_id_and_outcome(landing_files, "body")
    valid = classified.filter(isnotnull("id")).select(
        "entity",
        "id",
        "object_key",
        "modified_at",
        to_single_line("body").alias("document"),
    )
    latest = latest_per_key(
        valid,
        ["entity", "id"],
        ["modified_at", "object_key"],
        count("*").alias("copies"),
    )
    manifest = latest.select("entity", "id", "object_key", "copies", "document")
    run_concurrently(
        spark,
        partial(
            tables.write_table, manifest, files.join(target_root, PARSED_FILES_DIR)
        ),
        partial(
            tables.write_table,
            landing.get_rejected_files(classified),
            files.join(target_root, QUARANTINE),
        ),
    )
    retained = spark.read.schema(manifest.schema).parquet(
        files.join(target_root, PARSED_FILES_DIR)
    )
    run_concurrently(
        spark,
        *(
            partial(write_lines, retained, target_root, entity)
            for entity in schemas.ENTITIES
        )
    )
    return retained

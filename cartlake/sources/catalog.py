"""Helpers for registering databases and external tables in the Spark catalog."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartlake.sources import files, scratch


def quoted(*parts: str) -> str:
    """Build a backtick-quoted SQL identifier from one or more name parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def location_clause(spark: SparkSession, folder: str) -> str:
    escaped_path = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def create_database(
    spark: SparkSession, database: str, folder: str | None = None
) -> None:
    """Create a database if it does not exist, storing managed tables in `folder` (default: the warehouse)."""
    location = location_clause(spark, folder) if folder else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location}")


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database in scratch space and return its name."""
    database = f"{prefix}_{uuid.uuid4().hex}"
    create_database(spark, database, scratch.new_scratch_path(spark, prefix))
    return database


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    folder: str,
    schema: str,
    partition_keys: Sequence[str] = (),
) -> bool:
    """Register a Parquet folder and its partitions. Return False without changes if the table already exists.

    `schema` is a DDL string that includes the partition keys. The table is external, so dropping it keeps the files.
    """
    qualified_name = quoted(database, table)
    create_database(spark, database)
    if spark.catalog.tableExists(qualified_name):
        return False
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_keys))})"
        if partition_keys
        else ""
    )
    location = location_clause(spark, folder)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema}) USING parquet {partition_clause} {location}"
    )
    if partition_keys:
        spark.catalog.recoverPartitions(qualified_name)
    return True


def sync_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    folder: str,
    schema: str,
    partition_keys: Sequence[str] = (),
) -> None:
    """Register an external table, or refresh its partitions and file listing if it already exists."""
    if not register_external_table(
        spark, database, table, folder, schema, partition_keys
    ):
        qualified_name = quoted(database, table)
        if partition_keys:
            spark.sql(f"MSCK REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        spark.catalog.refreshTable(qualified_name)

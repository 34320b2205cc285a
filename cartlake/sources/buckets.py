"""Bucketing for bronze tables, so that tables derived from the same documents can be joined without a shuffle.

Each bucket corresponds to one input partition. Each task therefore writes one file per table, and the write
needs no shuffle regardless of how the ids are ordered.

Spark stores bucketing metadata in the catalog, so a folder is temporarily registered as a table when it is written
or opened. The files are plain Parquet, with a trailing `_bucket` column that is not part of the declared schemas.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, pmod, spark_partition_id

from cartlake.schemas import BRONZE, BUCKET
from cartlake.sources import catalog, files, tables

# Allow bucketed joins when the tables are bucketed on only one of the join keys. Does not affect results.
JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Each bucket is joined by a single task, so prefer a shuffle for larger buckets (e.g. from a huge gzip file).
MAX_DOCUMENTS = 2_000_000

_MARKER = "_buckets"


class BucketLayout(NamedTuple):
    """Bucket layout of one read of a landing folder. Another read may partition the same documents differently."""

    reading: str
    buckets: int


def assign_buckets(documents: DataFrame) -> DataFrame:
    """Add the partition id as `_bucket`. Cache the result so that all derived tables get the same bucket ids."""
    return documents.withColumn(BUCKET, spark_partition_id())


def infer_bucket_layout(documents: DataFrame) -> BucketLayout | None:
    """Return the layout of the output of `assign_buckets`, or None if its tables should use a shuffle join.

    In particular, a shuffle is required if an id spans multiple buckets, since all its rows must be co-located.
    """
    conf = documents.sparkSession.conf
    if conf.get("spark.sql.sources.bucketing.enabled").lower() != "true":
        return None
    max_bucket_id, max_bucket_size = (
        documents.groupBy(BUCKET).count().agg(F.max(BUCKET), F.max("count")).first()
    )
    if (
        max_bucket_id is None
        or max_bucket_id >= int(conf.get("spark.sql.sources.bucketing.maxBuckets"))
        or max_bucket_size > MAX_DOCUMENTS
    ):
        return None
    ids = (
        documents.filter(isnotnull("id"))
        .groupBy("id")
        .agg((F.min(BUCKET) < F.max(BUCKET)).alias("scattered"))
    )
    return (
        BucketLayout(uuid.uuid4().hex, max_bucket_id + 1)
        if ids.filter("scattered").count() == 0
        else None
    )


def write(rows: DataFrame, folder: str, layout: BucketLayout) -> None:
    """Overwrite `folder` with `rows`, bucketed by their source `_bucket`, and record the layout in a marker file."""
    spark = rows.sparkSession
    bucketed_df = rows.select(
        *rows.drop(BUCKET).columns,
        _bucket_hash_key(spark, layout.buckets).alias(BUCKET),
    )
    with _temp_table_name(spark) as temp_table:
        writer = tables.table_writer(bucketed_df, "overwrite").bucketBy(
            layout.buckets, BUCKET
        )
        writer.saveAsTable(
            temp_table, "parquet", path=files.qualify_path(spark, folder)
        )
    if size_bytes := files.size(spark, folder):
        files.touch(
            spark,
            files.join(
                folder, f"{_MARKER}-{layout.reading}-{layout.buckets}-{size_bytes}"
            ),
        )
    else:
        # Empty buckets produce no files, but an empty table needs one to preserve its schema.
        tables.write_table(
            spark.createDataFrame([], rows.drop(BUCKET).schema), folder, "overwrite"
        )


def read_cobucketed_tables(
    spark: SparkSession, root: str, table_names: Sequence[str], run_date: int | None
) -> list[DataFrame]:
    """Read bronze tables like `tables.read_table`, adding `_bucket` to those that share the first table's layout."""
    if run_date is None:
        return [tables.read_table(spark, root, table) for table in table_names]
    folders = {
        table: tables.run_folder(files.join(root, table), run_date)
        for table in table_names
    }
    layouts = {
        table: _read_stored_layout(spark, folder) for table, folder in folders.items()
    }

    def read_bronze_table(table: str) -> DataFrame:
        layout = layouts[table]
        if layout is None or layout != layouts[table_names[0]]:
            return tables.read_table(spark, root, table, run_date)
        with _temp_table_name(spark) as temp_table:
            spark.sql(
                f"CREATE TABLE {temp_table} ({BRONZE[table]}, {BUCKET} BIGINT) USING parquet CLUSTERED BY ({BUCKET}) "
                f"INTO {layout.buckets} BUCKETS {catalog.location_clause(spark, folders[table])}"
            )
            return spark.table(temp_table)

    return [read_bronze_table(table) for table in table_names]


def _read_stored_layout(spark: SparkSession, folder: str) -> BucketLayout | None:
    """Return the marker file's layout, or None if it is missing or the folder size changed (e.g. after an append)."""
    for name in files.names(spark, folder):
        if name.startswith(_MARKER):
            _, read_id, num_buckets, size_bytes = name.split("-")
            return (
                BucketLayout(read_id, int(num_buckets))
                if int(size_bytes) == files.size(spark, folder)
                else None
            )
    return None


def _bucket_hash_key(spark: SparkSession, num_buckets: int) -> Column:
    """Map each `_bucket` to a key that hashes to a distinct bucket. Hashing the raw ids would cause collisions."""
    candidates = spark.range(64 * num_buckets, numPartitions=1)
    hash_keys = sorted(
        str(key)
        for _, key in candidates.groupBy(pmod(F.hash("id"), num_buckets))
        .min("id")
        .collect()
    )
    return expr(f"bigint(array({', '.join(hash_keys)})[{BUCKET} % {len(hash_keys)}])")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and open DataFrames remain usable."""
    name = catalog.quoted("spark_catalog", "default", f"cartlake_{uuid.uuid4().hex}")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

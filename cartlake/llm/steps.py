"""Spark helpers shared by the corpus operators: working tables, bounded broadcasts and bounded samples."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from cartlake.operators.ordered import scan_in_order
from cartlake.session import default_settings
from cartlake.sources import scratch

# Shuffle files are not read again once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, a sanitized, non-null `text` and any `extra_columns`."""
    return docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text(col("text")).alias("text"),
        *extra_columns
    )


def append_to_working_table(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Append `df` to a working table in shared scratch storage (a new one by default) and return the whole table."""
    spark = df.sparkSession
    folder = folder or scratch.new_scratch_path(spark, "corpus")
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate working tables it created."""
    folder = scratch.new_scratch_path(spark, "corpus")
    with scratch.scope(spark):
        return append_to_working_table(compute(), folder)


class _PickledByValue:
    """Wrapper that unpickles as `value`, even on an executor that cannot import the value's class."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size. Each Python worker reuses one copy across its tasks in a stage."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def broadcast_sequentially(
    spark: SparkSession, values: Iterable, search: Callable[[Broadcast], DataFrame]
) -> DataFrame:
    """Broadcast each value in turn, call `search` with it and return the union of the results.

    `values` must not be empty. Only one value is held in memory at a time.
    """
    folder = scratch.new_scratch_path(spark, "corpus")
    for value in values:
        broadcast = share(spark, value)
        results = append_to_working_table(search(broadcast), folder)
        broadcast.destroy()
    return results


def collect_in_blocks(
    df: DataFrame, sort_key: str, row_size: Column, max_block_size: int
) -> Iterator[pa.Table]:
    """Collect all rows to the driver, one block at a time.

    A block's total `row_size` exceeds `max_block_size` by at most one row. Empty input yields one empty block.
    """
    with_running_total = scan_in_order(df, [], [sort_key], sums={"_end": row_size})
    with_block_ids = append_to_working_table(
        with_running_total.select(
            *df.columns, floor(col("_end") / max_block_size).alias("_block")
        )
    )
    for block_id in range((with_block_ids.agg(F.max("_block")).first()[0] or 0) + 1):
        yield with_block_ids.filter(col("_block") == block_id).drop("_block").toArrow()


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest hashes, regardless of partitioning. Pass narrow rows, such as ids."""
    sample_fraction = 2 * max_rows / max(df.count(), 1)
    normalized_hash = pmod(xxhash64(*df.columns), lit(2**52)) / 2**52
    return (
        df.filter(normalized_hash < sample_fraction)
        .orderBy(normalized_hash)
        .limit(max_rows)
    )

"""Deduplication and top-N selection per group. Each operator reduces rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number, struct

from cartlake.functions.columns import ColumnOrName


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls sort lowest), plus any aliased aggregates in `aggs`."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row"), *aggs
    )
    return latest_df.select(*keys, "_row.*", *latest_df.columns[len(keys) + 1 :])


def get_latest_documents(feed: DataFrame) -> DataFrame:
    """Return the most recently fetched document for each id, regardless of arrival order."""
    return top_per_group(feed, ["id"], [desc("fetch_seq")], 1).drop("rank")


def deduplicate_fetches(feed: DataFrame) -> DataFrame:
    """Deduplicate on `fetch_seq`; rows that share it are duplicate deliveries of the same fetch."""
    return feed.dropDuplicates(["fetch_seq"])


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group sorted by `order_by`, with a 1-based `rank` column.

    Spark plans the filter as a WindowGroupLimit below the shuffle, so each task emits at most `limit`
    rows per group regardless of group size. This optimization applies to limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1000 by default.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)

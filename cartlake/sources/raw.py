"""Readers for the shop's raw tables: landing documents, feeds, the checkout log and saved API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from cartlake import schemas
from cartlake.sources import files

FEED_BY_ENTITY = {
    "carts": "cart_feed",
    "products": "product_feed",
    "users": "user_feed",
}


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(schemas.RAW[table]).parquet(
        files.join(data_dir, f"{table}.parquet")
    )


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the feeds of fetched documents, keyed by entity."""
    return {
        entity: read_raw(spark, data_dir, feed)
        for entity, feed in FEED_BY_ENTITY.items()
    }


def split_into_arrival_batches(
    archive: DataFrame, num_batches: int = 3, arrival_column: str = "landed_at"
) -> list[DataFrame]:
    """Split an archived feed by arrival time into batches of similar size. Each row is in exactly one batch."""
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        archive.agg(
            percentile_approx(unix_micros(arrival_column), percentiles, 100)
        ).first()[0]
        or []
    )
    batches, remaining = [], archive
    for cutoff in quantiles[:-1]:
        in_batch = col(arrival_column) <= timestamp_micros(lit(cutoff))
        batches.append(remaining.filter(in_batch))
        remaining = remaining.filter(~in_batch)
    return [*batches, remaining]

"""Incremental loads, reprocessing and point-in-time reads for bronze tables partitioned by run date."""

from collections.abc import Callable, Iterable, Mapping
from datetime import timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cartlake import schemas
from cartlake.functions.columns import total
from cartlake.functions.dates import to_run_date, run_date_start
from cartlake.operators.joins import null_safe_join
from cartlake.operators.picking import latest_per_key
from cartlake.plans import bronze
from cartlake.session import run_concurrently
from cartlake.sources import files, scratch, tables
from cartlake.sources.tables import RUN_DATE

_CART_TABLES = ("bronze_cart_header", "bronze_cart_items")


def arrival_days(feed: DataFrame) -> set[int]:
    """Return the distinct run dates in a feed. Collects one value per calendar day to the driver."""
    return {
        row[0] for row in feed.select(to_run_date("landed_at")).distinct().collect()
    }


def _group_by_run_date(feed: DataFrame) -> DataFrame:
    return tables.rebalance_by_run(bronze.deduplicate_with_run_date(feed))


def _filter_by_arrival_range(
    feed: DataFrame, start_date: int, end_date: int
) -> DataFrame:
    """Filter to an inclusive date range, using `landed_at` rather than a derived date to allow predicate pushdown."""
    landed_at = col("landed_at")
    return feed.filter(
        (landed_at >= run_date_start(start_date))
        & (landed_at < run_date_start(end_date) + timedelta(days=1))
    )


def _exclude_longest_date_range(feed: DataFrame, run_dates: set[int]) -> DataFrame:
    """Filter out the longest range of consecutive days in `run_dates`, so the scan can skip their files."""
    indexed_days = enumerate(sorted(map(run_date_start, run_dates)))
    date_ranges = [
        [day for _, day in group]
        for _, group in groupby(indexed_days, lambda pair: pair[1] - timedelta(pair[0]))
    ]
    if not date_ranges:
        return feed
    longest_range = max(date_ranges, key=len)
    landed_at = col("landed_at")
    return feed.filter(
        (landed_at < longest_range[0])
        | (landed_at >= longest_range[-1] + timedelta(days=1))
    )


def _write_entity_tables(
    entity: str,
    feed: DataFrame,
    bronze_root: str,
    table_names: Iterable[str],
    write: Callable[[str, DataFrame], None],
) -> None:
    """Mask and deduplicate a feed once, then call `write` with each table's name and DataFrame."""
    spark = feed.sparkSession
    metadata_cols = ["fetch_seq", "landed_at"]
    masked_df = bronze.mask_documents(
        entity,
        feed,
        tables.has_masked_reviews_marker(spark, bronze_root),
        metadata_cols,
    )
    with scratch.scope(spark):
        daily_df = scratch.materialize(_group_by_run_date(masked_df))
        run_concurrently(
            spark,
            *(
                partial(
                    write,
                    name,
                    bronze.build_table_from_masked(name, daily_df, [RUN_DATE]),
                )
                for name in table_names
            ),
        )


def append_new_days(
    spark: SparkSession, feeds: Mapping[str, DataFrame], bronze_root: str, end_date: int
) -> dict[str, list[int]]:
    """Load each table's missing daily partitions through `end_date`. Returns the loaded run dates per table.

    Each partition is loaded only once, so all data for `end_date` must have arrived. Progress is tracked per
    table: after a failure, the next run loads the partitions each table is still missing.
    """

    def load_entity(entity: str) -> dict[str, list[int]]:
        table_paths = {
            table: files.join(bronze_root, table)
            for table in bronze.get_entity_tables(entity)
        }
        existing_days = {
            table: tables.list_run_dates(spark, path)
            for table, path in table_paths.items()
        }
        feed = _exclude_longest_date_range(
            feeds[entity], set.intersection(*existing_days.values())
        )
        complete_days = {day for day in arrival_days(feed) if day <= end_date}
        missing_days = {
            table: sorted(complete_days - days) for table, days in existing_days.items()
        }

        def write_partitions(table: str, df: DataFrame) -> None:
            tables.write_runs(
                df.filter(col(RUN_DATE).isin(missing_days[table])), table_paths[table]
            )
            # Mark a day as loaded even if its documents produced no rows for this table.
            for day in set(missing_days[table]) - tables.list_run_dates(
                spark, table_paths[table]
            ):
                files.touch(
                    spark,
                    files.join(
                        tables.run_folder(table_paths[table], day),
                        tables.SUCCESS_MARKER,
                    ),
                )

        if days := sorted(set().union(*missing_days.values())):
            new_df = _filter_by_arrival_range(feed, days[0], days[-1]).filter(
                to_run_date("landed_at").isin(days)
            )
            _write_entity_tables(
                entity,
                new_df,
                bronze_root,
                filter(missing_days.get, missing_days),
                write_partitions,
            )
        return missing_days

    results = run_concurrently(
        spark, *(partial(load_entity, entity) for entity in feeds)
    )
    return {
        table: days
        for days_by_table in results
        for table, days in days_by_table.items()
    }


def reprocess_runs(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    bronze_root: str,
    start_date: int,
    end_date: int,
    table_names: Iterable[str] = tuple(bronze.TABLES),
) -> None:
    """Rebuild the given tables' partitions from `start_date` through `end_date` using the archived feeds.

    A partition is emptied if its archived documents produce no rows for the table. Partitions with no archived
    documents cannot be rebuilt and are left unchanged, as are partitions outside the range.
    """
    table_names = set(table_names)

    def rebuild_entity(entity: str) -> None:
        archived_df = _filter_by_arrival_range(feeds[entity], start_date, end_date)
        archived_days = arrival_days(archived_df)

        def overwrite_partitions(table: str, df: DataFrame) -> None:
            table_path = files.join(bronze_root, table)
            tables.write_runs(df, table_path)
            rewritten_days = {
                day for (day,) in df.select(RUN_DATE).distinct().collect()
            }
            for day in (archived_days - rewritten_days) & tables.list_run_dates(
                spark, table_path
            ):
                tables.write_table(
                    df.drop(RUN_DATE).limit(0),
                    tables.run_folder(table_path, day),
                    "overwrite",
                )

        _write_entity_tables(
            entity,
            archived_df,
            bronze_root,
            table_names.intersection(bronze.get_entity_tables(entity)),
            overwrite_partitions,
        )

    run_concurrently(
        spark,
        *(
            partial(rebuild_entity, entity)
            for entity in {bronze.TABLES[table].entity for table in table_names}
        ),
    )


def store_cart_history(
    landed_df: DataFrame, landed_run_date: int, feed: DataFrame, bronze_root: str
) -> None:
    """Write all cart versions to the header and item tables with their `fetch_seq` (null for landing carts)."""
    versions_df = _group_by_run_date(feed).unionByName(
        landed_df.withColumn(RUN_DATE, lit(landed_run_date)), allowMissingColumns=True
    )

    def write_history(table: str) -> None:
        flattened_df = bronze.TABLES[table].flatten(
            versions_df, ["fetch_seq", RUN_DATE]
        )
        tables.write_runs(flattened_df, files.join(bronze_root, table))

    run_concurrently(
        landed_df.sparkSession,
        *(partial(write_history, table) for table in _CART_TABLES),
    )


def carts_as_of(spark: SparkSession, bronze_root: str, run_date: int) -> DataFrame:
    """Return the latest version of each cart as of `run_date`. Later partitions are pruned."""

    def read_as_of(table: str) -> DataFrame:
        runs_df = tables.read_runs(
            spark,
            files.join(bronze_root, table),
            f"fetch_seq BIGINT, {schemas.BRONZE[table]}",
        )
        return runs_df.filter(col(RUN_DATE) <= run_date)

    headers_df, items_df = map(read_as_of, _CART_TABLES)
    version_keys = ["cart_id", RUN_DATE, "fetch_seq"]
    latest_df = latest_per_key(
        headers_df.select(*version_keys, "user_id", "discountedTotal"),
        ["cart_id"],
        ["fetch_seq", RUN_DATE],
    )
    item_totals_df = items_df.groupBy(*version_keys).agg(
        count("*").alias("lines"), total("quantity").alias("units")
    )
    return null_safe_join(latest_df, item_totals_df, version_keys, "left").fillna(
        0, ["lines", "units"]
    )

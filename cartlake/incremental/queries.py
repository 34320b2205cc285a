"""Incremental jobs that run on a directory of raw tables and process each feed in arrival order."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake import schemas
from cartlake.incremental import bronze_runs, history, upserts
from cartlake.incremental.backfill import LateProductBackfill
from cartlake.incremental.lakehouse import IncrementalLakehouse
from cartlake.plans.shop import Shop
from cartlake.quality.census import compute_run_stats
from cartlake.reports.sales import revenue_by_category_and_country
from cartlake.sources import files, scratch, tables
from cartlake.sources.raw import split_into_arrival_batches, read_feeds

RUN_CUT_OFFS = (datetime(2026, 1, 11, tzinfo=UTC), datetime(2026, 1, 21, tzinfo=UTC))


def lakehouse_incremental(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[datetime] = RUN_CUT_OFFS
) -> DataFrame:
    """Load the landing documents, then one feed batch per cut-off interval, and report gold revenue after each run."""
    shop = Shop(spark, data_dir)
    lake = IncrementalLakehouse(spark, scratch.new_scratch_path(spark, "lakehouse"))
    arrival_run_no = sum(
        ((col("landed_at") >= cut_off).cast("int") for cut_off in cut_offs), lit(1)
    )
    batches = [{entity: shop.landed(entity) for entity in schemas.ENTITIES}]
    for run_no in range(1, len(cut_offs) + 2):
        feeds = read_feeds(spark, data_dir)
        batches.append(
            {
                entity: feed.filter(arrival_run_no == run_no)
                for entity, feed in feeds.items()
            }
        )

    reports = []
    for run_no, batch in enumerate(batches):
        commit = lake.apply(batch)
        gold_tables = {
            name: lake.tables[name].read(as_of=commit) for name in schemas.GOLD
        }
        reports.append(
            revenue_by_category_and_country(**gold_tables).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return reduce(DataFrame.union, reports).drop("units")


def bronze_append_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds into bronze in two runs, the second appending only new days, and return counts per partition."""
    root = scratch.new_scratch_path(spark, "bronze")
    feeds = read_feeds(spark, data_dir)
    days = sorted(set().union(*map(bronze_runs.arrival_days, feeds.values())))
    for end_day in (days[len(days) // 2], days[-1]) if days else ():
        bronze_runs.append_new_days(spark, feeds, root, end_day)
    return compute_run_stats(
        {
            table: tables.read_runs(spark, files.join(root, table), schema)
            for table, schema in schemas.BRONZE.items()
        }
    )


def bronze_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    run_date: int = 20260115,
    landed_run_date: int = 20251231,
) -> DataFrame:
    """Write the full cart history and return the snapshot as of `run_date`."""
    shop = Shop(spark, data_dir)
    root = scratch.new_scratch_path(spark, "bronze")
    bronze_runs.store_cart_history(
        shop.carts, landed_run_date, shop.raw("cart_feed"), root
    )
    return bronze_runs.carts_as_of(spark, root, run_date)


def _load_and_upsert(
    table: upserts.UpsertTable, landing_df: DataFrame, feed_df: DataFrame
) -> upserts.UpsertTable:
    table.load(landing_df)
    for batch in split_into_arrival_batches(feed_df):
        table.apply(batch)
    return table


def dim_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full user feed and return the user dimension with each row's change type."""
    shop = Shop(spark, data_dir)
    table = upserts.user_dimension(spark, scratch.new_scratch_path(spark, "users"))
    return upserts.with_change_type(
        _load_and_upsert(table, shop.users, shop.raw("user_feed")).stored
    )


def dim_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full product feed and return the product dimension."""
    shop = Shop(spark, data_dir)
    table = upserts.product_dimension(
        spark, scratch.new_scratch_path(spark, "products")
    )
    return _load_and_upsert(table, shop.products, shop.raw("product_feed")).read()


def fact_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full cart feed and return the order fact table."""
    shop = Shop(spark, data_dir)
    table = upserts.order_fact(
        spark, scratch.new_scratch_path(spark, "orders"), shop.catalogue
    )
    return _load_and_upsert(table, shop.carts, shop.raw("cart_feed")).read()


def late_product_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart line deferred by the initial load, with the late-arriving product that resolved it, if any."""
    shop = Shop(spark, data_dir)
    backfill = LateProductBackfill(spark, scratch.new_scratch_path(spark, "backfill"))
    backfill.load(shop.carts, shop.catalogue)
    for batch in split_into_arrival_batches(shop.raw("product_feed")):
        backfill.release(batch)
    line_columns = [
        "cart_id",
        "line_no",
        "user_id",
        "product_id",
        "quantity",
        "discounted_total",
    ]
    return backfill.held.read().select(
        *line_columns, "category", "brand", "released_at"
    )


def product_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 product history, with one validity period per change of price, category or brand."""
    shop = Shop(spark, data_dir)
    return history.product_change_history(shop.products, shop.raw("product_feed"))


def cart_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fetched cart line's price with the list price as of its fetch time."""
    shop = Shop(spark, data_dir)
    return history.cart_price_as_of(
        shop.raw("cart_feed"), shop.products, shop.raw("product_feed")
    )

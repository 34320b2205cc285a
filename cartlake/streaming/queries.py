"""Queries that replay an archived raw feed through each streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.landing import with_check_value
from cartlake.plans.shop import Shop
from cartlake.sources import scratch
from cartlake.sources.raw import read_raw
from cartlake.streaming.activity import HourlyCarts, ShopperSessions
from cartlake.streaming.job import StreamJob
from cartlake.streaming.layers import CartsToBronze, MaskedProfiles, ResponsesToLanding
from cartlake.streaming.revenue import CategoryRevenue
from cartlake.streaming.stock import StockAlerts


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job_class: type[StreamJob],
    *static_dfs: DataFrame
) -> DataFrame:
    job = job_class(spark, scratch.new_scratch_path(spark, "stream"), *static_dfs)
    # The inbox holds raw documents containing PII, so delete it as soon as the replay ends.
    with scratch.scope(spark):
        job.replay(
            read_raw(spark, data_dir, job_class.feed),
            scratch.new_scratch_path(spark, "inbox"),
        )
    return job.read()


def stream_responses_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document per entity and id, with the number of versions received."""
    documents = with_check_value(_replay_stream(spark, data_dir, ResponsesToLanding))
    return documents.select(
        "entity", "id", "fetch_seq", "fetched_at", "check_value", "versions"
    )


def stream_carts_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of every cart version, with duplicate deliveries removed."""
    return _replay_stream(spark, data_dir, CartsToBronze)


def stream_masked_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of each user's latest masked profile."""
    contact_cols = [
        "first_name",
        "last_name",
        "email_address",
        "phone_number",
        "ip_address",
    ]
    detail_cols = ["company_name", "job_title", "home_city", "country"]
    return _replay_stream(spark, data_dir, MaskedProfiles).select(
        "user_id", "fetch_seq", "versions", *contact_cols, *detail_cols
    )


def stream_hourly_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart activity per fetch hour, including late-arriving documents."""
    return _replay_stream(spark, data_dir, HourlyCarts)


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category over the latest version of each cart."""
    return _replay_stream(
        spark, data_dir, CategoryRevenue, Shop(spark, data_dir).catalogue
    )


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a product sold out or was restocked."""
    return _replay_stream(spark, data_dir, StockAlerts, Shop(spark, data_dir).catalogue)


def stream_shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's cart sessions, split on inactivity gaps of more than 30 minutes."""
    return _replay_stream(spark, data_dir, ShopperSessions)

"""Gap-based sessionization of events per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from cartlake.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    epoch_period_index,
)
from cartlake.operators.joins import null_safe_join


def with_session_start(
    events: DataFrame, key: str, timestamp_col: str, gap_seconds: int
) -> DataFrame:
    """Add `session_start`. An inactivity gap strictly longer than `gap_seconds` starts a new session.

    Events are grouped into time buckets of `gap_seconds`, so a session boundary cannot fall within a bucket.
    The window runs over buckets rather than events, so its size is bounded by the time range even for hot keys.
    """
    bucketed_events_df = events.withColumn(
        "_slot", epoch_period_index(timestamp_col, gap_seconds)
    )
    bucket_bounds_df = bucketed_events_df.groupBy(key, "_slot").agg(
        F.min(timestamp_col).alias("first"), F.max(timestamp_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    idle_micros = micros_between(lag("last").over(window), "first")
    is_new_session = idle_micros.isNull() | (
        idle_micros > gap_seconds * MICROS_PER_SECOND
    )
    session_starts_df = bucket_bounds_df.withColumn(
        "opening", when(is_new_session, col("first"))
    ).select(key, "_slot", F.max("opening").over(window).alias("session_start"))
    return null_safe_join(bucketed_events_df, session_starts_df, [key, "_slot"]).drop(
        "_slot"
    )

"""Streaming aggregates of shopping activity: hourly metrics and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.dates import (
    SECONDS_PER_DAY,
    is_late,
    epoch_period_index,
    utc_hour,
)
from cartlake.functions.money import total_amount
from cartlake.operators.flatten import project
from cartlake.operators.joins import null_safe_join
from cartlake.operators.sessions import with_session_start
from cartlake.plans.bronze import CART_KEYS
from cartlake.sources import files, scratch
from cartlake.sources.keyed import KeyedTable
from cartlake.streaming.job import StreamJob, foreach_batch_sink, upsert_sink

SESSION_GAP_SECONDS = 30 * 60

_HOURLY_CARTS_SCHEMA = """
    hour_start TIMESTAMP, documents BIGINT, carts BIGINT, shoppers BIGINT, cart_value DOUBLE,
    late_documents BIGINT"""
_EVENTS_SCHEMA = "fetch_seq BIGINT, fetched_at TIMESTAMP, cart_id BIGINT, user_id BIGINT, cart_value DOUBLE"
_SESSIONS_SCHEMA = """
    user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, documents BIGINT, carts BIGINT,
    last_cart_value DOUBLE"""


class HourlyCarts(StreamJob):
    """Aggregates cart activity by UTC fetch hour. A late document updates the hour in which it was fetched."""

    feed = "cart_feed"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = KeyedTable(
            spark, self.folder("hours"), _HOURLY_CARTS_SCHEMA, ["hour_start"]
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Structured Streaming has no exact distinct count. Instead, unpivot each document into document, cart
        # and shopper id rows, deduplicate them within each hour, and count the result.
        unpivoted = stream.select(
            utc_hour("fetched_at").alias("hour_start"),
            "discountedTotal",
            is_late("fetched_at", "landed_at").alias("late"),
            expr(
                "stack(3, 'document', fetch_seq, 'cart', id, 'shopper', userId) AS (kind, sighted)"
            ),
        )
        deduplicated = unpivoted.filter(isnotnull("sighted")).dropDuplicates(
            ["hour_start", "kind", "sighted"]
        )
        is_document = col("kind") == "document"
        hourly_metrics = deduplicated.groupBy("hour_start").agg(
            count_if(is_document).alias("documents"),
            count_if(col("kind") == "cart").alias("carts"),
            count_if(col("kind") == "shopper").alias("shoppers"),
            total_amount(when(is_document, col("discountedTotal"))).alias("cart_value"),
            count_if(is_document & col("late")).alias("late_documents"),
        )
        return {"hours": upsert_sink(hourly_metrics, self.hours)}

    def read(self) -> DataFrame:
        return self.hours.read()


class ShopperSessions(StreamJob):
    """Sessionizes each shopper's cart activity. An inactivity gap of more than 30 minutes starts a new session.

    A batch recomputes only the sessions within 30 minutes of one of its documents, which a late document may
    extend or merge, and reads only the day partitions of the event log that those sessions span. Spark's
    `session_window` would need a watermark for this, and would therefore drop late rows.
    """

    feed = "cart_feed"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        # `session_start` is the first key column, so files are sorted by time and a batch can skip other days' files.
        self.sessions = KeyedTable(
            spark,
            self.folder("sessions"),
            _SESSIONS_SCHEMA,
            ["session_start", "user_id"],
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = project(
            stream,
            CART_KEYS | {"cart_value": "discountedTotal"},
            ["fetch_seq", "fetched_at"],
        )
        return {
            "sessions": foreach_batch_sink(
                events.filter(isnotnull("user_id")), self._update
            )
        }

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        ts = col("fetched_at")
        log_path = self.folder("events")
        events, bounds = scratch.materialize_with_metrics(
            batch, low=F.min(unix_micros(ts)), high=F.max(unix_micros(ts))
        )
        by_day = events.withColumns(
            {"day": epoch_period_index(ts, SECONDS_PER_DAY), "batch": lit(batch_id)}
        )
        writer = by_day.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(log_path, mode="overwrite", partitionBy=["day", "batch"])

        affected_sessions = scratch.materialize(
            self._sessions_beside(events, bounds["low"] or 0, bounds["high"] or 0)
        )
        start = col("session_start")
        end = col("session_end")
        if (
            days := affected_sessions.select(
                _explode_periods(start, end, SECONDS_PER_DAY)
            )
            .distinct()
            .collect()
        ):
            reader = self.spark.read.schema(_EVENTS_SCHEMA).option(
                "recursiveFileLookup", True
            )
            logged_events = reader.parquet(
                *(files.join(log_path, f"day={day}") for (day,) in days)
            )
            event_slots = logged_events.withColumn(
                "slot", epoch_period_index(ts, SESSION_GAP_SECONDS)
            )
            session_slots = affected_sessions.withColumn(
                "slot", _explode_periods(start, end, SESSION_GAP_SECONDS)
            )
            history = null_safe_join(
                event_slots,
                session_slots,
                ["user_id", "slot"],
                "left_semi",
                ts.between(start, end),
            )
            events = events.unionByName(history.drop("slot"))
        self.sessions.replace(
            summarize_sessions(events.distinct()),
            affected_sessions.select(*self.sessions.key),
            batch_id,
        )

    def _sessions_beside(
        self, events: DataFrame, earliest_micros: int, latest_micros: int
    ) -> DataFrame:
        """Return the stored sessions that contain, or would be extended by, any of the events."""
        gap = expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
        start = col("session_start")
        end = col("session_end")

        def is_within_gap(first: Column, last: Column) -> Column:
            return (end >= first - gap) & (start <= last + gap)

        bounds = (
            timestamp_micros(lit(micros)) for micros in (earliest_micros, latest_micros)
        )
        candidates = (
            self.sessions.read()
            .filter(is_within_gap(*bounds))
            .select("user_id", start, end)
        )
        slots = candidates.withColumn(
            "slot", _explode_periods(start - gap, end + gap, SESSION_GAP_SECONDS)
        )
        activity = events.groupBy(
            "user_id",
            epoch_period_index("fetched_at", SESSION_GAP_SECONDS).alias("slot"),
        )
        activity = activity.agg(
            F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
        )
        matched = null_safe_join(
            slots,
            activity,
            ["user_id", "slot"],
            "left_semi",
            is_within_gap(col("first"), col("last")),
        )
        return matched.drop("slot").distinct()


def _explode_periods(start: Column, end: Column, period_seconds: int) -> Column:
    return explode(
        sequence(
            epoch_period_index(start, period_seconds),
            epoch_period_index(end, period_seconds),
        )
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated cart events into one row per session."""
    sessionized = with_session_start(
        events, "user_id", "fetched_at", SESSION_GAP_SECONDS
    )
    return sessionized.groupBy("user_id", "session_start").agg(
        F.max("fetched_at").alias("session_end"),
        count("*").alias("documents"),
        countDistinct("cart_id").alias("carts"),
        max_by("cart_value", "fetch_seq").alias("last_cart_value"),
    )

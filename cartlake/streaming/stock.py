"""Streaming alerts for products that sell out or are restocked."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from cartlake.operators.joins import join_on_id
from cartlake.operators.ordered import scan_in_order
from cartlake.sources import files, scratch, tables
from cartlake.sources.keyed import KeyedTable, filter_by_keys
from cartlake.streaming.job import StreamJob, foreach_batch_sink

_READINGS_SCHEMA = (
    "product_id BIGINT, fetch_seq BIGINT, fetched_at TIMESTAMP, stock BIGINT"
)
_ALERTS_SCHEMA = "product_id BIGINT, fetch_seq BIGINT, fetched_at TIMESTAMP, alert STRING, previous_stock BIGINT, stock BIGINT"


class StockAlerts(StreamJob):
    """Emits an alert whenever a product goes in or out of stock between consecutive fetched versions.

    Each product's first reading is its catalogue stock when the job first runs. In-order versions need only the
    product's latest reading. An out-of-order version changes the history of later ones, so the readings log is
    read for that product only, and its alerts from that version onwards are recomputed or retracted.
    """

    feed = "product_feed"

    def __init__(self, spark: SparkSession, root: str, catalogue: DataFrame):
        super().__init__(spark, root)
        self.opening_stock = catalogue.select(
            "product_id", col("quantity_in_stock").alias("stock")
        ).dropna()
        self.last_readings = KeyedTable(
            spark, self.folder("last_readings"), _READINGS_SCHEMA, ["product_id"]
        )
        self.alerts = KeyedTable(
            spark, self.folder("alerts"), _ALERTS_SCHEMA, ["product_id", "fetch_seq"]
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        readings = stream.select(
            col("id").alias("product_id"), "fetch_seq", "fetched_at", "stock"
        )
        return {
            "alerts": foreach_batch_sink(
                readings.filter(isnotnull("stock")), self._update
            )
        }

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            batch = batch.unionByName(self.opening_stock, allowMissingColumns=True)
        log_path = self.folder("readings")
        reader = self.spark.read.schema(_READINGS_SCHEMA)
        batch_path = files.join(log_path, f"batch={batch_id}")
        tables.write_table(
            batch.sortWithinPartitions("product_id"), batch_path, "overwrite"
        )
        new_readings = reader.parquet(batch_path)

        min_new_seqs = new_readings.groupBy("product_id").agg(
            F.min("fetch_seq").alias("oldest_new")
        )
        is_affected = col("fetch_seq") >= col("oldest_new")
        previous = self.last_readings.read_keys(new_readings, as_of=batch_id - 1).join(
            min_new_seqs, "product_id"
        )
        previous, late_counts = scratch.materialize_with_metrics(
            previous, products=count_if(is_affected)
        )
        readings = recent_readings = new_readings.unionByName(
            previous.drop("oldest_new")
        )
        stale_keys = None
        if late_counts["products"]:
            logged = filter_by_keys(
                reader.parquet(log_path).drop("batch"),
                previous.filter(is_affected).select("product_id"),
            )
            history = join_on_id(
                recent_readings.unionByName(logged), min_new_seqs, "product_id"
            )
            readings = _get_latest_readings(
                history, when(is_affected, col("fetch_seq"))
            )
            stale_keys = (
                join_on_id(logged, min_new_seqs, "product_id")
                .filter(is_affected)
                .select(*self.alerts.key)
            )
        self.alerts.replace(
            detect_stock_transitions(readings.distinct()), stale_keys, batch_id
        )
        self.last_readings.replace(
            _get_latest_readings(recent_readings), commit=batch_id
        )


def _get_latest_readings(readings: DataFrame, *extra_group_keys: Column) -> DataFrame:
    latest_reading = F.max(struct("fetch_seq", "fetched_at", "stock")).alias("reading")
    return (
        readings.groupBy("product_id", *extra_group_keys)
        .agg(latest_reading)
        .select("product_id", "reading.*")
    )


def detect_stock_transitions(readings: DataFrame) -> DataFrame:
    """Return the stock readings at which a product became `sold_out` or was `restocked`."""
    with_previous = scan_in_order(
        readings, ["product_id"], ["fetch_seq"], previous={"previous_stock": "stock"}
    )
    in_stock = col("stock") > 0
    transitions = with_previous.filter(in_stock != (col("previous_stock") > 0))
    return transitions.withColumn(
        "alert", when(in_stock, "restocked").otherwise("sold_out")
    )

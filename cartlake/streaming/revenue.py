"""Streaming aggregation of revenue by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, negative
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.columns import total
from cartlake.functions.money import from_cents, total_cents
from cartlake.operators.picking import get_latest_documents
from cartlake.plans import silver
from cartlake.sources.keyed import KeyedTable
from cartlake.streaming.job import StreamJob, foreach_batch_sink

_MEASURES = ("lines", "carts", "units", "gross_cents", "net_cents")
_TOTALS_SCHEMA = "category STRING, " + ", ".join(f"{name} BIGINT" for name in _MEASURES)


class CategoryRevenue(StreamJob):
    """Incrementally maintains category totals over the latest version of each cart.

    Each cart's contribution to each category is stored so that it can be retracted on update: a batch adds
    the new contributions of its changed carts and subtracts their previous ones, in exact integer cents.
    """

    feed = "cart_feed"

    def __init__(self, spark: SparkSession, root: str, catalogue: DataFrame):
        super().__init__(spark, root)
        self.catalogue = catalogue
        self.shares = KeyedTable(
            spark,
            self.folder("cart_shares"),
            f"cart_id BIGINT, fetch_seq BIGINT, {_TOTALS_SCHEMA}",
            ["cart_id"],
        )
        self.totals = KeyedTable(
            spark, self.folder("category_totals"), _TOTALS_SCHEMA, ["category"]
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": foreach_batch_sink(stream, self._update)}

    def read(self) -> DataFrame:
        amounts = [from_cents(f"{name}_cents").alias(name) for name in ("gross", "net")]
        return self.totals.read().select(
            "category", "lines", "carts", "units", *amounts
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        changed_carts = self.shares.newer(
            get_latest_documents(batch).withColumn("cart_id", col("id"))
        )
        self.shares.replace(
            self._shares_of(changed_carts),
            changed_carts.select("cart_id", "fetch_seq"),
            batch_id,
        )

        # Compute the delta from stored commits, so a restart right after the write above gives the same result.
        retractions = self.shares.read_keys(
            self.shares.changed_keys(batch_id), as_of=batch_id - 1
        )
        totals_and_deltas = (
            self.totals.read()
            .unionByName(
                self.shares.read_change(batch_id).select("category", *_MEASURES)
            )
            .unionByName(
                retractions.select(
                    "category", *(negative(name).alias(name) for name in _MEASURES)
                )
            )
        )
        updated_totals = totals_and_deltas.groupBy("category").agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )
        self.totals.overwrite(updated_totals.filter(col("lines") > 0), batch_id)

    def _shares_of(self, carts: DataFrame) -> DataFrame:
        orders = silver.orders_from_documents(carts, self.catalogue, ["fetch_seq"])
        return orders.groupBy("cart_id", "fetch_seq", "category").agg(
            count("*").alias("lines"),
            lit(1).alias("carts"),
            total("quantity").alias("units"),
            total_cents("line_total").alias("gross_cents"),
            total_cents("discounted_total").alias("net_cents"),
        )

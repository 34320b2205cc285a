"""Streaming jobs that keep the landing, bronze and silver layers up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from cartlake import schemas
from cartlake.jobs.ingest import LandingArea
from cartlake.operators.picking import deduplicate_fetches, latest_per_key
from cartlake.plans import bronze, silver
from cartlake.sources import tables
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.tables import RUN_DATE
from cartlake.streaming.job import StreamJob, upsert_sink


class ResponsesToLanding(StreamJob):
    """Continuously ingests API responses. Ingestion is idempotent, so the stream is stateless.

    Each batch upserts documents and receipts. Call `area.publish()` to refresh the JSON folders.
    """

    feed = "api_responses"
    arrival_column = "fetched_at"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.area = LandingArea(spark, root)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "documents": stream.writeStream.foreachBatch(
                lambda responses, _: self.area.take(responses)
            )
        }

    def read(self) -> DataFrame:
        return self.area.documents.read().join(
            self.area.version_counts(), ["entity", "id"]
        )


class CartsToBronze(StreamJob):
    """Appends every version of every cart to the header and item tables, exactly once.

    The file sink's metadata log determines which files belong to a table, so read these tables with Spark.
    """

    feed = "cart_feed"

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        carts = bronze.deduplicate_with_run_date(stream)
        flatteners = {
            "bronze_cart_header": bronze.cart_header,
            "bronze_cart_items": bronze.numbered_cart_items,
        }
        return {
            table: flatten(carts, ["fetch_seq", RUN_DATE])
            .writeStream.format("parquet")
            .partitionBy(RUN_DATE)
            .options(path=self.folder(table), compression="snappy")
            for table, flatten in flatteners.items()
        }

    def headers(self) -> DataFrame:
        return self._stored("bronze_cart_header", "fetch_seq BIGINT")

    def read(self) -> DataFrame:
        items = self._stored("bronze_cart_items", "fetch_seq BIGINT, line_no INT")
        return items.select(
            "fetch_seq", "line_no", RUN_DATE, *bronze.CART_KEYS, *bronze.LINE_FIELDS
        )

    def _stored(self, table: str, extra_columns_ddl: str) -> DataFrame:
        return tables.read_runs(
            self.spark,
            self.folder(table),
            f"{extra_columns_ddl}, {schemas.BRONZE[table]}",
        )


class MaskedProfiles(StreamJob):
    """Maintains the latest silver profile per user. Masking runs first, so raw values never reach state or storage."""

    feed = "user_feed"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"{schemas.SILVER['silver_user_profiles']}, fetch_seq BIGINT, versions BIGINT"
        self.profiles = KeyedTable(
            spark, self.folder("silver_user_profiles"), schema, ["user_id"]
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        masked = deduplicate_fetches(
            silver.user_profiles_from_documents(stream, ["fetch_seq"])
        )
        latest_profiles = latest_per_key(
            masked, ["user_id"], ["fetch_seq"], count("*").alias("versions")
        )
        return {"profiles": upsert_sink(latest_profiles, self.profiles)}

    def read(self) -> DataFrame:
        return self.profiles.read()

"""Gold tables updated from their feeds by incremental upserts instead of full rebuilds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from cartlake import schemas
from cartlake.operators.picking import get_latest_documents
from cartlake.plans import gold, silver
from cartlake.sources import scratch
from cartlake.sources.keyed import KeyedTable

_VERSION_COLUMNS = ["fetch_seq"]


class UpsertTable:
    """A gold table in which each id's rows come from its document with the highest `fetch_seq`.

    A newer document replaces all rows for its id, or deletes them if it produces none. A delete leaves a
    tombstone with its `fetch_seq`, so upserts are idempotent and batches can arrive out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        key: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self.stored = KeyedTable(
            spark, path, f"{schemas.GOLD[table]}, fetch_seq BIGINT", [key]
        )
        self._key = key
        self._rows_of = transform

    def load(self, landing_df: DataFrame) -> None:
        """Run the initial load from the landing documents, which are older than any fetched document."""
        self.stored.overwrite(
            self._rows_of(landing_df.withColumn("fetch_seq", lit(None).cast("bigint")))
        )

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of fetched documents. Only the rows of changed ids are written."""
        with scratch.scope(batch.sparkSession):
            changed_df = self.stored.newer(
                get_latest_documents(batch).withColumn(self._key, col("id"))
            )
            self.stored.replace(
                self._rows_of(changed_df),
                cleared=changed_df.select(self._key, "fetch_seq"),
            )

    def read(self) -> DataFrame:
        return self.stored.read()


def user_dimension(spark: SparkSession, path: str) -> UpsertTable:
    def transform(users: DataFrame) -> DataFrame:
        return gold.dim_users(
            silver.user_profiles_from_documents(users, _VERSION_COLUMNS),
            _VERSION_COLUMNS,
        )

    return UpsertTable(spark, path, "dim_users", "user_id", transform)


def product_dimension(spark: SparkSession, path: str) -> UpsertTable:
    """Return `dim_products`. Review metrics use only the latest document; products without reviews are deleted."""

    def transform(products: DataFrame) -> DataFrame:
        return gold.dim_products(
            silver.products_from_documents(products, _VERSION_COLUMNS), _VERSION_COLUMNS
        )

    return UpsertTable(spark, path, "dim_products", "product_id", transform)


def order_fact(spark: SparkSession, path: str, catalogue: DataFrame) -> UpsertTable:
    """Return `fact_orders`. Updating a cart replaces all its lines, and emptying it deletes them."""

    def transform(carts: DataFrame) -> DataFrame:
        return gold.fact_orders(
            silver.orders_from_documents(carts, catalogue, _VERSION_COLUMNS),
            _VERSION_COLUMNS,
        )

    return UpsertTable(spark, path, "fact_orders", "cart_id", transform)


def with_change_type(dimension: KeyedTable, base_commit: int = 0) -> DataFrame:
    """Return the dimension's rows, each labelled `inserted`, `updated` or `unchanged` relative to `base_commit`."""
    current_df = dimension.read()
    base_df = dimension.read(as_of=base_commit)
    attributes = struct(
        *(
            name
            for name in current_df.columns
            if name not in (*dimension.key, *_VERSION_COLUMNS)
        )
    )
    change_type = (
        when(isnull("before"), "inserted")
        .when(attributes.eqNullSafe(col("before")), "unchanged")
        .otherwise("updated")
    )
    joined_df = current_df.join(
        base_df.select(*dimension.key, attributes.alias("before")),
        dimension.key,
        "left",
    )
    return joined_df.select(*current_df.columns, change_type.alias("change_kind"))

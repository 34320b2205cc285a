"""Incremental processing of new documents through bronze, silver and gold."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, struct

from cartlake import schemas
from cartlake.operators.picking import get_latest_documents, top_per_group
from cartlake.plans import bronze, gold, silver
from cartlake.session import run_concurrently
from cartlake.sources import files, scratch, tables
from cartlake.sources.keyed import KeyedTable, filter_by_keys

# Documents without a `fetch_seq` are treated as older than any fetched document.
_LANDED_FETCH_SEQ = -(2**63)
_KEY_BY_TABLE = {
    "silver_user_profiles": "user_id",
    "silver_products": "product_id",
    "silver_orders": "cart_id",
}
_CATALOGUE_SCHEMA = "product_id BIGINT, category STRING, brand STRING"


class IncrementalLakehouse:
    """Incrementally updates silver and gold to match a full rebuild from each ID's latest document by `fetch_seq`.

    Each run writes a `run_no=N` partition to bronze and one commit to each keyed silver and gold table. Auxiliary
    silver tables store all current cart lines (including those with unknown products) and each product's category
    and brand, so existing orders can be recomputed without their source documents.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._bronze_root = files.join(root, "bronze")

        def open_table(
            layer: str, name: str, schema: str, *key_cols: str
        ) -> KeyedTable:
            return KeyedTable(spark, files.join(root, layer, name), schema, key_cols)

        self._versions = open_table(
            "bronze",
            "_versions",
            "id BIGINT, entity STRING, fetch_seq BIGINT",
            "id",
            "entity",
        )
        self._lines = open_table(
            "silver", "_cart_lines", schemas.SILVER["silver_orders"], "cart_id"
        )
        self._catalogue = open_table(
            "silver", "_catalogue", _CATALOGUE_SCHEMA, "product_id"
        )
        keys = _KEY_BY_TABLE | {
            name: _KEY_BY_TABLE[table.source] for name, table in gold.TABLES.items()
        }
        self.tables = {
            name: open_table(
                schemas.LAYER_OF[name], name, schemas.TABLES[name], keys[name]
            )
            for name in keys
        }

    def apply(self, documents: Mapping[str, DataFrame]) -> int:
        """Apply a batch of documents by entity. Returns the latest run number, for `tables[name].read(as_of=...)`.

        Duplicates and stale versions are ignored, and a batch containing only those creates no run. A run is
        committed once its bronze data is recorded; if it fails after that, the next call completes it first.
        """
        with scratch.scope(self.spark):
            self._propagate(self._versions.last_commit())
            self._store_news(documents, self._versions.last_commit() + 1)
            self._propagate(run_no := self._versions.last_commit())
        return run_no

    def _store_news(self, documents: Mapping[str, DataFrame], run_no: int) -> None:
        mask_reviews = tables.has_masked_reviews_marker(self.spark, self._bronze_root)

        def get_changes(entity: str) -> DataFrame:
            empty_df = tables.empty_table(
                self.spark, f"fetch_seq BIGINT, {schemas.DOCUMENTS[entity]}"
            )
            batch_df = documents.get(entity, empty_df).unionByName(
                empty_df, allowMissingColumns=True
            )
            batch_df = batch_df.withColumn(
                "fetch_seq", coalesce("fetch_seq", lit(_LANDED_FETCH_SEQ))
            )
            masked_df = bronze.mask_documents(
                entity, batch_df, mask_reviews, ["fetch_seq"]
            )
            return self._news_among(
                scratch.materialize(
                    masked_df.withColumn("entity", lit(entity)), tables.ZSTD
                )
            )

        def write_bronze(table: str) -> None:
            bronze_df = bronze.build_table_from_masked(
                table, changes_by_entity[bronze.TABLES[table].entity]
            )
            tables.write_table(
                bronze_df, self._bronze_folder(table, run_no), "overwrite"
            )

        change_dfs = run_concurrently(
            self.spark, *(partial(get_changes, entity) for entity in schemas.ENTITIES)
        )
        changes_by_entity = dict(zip(schemas.ENTITIES, change_dfs))
        versions_df = reduce(
            DataFrame.union,
            (df.select("id", "entity", "fetch_seq") for df in change_dfs),
        )
        if versions_df.count():
            run_concurrently(
                self.spark, *(partial(write_bronze, table) for table in bronze.TABLES)
            )
            self._versions.replace(versions_df, commit=run_no)
            self._store_lines(changes_by_entity["carts"], run_no)

    def _store_lines(self, carts_df: DataFrame, run_no: int) -> None:
        """Write lines directly from the nested carts, so the bronze join is only needed for failure recovery."""
        null_attributes = dict.fromkeys(["category", "brand"], lit(None))
        lines_df = silver.order_lines(carts_df.filter(isnotnull("id"))).withColumns(
            null_attributes
        )
        self._lines.replace(
            silver.to_orders_schema(lines_df),
            carts_df.select(col("id").alias("cart_id")),
            run_no,
        )

    def _news_among(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest document per ID in a materialized batch, if it is newer than any stored version.

        Only IDs and versions are compared. Full documents are shuffled once, or not at all if all are new.
        """
        versions_df = get_latest_documents(batch_df.select("id", "entity", "fetch_seq"))
        # Wrapping the ID in a struct makes the join null-safe and lets ranking and joining share one partitioning.
        join_key = struct("id").alias("_id")
        changed_ids_df = scratch.materialize(
            self._versions.newer(versions_df).select(join_key)
        )
        if changed_ids_df.count() == batch_df.count():
            return batch_df
        latest_df = top_per_group(
            batch_df.select("*", join_key), ["_id"], [desc("fetch_seq")], 1
        )
        return scratch.materialize(
            latest_df.join(changed_ids_df, "_id").select(*batch_df.columns), tables.ZSTD
        )

    def _propagate(self, run_no: int) -> None:
        """Apply a run's bronze changes to silver and gold. Each step is a numbered commit, so retries are idempotent."""
        if all(self.tables[name].last_commit() == run_no for name in gold.TABLES):
            return
        bronze_dfs = {
            table: self.spark.read.schema(schema).parquet(
                self._bronze_folder(table, run_no)
            )
            for table, schema in schemas.BRONZE.items()
        }

        def update_silver_and_gold(gold_name: str) -> None:
            silver_name, build_gold = gold.TABLES[gold_name]
            inputs, build_silver = silver.TABLES[silver_name]
            silver_table = self.tables[silver_name]
            if silver_name == "silver_orders":
                silver_table.replace(
                    *self._restated_orders(
                        *(bronze_dfs[table] for table in inputs), run_no
                    ),
                    run_no,
                )
            else:
                silver_table.replace(
                    build_silver(*(bronze_dfs[table] for table in inputs)),
                    bronze_dfs[inputs[0]].select(*silver_table.key),
                    run_no,
                )
            self.tables[gold_name].replace(
                build_gold(silver_table.read_change(run_no)),
                silver_table.changed_keys(run_no).distinct(),
                run_no,
            )

        run_concurrently(
            self.spark, *(partial(update_silver_and_gold, name) for name in gold.TABLES)
        )

    def _restated_orders(
        self,
        headers_df: DataFrame,
        items_df: DataFrame,
        products_df: DataFrame,
        run_no: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Return recomputed orders and cart IDs for carts that changed or contain a new or reclassified product."""
        catalogue_df = products_df.select("product_id", "category", "brand")
        changed_ids_df = headers_df.select("cart_id")
        *_, previous_catalogue_df = run_concurrently(
            self.spark,
            partial(
                self._lines.replace,
                headers_df.join(items_df, list(bronze.CART_KEYS)),
                changed_ids_df,
                run_no,
            ),
            partial(self._catalogue.replace, catalogue_df, commit=run_no),
            partial(self._catalogue.read_keys, catalogue_df, as_of=run_no - 1),
        )
        affected_lines_df = filter_by_keys(
            self._lines.read(as_of=run_no - 1),
            catalogue_df.subtract(previous_catalogue_df).select("product_id"),
        )
        affected_ids_df = scratch.materialize(
            affected_lines_df.select("cart_id")
            .distinct()
            .join(changed_ids_df, "cart_id", "left_anti")
        )
        # Lines for changed carts were just written, so only look up those of the other affected carts.
        previous_lines_df = scratch.materialize(
            self._lines.read_keys(affected_ids_df, as_of=run_no - 1), tables.ZSTD
        )
        lines_df = (
            self._lines.read_change(run_no)
            .unionByName(previous_lines_df)
            .drop("category", "brand")
        )
        return silver.to_orders_schema(
            silver.with_category_and_brand(
                lines_df, self._catalogue.read_keys(lines_df)
            )
        ), changed_ids_df.union(affected_ids_df)

    def _bronze_folder(self, table: str, run_no: int) -> str:
        return files.join(self._bronze_root, table, f"run_no={run_no}")

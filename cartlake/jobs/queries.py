"""Queries that run the batch jobs end to end on raw tables, write to scratch space and return the stored output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartlake import schemas
from cartlake.functions.json_values import key_count
from cartlake.jobs import inferred_load, ingest, landing_files, models
from cartlake.jobs.lakehouse import Lakehouse
from cartlake.plans import bronze, landing
from cartlake.reports.sales import revenue_by_category_and_country
from cartlake.sources import catalog, files, scratch, tables
from cartlake.sources.landing import read_lines
from cartlake.sources.raw import read_raw

RUN_SUMMARY = """
    SELECT run_date, count(*) AS row_count, count(DISTINCT cart_id) AS carts, count(DISTINCT user_id) AS users,
           CAST(coalesce(sum(CAST(discountedTotal AS DECIMAL(28, 2))), 0) AS DOUBLE) AS net
    FROM IDENTIFIER(:headers)
    GROUP BY run_date"""


def _ingest_responses(spark: SparkSession, data_dir: str) -> ingest.LandingArea:
    root = scratch.new_scratch_path(spark, "landing")
    ingest.source_to_landing(read_raw(spark, data_dir, "api_responses"), root)
    return ingest.LandingArea(spark, root)


def source_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved responses and return each landed document with its fetch sequence number."""
    documents = landing.with_check_value(
        _ingest_responses(spark, data_dir).documents.read()
    )
    return documents.select(
        "entity",
        "id",
        "fetch_seq",
        "document",
        key_count("document").alias("key_count"),
        "check_value",
    )


def landing_write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved responses and read the JSON folders back as a downstream consumer would."""
    root = _ingest_responses(spark, data_dir).root
    lines = reduce(
        DataFrame.unionByName,
        (read_lines(spark, root, entity) for entity in schemas.ENTITIES),
    )
    return landing.with_id_and_outcome(lines, "document").select(
        "entity", "id", key_count("document").alias("key_count")
    )


def landing_read_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landing file with its entity's schema and select sample fields from each nesting level."""
    parsed = landing_files.read_with_quarantine(
        read_raw(spark, data_dir, "landing_files"),
        scratch.new_scratch_path(spark, "quarantine"),
    )
    return parsed.selectExpr(
        "object_key",
        "entity",
        "outcome",
        "id",
        "coalesce(products.title, users.username, get(carts.products, 0).title) AS label",
        "coalesce(products.price, users.age, carts.total) AS amount",
        """coalesce(products.dimensions.width, users.company.address.coordinates.lat,
                    get(carts.products, 0).price) AS nested_value""",
        "coalesce(array_size(products.reviews), array_size(carts.products)) AS children",
    )


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing files and return the latest document for each entity and id."""
    source_files = read_raw(spark, data_dir, "landing_files")
    manifest = landing_files.compact(
        source_files, scratch.new_scratch_path(spark, "landing")
    )
    return manifest.withColumn("key_count", key_count("document"))


def landing_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files with schema inference and profile every stored field."""
    root = scratch.new_scratch_path(spark, "inferred")
    inferred_load.load_files(read_raw(spark, data_dir, "landing_files"), root)
    return inferred_load.profile_fields(spark, root)


def lakehouse_refresh(
    spark: SparkSession, data_dir: str, run_date: int = 20260131
) -> DataFrame:
    """Build every layer from the saved responses, then report revenue from the gold catalog tables."""
    database = catalog.create_scratch_database(spark, "gold")
    lakehouse = Lakehouse(spark, scratch.new_scratch_path(spark, "lakehouse"))
    lakehouse.refresh(read_raw(spark, data_dir, "api_responses"), run_date, database)
    gold_tables = {
        table: spark.table(catalog.quoted(database, table)) for table in schemas.GOLD
    }
    return revenue_by_category_and_country(**gold_tables)


def catalog_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fetched cart headers to an external table partitioned by run date, and summarise each run via the catalog.

    The table is registered a second time with an empty location, which leaves the first registration unchanged.
    """
    table = "bronze_cart_header"
    database = catalog.create_scratch_database(spark, "bronze")
    table_path = scratch.new_scratch_path(spark, "headers")
    empty_path = scratch.new_scratch_path(spark, "headers")
    carts = bronze.deduplicate_with_run_date(read_raw(spark, data_dir, "cart_feed"))
    tables.write_runs(
        tables.rebalance_by_run(bronze.cart_header(carts, [tables.RUN_DATE])),
        table_path,
    )
    schema = f"{schemas.BRONZE[table]}, {tables.RUN_DATE} INT"
    for folder in (table_path, empty_path):
        catalog.register_external_table(
            spark, database, table, folder, schema, [tables.RUN_DATE]
        )
    return spark.sql(RUN_SUMMARY, {"headers": catalog.quoted(database, table)})


def _build_buyer_models(spark: SparkSession, data_dir: str) -> str:
    database = catalog.create_scratch_database(spark, "models")
    sources = {
        table: catalog.quoted(database, table)
        for table in ("landing_carts", "cart_feed")
    }
    for table in sources:
        folder = files.join(data_dir, f"{table}.parquet")
        catalog.register_external_table(
            spark, database, table, folder, schemas.RAW[table]
        )
    models.build_models(spark, models.BUYER_MODELS, database, sources)
    return database


def sql_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the buyer models and run their column tests."""
    return models.check_models(
        spark, models.BUYER_MODELS, _build_buyer_models(spark, data_dir)
    ).drop("column_name")


def model_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table model: buyer ids from all landed and fetched carts, including nulls and duplicates."""
    return spark.table(
        catalog.quoted(_build_buyer_models(spark, data_dir), "first_model")
    )


def model_filter_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view model: the table model filtered to the shared checkout account."""
    return spark.table(
        catalog.quoted(_build_buyer_models(spark, data_dir), "second_model")
    )

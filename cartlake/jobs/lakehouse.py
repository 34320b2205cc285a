"""Table access and pipeline orchestration for a lakehouse under a single root."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake import schemas
from cartlake.jobs import layers
from cartlake.jobs.ingest import IngestReport, source_to_landing
from cartlake.jobs.journal import RunJournal
from cartlake.operators.joins import join_on_id
from cartlake.session import run_concurrently
from cartlake.sources import catalog, files, tables


class Lakehouse:
    """Manages the `landing`, `bronze`, `silver` and `gold` layers and their run journals."""

    def __init__(
        self, spark: SparkSession, root: str, mask_review_emails: bool = False
    ):
        self.spark = spark
        self.root = root
        self.mask_review_emails = mask_review_emails

    def folder(self, layer: str) -> str:
        return files.join(self.root, layer)

    def table(self, name: str, run_date: int | None = None) -> DataFrame:
        return tables.read_table(
            self.spark, self.folder(schemas.LAYER_OF[name]), name, run_date
        )

    def current(self, name: str) -> DataFrame:
        """Read a report input by name: a table (latest run only for bronze), `catalogue` or `reviews`."""
        if name == "catalogue":
            return self.current("bronze_products")
        if name == "reviews":
            categories = self.current("catalogue").select("product_id", "category")
            return join_on_id(self.current("bronze_reviews"), categories, "product_id")
        if name not in schemas.BRONZE:
            return self.table(name)
        folder = files.join(self.folder("bronze"), name)
        schema = (
            schemas.FLAGGED_REVIEWS
            if name == "bronze_reviews"
            else schemas.BRONZE[name]
        )
        run_dates = tables.list_run_dates(self.spark, folder)
        if not run_dates:
            raise LookupError(f"{folder} holds no run")
        return self.spark.read.schema(schema).parquet(
            tables.run_folder(folder, max(run_dates))
        )

    def journal(self, run_date: int, resume: bool = False) -> RunJournal:
        return RunJournal.open(self.spark, self.folder("_runs"), run_date, resume)

    def refresh(
        self, responses: DataFrame, run_date: int, database: str, strict: bool = False
    ) -> IngestReport:
        """Ingest saved responses, rebuild every layer, and register the gold tables as `<database>.<table>`."""
        journal = self.journal(run_date)
        report = journal.build(
            "landing",
            lambda: source_to_landing(responses, self.folder("landing"), strict),
        )
        self.build(run_date, journal)
        self.register_gold(database)
        return report

    def build(self, run_date: int, journal: RunJournal | None = None) -> None:
        """Rebuild the `run_date` bronze partitions from landing, then silver from only those partitions, then gold.

        Runs are idempotent because every write overwrites its target. Each layer starts only after the
        upstream layer is complete.
        """
        journal = journal or self.journal(run_date)
        landing, bronze, silver, gold = map(
            self.folder, ("landing", "bronze", "silver", "gold")
        )
        run_args = {"run_date": run_date, "mode": "overwrite", "journal": journal}
        layers.landing_to_bronze(
            self.spark,
            landing,
            bronze,
            mask_review_emails=self.mask_review_emails,
            **run_args,
        )
        layers.bronze_to_silver(self.spark, bronze, silver, **run_args)
        layers.silver_to_gold(self.spark, silver, gold, journal=journal)

    def resume(self, run_date: int) -> None:
        """Resume an interrupted run, skipping the tables it already completed."""
        journal = self.journal(run_date, resume=True)
        if "landing" in journal.interrupted():
            raise RuntimeError(
                f"run {run_date} stopped before its responses had landed; refresh with them again"
            )
        self.build(run_date, journal)

    def sync_catalog(
        self, database: str, names: Iterable[str] = tuple(schemas.TABLES)
    ) -> None:
        """Register tables as `<database>.<table>` and refresh their partitions and file listings.

        Bronze is partitioned by `run_date`. Existing table definitions and data files are left unchanged.
        """

        def sync_table(table: str) -> None:
            folder = files.join(self.folder(schemas.LAYER_OF[table]), table)
            schema = schemas.TABLES[table]
            partition_keys = [tables.RUN_DATE] if table in schemas.BRONZE else []
            full_schema = ", ".join([schema, *(f"{key} INT" for key in partition_keys)])
            catalog.sync_external_table(
                self.spark, database, table, folder, full_schema, partition_keys
            )

        catalog.create_database(self.spark, database)
        run_concurrently(self.spark, *(partial(sync_table, table) for table in names))

    def register_gold(self, database: str) -> None:
        """Register the gold tables and refresh any other layer tables already in the database."""
        existing = (
            name
            for name in schemas.TABLES
            if self.spark.catalog.tableExists(catalog.quoted(database, name))
        )
        self.sync_catalog(database, {*schemas.GOLD, *existing})

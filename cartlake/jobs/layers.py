"""Bronze, silver and gold jobs. Each reads the stored upstream layer and writes its tables concurrently."""

import logging
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from cartlake import schemas
from cartlake.jobs.journal import RunJournal
from cartlake.plans import bronze, gold, silver
from cartlake.session import cached, default_settings, run_concurrently
from cartlake.sources import buckets, files, tables
from cartlake.sources.landing import UNREADABLE_IN, read_documents

log = logging.getLogger(__name__)

WriteMode = Literal["append", "overwrite"]

UNREADABLE = "_unreadable"


class UnreadableLandingError(ValueError):
    """Raised when a landing record is not a JSON object or does not match the specified file layout."""


def landing_to_bronze(
    spark: SparkSession,
    landing_root: str,
    bronze_root: str,
    run_date: int,
    *,
    mode: WriteMode = "append",
    multi_line: bool = False,
    mask_review_emails: bool = False,
    skip_unreadable: bool = False,
    journal: RunJournal | None = None,
) -> dict[str, int]:
    """Flatten, cast and mask the three landing folders into seven bronze tables for one run date.

    Each folder is parsed once and masked before it is cached for its tables. `mode` applies only to this run date's
    partitions. Once enabled, `mask_review_emails` persists for all later runs. Returns the document count
    for each entity read. With `mode="overwrite"` the output is bucketed (see `buckets`), which avoids most
    shuffles in the silver job.

    Corrupt records raise UnreadableLandingError before any table is written. With `skip_unreadable` they are
    left in landing instead, and per-file counts are written to `_unreadable` under the bronze root.
    """
    if mask_review_emails:
        tables.require_masked_reviews(spark, bronze_root)
    mask_reviews = tables.has_masked_reviews_marker(spark, bronze_root)
    finished = journal.finished() if journal else set()
    entities = [
        entity
        for entity in schemas.ENTITIES
        if not finished.issuperset(bronze.get_entity_tables(entity))
    ]
    parsed: dict[str, DataFrame] = {}
    layouts: dict[str, buckets.BucketLayout | None] = {}

    def parse_entity(entity: str) -> tuple[int, str | None]:
        documents = read_documents(spark, landing_root, entity, multi_line)
        masked = bronze.mask_documents(entity, documents, mask_reviews, [UNREADABLE_IN])
        parsed[entity] = cache_stack.enter_context(
            cached(buckets.assign_buckets(masked))
        )
        layouts[entity] = (
            buckets.infer_bucket_layout(parsed[entity]) if mode == "overwrite" else None
        )
        return (
            parsed[entity]
            .agg(count_if(isnull(UNREADABLE_IN)), F.min(UNREADABLE_IN))
            .first()
        )

    def write(table: str) -> int:
        entity = bronze.TABLES[table].entity
        folder = tables.run_folder(files.join(bronze_root, table), run_date)
        extra_columns = []
        writer = partial(tables.write_table, mode=mode, codec=tables.SNAPPY)
        if layout := layouts[entity]:
            extra_columns = [schemas.BUCKET]
            writer = partial(buckets.write, layout=layout)
        df = bronze.build_table_from_masked(
            table, parsed[entity].filter(isnull(UNREADABLE_IN)), extra_columns
        )
        return _write_and_count(df, folder, writer)

    with ExitStack() as cache_stack:
        parse_results = run_concurrently(
            spark, *(partial(parse_entity, entity) for entity in entities)
        )
        if bad_file := next((file for _, file in parse_results if file), None):
            if not skip_unreadable:
                raise UnreadableLandingError(
                    f"{bad_file} is not {'one JSON object' if multi_line else 'JSON Lines'}"
                )
            log.warning("skipping unreadable text, such as in %s", bad_file)
            file_paths = reduce(
                DataFrame.union, (df.select(UNREADABLE_IN) for df in parsed.values())
            ).toDF("file")
            corrupt_counts = (
                file_paths.dropna().groupBy("file").agg(count("*").alias("texts"))
            )
            tables.write_table(
                corrupt_counts,
                tables.run_folder(files.join(bronze_root, UNREADABLE), run_date),
                mode,
            )
        _write_tables(spark, bronze.TABLES, write, journal)
    return {
        entity: document_count
        for entity, (document_count, _) in zip(entities, parse_results)
    }


def bronze_to_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    *,
    run_date: int | None = None,
    mode: WriteMode = "append",
    how: silver.JoinKind = "inner",
    journal: RunJournal | None = None,
) -> dict[str, int]:
    """Join bronze tables into user profiles, rated products and orders. Returns the row count written per table.

    Without `run_date`, all runs are read with no deduplication, so a user loaded by two runs fans out to
    eight profiles. To rebuild silver from one load, pass its run date and `mode="overwrite"`. `how="left"` keeps
    unreviewed products and order lines with no matching product.
    """

    def write(table: str) -> int:
        inputs, transform = silver.TABLES[table]
        df = transform(
            *buckets.read_cobucketed_tables(spark, bronze_root, inputs, run_date), how
        )
        writer = partial(tables.write_table, mode=mode, codec=tables.ZSTD)
        return _write_and_count(df, files.join(silver_root, table), writer)

    with default_settings(spark, buckets.JOIN_SETTINGS):
        return _write_tables(spark, silver.TABLES, write, journal)


def silver_to_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    *,
    journal: RunJournal | None = None,
) -> dict[str, int]:
    """Overwrite the star schema from the current silver tables. Returns the row count written per table."""

    def write(table: str) -> int:
        source, transform = gold.TABLES[table]
        df = transform(tables.read_table(spark, silver_root, source))
        writer = partial(tables.write_table, mode="overwrite", codec=tables.ZSTD)
        return _write_and_count(df, files.join(gold_root, table), writer)

    return _write_tables(spark, gold.TABLES, write, journal)


def _write_and_count(
    rows: DataFrame, folder: str, writer: Callable[[DataFrame, str], None]
) -> int:
    observation = Observation()
    writer(rows.observe(observation, count(lit(1)).alias("rows")), folder)
    row_count = observation.get["rows"]
    log.info("wrote %d rows to %s", row_count, folder)
    return row_count


def _write_tables(
    spark: SparkSession,
    names: Iterable[str],
    write: Callable[[str], int],
    journal: RunJournal | None,
) -> dict[str, int]:
    tasks = {table: partial(write, table) for table in names}
    if journal:
        finished = journal.finished()
        tasks = {
            table: partial(journal.build, table, task)
            for table, task in tasks.items()
            if table not in finished
        }
    return dict(zip(tasks, run_concurrently(spark, *tasks.values())))

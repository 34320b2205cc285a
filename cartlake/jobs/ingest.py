"""Ingest API responses into the landing area, keeping the latest document per entity and id."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from cartlake import schemas
from cartlake.operators.picking import deduplicate_fetches
from cartlake.plans import landing
from cartlake.session import cached, run_concurrently
from cartlake.sources import files, scratch
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.landing import read_lines

log = logging.getLogger(__name__)

DOCUMENTS_PER_RANGE = 100_000

_RANGE_COLUMN = "from_id"
_MIN_ID = -(2**63)
_DOCUMENTS_SCHEMA = (
    "entity STRING, id BIGINT, fetch_seq BIGINT, fetched_at TIMESTAMP, document STRING"
)
_INGEST_LOG_SCHEMA = """
    fetch_seq BIGINT, entity STRING, fetched_at TIMESTAMP, status INT, outcome STRING, position INT, id BIGINT,
    unusable_text STRING"""


class FailedResponseError(RuntimeError):
    """Raised in strict mode when a response has a status other than 200."""


@dataclass(frozen=True)
class IngestReport:
    """Metrics for one ingest run. `landed` counts the inserted or updated documents per entity."""

    landed: dict[str, int]
    failed_responses: int
    rejected_elements: int


class LandingArea:
    """A landing root with one JSON Lines folder per entity and the state tables they are published from.

    `_documents` stores each document with its fetch metadata, so a late-arriving older response never
    overwrites a newer one. `_receipts` is the ingest log, with one row per response element. Ingestion is
    idempotent: replaying a response changes neither table.

    Each entity folder is partitioned by id range (`from_id=N`). On average, one in `documents_per_range` ids is
    selected by hash as a range boundary, so partitions split automatically as they grow, for any id distribution.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        documents_per_range: int = DOCUMENTS_PER_RANGE,
    ):
        self.spark = spark
        self.root = root
        self.documents_per_range = documents_per_range
        self.documents = KeyedTable(
            spark, files.join(root, "_documents"), _DOCUMENTS_SCHEMA, ["entity", "id"]
        )
        self.receipts = KeyedTable(
            spark, files.join(root, "_receipts"), _INGEST_LOG_SCHEMA, ["fetch_seq"]
        )

    def take(self, responses: DataFrame) -> None:
        """Explode responses into elements, log each outcome, and upsert the newer documents."""
        if self.documents.last_commit() < 0:
            self._adopt_existing_folders()
        with scratch.scope(self.spark), cached(
            landing.explode_responses(deduplicate_fetches(responses))
        ) as elements:
            # Populate the cache first, or both concurrent writers would parse every response body.
            elements.count()
            bad_text = when(
                _is_rejection(), coalesce("document", lit("null"))
            ).otherwise(col("failed_body"))
            log_df = elements.withColumn("unusable_text", bad_text).drop(
                "document", "failed_body"
            )
            newer_df = self.documents.newer(landing.deduplicate_documents(elements))
            run_concurrently(
                self.spark,
                partial(self.receipts.replace, log_df),
                partial(self.documents.replace, newer_df),
            )

    def publish(self) -> None:
        """Rewrite the partitions changed since the last successful publish. This also recovers an interrupted one."""
        if self.documents.last_commit() < 0:
            raise ValueError(
                f"{self.root} has taken no responses, and publishing would empty its folders"
            )
        self._refuse_foreign_files()
        marker_dir = files.join(self.root, "_published")
        commit = self.documents.last_commit()
        published_commit = max(
            map(int, files.names(self.spark, marker_dir)), default=-1
        )
        changed_keys = self.documents.keys_changed_after(published_commit)
        current_df = self.documents.read()
        is_range_start = xxhash64("id") % self.documents_per_range == 0
        new_starts = changed_keys.filter(is_range_start).collect()

        def publish_entity(entity: str) -> None:
            folder = files.join(self.root, entity)
            is_entity = col("entity") == entity
            starts = {
                int(name.split("=")[1])
                for name in files.names(self.spark, folder)
                if name.startswith(_RANGE_COLUMN)
            }
            starts = sorted(
                {
                    _MIN_ID,
                    *starts,
                    *(row.id for row in new_starts if row.entity == entity),
                }
            )
            df = current_df.filter(is_entity).withColumn(
                _RANGE_COLUMN, _range_start(col("id"), starts)
            )
            if published_commit >= 0:
                # A new boundary splits the preceding partition, so that partition must be rewritten too.
                previous_id = when(
                    is_range_start & (col("id") > _MIN_ID), col("id") - 1
                ).otherwise(col("id"))
                ids = changed_keys.filter(is_entity).select(
                    explode(array("id", previous_id)).alias("id")
                )
                stale_ranges = [
                    start
                    for (start,) in ids.select(_range_start(col("id"), starts))
                    .distinct()
                    .collect()
                ]
                if not stale_ranges:
                    return
                max_id = next(
                    (start - 1 for start in starts if start > max(stale_ranges)),
                    ~_MIN_ID,
                )
                df = df.filter(
                    col("id").between(min(stale_ranges), max_id)
                    & col(_RANGE_COLUMN).isin(stale_ranges)
                )
            rebalanced_df = df.select("document", _RANGE_COLUMN).hint(
                "rebalance", _RANGE_COLUMN
            )
            writer = rebalanced_df.write.mode("overwrite").partitionBy(_RANGE_COLUMN)
            writer.option(
                "partitionOverwriteMode",
                "dynamic" if published_commit >= 0 else "static",
            ).text(folder)

        run_concurrently(
            self.spark,
            *(partial(publish_entity, entity) for entity in schemas.ENTITIES),
        )
        files.touch(self.spark, files.join(marker_dir, str(commit), "_DONE"))

    def failed_responses(self) -> DataFrame:
        """Return the failed responses with their failure reason and body."""
        return self.receipts.read().filter(_is_failure()).drop("position", "id")

    def rejected_elements(self) -> DataFrame:
        """Return the elements of successful responses that are not JSON objects with an integer id."""
        return (
            self.receipts.read()
            .filter(_is_rejection())
            .select("fetch_seq", "entity", "position", "unusable_text")
        )

    def version_counts(self) -> DataFrame:
        """Count the document versions received for each entity and id."""
        received_df = self.receipts.read().filter(isnotnull("id"))
        return received_df.groupBy("entity", "id").agg(count("*").alias("versions"))

    def last_report(self) -> IngestReport:
        """Return the metrics for the most recent `take` call."""
        documents_df, log_df = (
            table.read_change(table.last_commit())
            for table in (self.documents, self.receipts)
        )
        entity_counts = [
            count_if(col("entity") == entity).alias(entity)
            for entity in schemas.ENTITIES
        ]
        landed_counts, error_counts = run_concurrently(
            self.spark,
            documents_df.agg(*entity_counts).first,
            log_df.agg(count_if(_is_failure()), count_if(_is_rejection())).first,
        )
        return IngestReport(landed_counts.asDict(), *error_counts)

    def _refuse_foreign_files(self) -> None:
        """Raise if an entity folder contains files not written by Spark, since publishing overwrites whole folders."""
        for entity in schemas.ENTITIES:
            for name in files.names(self.spark, files.join(self.root, entity)):
                if not name.startswith(("part-", f"{_RANGE_COLUMN}=", "_", ".")):
                    raise ValueError(
                        f"{self.root} holds the foreign file {entity}/{name}; compact it into a new root"
                    )

    def _adopt_existing_folders(self) -> None:
        """Bootstrap `_documents` from a compacted landing area, whose documents publishing would otherwise discard."""
        entities = [
            entity
            for entity in files.names(self.spark, self.root)
            if entity in schemas.ENTITIES
        ]
        if not entities:
            return
        self._refuse_foreign_files()
        lines = reduce(
            DataFrame.unionByName,
            (read_lines(self.spark, self.root, entity) for entity in entities),
        )
        documents_df = landing.with_id_and_outcome(
            lines.filter(col("document").rlike(r"\S")), "document"
        )
        key_counts = documents_df.groupBy("entity", "id").count()
        if not key_counts.filter(isnull("id") | (col("count") > 1)).isEmpty():
            raise ValueError(
                f"{self.root} is not JSON Lines with one document per id; compact it into a new root"
            )
        self.documents.overwrite(documents_df.select("entity", "id", "document"))


def _range_start(id_col: Column, starts: list[int]) -> Column:
    """Binary search the sorted `starts` for the largest value less than or equal to the id."""
    starts_array = from_json(lit(str(starts)), "ARRAY<BIGINT>")
    steps = lit([2**power for power in reversed(range(len(starts).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(starts_array, index + step) <= id_col, index + step).otherwise(
            index
        )

    return get(starts_array, aggregate(steps, lit(0), advance))


def _is_failure() -> Column:
    return col("outcome") != "ok"


def _is_rejection() -> Column:
    return isnotnull("position") & isnull("id")


def source_to_landing(
    responses: DataFrame, landing_root: str, strict: bool = False
) -> IngestReport:
    """Ingest saved API responses into the landing area. Failed responses are logged and skipped.

    With `strict`, a status other than 200 raises FailedResponseError before anything is written.
    """
    if strict:
        failed_df = responses.filter(~col("status").eqNullSafe(landing.HTTP_OK))
        if failure := failed_df.select("fetch_seq", "entity", "status").first():
            raise FailedResponseError(
                f"fetch {failure.fetch_seq} of {failure.entity} has status {failure.status}"
            )
    area = LandingArea(responses.sparkSession, landing_root)
    area.take(responses)
    area.publish()
    report = area.last_report()
    log.log(
        (
            logging.WARNING
            if report.failed_responses or report.rejected_elements
            else logging.INFO
        ),
        "%s",
        report,
    )
    return report

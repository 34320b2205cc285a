"""Hash the plaintext email addresses in stored bronze reviews."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from cartlake.plans.bronze import mask_review_emails
from cartlake.schemas import EMAIL_MASKED, FLAGGED_REVIEWS
from cartlake.sources import files, tables
from cartlake.sources.tables import RUN_DATE

_STAGING_DIR = "_masked_review_copies"
_SETTLED = "_SETTLED"


def mask_stored_reviews(spark: SparkSession, bronze_root: str) -> list[int]:
    """Rewrite the `bronze_reviews` partitions that contain unmasked rows and return their run dates.

    Masking stays enabled: every job that later loads or reprocesses the table also hashes the addresses.

    A partition cannot be replaced atomically, so a complete masked copy is staged first and deleted
    only after all partitions are written. If the job is interrupted, rerun it before loading more reviews:
    it uses the staged copy to restore any rows lost during the overwrite.
    """
    tables.require_masked_reviews(spark, bronze_root)
    table_path = files.join(bronze_root, "bronze_reviews")
    staging_root = files.join(bronze_root, _STAGING_DIR)
    for name in files.names(spark, staging_root):
        _restore_incomplete_runs(spark, files.join(staging_root, name), table_path)

    reviews_df = tables.read_runs(spark, table_path, FLAGGED_REVIEWS)
    unmasked_runs = sorted(_count_rows_per_run(reviews_df.filter(isnull(EMAIL_MASKED))))
    if unmasked_runs:
        staging_path = files.join(staging_root, uuid.uuid4().hex)
        tables.write_table(
            mask_review_emails(reviews_df.filter(col(RUN_DATE).isin(unmasked_runs))),
            staging_path,
        )
        tables.write_runs(_read_staged_copy(spark, staging_path), table_path)
        files.delete_folder(spark, staging_path)
    return unmasked_runs


def _restore_incomplete_runs(
    spark: SparkSession, staging_path: str, table_path: str
) -> None:
    """Restore partitions with fewer rows than an interrupted job's staged copy, then mark the copy as processed."""
    if not tables.is_write_complete(spark, staging_path) or files.exists(
        spark, files.join(staging_path, _SETTLED)
    ):
        return
    staged_df = _read_staged_copy(spark, staging_path)
    table_counts = _count_rows_per_run(
        tables.read_runs(spark, table_path, FLAGGED_REVIEWS)
    )
    incomplete_runs = [
        run
        for run, count in _count_rows_per_run(staged_df).items()
        if table_counts.get(run, 0) < count
    ]
    if incomplete_runs:
        tables.write_runs(
            staged_df.filter(col(RUN_DATE).isin(incomplete_runs)), table_path
        )
    files.touch(spark, files.join(staging_path, _SETTLED))


def _read_staged_copy(spark: SparkSession, staging_path: str) -> DataFrame:
    return spark.read.schema(f"{FLAGGED_REVIEWS}, {RUN_DATE} INT").parquet(staging_path)


def _count_rows_per_run(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy(RUN_DATE).count().collect())

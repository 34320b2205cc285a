"""Read and write layer tables as Parquet. Bronze has one `run_date=YYYYMMDD` partition per run."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cartlake import schemas
from cartlake.functions.dates import run_date_start
from cartlake.sources import files

RUN_DATE = "run_date"
SUCCESS_MARKER = "_SUCCESS"
_MASKED_MARKER = "_REVIEWS_ARE_MASKED"

# Bronze always uses Snappy. Zstandard also compresses hashes and numbers, which Snappy barely shrinks.
SNAPPY, ZSTD = "snappy", "zstd"


def table_writer(rows: DataFrame, mode: str, codec: str = SNAPPY) -> DataFrameWriter:
    return (
        rows.write.mode(mode)
        .option("compression", codec)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS blank) LIMIT 0"
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed write."""
    return files.exists(spark, files.join(folder, SUCCESS_MARKER))


def write_table(
    rows: DataFrame, folder: str, mode: str = "errorifexists", codec: str | None = None
) -> None:
    """Write `rows` as Parquet. `codec` defaults to Zstandard for versioned keyed-table rows, otherwise Snappy."""
    codec = codec or (ZSTD if "_commit" in rows.columns else SNAPPY)
    table_writer(rows, mode, codec).parquet(folder)


def read_table(
    spark: SparkSession, root: str, table: str, run_date: int | None = None
) -> DataFrame:
    """Read a layer table with its declared schema. For bronze, read all runs unless `run_date` is given."""
    folder = files.join(root, table)
    if run_date is not None:
        folder = run_folder(folder, run_date)
    return spark.read.schema(schemas.TABLES[table]).parquet(folder).drop(RUN_DATE)


def run_folder(table_folder: str, run_date: int) -> str:
    return files.join(table_folder, f"{RUN_DATE}={run_date_start(run_date):%Y%m%d}")


def list_run_dates(spark: SparkSession, table_folder: str) -> set[int]:
    prefix = f"{RUN_DATE}="
    return {
        int(name.removeprefix(prefix))
        for name in files.names(spark, table_folder)
        if name.startswith(prefix)
    }


def read_runs(spark: SparkSession, table_folder: str, schema: str) -> DataFrame:
    """Read all stored runs with their `run_date` column. Filters on that column prune partitions."""
    full_schema = f"{schema}, {RUN_DATE} INT"
    if not files.exists(spark, table_folder):
        return empty_table(spark, full_schema)
    return spark.read.schema(full_schema).parquet(table_folder)


def rebalance_by_run(rows: DataFrame) -> DataFrame:
    """Rebalance by `run_date` so that a small run produces one file and a large run is split across tasks."""
    return rows.hint("rebalance", RUN_DATE)


def write_runs(rows: DataFrame, table_folder: str) -> None:
    """Overwrite only the `run_date` partitions present in `rows` (dynamic partition overwrite).

    Each partition is staged and then moved into place as a whole. Every task writes one file per run it holds,
    so call `rebalance_by_run` first when the rows span multiple runs.
    """
    writer = table_writer(rows, "overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(RUN_DATE).parquet(table_folder)


def require_masked_reviews(spark: SparkSession, bronze_root: str) -> None:
    """Create the marker file that requires all subsequent writers to hash reviewer email addresses."""
    files.touch(spark, files.join(bronze_root, _MASKED_MARKER))


def has_masked_reviews_marker(spark: SparkSession, bronze_root: str) -> bool:
    return files.exists(spark, files.join(bronze_root, _MASKED_MARKER))

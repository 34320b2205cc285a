"""Working tables in the cluster's shared folder, `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. That cuts lineage in a way that survives the loss
of any executor, and it gives the optimizer real sizes to choose joins by.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartlake.session import is_local
from cartlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on process exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="cartlake-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder and register it for cleanup if a `scope` is active."""
    folder = files.join(
        get_shared_folder(spark), f"cartlake-{purpose}-{uuid.uuid4().hex}"
    )
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders allocated by `new_scratch_path` inside the block.

    All actions on DataFrames created in the block must finish before it exits. Folders allocated outside any
    scope are retained, like Spark's own checkpoints.
    """
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            files.delete_folder(spark, folder)


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back. `codec` defaults to the session's compression codec."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.parquet(folder, compression=codec)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with table-level metrics observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get

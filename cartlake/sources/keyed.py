"""Upserts on plain Parquet. Each batch shuffles and writes only its own keys, and skips files outside their range."""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit
from pyspark.sql.types import IntegralType

from cartlake.operators.joins import null_safe_join
from cartlake.sources import files, scratch, tables

_FOLDER_NAME = re.compile(r"(\d+)-(change|snapshot|fold-of-(\d+))")
_COMPACTION_SIZE = 8
_LOOKUP_RANGES = 16


class _CommitFolder(NamedTuple):
    commit: int
    kind: str
    path: str
    commits_covered: int = 1


class KeyedTable:
    """A merge-on-read table that supports upserts by key. A key may have any number of rows.

    Each commit writes one new folder: either a full snapshot, or a change set with the new rows
    for some keys. Readers take each key's rows from the latest completed folder containing that key,
    so an interrupted write leaves the table unchanged.

    Compaction is tiered: every eight change sets are merged into one folder, every eight of those into a larger
    one, and so on, until their total size exceeds the snapshot's and a new snapshot is written. A read therefore
    opens at most seven folders per tier.

    Concurrent writers are not supported. Streams pass their batch id as `commit`, and retrying a
    completed commit does not write it again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._stored_schema = f"{schema}, _marker BOOLEAN, _commit BIGINT"

    def last_commit(self) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        return next(
            (
                folder.commit
                for folder in self._listed()
                if tables.is_write_complete(self.spark, folder.path)
            ),
            -1,
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table state, or its state after commit `as_of`."""
        return self._visible(self._resolve(self._folders(as_of)))

    def read_keys(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Like `read`, but return only rows matching `keys`. Materializes the keys in scratch space."""
        versions = self._versions_of(keys, self._folders(as_of))
        return self._visible(self._not_replaced(versions, versions))

    def read_change(self, commit: int) -> DataFrame:
        """Read the rows written by a single `replace` commit."""
        return self._visible(self._scan([self._folder(commit, "change")]))

    def changed_keys(self, commit: int) -> DataFrame:
        """Return the keys upserted or deleted by a single `replace` commit, including duplicates."""
        return self._scan([self._folder(commit, "change")]).select(*self.key)

    def keys_changed_after(self, commit: int) -> DataFrame:
        """Return the keys upserted or deleted after `commit`, including duplicates."""
        changes = self._scan(
            [folder for folder in self._folders() if folder.commit > commit]
        )
        return changes.filter(col("_commit") > commit).select(*self.key)

    def overwrite(self, df: DataFrame, commit: int | None = None) -> None:
        """Overwrite the table with a new snapshot of `df`."""
        if folder := self._open_commit(commit, "snapshot"):
            self._write(df, folder)

    def replace(
        self, df: DataFrame, cleared: DataFrame | None = None, commit: int | None = None
    ) -> None:
        """Delete all existing rows for the keys in `df` and `cleared`, then insert `df`.

        Non-key columns of `cleared`, such as a version, are kept in tombstones for use by `newer`.
        """
        folder = self._open_commit(commit, "change")
        if not folder:
            return
        if cleared is not None:
            df = df.unionByName(
                cleared.withColumn("_marker", lit(True)), allowMissingColumns=True
            )
        self._write(df, folder)
        if folder.commit and folder.commit % _COMPACTION_SIZE == 0:
            self._fold(folder.commit)

    def newer(self, candidates: DataFrame, version_col: str = "fetch_seq") -> DataFrame:
        """Return the candidates that are newer than every stored version of their key, including tombstones.

        Materializes the candidate keys in scratch space.
        """
        max_versions = (
            self._versions_of(candidates, self._folders())
            .groupBy(*self.key)
            .agg(F.max(version_col).alias("_known"))
        )
        return null_safe_join(
            candidates,
            max_versions,
            self.key,
            "left_anti",
            col("_known") >= col(version_col),
        )

    def compact(self) -> None:
        """Merge the changes into a new snapshot, range-partitioned by key, so that reads become a plain scan."""
        folders = self._folders()
        if len(folders) > 1:
            self._merge(folders, "snapshot")

    def superseded_folders(self) -> list[str]:
        """List folders needed only by `as_of` reads, for a retention job to expire. The table never deletes them."""
        active_folders = self._folders()
        last_commit = self.last_commit()
        return [
            folder.path
            for folder in self._listed()
            if folder.commit <= last_commit and folder not in active_folders
        ]

    def _fold(self, commit: int) -> None:
        base, *changes = self._folders()
        if sum(files.size(self.spark, folder.path) for folder in changes) > files.size(
            self.spark, base.path
        ):
            return self.compact()
        num_commits = _COMPACTION_SIZE
        while commit % (num_commits * _COMPACTION_SIZE) == 0:
            num_commits *= _COMPACTION_SIZE
        num_commits = min(num_commits, commit - base.commit)
        self._merge(
            [folder for folder in changes if folder.commit > commit - num_commits],
            f"fold-of-{num_commits}",
        )

    def _merge(self, folders: Sequence[_CommitFolder], kind: str) -> None:
        """Merge `folders` into one, preserving each row's original commit number."""
        sorted_df = (
            self._resolve(folders)
            .repartitionByRange(*self.key)
            .sortWithinPartitions(*self.key)
        )
        tables.write_table(
            sorted_df, self._folder(folders[-1].commit, kind).path, "overwrite"
        )

    def _open_commit(self, commit: int | None, kind: str) -> _CommitFolder | None:
        last_commit = self.last_commit()
        commit = last_commit + 1 if commit is None else commit
        if commit < last_commit:
            raise ValueError(
                f"{self.path} is at commit {last_commit}; commit {commit} comes from another checkpoint"
            )
        return self._folder(commit, kind) if commit > last_commit else None

    def _folder(self, commit: int, kind: str) -> _CommitFolder:
        return _CommitFolder(
            commit, kind, files.join(self.path, f"{commit:010d}-{kind}")
        )

    def _listed(self) -> Iterator[_CommitFolder]:
        """Yield all folders, complete or not, newest first. Ties list the folder covering the most commits first."""
        for name in reversed(files.names(self.spark, self.path)):
            if match := _FOLDER_NAME.fullmatch(name):
                yield self._folder(int(match[1]), match[2])._replace(
                    commits_covered=int(match[3] or 1)
                )

    def _folders(self, as_of: int | None = None) -> list[_CommitFolder]:
        """Return the latest snapshot and the minimal set of folders covering subsequent changes, oldest first."""
        active_folders, required_commit = [], as_of
        for folder in self._listed():
            if (
                required_commit is None or folder.commit <= required_commit
            ) and tables.is_write_complete(self.spark, folder.path):
                active_folders.insert(0, folder)
                if folder.kind == "snapshot":
                    return active_folders
                required_commit = folder.commit - folder.commits_covered
        if required_commit is not None and required_commit >= 0:
            raise LookupError(
                f"{self.path} no longer has the folders that this state is built from"
            )
        return active_folders

    def _scan(self, folders: Sequence[_CommitFolder]) -> DataFrame:
        if not folders:
            return tables.empty_table(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *(folder.path for folder in folders)
        )

    def _versions_of(
        self, keys: DataFrame, folders: Sequence[_CommitFolder]
    ) -> DataFrame:
        return (
            filter_by_keys(self._scan(folders), keys.select(*self.key))
            if folders
            else self._scan([])
        )

    def _resolve(self, folders: Sequence[_CommitFolder]) -> DataFrame:
        stored_df = self._scan(folders)
        return (
            self._not_replaced(stored_df, self._scan(folders[1:]))
            if len(folders) > 1
            else stored_df
        )

    def _not_replaced(self, stored_df: DataFrame, changes: DataFrame) -> DataFrame:
        last_commits = changes.groupBy(*self.key).agg(
            F.max("_commit").alias("_last_commit")
        )
        return null_safe_join(
            stored_df,
            last_commits,
            self.key,
            "left_anti",
            col("_commit") < col("_last_commit"),
        )

    @staticmethod
    def _visible(stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(isnull("_marker")).drop("_marker", "_commit")

    def _write(self, df: DataFrame, folder: _CommitFolder) -> None:
        output_df = df.withColumn("_commit", lit(folder.commit)).to(
            self._scan([]).schema
        )
        tables.write_table(
            output_df.sortWithinPartitions(*self.key), folder.path, "overwrite"
        )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large Parquet table with `keys` on all columns of `keys`.

    The keys are materialized first so that Spark knows their size and can broadcast them if they are below the
    threshold, avoiding a shuffle of `df`. Range predicates on the first integer key are pushed down to Parquet.
    """
    range_col = next(
        (
            field.name
            for field in keys.schema
            if isinstance(field.dataType, IntegralType)
        ),
        None,
    )
    if range_col is None:
        return null_safe_join(
            df, scratch.materialize(keys.distinct()), keys.columns, "left_semi"
        )
    keys, bounds = scratch.materialize_with_metrics(
        keys.distinct(), low=F.min(range_col), high=F.max(range_col)
    )
    range_width = ((bounds["high"] or 0) - (bounds["low"] or 0)) // _LOOKUP_RANGES + 1
    ranges = (
        keys.groupBy(floor(col(range_col) / range_width))
        .agg(F.min(range_col), F.max(range_col))
        .collect()
    )

    def is_in_range(low: int | None, high: int | None) -> Column:
        return isnull(range_col) if low is None else col(range_col).between(low, high)

    pruned_df = df.filter(
        reduce(or_, (is_in_range(low, high) for _, low, high in ranges), lit(False))
    )
    return null_safe_join(pruned_df, keys, keys.columns, "left_semi")

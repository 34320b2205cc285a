"""Run journal that tracks which table writes have completed."""

from collections.abc import Callable
from typing import Self, TypeVar

from pyspark.sql import SparkSession

from cartlake.sources import files

Result = TypeVar("Result")

_STARTED_MARKER_PREFIX = "_begun_"


class RunJournal:
    """A folder of per-table completion markers, each created only after the table's write succeeds."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, run_date: int, resume: bool = False
    ) -> Self:
        """Create a journal, or reopen the latest one if `resume` is set and its run date matches.

        Older journals are never resumed, because a later run has overwritten the tables they mark as complete.
        """
        previous_runs = [name.split("-") for name in files.names(spark, root)]
        run_number, latest_date = (
            map(int, previous_runs[-1]) if previous_runs else (0, 0)
        )
        if not (resume and latest_date == run_date):
            run_number += 1
        journal = cls(spark, files.join(root, f"{run_number:06d}-{run_date}"))
        files.touch(spark, files.join(journal.folder, "_opened"))
        return journal

    def finished(self) -> set[str]:
        return {
            name
            for name in files.names(self.spark, self.folder)
            if not name.startswith("_")
        }

    def interrupted(self) -> set[str]:
        """Return the tables whose writes started but did not complete."""
        started = {
            name.removeprefix(_STARTED_MARKER_PREFIX)
            for name in files.names(self.spark, self.folder)
            if name.startswith(_STARTED_MARKER_PREFIX)
        }
        return started - self.finished()

    def build(self, table: str, write: Callable[[], Result]) -> Result:
        """Run `write`, recording start and completion markers for the table."""
        files.touch(self.spark, files.join(self.folder, _STARTED_MARKER_PREFIX + table))
        result = write()
        files.touch(self.spark, files.join(self.folder, table))
        return result

"""Write-audit-publish for gold: a new star schema is published only if id loss is within a threshold."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from cartlake import schemas
from cartlake.session import run_concurrently
from cartlake.sources import files, tables

ID_COLUMNS = {
    "dim_users": "user_id",
    "dim_products": "product_id",
    "fact_orders": "cart_id",
}

_APPROVED, _INSTALLED = "_APPROVED", "_INSTALLED"


class AuditedGold:
    """A gold layer that stages each candidate star schema in a numbered folder under `_candidates`.

    A single marker file approves all three candidate tables, which are then copied into place. Until the copy
    completes, `read` uses the staged candidate, so an interrupted job never exposes a mix of old and new tables.
    Consumers that read the gold folders directly should call `finish` after an interruption.
    """

    def __init__(self, spark: SparkSession, gold_root: str):
        self.spark = spark
        self.root = gold_root
        self._candidates = files.join(gold_root, "_candidates")

    def read(self, table: str) -> DataFrame:
        """Read the live version of a table, or return an empty DataFrame if none exists yet."""
        root = self._awaiting_installation() or self.root
        if not files.exists(self.spark, files.join(root, table)):
            return tables.empty_table(self.spark, schemas.GOLD[table])
        return tables.read_table(self.spark, root, table)

    def offer(
        self, candidate: Mapping[str, DataFrame], allowed_loss: float = 0.1
    ) -> DataFrame:
        """Stage and audit three tables, and publish them if all pass. Returns the stored decision, one row per table.

        A table has `passed` if the fraction of live ids `removed` is at most `allowed_loss`, and the candidate is
        `published` if all have. An id is `changed` if its rows differ in any column or in count. The `ids` table,
        stored alongside the decision, records each id's change type in `fate`.
        """
        self.finish()
        versions = map(int, files.names(self.spark, self._candidates))
        folder = files.join(self._candidates, f"{max(versions, default=0) + 1:06d}")
        self._write(candidate, folder)

        diffs = (
            _diff_ids(
                table, self.read(table), tables.read_table(self.spark, folder, table)
            )
            for table in ID_COLUMNS
        )
        id_diff = self._store(reduce(DataFrame.union, diffs), files.join(folder, "ids"))
        decision = self._store(
            _evaluate_audit(id_diff, allowed_loss), files.join(folder, "decision")
        )
        if decision.first().published:
            files.touch(self.spark, files.join(folder, _APPROVED))
            self.finish()
        return decision

    def finish(self) -> None:
        """Copy the approved candidate to the gold root, if one is pending."""
        if folder := self._awaiting_installation():
            self._write(
                {
                    table: tables.read_table(self.spark, folder, table)
                    for table in ID_COLUMNS
                },
                self.root,
            )
            files.touch(self.spark, files.join(folder, _INSTALLED))

    def _awaiting_installation(self) -> str | None:
        for name in files.names(self.spark, self._candidates)[-1:]:
            markers = files.names(
                self.spark, folder := files.join(self._candidates, name)
            )
            if _APPROVED in markers and _INSTALLED not in markers:
                return folder
        return None

    def _write(self, dfs: Mapping[str, DataFrame], root: str) -> None:
        tasks = (
            partial(tables.write_table, dfs[name], files.join(root, name), "overwrite")
            for name in ID_COLUMNS
        )
        run_concurrently(self.spark, *tasks)

    def _store(self, df: DataFrame, folder: str) -> DataFrame:
        tables.write_table(df, folder)
        return self.spark.read.schema(df.schema).parquet(folder)


def _diff_ids(table: str, live: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return each id with its change type (`fate`) and its `live` and `offered` row counts."""
    combined = live.selectExpr("*", "1 AS live", "0 AS offered").union(
        candidate.selectExpr("*", "0", "1")
    )
    counts = [F.sum(side).alias(side) for side in ("live", "offered")]
    row_diff = (
        combined.groupBy(*live.columns)
        .agg(*counts)
        .withColumn("differs", col("live") != col("offered"))
    )
    ids = row_diff.groupBy(col(ID_COLUMNS[table]).alias("id")).agg(
        F.max("differs").alias("differs"), *counts
    )
    change_type = (
        when(col("live") == 0, "added")
        .when(col("offered") == 0, "removed")
        .when(col("differs"), "changed")
    )
    return ids.select(
        lit(table).alias("table_name"),
        "id",
        change_type.otherwise("same").alias("fate"),
        "live",
        "offered",
    )


def _evaluate_audit(id_diff: DataFrame, allowed_loss: float) -> DataFrame:
    table_names = id_diff.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(ID_COLUMNS))).alias("table_name")
    )
    change_types = ("added", "removed", "changed")
    per_table = id_diff.unionByName(table_names, allowMissingColumns=True).groupBy(
        "table_name"
    )
    metrics = per_table.agg(
        *(
            count_if(col("fate") == change_type).alias(change_type)
            for change_type in change_types
        ),
        count_if(col("live") > 0).alias("live_ids"),
        *(
            zeroifnull(F.sum(side)).alias(f"{side}_total")
            for side in ("live", "offered")
        ),
    )
    audited = metrics.withColumn(
        "passed", col("removed") / greatest("live_ids", lit(1)) <= allowed_loss
    )
    decision = audited.withColumn(
        "published", bool_and("passed").over(Window.partitionBy())
    )
    live_rows = when(col("published"), col("offered_total")).otherwise(
        col("live_total")
    )
    return decision.select(
        "table_name", *change_types, "passed", "published", live_rows.alias("live_rows")
    )

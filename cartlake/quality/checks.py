"""Declarative column-level data quality checks. Each returns its failures, so an empty result means it passed."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from cartlake.functions.columns import total


class Relationship(NamedTuple):
    """A foreign key constraint: every non-null value in `keys` must exist in `targets`.

    If `among` is set, only keys that appear in it are checked. Each DataFrame must have a single column.
    """

    keys: DataFrame
    targets: DataFrame
    among: DataFrame | None = None


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_duplicate_values(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find duplicate non-null values in columns declared unique."""
    return _union_all(
        tables[table]
        .filter(isnotnull(column))
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
        .select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col("value").cast("string"),
            "occurrences",
        )
        for table, column_names in columns.items()
        for column in column_names
    )


def find_missing_values(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]],
    id_columns: Mapping[str, str],
) -> DataFrame:
    """Find records with nulls in required columns, scanning each table once. Nested columns use dot notation."""

    def check_nulls(table: str) -> DataFrame:
        null_columns = array(
            *(when(isnull(column), column) for column in columns[table])
        )
        return tables[table].select(
            lit(table).alias("table_name"),
            explode(null_columns).alias("column_name"),
            col(id_columns[table]).alias("record_id"),
        )

    failures = _union_all(map(check_nulls, columns)).filter(isnotnull("column_name"))
    return failures.groupBy(*failures.columns).agg(count("*").alias("null_rows"))


def find_orphan_keys(rules: Mapping[str, Relationship]) -> DataFrame:
    """Find orphaned foreign keys and their row counts. Keys are aggregated before the anti join."""

    def check_relationship(name: str, rule: Relationship) -> DataFrame:
        keys = rule.keys.toDF("missing_id").filter(isnotnull("missing_id"))
        key_counts = keys.groupBy("missing_id").agg(count("*").alias("occurrences"))
        orphans = key_counts.join(
            rule.targets.toDF("missing_id"), "missing_id", "left_anti"
        )
        if rule.among is not None:
            orphans = orphans.join(
                rule.among.toDF("missing_id"), "missing_id", "left_semi"
            )
        return orphans.select(lit(name).alias("rule"), "missing_id", "occurrences")

    return _union_all(check_relationship(name, rule) for name, rule in rules.items())


def count_failures(df: DataFrame, column: str, tests: Sequence[str]) -> DataFrame:
    """Run several tests on a column in a single pass and return `test`, `row_count` and `failures`.

    `unique` counts the values that have duplicates, and `not_null` counts the null rows.
    """
    test_exprs = {
        "unique": count_if(isnotnull("value") & (col("count") > 1)),
        "not_null": total(when(isnull("value"), col("count"))),
    }
    if unknown := set(tests) - test_exprs.keys():
        raise ValueError(f"unknown column tests: {sorted(unknown)}")
    frequencies = df.groupBy(col(column).alias("value")).count()
    failure_counts = frequencies.agg(
        total("count").alias("row_count"),
        *(test_exprs[test].alias(test) for test in tests),
    )
    return failure_counts.unpivot("row_count", list(tests), "test", "failures")

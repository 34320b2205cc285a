"""Control totals of stored layer tables, for comparing one run with another."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, countDistinct, explode, lit

from cartlake.functions.columns import total
from cartlake.sources.tables import RUN_DATE

# Candidate id and checksum columns in priority order. Each table uses the first one present in its schema.
ID_COLUMNS = ("cart_id", "product_id", "user_id")
CHECK_COLUMNS = ("quantity", "review_count", "age")


def _first_existing_column(df: DataFrame, candidates: tuple[str, ...]) -> str:
    return next((name for name in candidates if name in df.columns), "NULL")


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `row_count`, distinct `id_count`, `check_sum` and `null_cells` per table, including empty tables."""

    def select_stat_inputs(name: str, df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(f"int({column} IS NULL)" for column in df.columns)
        return df.selectExpr(
            f"bigint({_first_existing_column(df, ID_COLUMNS)}) AS id",
            f"bigint({_first_existing_column(df, CHECK_COLUMNS)}) AS checked",
            f"{null_count_expr} AS nulls",
            "true AS counted",
        ).withColumn("table_name", lit(name))

    spark = next(iter(tables.values())).sparkSession
    table_names = spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    stat_inputs = reduce(
        DataFrame.unionByName,
        (select_stat_inputs(name, df) for name, df in tables.items()),
    )
    return (
        stat_inputs.unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("counted").alias("row_count"),
            countDistinct("id").alias("id_count"),
            total("checked").alias("check_sum"),
            total("nulls").alias("null_cells"),
        )
    )


def compute_run_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `row_count` and distinct `id_count` per table and non-empty run.

    Tables without a run date column are reported under a null run date.
    """
    id_dfs = (
        df.selectExpr(
            f"int({_first_existing_column(df, (RUN_DATE,))}) AS {RUN_DATE}",
            f"{_first_existing_column(df, ID_COLUMNS)} AS id",
        ).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    grouped = reduce(DataFrame.unionByName, id_dfs).groupBy("table_name", RUN_DATE)
    return grouped.agg(
        count("*").alias("row_count"), countDistinct("id").alias("id_count")
    )

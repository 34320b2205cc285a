"""SQL models: named SELECT statements materialized as tables or views, with column-level tests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from graphlib import TopologicalSorter
from string import Formatter
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.quality.checks import count_failures
from cartlake.sources import catalog


@dataclass(frozen=True)
class Model:
    """A SQL model. `sql` references sources and other models as `{name}`. `tests` maps columns to test names."""

    name: str
    sql: str
    stored_as: Literal["table", "view"] = "view"
    tests: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def inputs(self) -> set[str]:
        return {name for _, name, _, _ in Formatter().parse(self.sql) if name}


# A table of buyer ids from all carts, and a view filtered to the shared checkout account.
BUYER_MODELS = (
    Model(
        "first_model",
        "SELECT userId AS id FROM {landing_carts} UNION ALL SELECT userId FROM {cart_feed}",
        stored_as="table",
        tests={"id": ["unique", "not_null"]},
    ),
    Model(
        "second_model",
        "SELECT id FROM {first_model} WHERE id = 1",
        tests={"id": ["unique", "not_null"]},
    ),
)


def build_models(
    spark: SparkSession,
    models: Sequence[Model],
    database: str,
    sources: Mapping[str, str],
) -> None:
    """Create or replace the models in `database` in dependency order. `sources` maps names to catalog tables."""
    models_by_name = {model.name: model for model in models}
    relations = {
        **sources,
        **{name: catalog.quoted(database, name) for name in models_by_name},
    }
    if (
        unknown_inputs := {name for model in models for name in model.inputs}
        - relations.keys()
    ):
        raise ValueError(f"models read unknown inputs: {sorted(unknown_inputs)}")
    order = TopologicalSorter(
        {model.name: model.inputs & models_by_name.keys() for model in models}
    ).static_order()
    catalog.create_database(spark, database)
    for name in order:
        query = models_by_name[name].sql.format_map(relations)
        if models_by_name[name].stored_as == "table":
            spark.sql(query).write.saveAsTable(
                relations[name], format="parquet", mode="overwrite"
            )
        else:
            spark.sql(f"CREATE OR REPLACE VIEW {relations[name]} AS {query}")


def check_models(
    spark: SparkSession, models: Sequence[Model], database: str
) -> DataFrame:
    """Test the built models and return one row per declared test. Failures are reported, not raised."""
    results = [
        count_failures(
            spark.table(catalog.quoted(database, model.name)), column, tests
        ).select(
            lit(model.name).alias("model"),
            lit(column).alias("column_name"),
            "test",
            lit(model.stored_as).alias("stored_as"),
            "row_count",
            "failures",
            (col("failures") == 0).alias("passed"),
        )
        for model in models
        for column, tests in model.tests.items()
    ]
    if not results:
        raise ValueError("the models declare no tests")
    return reduce(DataFrame.unionByName, results)

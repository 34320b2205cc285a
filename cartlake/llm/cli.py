"""Run a corpus query on a data folder and store its whole result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlake.llm import queries
from cartlake.session import start_session
from cartlake.sources import scratch, tables

Query = Callable[[SparkSession, str], DataFrame]

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(
    registry: Mapping[str, Query] = QUERIES, arguments: Sequence[str] | None = None
) -> None:
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in registry.items()
    )
    parser.set_defaults(name=next(iter(registry)))
    if len(registry) > 1:
        parser.add_argument(
            "name", choices=registry, metavar="name", help="one of the queries below"
        )
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("output", help="a new folder")
    options = parser.parse_args(arguments)
    spark = start_session(f"cartlake {options.name}")
    with scratch.scope(spark):
        tables.write_table(registry[options.name](spark, options.data), options.output)

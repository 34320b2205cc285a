"""Compare every query that has reference SQL against DuckDB on typical, edge-case and empty datasets."""

from importlib import import_module

import pytest

from cartlake.reports.queries import revenue_by_category
from cartlake.reports.sql import REVENUE_BY_CATEGORY
from tests.support import assert_matches_sql, list_queries_with_sql

PACKAGES = (
    "plans",
    "jobs",
    "reports",
    "quality",
    "incremental",
    "streaming",
    "learning",
)


def generate_query_cases():
    for package in PACKAGES:
        query_module, sql_module = (
            import_module(f"cartlake.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name in list_queries_with_sql(query_module, sql_module):
            yield pytest.param(
                getattr(query_module, name), getattr(sql_module, name.upper()), id=name
            )


@pytest.mark.parametrize(("query", "sql"), list(generate_query_cases()))
def test_query_matches_reference_sql(on_every_data_dir, query, sql):
    on_every_data_dir(
        lambda spark, data_dir: assert_matches_sql(
            query(spark, data_dir), data_dir, sql
        )
    )


@pytest.mark.parametrize(
    "wrong",
    ["net + 0.01 AS net", "net::FLOAT AS net", "nullif(category, 'tea') AS category"],
)
def test_comparison_detects_value_type_and_null_mismatches(spark, awkward_dir, wrong):
    mutated_sql = f"SELECT * REPLACE ({wrong}) FROM ({REVENUE_BY_CATEGORY})"
    with pytest.raises(AssertionError):
        assert_matches_sql(
            revenue_by_category(spark, awkward_dir), awkward_dir, mutated_sql
        )

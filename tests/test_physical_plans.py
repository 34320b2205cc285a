"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from cartlake.plans import queries as layers
from cartlake.plans import sql as layer_sql
from cartlake.reports import queries as reports
from cartlake.reports import sql as report_sql
from tests.support import get_final_plan, list_queries_with_sql, settings

EXACT_QUERIES = [
    getattr(query_module, name)
    for query_module, sql_module in ((layers, layer_sql), (reports, report_sql))
    for name in list_queries_with_sql(query_module, sql_module)
]


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_plans_avoid_cartesian_joins_and_python_udfs(spark, awkward_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_physical_plan(query(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        layers.bronze_cart_items,
        layers.bronze_reviews,
        layers.silver_user_profiles,
        layers.silver_products,
    ],
)
def test_per_document_transforms_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


def test_report_prunes_unused_nested_fields(spark, sample_dir):
    plan = get_physical_plan(reports.revenue_by_category(spark, sample_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<products:array<struct<id:bigint,quantity:bigint,total:double,discountedTotal:double>>,userId:bigint>",
        "struct<id:bigint,category:string>",
    }
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(userId\)", plan)


def test_dimensions_do_not_read_review_text_or_sensitive_fields(spark, sample_dir):
    for query in (layers.gold_dim_products, layers.gold_dim_users):
        read_schema = re.search(
            r"ReadSchema: (\S+)", get_physical_plan(query(spark, sample_dir))
        )[1]
        assert not re.search("comment|mail|password|bank|ssn", read_schema)


@pytest.mark.parametrize("query", [layers.gold_fact_orders, layers.bronze_reviews])
def test_arrays_are_exploded_and_indexed_in_one_codegen_stage(spark, sample_dir, query):
    """Without whole-stage codegen, each exploded row would carry a copy of all its document's arrays."""
    single_stage_pattern = (
        r"\*\((\d+)\) Project .*\n(.*\*\(\1\) Filter .*\n)?.*\*\(\1\) Generate"
    )
    assert re.search(single_stage_pattern, get_final_plan(query(spark, sample_dir)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", [reports.sales_cube, reports.top_customers])
def test_unbounded_tables_have_no_broadcast_hint(spark, sample_dir, query):
    assert "Broadcast" not in get_physical_plan(query(spark, sample_dir))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query", [reports.revenue_by_category, reports.sales_by_product]
)
def test_product_reports_partially_aggregate_before_first_shuffle(
    spark, sample_dir, query
):
    plan_above_explode = get_physical_plan(query(spark, sample_dir)).split("Generate")[
        0
    ]
    assert "partial_sum" in plan_above_explode.rpartition("Exchange")[2]

"""Helpers for building small test inputs and comparing results."""

import inspect
import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake import schemas

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)


def make_timestamp(**offset):
    return BASE_TIMESTAMP + timedelta(**offset)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Missing fields default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame. `schema` is a DDL string or the name of a raw or lakehouse table."""
    schema = (schemas.RAW | schemas.TABLES).get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def line(product_id, quantity=1, price=10.0, percent=0.0):
    total = price * quantity
    return {
        "id": product_id,
        "title": f"product {product_id}",
        "price": price,
        "quantity": quantity,
        "total": total,
        "discountPercentage": percent,
        "discountedTotal": round(total * (1 - percent / 100), 2),
    }


def cart(cart_id, user_id, *lines, **overrides):
    """Build a cart document with totals computed from its line items."""
    totals = {
        "total": sum(item["total"] for item in lines),
        "discountedTotal": sum(item["discountedTotal"] for item in lines),
        "totalProducts": len(lines),
        "totalQuantity": sum(item["quantity"] for item in lines),
    }
    return (
        {"id": cart_id, "userId": user_id, "products": list(lines)} | totals | overrides
    )


def fetched(fetch_seq, document, fetched_at=BASE_TIMESTAMP, landed_at=None):
    return {
        "fetch_seq": fetch_seq,
        "fetched_at": fetched_at,
        "landed_at": landed_at or fetched_at,
    } | document


def response(fetch_seq, entity, documents=(), **overrides):
    request = {
        "fetch_seq": fetch_seq,
        "entity": entity,
        "fetched_at": make_timestamp(minutes=fetch_seq),
    }
    return (
        request
        | {"status": 200, "body": json.dumps({entity: list(documents)})}
        | overrides
    )


def records(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in records(selected_df)), key=_nulls_first
    )


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def file_states(folder):
    """Map each file under `folder` to its modification time, so tests can detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark, changed):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def list_queries_with_sql(query_module, sql_module):
    """Return the names of functions defined in `query_module` that have reference SQL in `sql_module`."""
    functions = inspect.getmembers(query_module, inspect.isfunction)
    return [
        name
        for name, func in functions
        if func.__module__ == query_module.__name__
        and hasattr(sql_module, name.upper())
    ]


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same columns, types and rows as the DuckDB result.

    JSON in a `document` column is parsed before comparison.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows, f"on {data_dir}"
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} on {data_dir}"


def _get_column_types(table):
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _normalize_rows(table):
    def normalize_value(column, value):
        if isinstance(value, datetime) and value.tzinfo is None:
            return value.replace(tzinfo=timezone.utc)
        return json.loads(value) if column == "document" else value

    rows = [
        [normalize_value(*cell) for cell in row.items()] for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: _nulls_first(
            value for value in row if not isinstance(value, dict)
        ),
    )


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return got == wanted

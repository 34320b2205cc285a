"""Validation of each cart's required fields and totals. All rules are row-level, so no shuffle is needed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, array_size, expr, when

from cartlake.session import run_concurrently
from cartlake.sources import tables

# Allow 1.5 cents, since a total and its components may each have been rounded.
TOLERANCE = 0.015

_CART_TOTALS = ("total", "discountedTotal", "totalProducts", "totalQuantity")
_LINE_VALUES = (
    "id",
    "price",
    "quantity",
    "total",
    "discountPercentage",
    "discountedTotal",
)


def _exceeds_tolerance(actual: str, expected: str) -> str:
    return f"abs(double({actual}) - ({expected})) > {TOLERANCE}D"


def _any_line(condition: str) -> str:
    return f"exists(products, line -> {condition})"


def _line_sum(field: str) -> str:
    return f"coalesce(aggregate(products.{field}, 0D, (so_far, value) -> so_far + coalesce(value, 0)), 0)"


def _any_null(columns: tuple[str, ...], prefix: str = "") -> str:
    return " OR ".join(f"{prefix}{name} IS NULL" for name in columns)


# Maps each rule name to the SQL predicate that flags a violation. A null result counts as a pass.
RULES = {
    "no_user": "userId IS NULL",
    "no_lines": "coalesce(array_size(products), 0) = 0",
    "missing_value": f"{_any_null(_CART_TOTALS)} OR {_any_line(_any_null(_LINE_VALUES, 'line.'))}",
    "line_total": _any_line(
        _exceeds_tolerance("line.total", "line.price * line.quantity")
    ),
    "line_discount": _any_line(
        _exceeds_tolerance(
            "line.discountedTotal", "line.total * (1 - line.discountPercentage / 100)"
        )
    ),
    "cart_total": _exceeds_tolerance("total", _line_sum("total")),
    "cart_discounted": _exceeds_tolerance(
        "discountedTotal", _line_sum("discountedTotal")
    ),
    "cart_quantity": _exceeds_tolerance("totalQuantity", _line_sum("quantity")),
    "cart_count": _exceeds_tolerance(
        "totalProducts", "coalesce(array_size(products), 0)"
    ),
}


def with_rule_violations(carts: DataFrame) -> DataFrame:
    """Add a `broken_rules` array of violated rule names, which is empty for a valid cart."""
    violations = array(
        *(when(expr(condition), rule) for rule, condition in RULES.items())
    )
    return carts.withColumn("broken_rules", array_compact(violations))


def quarantine_invalid_carts(
    carts: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid carts as is and invalid carts with their violations to two new paths. Return the invalid carts."""
    spark = carts.sparkSession
    is_valid = array_size("broken_rules") == 0
    # Build the rule expressions separately for each write, because Spark's lambda variables are not thread-safe.
    valid_df, invalid_df = (
        with_rule_violations(carts).filter(condition)
        for condition in (is_valid, ~is_valid)
    )
    run_concurrently(
        spark,
        partial(tables.write_table, valid_df.drop("broken_rules"), valid_path),
        partial(tables.write_table, invalid_df, quarantine_path),
    )
    return spark.read.schema(invalid_df.schema).parquet(quarantine_path)

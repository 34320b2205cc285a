"""Operators for flattening nested documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cartlake.functions.columns import ColumnOrName


def project(
    df: DataFrame, columns: Mapping[str, ColumnOrName], keep: Sequence[str] = ()
) -> DataFrame:
    """Select `keep`, then `columns`, which maps each output name to a field path or an expression."""
    aliased_cols = [
        expr(f"{source} AS {name}") if isinstance(source, str) else source.alias(name)
        for name, source in columns.items()
    ]
    return df.select(*keep, *aliased_cols)


def cast_to_schema(df: DataFrame, schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select columns to match a flat schema's order, name casing and types, followed by `keep`.

    Values that cannot be cast to the declared type become null.
    """
    cols_by_lower_name = {name.lower(): name for name in df.columns}
    cast_exprs = [
        f"try_cast({cols_by_lower_name[field.name.lower()]} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    ]
    return df.selectExpr(*cast_exprs, *keep)


def explode_fields(
    df: DataFrame, array_col: str, fields: Mapping[str, str], position_col: str
) -> DataFrame:
    """Explode an array of structs into one row per element, with its 1-based index in `position_col`.

    `fields` maps output names to struct fields. A null element produces a row of nulls; a null or empty
    array produces no rows.

    Exploding the structs directly defeats nested column pruning as soon as two fields are used.
    Extracting each field as a separate array lets Spark skip unused fields in the Parquet scan.
    The first field drives the explode and is always read, so it should be a narrow one.
    """
    other_cols = [name for name in df.columns if name != array_col]
    arrays_df = df.selectExpr(
        *other_cols,
        *(f"{array_col}.{field} AS _all_{name}" for name, field in fields.items()),
    )
    exploded_df = arrays_df.selectExpr(
        "*", f"posexplode(_all_{next(iter(fields))}) AS (_index, _element)"
    )
    return exploded_df.selectExpr(
        *other_cols,
        f"_index + 1 AS {position_col}",
        *(f"_all_{name}[_index] AS {name}" for name in fields),
    )

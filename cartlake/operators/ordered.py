"""Running sums and lag/lead values that scale to groups of any size.

A window function processes each group in a single task, and an unpartitioned window does so for the
whole dataset. To avoid this, rows are range-partitioned by the group and sort keys into similarly sized
partitions (slices), so a large group spans many slices. The window runs within each slice, and values
from the rest of the group are carried in from a summary with at most two rows per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cartlake.functions.columns import ColumnOrName, as_column
from cartlake.operators.joins import null_safe_join
from cartlake.sources.scratch import materialize_with_metrics

_SLICE = "_slice"

Outputs = Mapping[str, ColumnOrName]


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Outputs | None = None,
    previous: Outputs | None = None,
    following: Outputs | None = None,
) -> DataFrame:
    """Add order-dependent columns within each group of `keys`, or globally if `keys` is empty.

    `order_by` sorts ascending with nulls first and must uniquely identify rows within a group. The
    keyword arguments map output column names to input expressions:

    - `sums`: the running sum, including the current row. Summing `lit(1)` gives row numbers.
    - `previous`, `following`: the nearest non-null value before or after the current row. Wrap the
      expression in a struct to get the adjacent row's value even if it is null.

    The slices are eagerly materialized to scratch space, because range boundaries are sampled and would
    otherwise differ between the two branches of the plan that read them.
    """
    sums, previous, following = sums or {}, previous or {}, following or {}
    partitioned_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, spark_partition_id()
        ),
        last_slice=F.max(_SLICE),
    )
    slice_window = Window.partitionBy(_SLICE, *keys)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned_df = partitioned_df.withColumns(
        {
            name: zeroifnull(F.sum(value).over(running_window))
            for name, value in sums.items()
        }
        | {
            name: _last_non_null(value, _preceding_window(slice_window, order_by))
            for name, value in previous.items()
        }
        | {
            name: _last_non_null(value, _following_window(slice_window, order_by))
            for name, value in following.items()
        }
    )
    if not metrics["last_slice"]:
        return scanned_df.drop(_SLICE)

    carries_df = _compute_slice_carries(
        partitioned_df, keys, order_by, sums, previous, following
    )
    return (
        null_safe_join(scanned_df, broadcast(carries_df), [_SLICE, *keys], "left")
        .withColumns(
            {name: col(name) + zeroifnull(_carry_column_name(name)) for name in sums}
            | {
                name: coalesce(name, _carry_column_name(name))
                for name in (*previous, *following)
            }
        )
        .select(*df.columns, *sums, *previous, *following)
    )


def _compute_slice_carries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Outputs,
    previous: Outputs,
    following: Outputs,
) -> DataFrame:
    """Compute the values to carry into each slice from the others, for groups that may span slices."""
    if keys:
        # Only a slice's last group can continue into the next slice, so this is one row per slice.
        boundary_keys_df = (
            df.groupBy(_SLICE)
            .agg(F.max(struct(*keys)).alias("group"))
            .select("group.*")
        )
        df = null_safe_join(df, broadcast(boundary_keys_df), keys, "left_semi")

    def sort_key_if_not_null(value: ColumnOrName) -> Column:
        return when(as_column(value).isNotNull(), struct(*order_by))

    summary_df = df.groupBy(_SLICE, *keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            max_by(value, sort_key_if_not_null(value)).alias(name)
            for name, value in previous.items()
        ),
        *(
            min_by(value, sort_key_if_not_null(value)).alias(name)
            for name, value in following.items()
        ),
    )
    window = Window.partitionBy(*keys)
    return summary_df.select(
        _SLICE,
        *keys,
        *(
            F.sum(name)
            .over(_preceding_window(window, [_SLICE]))
            .alias(_carry_column_name(name))
            for name in sums
        ),
        *(
            _last_non_null(name, _preceding_window(window, [_SLICE])).alias(
                _carry_column_name(name)
            )
            for name in previous
        ),
        *(
            _last_non_null(name, _following_window(window, [_SLICE])).alias(
                _carry_column_name(name)
            )
            for name in following
        ),
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _last_non_null(value: ColumnOrName, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(window)


def _preceding_window(
    window: WindowSpec, order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)


def _following_window(window: WindowSpec, order_by: Sequence[str]) -> WindowSpec:
    """Return a reverse-ordered growing frame over the following rows; shrinking frames take quadratic time in Spark."""
    return _preceding_window(window, [desc(name) for name in order_by])

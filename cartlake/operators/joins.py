"""Equi-joins that always qualify for skew join optimization in adaptive query execution (AQE).

Spark splits a skewed join partition only when both sides read directly from their own shuffles
and nothing downstream relies on the join's partitioning. A plain join does not qualify when one
side was just aggregated by the join key, or the result is aggregated by it next; the hot key then
runs as a single task. These joins compare expressions derived from the key, which no adjacent
operator is partitioned by, so both conditions always hold.

No join hints are used: Spark broadcasts a side only if it is under the session's broadcast threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col


def join_on_id(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on an integer id, keeping the key column from `left_df`. Null ids never match.

    The bitwise complement of an id preserves uniqueness and is still a single integer, so Spark can
    still use its radix sort and integer-keyed hash table.
    """
    right_key = f"_other_{key}"
    join_condition = bitwise_not(key) == bitwise_not(right_key)
    return left_df.join(
        right_df.withColumnRenamed(key, right_key), join_condition, how
    ).drop(right_key)


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    predicate: Column | None = None,
) -> DataFrame:
    """Join on `keys` using null-safe equality. `predicate` is an optional extra join condition."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    if predicate is not None:
        conditions.append(predicate)
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )

"""Deterministic train/holdout split. Rows in both sets are scored."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Flag a deterministic fifth of the ids as the holdout set, whose labels are excluded from training."""
    return col(id_column) % HOLDOUT_MODULUS == 0

"""Exact money arithmetic.

Source amounts are doubles, whose sums depend on the order of addition. Summing cents
as 64-bit integers is exact, deterministic and much cheaper than summing decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, signum

from cartlake.functions.columns import ColumnOrName, as_column, total


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding its decimal representation half away from zero.

    `1.005 * 100` is just below 100.5 in floating point, so the amount is compared with the midpoint
    instead of being rounded after scaling.
    """
    abs_amount = F.abs(amount)
    floor_cents = floor(abs_amount * 100)
    return signum(amount).cast("bigint") * (
        floor_cents + (abs_amount >= (floor_cents + 0.5) / 100).cast("bigint")
    )


def from_cents(cents: ColumnOrName) -> Column:
    return as_column(cents) / 100


def total_cents(amount: ColumnOrName) -> Column:
    """Sum amounts in cents, rounding each one first. Nulls count as 0."""
    return total(to_cents(amount))


def total_amount(amount: ColumnOrName) -> Column:
    """Sum amounts with `total_cents` and convert the result back to currency units."""
    return from_cents(total_cents(amount))

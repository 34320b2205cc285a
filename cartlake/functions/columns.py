"""Column helpers that return null instead of raising, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, get, lit, zeroifnull

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def to_int(value: ColumnOrName) -> Column:
    """Cast to a 32-bit integer, returning null on overflow or invalid input."""
    return as_column(value).try_cast("int")


def element(array: ColumnOrName, index: int) -> Column:
    """Return the element at a zero-based index, or null if the index is out of bounds."""
    return get(array, index)


def format_array(array: ColumnOrName) -> Column:
    """Format a string array as `[a, b]`, rendering null elements as `null`."""
    return concat(lit("["), array_join(array, ", ", "null"), lit("]"))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(value))

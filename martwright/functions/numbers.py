"""Sums, ratios and rounding.

Monetary amounts are summed as decimals so that totals do not depend on partitioning. They are
cast to double only in final reports.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, zeroifnull

from martwright.functions.columns import ColumnOrName, as_column


def total(col: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zeroifnull(F.sum(col))


def to_double(col: ColumnOrName) -> Column:
    return as_column(col).cast("double")


def round_to_cents(col: ColumnOrName) -> Column:
    """Round a decimal half up to two places and cast it to double."""
    return to_double(F.round(col, 2))


def safe_divide(amount: Column, count: Column) -> Column:
    """Divide a monetary amount by a count to 14 decimal places; null if the count is 0."""
    return try_divide(amount.cast("decimal(28,4)"), count)


def mean(col: ColumnOrName) -> Column:
    """Compute the decimal mean.

    Keeps more decimal places than ``avg``, which would round before ``round_to_cents`` does.
    """
    return safe_divide(F.sum(col), F.count(col))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return 100 * numerator / denominator as a double, or null if the denominator is 0."""
    return 100 * try_divide(to_double(numerator), to_double(denominator))

"""Outlier detection using interquartile range (IQR) fences."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martwright.functions.columns import any_of
from martwright.operators.quantiles import QuantileMethod, exact_quantiles

IQR_MULTIPLIER = 1.5

_AMOUNT_RESOLUTION = Decimal("0.0001")


@dataclass(frozen=True)
class Fence:
    """The quartiles and outlier bounds of an amount column."""

    column: str
    value_count: int
    q1: Decimal
    q3: Decimal
    multiplier: Decimal

    @property
    def iqr(self) -> Decimal:
        return self.q3 - self.q1

    @property
    def lower_bound(self) -> Decimal:
        return self.q1 - self.multiplier * self.iqr

    @property
    def upper_bound(self) -> Decimal:
        return self.q3 + self.multiplier * self.iqr

    def outside(self, value: Column | None = None) -> Column:
        """Return whether the column, or ``value``, is strictly out of bounds (false for null)."""
        value = col(self.column) if value is None else value
        lower = self.lower_bound.quantize(_AMOUNT_RESOLUTION, ROUND_CEILING)
        upper = self.upper_bound.quantize(_AMOUNT_RESOLUTION, ROUND_FLOOR)
        return value.between(lower, upper).eqNullSafe(False)


def find_fences(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    quantile_method: QuantileMethod = exact_quantiles,
) -> list[Fence]:
    """Compute a fence for each column with non-null values. ``df`` should be materialized."""
    quartiles_by_column = quantile_method(df, columns, (0.25, 0.75)) if columns else {}
    return [
        Fence(
            column, quartiles.value_count, *quartiles.values, Decimal(str(multiplier))
        )
        for column, quartiles in quartiles_by_column.items()
    ]


def is_outside_any_fence(fences: Iterable[Fence]) -> Column:
    """Return a condition matching rows with at least one outlier."""
    return any_of(fence.outside() for fence in fences)


def with_outlier_flag(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``is_outlier`` to a materialized DataFrame, unless validation has already added it."""
    if "is_outlier" in df.columns:
        return df
    return df.withColumn("is_outlier", is_outside_any_fence(find_fences(df, columns)))

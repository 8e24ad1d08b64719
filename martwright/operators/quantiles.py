"""Scalable exact and approximate quantiles for amount columns.

Spark's ``percentile`` collects every distinct value of a column in one task. The exact method here
instead builds a bounded-size histogram on each pass and narrows every target rank to one bin,
until its value is known. Prices usually take two passes, and no column takes more than five.
"""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    floor,
    log1p,
    percentile_approx,
    signum,
    struct,
)

from martwright.functions.columns import any_of
from martwright.functions.numbers import to_double
from martwright.functions.parsing import AMOUNT_TYPE
from martwright.session import literal_frame

# The value range is unknown on the first pass, so it uses log-scale bins. Fewer than 70,000 bins
# cover all possible amounts.
_CELLS_PER_E_FOLD = 1024
_CELLS_PER_RANGE = 16_384


class Quantiles(NamedTuple):
    """A column's non-null count and one quantile value per requested probability."""

    value_count: int
    values: tuple[Decimal, ...]


QuantileMethod = Callable[
    [DataFrame, Sequence[str], Sequence[float]], dict[str, Quantiles]
]


class _RankSearch(NamedTuple):
    """Search state for a rank at index ``offset`` among ``size`` values in ``[low, high]``."""

    series: str
    rank: int
    low: Decimal
    high: Decimal
    offset: int
    size: int

    def answer(self) -> Decimal | None:
        if self.offset == 0 or self.low == self.high:
            return self.low
        return self.high if self.offset == self.size - 1 else None


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute linearly interpolated quantiles per column, omitting columns with no non-null values.

    ``rows`` is scanned once per pass, so it should be materialized.
    """
    fractions = [Decimal(str(probability)) for probability in probabilities]
    amounts = rows.select(*(col(name).cast(AMOUNT_TYPE) for name in columns))
    values_df = amounts.unpivot([], list(columns), "series", "value").filter(
        "value IS NOT NULL"
    )

    counts, searches = _locate_ranks(values_df, fractions)
    values_by_rank = {}
    while searches:
        values_by_rank |= {
            (search.series, search.rank): search.answer() for search in searches
        }
        unresolved = [search for search in searches if search.answer() is None]
        searches = _refine_searches(values_df, unresolved) if unresolved else []

    def interpolate(column: str, fraction: Decimal) -> Decimal:
        lower, upper = (
            values_by_rank[column, rank] for rank in _ranks(fraction, counts[column])
        )
        return lower + (upper - lower) * (fraction * (counts[column] - 1) % 1)

    return {
        column: Quantiles(
            counts[column],
            tuple(interpolate(column, fraction) for fraction in fractions),
        )
        for column in columns
        if column in counts
    }


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 5000,
) -> dict[str, Quantiles]:
    """Estimate quantiles in one pass, with a relative rank error of at most ``1 / accuracy``."""
    sketches = (
        struct(F.count(name), percentile_approx(name, list(probabilities), accuracy))
        for name in columns
    )
    results = zip(columns, rows.agg(*sketches).first())
    return {
        name: Quantiles(count, tuple(values))
        for name, (count, values) in results
        if count
    }


def _ranks(fraction: Decimal, count: int) -> tuple[int, int]:
    """Return the lower and upper zero-based ranks that bound a quantile."""
    position = fraction * (count - 1)
    return math.floor(position), math.ceil(position)


def _build_histogram(
    values_df: DataFrame, group_cols: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Compute each bin's count, min and max, and the number of values in lower bins.

    ``bin_expr`` must be monotonically non-decreasing in ``value``.
    """
    bins = values_df.groupBy(*group_cols, bin_expr.alias("cell")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window = Window.partitionBy(*group_cols)
    value_count = F.sum("size")
    count_below = value_count.over(window.orderBy("cell")) - col("size")
    return bins.withColumns({"below": count_below, "total": value_count.over(window)})


def _locate_ranks(
    values_df: DataFrame, fractions: Sequence[Decimal]
) -> tuple[dict[str, int], list[_RankSearch]]:
    """Count the values in each series and find the log-scale bin containing each target rank."""
    magnitude = floor(log1p(F.abs(to_double("value"))) * _CELLS_PER_E_FOLD)
    histogram = _build_histogram(values_df, ["series"], signum("value") * magnitude)
    start_rank = col("below")
    end_rank = col("below") + col("size")
    positions = ((col("total") - 1) * fraction for fraction in fractions)
    contains_rank = any_of(
        (ceil(pos) >= start_rank) & (floor(pos) < end_rank) for pos in positions
    )
    bins = histogram.filter(contains_rank).collect()
    searches = {
        _RankSearch(row.series, rank, row.low, row.high, rank - row.below, row.size)
        for row in bins
        for fraction in fractions
        for rank in _ranks(fraction, row.total)
        if row.below <= rank < row.below + row.size
    }
    return {row.series: row.total for row in bins}, sorted(searches)


def _refine_searches(
    values_df: DataFrame, searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """Split each search range into equal-width bins and keep the bin containing its rank."""
    # Small enough to broadcast: at most two rows per column and probability.
    ranges = literal_frame(
        values_df.sparkSession,
        [search[:5] for search in searches],
        f"series string, rank bigint, start {AMOUNT_TYPE}, end {AMOUNT_TYPE}, offset bigint",
    )
    in_range_df = values_df.join(broadcast(ranges), "series").filter(
        "value BETWEEN start AND end"
    )
    scaled_value = expr("double(value - start) / double(end - start)")
    bins = _build_histogram(
        in_range_df,
        ["series", "rank", "offset"],
        floor(scaled_value * _CELLS_PER_RANGE),
    )
    return [
        _RankSearch(
            row.series, row.rank, row.low, row.high, row.offset - row.below, row.size
        )
        for row in bins.filter("below <= offset AND offset < below + size").collect()
    ]

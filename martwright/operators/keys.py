"""Skew-resistant deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, all_not_null


def first_rows(df: DataFrame, key: Sequence[str], *order_by: ColumnOrName) -> DataFrame:
    """Return the first row for each non-null key. ``order_by`` must not produce ties.

    Spark plans a filter on ``row_number() = 1`` as a window group limit and applies it before and
    after the shuffle. Each map task emits at most one row per key, so duplicates of a hot key are
    dropped map-side instead of all being shuffled to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    keyed_df = df.filter(all_not_null(key))
    return keyed_df.withColumn("_place", row_number).filter("_place = 1").drop("_place")

"""Skew-tolerant joins and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, lit


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` many-to-one to a dimension table that has one row per join key.

    No broadcast hint is used: Spark broadcasts the dimension if its measured size is small, and
    otherwise splits skewed keys across tasks. Skew join handling requires both sides to come
    directly from a shuffle, which is not the case for a dimension just grouped by the join key.
    Wrapping the key in ``greatest(key, key)`` hides that partitioning, so skew handling applies.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    unpartitioned = dimension.withColumns(
        {name: greatest(name, name) for name in join_keys}
    )
    return rows.join(unpartitioned, join_keys, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits the broadcast threshold. Its size is known if materialized."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def flag_matches(
    rows: DataFrame, lookup: DataFrame, on: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's join key exists in ``lookup``."""
    keys = lookup.select(on).distinct().withColumn(flag_column, lit(True))
    return join_dimension(rows, keys, on, "left").withColumn(
        flag_column, isnotnull(flag_column)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine several single-row aggregates into one row."""
    rows = union_by_name(aggregates)
    return rows.agg(*map(F.max, rows.columns)).toDF(*rows.columns)

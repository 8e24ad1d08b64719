"""Global row numbering, previous/next values and pagination without single-partition windows.

A window over a whole table, or over one hot key, runs in a single task. ``SortedRows`` instead
range-partitions the table into evenly sized sorted blocks, evaluates windows within each block,
and propagates one aggregate per block across block boundaries.
"""

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

from martwright.functions.columns import ColumnOrName, alias_columns
from martwright.operators.joins import join_dimension
from martwright.scratch import materialize
from martwright.session import literal_frame

SortOrder = Sequence[ColumnOrName]

# monotonically_increasing_id stores the row index in the low 33 bits and the partition ID above.
_BLOCK_SHIFT = 33

# Each bucket spans 2^16 positions, each parent bucket spans 2^16 buckets, and so on.
_BUCKET_BITS = 16

# Each bitmap word covers 2^6 positions, one per bit.
_WORD_BITS = 6

# Pages that end within this many rows use a top-k query; deeper pages require numbering all rows.
_SHALLOW_PAGE_ROWS = 10_000


class _PrefixScan(NamedTuple):
    """A per-key running aggregate that can be merged from per-block partial results."""

    direction: Callable[[str], Column]
    running: Callable[[str, WindowSpec], Column]
    of_whole_block: Callable[[str], Column]
    combine: Callable[[str, str], Column]

    def passed(self, order_by: str, *partition_by: str) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(self.direction(order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _make_fill_scan(
    direction: Callable[[str], Column], agg_func: Callable[..., Column]
) -> _PrefixScan:
    return _PrefixScan(
        direction,
        running=lambda name, window: last(name, ignorenulls=True).over(window),
        of_whole_block=lambda name: agg_func(name, when(isnotnull(name), col("_row"))),
        combine=coalesce,
    )


_FORWARD_FILL = _make_fill_scan(asc, max_by)
_BACKWARD_FILL = _make_fill_scan(desc, min_by)
_EXCLUSIVE_PREFIX_SUM = _PrefixScan(
    asc,
    running=lambda name, window: zeroifnull(F.sum(name).over(window)),
    of_whole_block=F.sum,
    combine=lambda local_col, carry_col: col(local_col) + zeroifnull(carry_col),
)


@dataclass(frozen=True)
class SortedRows:
    """A globally sorted DataFrame. Previous/next values and running counts are computed per key.

    The number of blocks is at most the number of shuffle partitions. No more than one row per
    block is ever collected or broadcast.
    """

    _rows: DataFrame
    _blocks: list[Row]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: SortOrder, key: str | None = None
    ) -> "SortedRows":
        """Sort by the optional ``key``, then by ``order_by``, which must not produce ties.

        Spark picks range boundaries by random sampling, so the sorted rows are materialized to
        ensure that every later pass sees the same blocks.
        """
        sorted_df = df.orderBy(key, *order_by) if key else df.orderBy(*order_by)
        metadata_cols = {
            "_key": col(key) if key else lit(0),
            "_block": spark_partition_id(),
            "_row": monotonically_increasing_id(),
        }
        materialized_df = materialize(sorted_df.withColumns(metadata_cols))
        block_stats = materialized_df.groupBy(col("_block").alias("number")).agg(
            F.count("*").alias("size"),
            min_by("_key", "_row").alias("first_key"),
            max_by("_key", "_row").alias("last_key"),
        )
        return cls(materialized_df, sorted(block_stats.collect()))

    def rows(self) -> DataFrame:
        return self._rows.drop("_key", "_block", "_row")

    def with_columns(self, **columns: Column) -> "SortedRows":
        return replace(self, _rows=self._rows.withColumns(columns))

    def with_position(self, output_col: str) -> "SortedRows":
        """Add a consecutive, 1-based row number across all keys."""
        block_ids = (block.number for block in self._blocks)
        start_positions = accumulate((block.size for block in self._blocks), initial=1)
        block_starts = self._broadcast(
            zip(block_ids, start_positions), "_block int, _start bigint"
        )
        position = col("_start") + col("_row") % (1 << _BLOCK_SHIFT)
        numbered_df = self._rows.join(block_starts, "_block").withColumn(
            output_col, position
        )
        return replace(self, _rows=numbered_df.drop("_start"))

    def with_previous(self, **exprs: Column) -> "SortedRows":
        """Add each expression's last non-null value from preceding rows with the same key."""
        return self._scan(exprs, _FORWARD_FILL)

    def with_next(self, **exprs: Column) -> "SortedRows":
        """Add each expression's first non-null value from following rows with the same key."""
        return self._scan(exprs, _BACKWARD_FILL)

    def with_earlier_count(self, output_col: str, condition: Column) -> "SortedRows":
        """Add the count of preceding rows with the same key that satisfy ``condition``."""
        return self._scan({output_col: condition.cast("bigint")}, _EXCLUSIVE_PREFIX_SUM)

    def _scan(self, exprs: dict[str, Column], scan: _PrefixScan) -> "SortedRows":
        """Run an exclusive prefix scan in each block and merge in results from preceding blocks."""
        df = self._rows.withColumns(exprs)
        row_window = scan.passed("_row", "_key", "_block")
        scanned_df = df.withColumns(
            {name: scan.running(name, row_window) for name in exprs}
        )
        if self._split_keys:
            join_condition = expr("_block = _carried_block AND _key <=> _carried_key")
            scanned_df = (
                scanned_df.join(
                    broadcast(self._carried(df, exprs, scan)), join_condition, "left"
                )
                .withColumns(
                    {name: scan.combine(name, f"_carried_{name}") for name in exprs}
                )
                .select(df.columns)
            )
        return replace(self, _rows=scanned_df)

    def _carried(
        self, df: DataFrame, columns: Collection[str], scan: _PrefixScan
    ) -> DataFrame:
        """For each block that continues a key, aggregate that key over the preceding blocks."""
        key_type = dict(df.dtypes)["_key"]
        split_keys = self._broadcast(zip(self._split_keys), f"_split_key {key_type}")
        block_window = scan.passed("_block", "_key")
        return (
            df.join(split_keys, expr("_key <=> _split_key"), "left_semi")
            .groupBy("_key", "_block")
            .agg(*(scan.of_whole_block(name).alias(name) for name in columns))
            .select(
                col("_key").alias("_carried_key"),
                col("_block").alias("_carried_block"),
                F.count("*").over(block_window).alias("_blocks_passed"),
                *(
                    scan.running(name, block_window).alias(f"_carried_{name}")
                    for name in columns
                ),
            )
            .filter("_blocks_passed > 0")
        )

    @property
    def _split_keys(self) -> set:
        """The keys whose rows span more than one block."""
        adjacent_blocks = pairwise(self._blocks)
        return {
            curr.first_key
            for prev, curr in adjacent_blocks
            if prev.last_key == curr.first_key
        }

    def _broadcast(self, rows: Iterable[Sequence], columns: str) -> DataFrame:
        return broadcast(literal_frame(self._rows.sparkSession, rows, columns))


def number_rows(df: DataFrame, output_col: str, order_by: SortOrder) -> DataFrame:
    """Add a consecutive, 1-based bigint row number. ``order_by`` must not produce ties."""
    return SortedRows.of(df, order_by).with_position(output_col).rows()


def number_by_position(df: DataFrame, output_col: str, position_col: str) -> DataFrame:
    """Like ``number_rows``, but order by a single column of unique integers, nulls first.

    A first pass reads only the required columns and builds a bitmap of positions in 64-bit words.
    A row's number is the count of set bits up to and including its own, so the rows are not
    shuffled as long as the bitmap can be broadcast. The bitmap cannot represent duplicate
    positions, so any duplicate triggers a fallback to sorting within buckets.
    """
    position = coalesce(col(position_col).cast("bigint"), lit(-(2**63)))
    word_index = shiftright(position, _WORD_BITS)
    bit_index = position.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = df.groupBy(word_index.alias("_word")).agg(
        *alias_columns(_marks=bit_or(mask), count=F.count("*"))
    )
    words = materialize(bitmap.withColumn("_bucket", shiftright("_word", _BUCKET_BITS)))
    if not words.filter(col("count") > bit_count("_marks")).isEmpty():
        return _number_in_buckets(df, output_col, position_col, position)

    bucket_sizes = words.groupBy("_bucket").agg(F.sum("count").alias("count"))
    bucket_offsets = _compute_bucket_offsets(
        bucket_sizes, bits=64 - _WORD_BITS - _BUCKET_BITS
    )
    local_offset = _EXCLUSIVE_PREFIX_SUM.running(
        "count", _EXCLUSIVE_PREFIX_SUM.passed("_word", "_bucket")
    )
    word_offsets = words.withColumn("_within", local_offset).join(
        bucket_offsets, "_bucket"
    )
    rank_index = word_offsets.selectExpr(
        "_word", "_marks", "_before + _within AS _before"
    )
    joined_df = df.join(
        materialize(rank_index, compression="zstd"), word_index == col("_word"), "left"
    )
    rank_in_word = bit_count(call_function("shiftleft", col("_marks"), 63 - bit_index))
    return joined_df.withColumn(output_col, col("_before") + rank_in_word).drop(
        *rank_index.columns
    )


def _number_in_buckets(
    df: DataFrame, output_col: str, position_col: str, position: Column
) -> DataFrame:
    bucketed_df = df.withColumn("_bucket", shiftright(position, _BUCKET_BITS))
    bucket_offsets = _compute_bucket_offsets(
        bucketed_df.groupBy("_bucket").count(), bits=64 - _BUCKET_BITS
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(position_col)
    )
    numbered_df = bucketed_df.withColumn(output_col, rank_in_bucket).join(
        bucket_offsets, "_bucket", "left"
    )
    return numbered_df.withColumn(output_col, col("_before") + col(output_col)).drop(
        "_bucket", "_before"
    )


def _compute_bucket_offsets(bucket_sizes: DataFrame, bits: int) -> DataFrame:
    """Compute ``_before``, the number of rows preceding each ``_bucket``.

    ``bits`` is the bit width of the bucket IDs. Recursing over parent buckets limits every window
    partition to 2^16 rows.
    """
    parent_id = shiftright("_bucket", _BUCKET_BITS) if bits > _BUCKET_BITS else lit(0)
    child_sizes = bucket_sizes.withColumn("_parent", parent_id)
    local_offset = _EXCLUSIVE_PREFIX_SUM.running(
        "count", _EXCLUSIVE_PREFIX_SUM.passed("_bucket", "_parent")
    )
    child_offsets = child_sizes.select(
        "_bucket", "_parent", local_offset.alias("_before")
    )
    if bits <= _BUCKET_BITS:
        return child_offsets.drop("_parent")
    parent_sizes = child_sizes.groupBy("_parent").sum("count").toDF("_bucket", "count")
    parent_offsets = _compute_bucket_offsets(parent_sizes, bits - _BUCKET_BITS).toDF(
        "_parent", "_outer"
    )
    return join_dimension(child_offsets, parent_offsets, "_parent", "left").selectExpr(
        "_bucket", "_outer + _before AS _before"
    )


def get_top_rows(
    df: DataFrame, count: int, output_col: str, order_by: SortOrder
) -> DataFrame:
    """Return the top ``count`` rows with an int row number as the first column.

    The limit is applied first, so the unpartitioned window only processes those rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias(output_col)
    return df.orderBy(*order_by).limit(count).select(row_number, "*")


def paginate(
    df: DataFrame, order_by: SortOrder, page: int, page_size: int
) -> DataFrame:
    """Return one page of rows with ``position``, ``total_matches``, ``page_count`` and ``page``.

    An out-of-range page number is clamped to the first or last page.
    """
    if page_size < 1:
        raise ValueError("A page holds at least one row")
    total_rows = df.count()
    page_count = max(1, math.ceil(total_rows / page_size))
    page = min(max(page, 1), page_count)
    page_end = page * page_size
    if page_end <= _SHALLOW_PAGE_ROWS:
        numbered_df = get_top_rows(df, page_end, "position", order_by)
    else:
        numbered_df = number_rows(df, "position", order_by)
    page_metadata = {
        "total_matches": total_rows,
        "page_count": page_count,
        "page": page,
    }
    return numbered_df.filter(
        col("position").between(page_end - page_size + 1, page_end)
    ).select(
        col("position").cast("bigint"),
        *df.columns,
        *(
            lit(value).cast("bigint").alias(name)
            for name, value in page_metadata.items()
        ),
    )

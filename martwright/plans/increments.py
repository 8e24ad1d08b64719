"""Watermark-based incremental extraction and its row count reduction relative to a full load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, zeroifnull

from martwright.functions.columns import alias_columns
from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.parsing import is_time_after, timestamp
from martwright.operators.joins import flag_matches, cross_join_aggregates
from martwright.plans.cleaning import PUBLISHED_PRODUCT_COLUMNS, standardise_records
from martwright.sources.layouts import (
    ORDER_DETAIL,
    POSITION_COLUMN,
    PRODUCT,
    Layout,
    source_label,
)


def get_modified_products(raw_products: DataFrame, watermark: datetime) -> DataFrame:
    """Return standardised product rows modified after the watermark, without deduplicating."""
    modified_products = raw_products.filter(is_time_after("modified_date", watermark))
    keyed_df = modified_products.filter("product_id IS NOT NULL")
    return standardise_records(keyed_df, PRODUCT).select(
        POSITION_COLUMN, *PUBLISHED_PRODUCT_COLUMNS
    )


def get_new_orders(raw_headers: DataFrame, watermark: datetime) -> DataFrame:
    """Return the ID and date of orders placed after the watermark, without deduplicating."""
    new_orders = raw_headers.filter(is_time_after("order_date", watermark))
    keyed_df = new_orders.filter("sales_order_id IS NOT NULL")
    return keyed_df.select(
        "sales_order_id", timestamp("order_date").alias("order_date")
    )


def measure_product_load_reduction(
    raw_products: DataFrame, watermark: datetime
) -> DataFrame:
    """Return a one-row comparison of full and incremental load row counts for products."""
    count_exprs = _load_count_aggregates(is_time_after("modified_date", watermark))
    return _with_reduction_pct(
        raw_products.agg(
            *_watermark_aggregates(PRODUCT, "modified_date", watermark), *count_exprs
        )
    )


def measure_line_load_reduction(
    raw_headers: DataFrame, raw_details: DataFrame, watermark: datetime
) -> DataFrame:
    """Return a one-row comparison of full and incremental load row counts for order lines.

    The incremental load contains the lines of orders placed after the watermark.
    """
    new_orders = get_new_orders(raw_headers, watermark)
    lines = flag_matches(raw_details, new_orders, "sales_order_id", "is_new")
    time_range = raw_headers.agg(
        *_watermark_aggregates(ORDER_DETAIL, "order_date", watermark)
    )
    return _with_reduction_pct(
        cross_join_aggregates(
            time_range, lines.agg(*_load_count_aggregates(col("is_new")))
        )
    )


def _watermark_aggregates(
    layout: Layout, timestamp_col: str, watermark: datetime
) -> list[Column]:
    ts = timestamp(timestamp_col)
    timestamp_exprs = alias_columns(
        watermark=timestamp_ntz_literal(watermark), earliest=F.min(ts), latest=F.max(ts)
    )
    return [source_label(layout), *timestamp_exprs]


def _load_count_aggregates(is_new: Column) -> list[Column]:
    return alias_columns(full_rows=count("*"), incremental_rows=count_if(is_new))


def _with_reduction_pct(row_counts: DataFrame) -> DataFrame:
    reduction_pct = 100 * (1 - try_divide("incremental_rows", "full_rows"))
    return row_counts.withColumn("reduction_pct", zeroifnull(reduction_pct))

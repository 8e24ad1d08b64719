"""Streaming jobs for order headers and order lines.

Deduplication keeps the row with the lowest position per key, and that row may arrive last. Each
job therefore merges a batch with its stored rows and retracts the contribution of any superseded
row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from martwright.functions.numbers import to_double, total
from martwright.functions.parsing import amount
from martwright.operators.joins import join_dimension, union_by_name
from martwright.plans import sales, validation
from martwright.plans.cleaning import cast_columns
from martwright.plans.validation import DUPLICATES, INVALID, VALID
from martwright.scratch import materialize
from martwright.session import run_concurrently
from martwright.sources.keyed import KeyedTable
from martwright.sources.layouts import (
    ORDER_DETAIL,
    ORDER_HEADER,
    POSITION_COLUMN,
    Layout,
)
from martwright.sources.store import Publication, Snapshot, Store
from martwright.streaming.job import StreamJob, add_to_totals

VALID_DETAILS = "streamed/order_detail"
QUARANTINED_DETAILS = "streamed/order_detail_quarantine"
SALES = "streamed/sales"
DAILY_SALES = "streamed/daily_sales"

_COUNTED_ORDERS = "streamed/daily_sales_orders"
_SALES_JOIN_FIELDS = {ORDER_HEADER: sales.ORDER_FIELDS, ORDER_DETAIL: sales.LINE_FIELDS}


def build_detail_validation_job(store: Store, raw_details: DataFrame) -> StreamJob:
    """Build a job that keeps valid order lines and quarantines duplicate or invalid ones by zone."""
    return StreamJob("detail_validation", store, raw_details, _route_details)


def read_validation_counts(snapshot: Snapshot) -> DataFrame:
    """Return row counts by zone and total valid sales for each order ID, including null."""
    valid_df = snapshot.read(VALID_DETAILS).withColumn("zone", lit(VALID))
    details = union_by_name([valid_df, snapshot.read(QUARANTINED_DETAILS)])
    zone = col("zone")
    return details.groupBy("sales_order_id").agg(
        count("*").alias("received_rows"),
        count_if(zone == VALID).alias("valid_rows"),
        count_if(zone == DUPLICATES).alias("duplicate_rows"),
        count_if(zone == INVALID).alias("invalid_rows"),
        to_double(total(when(zone == VALID, amount("line_total")))).alias(
            "valid_sales"
        ),
    )


def build_sales_join_job(
    store: Store, raw_headers: DataFrame, raw_details: DataFrame
) -> StreamJob:
    """Build a job that joins two streams into sales lines, buffering each side in its own table."""
    combined_df = union_by_name(
        df.select(
            POSITION_COLUMN, *_SALES_JOIN_FIELDS[layout], lit(layout.name).alias("side")
        )
        for layout, df in ((ORDER_HEADER, raw_headers), (ORDER_DETAIL, raw_details))
    )
    return StreamJob("sales_join", store, combined_df, _join_headers_and_details)


def build_daily_sales_job(store: Store, raw_headers: DataFrame) -> StreamJob:
    """Build a job that incrementally aggregates order counts and revenue by day and territory."""
    fields = (
        "sales_order_id",
        "order_date",
        "territory_id",
        "online_order_flag",
        "total_due",
    )
    return StreamJob(
        "daily_sales",
        store,
        raw_headers.select(POSITION_COLUMN, *fields),
        _update_daily_sales,
    )


def _route_details(publication: Publication, batch: DataFrame) -> None:
    """Detect duplicates from the keys alone, then route both existing and incoming rows to zones."""
    valid_table = KeyedTable(publication, VALID_DETAILS, ORDER_DETAIL.key, like=batch)
    existing_df = valid_table.near(batch)
    key_summary = validation.summarize_keys(
        batch.unionByName(existing_df), ORDER_DETAIL
    )
    duplicate_keys = materialize(
        validation.find_duplicate_keys(key_summary, ORDER_DETAIL)
    )

    is_valid = col("zone") == VALID
    incoming_df = validation.with_zone(batch, ORDER_DETAIL, duplicate_keys)
    superseded_df = materialize(
        validation.with_zone(existing_df, ORDER_DETAIL, duplicate_keys).filter(
            ~is_valid
        )
    )
    quarantined_df = (
        incoming_df.filter(~is_valid).unionByName(superseded_df).drop("kept_line_no")
    )
    run_concurrently(
        publication.spark,
        lambda: valid_table.update(
            added=incoming_df.filter(is_valid), removed=superseded_df
        ),
        lambda: publication.append(
            QUARANTINED_DETAILS, quarantined_df, partition_by="zone"
        ),
    )


def _join_headers_and_details(publication: Publication, batch: DataFrame) -> None:
    """Join new order lines to all headers, and new headers to previously buffered lines."""

    def prepare_join_side(layout: Layout) -> tuple[KeyedTable, DataFrame]:
        side_df = batch.filter(col("side") == layout.name).select(
            POSITION_COLUMN, *_SALES_JOIN_FIELDS[layout]
        )
        typed_df = cast_columns(side_df, layout)
        return (
            KeyedTable(
                publication, f"{SALES}_{layout.name}", layout.key, like=typed_df
            ),
            typed_df,
        )

    key = list(ORDER_DETAIL.key)
    position = col(POSITION_COLUMN)
    header_table, incoming_headers = prepare_join_side(ORDER_HEADER)
    detail_table, incoming_details = prepare_join_side(ORDER_DETAIL)
    existing_details = detail_table.near(incoming_headers)
    header_changes, detail_changes = run_concurrently(
        publication.spark,
        lambda: header_table.merge(incoming_headers, rank=position),
        lambda: detail_table.merge(incoming_details, rank=position),
    )

    buffered_details = existing_details.join(detail_changes.displaced, key, "left_anti")
    new_detail_sales = sales.build_sales_lines(
        header_table.near(detail_changes.added), detail_changes.added
    )
    joined_df = new_detail_sales.unionByName(
        sales.build_sales_lines(header_changes.added, buffered_details)
    )
    details_with_stale_header = join_dimension(
        buffered_details, header_changes.displaced, "sales_order_id", "left_semi"
    )
    stale_keys = materialize(
        union_by_name([detail_changes.displaced, details_with_stale_header]).select(key)
    )
    KeyedTable(publication, SALES, key, like=joined_df).update(
        added=joined_df, removed=stale_keys
    )


def _update_daily_sales(publication: Publication, batch: DataFrame) -> None:
    incoming_orders = cast_columns(batch, ORDER_HEADER)
    orders_table = KeyedTable(
        publication, _COUNTED_ORDERS, ORDER_HEADER.key, like=incoming_orders
    )
    added_df, superseded_df = orders_table.merge(
        incoming_orders, rank=col(POSITION_COLUMN)
    )
    deltas = _compute_sales_deltas(added_df, 1).unionByName(
        _compute_sales_deltas(superseded_df, -1)
    )
    add_to_totals(publication, DAILY_SALES, deltas, "order_day", "territory_id")


def _compute_sales_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Return each order's contribution to its daily totals. A ``sign`` of -1 retracts it."""
    count_delta = lit(sign).cast("bigint")
    return sales.filter_dated_rows(orders).select(
        "order_day",
        "territory_id",
        count_delta.alias("order_count"),
        when(col("online_order_flag") == 1, count_delta).alias("online_orders"),
        (col("total_due") * sign).cast("decimal(28,4)").alias("total_due"),
    )

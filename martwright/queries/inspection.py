"""Profiling and inspection of source exports and file drops before loading."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.joins import union_by_name
from martwright.plans import landing, profiling
from martwright.queries._shared import clean_source, union_source_reports, table
from martwright.session import map_concurrently, literal_frame
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import (
    CUSTOMER,
    LAYOUTS,
    ORDER_DETAIL,
    ORDER_HEADER,
    POSITION_COLUMN,
    PRODUCT,
    Layout,
)
from martwright.sources.tsv import classify_lines, dropped_files

_NUMERIC_FIELDS = {
    PRODUCT: (
        "safety_stock_level",
        "reorder_point",
        "standard_cost",
        "list_price",
        "days_to_manufacture",
    ),
    ORDER_DETAIL: ("order_qty", "unit_price", "line_total"),
}
_CATEGORICAL_FIELDS = {
    PRODUCT: (
        "color",
        "product_line",
        "class",
        "style",
        "make_flag",
        "finished_goods_flag",
    ),
    CUSTOMER: ("territory_id",),
    ORDER_HEADER: ("status", "online_order_flag", "territory_id", "ship_method_id"),
    ORDER_DETAIL: ("special_offer_id",),
}


def source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's availability, files, bytes, rows, and missing and extra columns."""
    inputs = InputFolder(spark, folder)

    def build_source_inventory(layout: Layout) -> DataFrame:
        sizes = inputs.file_sizes(layout)
        empty_df = literal_frame(spark, [], f"{POSITION_COLUMN} bigint")
        source_df = inputs.delivery(layout).rows if any(sizes) else empty_df
        return profiling.build_inventory(source_df, sizes, layout)

    return union_by_name(
        map_concurrently(spark, build_source_inventory, LAYOUTS.values()).values()
    )


def source_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size in bytes and status of each file under ``drops``, plus any missing files."""
    return landing.build_file_report(dropped_files(spark, f"{folder}/drops"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count populated and missing values in every field of the four sources."""
    return union_source_reports(spark, folder, profiling.null_profile)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, spread and exact quartiles of numeric product and order line fields."""

    def describe(raw_df: DataFrame, layout: Layout) -> DataFrame:
        return profiling.describe_numeric_fields(
            raw_df, layout, _NUMERIC_FIELDS[layout]
        )

    return union_source_reports(spark, folder, describe, _NUMERIC_FIELDS)


def time_field_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max of every time field, to detect outlier dates and set watermarks."""
    return union_source_reports(spark, folder, profiling.time_ranges)


def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count unparseable amounts and times per field, which cleaning would silently set to null."""
    return union_source_reports(spark, folder, profiling.unreadable_counts)


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for the categorical fields of the cleaned sources."""
    return union_by_name(
        profiling.value_counts(clean_source(spark, folder, layout), layout, columns)
        for layout, columns in _CATEGORICAL_FIELDS.items()
    )


def source_preview(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` raw records of each source, to confirm the field order."""
    return union_source_reports(spark, folder, partial(profiling.preview, count=count))


def landing_file_health(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each file drop contains all four sources and that none is empty."""
    inputs = InputFolder(spark, folder)
    return landing.check_drop_health(
        inputs.read("landing_lines"), inputs.dropped_files()
    )


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return landing lines that do not match their source's layout, and how each is handled."""
    return landing.find_malformed_lines(
        classify_lines(table(spark, folder, "landing_lines"))
    )


def landing_orders_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landing order headers into typed rows. Unparseable values become null without error."""
    lines = classify_lines(table(spark, folder, "landing_lines"))
    return landing.parse_staged_rows(lines, ORDER_HEADER).selectExpr(
        POSITION_COLUMN,
        "_source_file AS file_name",
        "sales_order_id",
        "order_date",
        "due_date",
        "ship_date",
        "status",
        "online_order_flag",
        "sales_order_number",
        "customer_id",
        "territory_id",
        "sub_total",
        "tax_amt",
        "freight",
        "total_due",
        "comment",
        "modified_date",
    )

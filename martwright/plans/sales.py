"""Sales lines and their totals by product, customer and period.

A sales line is an order line with a product ID whose header has a customer ID. Monetary totals
are kept as decimals. Each order has one customer and one date, so order counts are additive
across those dimensions and can be rolled up to a coarser grain without a distinct count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    to_date,
    trunc,
    when,
    year,
)

from martwright.functions import dates
from martwright.functions.columns import ColumnOrName, alias_columns
from martwright.functions.numbers import to_double, percent, total
from martwright.operators.cooccurrence import find_frequent_pairs
from martwright.operators.joins import join_dimension
from martwright.scratch import materialize

LINE_FIELDS = (
    "sales_order_id",
    "sales_order_detail_id",
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
)
ORDER_FIELDS = (
    "sales_order_id",
    "customer_id",
    "territory_id",
    "online_order_flag",
    "order_date",
    "due_date",
    "ship_date",
    "sub_total",
    "tax_amt",
    "freight",
    "total_due",
)

# Fields required by ``compute_order_totals`` in addition to keys and amounts.
AGGREGATION_FIELDS = ("product_id", "order_qty", "customer_id")

ADDITIVE_MEASURES = ("total_sales", "total_qty", "order_count", "line_count")

PERIOD_LABELS = {
    "year": dates.year_label,
    "quarter": dates.quarter_label,
    "month": dates.month_label,
    "day": dates.day_label,
}

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def build_sales_lines(
    headers: DataFrame, details: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the flat sales table. Order-level amounts repeat on every line, so never sum them."""
    lines = _select_where_not_null(
        details, "product_id", (*LINE_FIELDS, *extra_columns)
    )
    return join_dimension(
        lines,
        _select_where_not_null(headers, "customer_id", ORDER_FIELDS),
        "sales_order_id",
    )


def compute_order_totals(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return the ``ADDITIVE_MEASURES`` and header fields for each order with sales lines.

    Lines are pre-aggregated, so the join is one-to-one regardless of order size.
    """
    lines = details.filter("product_id IS NOT NULL")
    orders = sum_sales_and_quantity(
        lines, "sales_order_id", order_count=lit(1), line_count=count("*")
    )
    return orders.join(
        _select_where_not_null(headers, "customer_id", ORDER_FIELDS), "sales_order_id"
    )


def sum_sales_and_quantity(
    lines: DataFrame, *group_by: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Sum sales and quantity over sales lines or facts, and compute any ``extra_aggs``."""
    agg_exprs = alias_columns(
        total_sales=total("line_total"), total_qty=total("order_qty"), **extra_aggs
    )
    return lines.groupBy(*group_by).agg(*agg_exprs)


def compute_line_totals(lines: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Compute all ``ADDITIVE_MEASURES`` from sales lines or facts."""
    order_count = count_distinct("sales_order_id")
    return sum_sales_and_quantity(
        lines, *group_by, order_count=order_count, line_count=count("*")
    )


def additive_sum_exprs(totals: DataFrame) -> list[Column]:
    """Return a sum expression for each of the ``ADDITIVE_MEASURES`` present in ``totals``."""
    return [
        total(name).alias(name) for name in ADDITIVE_MEASURES if name in totals.columns
    ]


def aggregate_totals(
    totals: DataFrame, *group_by: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Roll up totals to a coarser grain and compute any ``extra_aggs``."""
    return totals.groupBy(*group_by).agg(
        *additive_sum_exprs(totals), *alias_columns(**extra_aggs)
    )


def aggregate_totals_by_period(
    totals: DataFrame, grains: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Roll up totals from ``order_day`` to each of the given grains in a single shuffle.

    The result includes ``grain``, the ``period`` label and its first day as ``period_start``.
    """
    period_starts = {
        grain: col("order_day") if grain == "day" else trunc("order_day", grain)
        for grain in grains
    }
    unpivoted = totals.withColumns(period_starts).unpivot(
        totals.columns, [*grains], "grain", "period_start"
    )
    labels = (
        when(col("grain") == grain, PERIOD_LABELS[grain]("period_start"))
        for grain in grains
    )
    periods = aggregate_totals(unpivoted, "grain", "period_start", **extra_aggs)
    return periods.select(
        "grain", coalesce(*labels).alias("period"), *periods.columns[1:]
    )


def format_report(totals: DataFrame) -> DataFrame:
    """Format totals for reporting: cast sales to double and drop intermediate columns."""
    report = totals.withColumn("total_sales", to_double("total_sales"))
    return report.drop("line_count", "period_start")


def sales_rank_order(*tie_breakers: str) -> list[Column]:
    """Return sort expressions for ranking by descending sales, then by the tie-breakers."""
    return [desc("total_sales"), *map(asc_nulls_last, tie_breakers)]


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null order date and add ``order_day``."""
    return df.filter("order_date IS NOT NULL").withColumn(
        "order_day", to_date("order_date")
    )


def aggregate_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute totals per product ID, adding name, color and list price for known products."""
    return _with_product_attributes(compute_line_totals(lines, "product_id"), products)


def aggregate_by_product_two_pass(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute product totals in two scans, so the distinct order count shuffles only IDs."""
    totals = sum_sales_and_quantity(lines, "product_id", line_count=count("*"))
    order_counts = lines.groupBy("product_id").agg(
        *alias_columns(order_count=count_distinct("sales_order_id"))
    )
    return _with_product_attributes(
        totals.join(order_counts, "product_id").select(
            "product_id", *ADDITIVE_MEASURES
        ),
        products,
    )


def _with_product_attributes(totals: DataFrame, products: DataFrame) -> DataFrame:
    attributes = products.select("product_id", "name", "color", "list_price")
    return totals.join(attributes, "product_id", "left")


def aggregate_orders_by_period(orders: DataFrame) -> DataFrame:
    """Roll up order totals by day, month and year."""
    return aggregate_totals_by_period(
        aggregate_totals(filter_dated_rows(orders), "order_day"),
        ("day", "month", "year"),
    )


def monthly_trend(orders: DataFrame, months: int, years: tuple[int, int]) -> DataFrame:
    """Compare sales month over month and year over year for the latest months within ``years``."""
    orders_in_range = orders.filter(year("order_date").between(*years))
    monthly = aggregate_totals(
        orders_in_range, trunc("order_date", "month").alias("month")
    )

    # Explode each month by lag and shift it forward to align current and prior-period sales.
    lags = {"sales": 0, "month_ago": 1, "year_ago": 12}
    exploded = monthly.withColumn("lag", explode(lit([*lags.values()])))
    lagged_sales = {
        name: F.max(when(col("lag") == lag, col("total_sales")))
        for name, lag in lags.items()
    }
    aligned = exploded.groupBy(add_months("month", "lag").alias("month")).agg(
        *alias_columns(**lagged_sales)
    )

    def percent_change(baseline: Column) -> Column:
        return when(baseline > 0, percent(col("sales") - baseline, baseline))

    latest = aligned.filter("sales IS NOT NULL").orderBy(desc("month")).limit(months)
    return latest.orderBy("month").select(
        dates.month_label("month").alias("year_month"),
        to_double("sales").alias("total_sales"),
        to_double("month_ago").alias("previous_month_sales"),
        to_double("year_ago").alias("previous_year_sales"),
        percent_change(col("month_ago")).alias("month_change_pct"),
        percent_change(col("year_ago")).alias("year_change_pct"),
    )


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    id_columns = {
        "approx_orders": "sales_order_id",
        "approx_customers": "customer_id",
        "approx_products": "product_id",
    }
    sketches = (
        hll_sketch_agg(column, _SKETCH_BITS).alias(name)
        for name, column in id_columns.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns
    )
    grain = (
        when(isnotnull("month"), "month")
        .when(isnotnull("year"), "year")
        .otherwise("all")
    )
    period = coalesce("month", "year", lit("all"))
    return (
        filter_dated_rows(lines)
        .groupBy(trunc("order_day", "month").alias("start"))
        .agg(count("*").alias("line_count"), *sketches)
        .withColumns(
            {"year": dates.year_label("start"), "month": dates.month_label("start")}
        )
        .rollup("year", "month")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
        .select(*alias_columns(grain=grain, period=period), "line_count", *id_columns)
    )


def find_product_pairs(lines: DataFrame, minimum_orders: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``minimum_orders`` orders, with their lift."""
    baskets = lines.selectExpr("sales_order_id AS basket", "product_id AS item")
    pairs = find_frequent_pairs(materialize(baskets.distinct()), minimum_orders)
    return pairs.toDF(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift"
    )


def _select_where_not_null(
    df: DataFrame, required_field: str, fields: Sequence[str]
) -> DataFrame:
    """Keep rows where ``required_field`` is not null and select the ``fields`` that exist."""
    available_fields = set(df.columns)
    selected_fields = [field for field in fields if field in available_fields]
    return df.filter(isnotnull(required_field)).selectExpr(*selected_fields)

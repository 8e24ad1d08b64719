"""Catalog and sales reports. All sales lines count, including those with unmatched foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from martwright.operators.ordering import number_rows, get_top_rows
from martwright.plans import catalog, kpis, sales
from martwright.plans.star import CALENDAR_YEARS
from martwright.queries._shared import (
    clean_orders,
    clean_records,
    clean_source,
    clean_sources,
)
from martwright.sources.layouts import ORDER_DETAIL, ORDER_HEADER, PRODUCT


def _load_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.compute_order_totals(*clean_orders(spark, folder))


def products_by_color(spark: SparkSession, folder: str) -> DataFrame:
    """Count products by standardised color."""
    return catalog.count_by_color(clean_source(spark, folder, PRODUCT))


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's price, cost and margin, ranked by price."""
    margins = catalog.compute_margins(clean_source(spark, folder, PRODUCT))
    ranked = number_rows(
        margins, "price_rank", [desc_nulls_last("list_price"), "product_id"]
    )
    return ranked.withColumn("margin", col("margin").cast("double"))


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales, quantity and orders by product, with catalog details, ranked by sales."""
    products, headers, details = clean_sources(
        spark, folder, PRODUCT, ORDER_HEADER, ORDER_DETAIL
    )
    totals = sales.aggregate_by_product(
        sales.build_sales_lines(headers, details), products
    )
    return sales.format_report(
        number_rows(totals, "sales_rank", sales.sales_rank_order("product_id"))
    )


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales, quantity and orders by customer."""
    return sales.format_report(
        sales.aggregate_totals(_load_order_totals(spark, folder), "customer_id")
    )


def top_customers(spark: SparkSession, folder: str, count: int = 50) -> DataFrame:
    """Return the top ``count`` customers by sales."""
    totals = sales.aggregate_totals(
        _load_order_totals(spark, folder), "customer_id"
    ).drop("total_qty")
    return sales.format_report(
        get_top_rows(totals, count, "sales_rank", sales.sales_rank_order("customer_id"))
    )


def sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales, quantity and orders by day, month and year."""
    return sales.format_report(
        sales.aggregate_orders_by_period(_load_order_totals(spark, folder))
    )


def monthly_sales_trend(
    spark: SparkSession, folder: str, months: int = 12
) -> DataFrame:
    """Return the latest months' sales with month-over-month and year-over-year comparisons."""
    return sales.monthly_trend(
        _load_order_totals(spark, folder), months, CALENDAR_YEARS
    )


def price_and_sales_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top product by list price and the top customer by sales."""
    products, customers, headers, details = clean_records(spark, folder)
    return kpis.get_top_product_and_customer(
        products, customers, sales.compute_order_totals(headers, details)
    )


def approx_distinct_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct order, customer and product counts per month, per year and overall."""
    return sales.estimate_distinct_counts(
        sales.build_sales_lines(*clean_orders(spark, folder))
    )

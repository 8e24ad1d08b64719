"""Data model tables, built directly from the raw sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import sales, star
from martwright.queries._shared import clean_orders, clean_records, clean_source
from martwright.session import map_concurrently
from martwright.sources.layouts import CUSTOMER, ORDER_HEADER, POSITION_COLUMN, PRODUCT


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per product, with a standardised color and a negative price flag."""
    return clean_source(spark, folder, PRODUCT).drop(POSITION_COLUMN)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per customer, with a standardised account number.

    A missing buyer or store defaults to -1.
    """
    return clean_source(spark, folder, CUSTOMER).drop(POSITION_COLUMN)


def join_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Join cleaned order lines to their headers to build the denormalised sales table."""
    return sales.build_sales_lines(*clean_orders(spark, folder))


def dim_date(
    spark: SparkSession,
    folder: str,
    first_day: date = star.FIRST_DAY,
    last_day: date = star.LAST_DAY,
) -> DataFrame:
    """Build the date dimension, flagging the days that have orders."""
    calendar = star.build_calendar(spark, first_day, last_day)
    return star.with_has_orders(calendar, clean_source(spark, folder, ORDER_HEADER))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with dense surrogate keys, life cycle and outlier flag."""
    return star.build_product_dimension(clean_source(spark, folder, PRODUCT))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension with dense surrogate keys."""
    return star.build_customer_dimension(clean_source(spark, folder, CUSTOMER))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact table: one numbered row per order line, with all three dimension keys."""
    records = clean_records(spark, folder)
    dimension_sources = {"product": records.products, "customer": records.customers}

    def add_surrogate_key(entity: str) -> DataFrame:
        return star.with_surrogate_key(
            dimension_sources[entity], f"{entity}_key", f"{entity}_id"
        )

    dimensions = map_concurrently(spark, add_surrogate_key, dimension_sources).values()
    return star.build_fact_table(*dimensions, records.headers, records.details)

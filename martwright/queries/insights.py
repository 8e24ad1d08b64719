"""Market basket analysis, account linkage, customer segmentation and demand forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import customers, forecast, sales
from martwright.queries._shared import clean_orders, clean_source
from martwright.sources.layouts import CUSTOMER, ORDER_HEADER


def products_bought_together(
    spark: SparkSession, folder: str, minimum_orders: int = 5
) -> DataFrame:
    """Return product pairs that co-occur in at least ``minimum_orders`` orders, with their lift."""
    return sales.find_product_pairs(
        sales.build_sales_lines(*clean_orders(spark, folder)), minimum_orders
    )


def linked_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are linked through shared buyers and stores."""
    return customers.find_linked_accounts(clean_source(spark, folder, CUSTOMER))


def customer_segments(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2025, 6, 30),
    count: int = 5,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM) over a date range."""
    orders = sales.compute_order_totals(*clean_orders(spark, folder))
    return customers.segment_customers(
        customers.compute_rfm(orders, first_day, last_day), count
    )


def order_volume_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2025, 3, 31),
    horizon: int = 91,
) -> DataFrame:
    """Train on orders in the date range and forecast the next ``horizon`` days per territory."""
    headers = clean_source(spark, folder, ORDER_HEADER)
    return forecast.forecast_orders(headers, first_day, last_day, horizon)

"""Queries that run the streaming jobs until all available files have been processed.

When rerun with the same ``target``, each job processes only the files added since its last run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import timestamp_ntz_literal
from martwright.queries._shared import open_mart
from martwright.queries.changes import ORDERS_SINCE
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import CUSTOMER, ORDER_DETAIL, ORDER_HEADER
from martwright.streaming import customers, landing, monitoring, orders, products


def stream_landing_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage each landing line exactly once, and count the outcomes per file drop and source."""
    line_stream = InputFolder(spark, folder).stream("landing_lines")
    return landing.read_landing_counts(
        landing.build_landing_ingest_job(
            open_mart(spark, target), line_stream
        ).catch_up()
    )


def stream_product_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each product into the product table, without a watermark."""
    inputs = InputFolder(spark, folder)
    job = products.build_product_upsert_job(
        open_mart(spark, target),
        inputs.stream("src_product"),
        inputs.read("product_snapshot"),
    )
    return products.read_current_products(job.catch_up())


def stream_detail_validation(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine incoming order lines with null or duplicate keys, and count them per order."""
    detail_stream = InputFolder(spark, folder).stream("src_order_detail")
    job = orders.build_detail_validation_job(open_mart(spark, target), detail_stream)
    return orders.read_validation_counts(job.catch_up())


def stream_sales_lines(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    since: datetime = ORDERS_SINCE,
) -> DataFrame:
    """Join headers and lines in any arrival order, and return the sales ordered after ``since``."""
    inputs = InputFolder(spark, folder)
    streams = inputs.stream("src_order_header"), inputs.stream("src_order_detail")
    sales_df = (
        orders.build_sales_join_job(open_mart(spark, target), *streams)
        .catch_up()
        .read(orders.SALES)
    )
    return sales_df.filter(col("order_date") > timestamp_ntz_literal(since)).select(
        *ORDER_DETAIL.key,
        "product_id",
        "customer_id",
        "territory_id",
        "order_date",
        "order_qty",
        "line_total",
    )


def stream_daily_sales(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain order counts and revenue by day and territory, including late-arriving orders."""
    header_stream = InputFolder(spark, folder).stream("src_order_header")
    daily_sales_df = (
        orders.build_daily_sales_job(open_mart(spark, target), header_stream)
        .catch_up()
        .read(orders.DAILY_SALES)
    )
    return daily_sales_df.withColumn("total_due", col("total_due").cast("double"))


def stream_customer_edits(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply incoming customer edit requests in request order, even if they arrive out of order."""
    inputs = InputFolder(spark, folder)
    job = customers.build_customer_edits_job(
        open_mart(spark, target),
        inputs.stream("customer_requests"),
        inputs.source(CUSTOMER),
        inputs.source(ORDER_HEADER),
    )
    return customers.read_current_customers(job.catch_up()).drop("rowguid")


def stream_log_monitor(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Tail the run log, and maintain daily counts of lines, warnings, errors and started runs."""
    mart = open_mart(spark, target)
    inputs = InputFolder(spark, folder)
    monitoring.count_appended_lines(mart, inputs)
    job = monitoring.build_log_monitor_job(mart, inputs.stream("run_log"))
    return job.catch_up().read(monitoring.DAILY_COUNTS)

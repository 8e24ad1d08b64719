"""Incremental loads: watermarks, change data capture (CDC) and late-arriving corrections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from martwright.jobs import corrections, incremental, live_star
from martwright.operators.changes import UNCHANGED
from martwright.operators.joins import join_dimension
from martwright.plans import catalog, increments, sales
from martwright.queries._shared import (
    clean_orders,
    clean_records,
    clean_source,
    open_mart,
    table,
)
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import (
    ORDER_DETAIL,
    ORDER_HEADER,
    POSITION_COLUMN,
    PRODUCT,
)

# Initial watermarks for incremental loads, used when the mart has none yet.
PRODUCTS_SINCE = datetime(2024, 1, 1)
ORDERS_SINCE = datetime(2024, 6, 1)

_ORDER_LINE_COLUMNS = (
    *ORDER_DETAIL.key,
    "product_id",
    "order_qty",
    "unit_price",
    "line_total",
)


def incremental_product_load(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    since: datetime = PRODUCTS_SINCE,
) -> DataFrame:
    """Upsert the products modified since the watermark, and return the full product table.

    ``origin`` indicates whether this load inserted, updated or kept each row.
    """
    mart = open_mart(spark, target)
    incremental.seed_products(mart, table(spark, folder, "product_snapshot"))
    publication = incremental.load_products(
        mart, table(spark, folder, "src_product"), since
    )
    return incremental.read_products_after_run(publication, "origin", untouched="kept")


def incremental_sales_extract(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    since: datetime = ORDERS_SINCE,
) -> DataFrame:
    """Add the raw lines of orders placed since the watermark, and return the cumulative extract."""
    headers, details = (
        InputFolder(spark, folder).sources(ORDER_HEADER, ORDER_DETAIL).values()
    )
    publication = incremental.extract_sales(
        open_mart(spark, target), headers, details, since
    )
    return publication.read(incremental.SALES_EXTRACT).select(
        POSITION_COLUMN, *_ORDER_LINE_COLUMNS
    )


def incremental_savings(
    spark: SparkSession,
    folder: str,
    products_since: datetime = PRODUCTS_SINCE,
    orders_since: datetime = ORDERS_SINCE,
) -> DataFrame:
    """Compare incremental and full load row counts for products and order lines."""
    raw_sources = InputFolder(spark, folder).sources(
        PRODUCT, ORDER_HEADER, ORDER_DETAIL
    )
    products, headers, details = raw_sources.values()
    product_savings = increments.measure_product_load_reduction(
        products, products_since
    )
    return product_savings.unionByName(
        increments.measure_line_load_reduction(headers, details, orders_since)
    )


def product_cdc_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    compared: tuple[str, ...] = catalog.COMPARED_FIELDS,
) -> DataFrame:
    """Classify every product as NEW, UPDATED, DELETED or UNCHANGED against the snapshot."""
    products = clean_source(spark, folder, PRODUCT)
    changes = catalog.capture_product_changes(
        products, table(spark, folder, "product_snapshot"), compared
    )
    with open_mart(spark, target).publishing() as publication:
        counts = incremental.write_changes(publication, changes).items()
    status_count = coalesce(
        *(when(col("cdc_status") == status, count) for status, count in counts)
    )
    return publication.read(incremental.PRODUCT_CHANGES).select(
        "product_id",
        "cdc_status",
        "changed_columns",
        status_count.cast("bigint").alias("status_count"),
    )


def product_cdc_merge(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the product table, and return it."""
    mart = open_mart(spark, target)
    incremental.seed_products(mart, table(spark, folder, "product_snapshot"))
    publication = incremental.merge_products(mart, clean_source(spark, folder, PRODUCT))
    return incremental.read_products_after_run(
        publication, "cdc_status", untouched=UNCHANGED
    )


def landing_detail_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert new and corrected order lines from the file drops into the staging table."""
    mart = open_mart(spark, target)
    corrections.seed_details(mart, clean_source(spark, folder, ORDER_DETAIL))
    publication = corrections.upsert_details(
        mart, table(spark, folder, "landing_lines")
    )
    return publication.read(corrections.STAGED_DETAILS).select(
        *_ORDER_LINE_COLUMNS, "origin", "drop_date"
    )


def backfill_corrected_months(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Backfill late corrections into stored sales, and report each rebuilt month before and after."""
    mart = open_mart(spark, target)
    corrections.seed_sales(mart, sales.build_sales_lines(*clean_orders(spark, folder)))
    return corrections.backfill(mart, table(spark, folder, "landing_lines"))


def incremental_star_load(
    spark: SparkSession, folder: str, target: str | None = None, runs: int = 2
) -> DataFrame:
    """Incrementally load file drops into the star schema, and return its facts with list prices.

    The backlog is split by drop date into ``runs`` batches, each published atomically.
    """
    if runs < 1:
        raise ValueError("Need at least one run")
    mart = open_mart(spark, target)
    landing_lines = table(spark, folder, "landing_lines")
    live_star.seed(mart, clean_records(spark, folder))
    min_date, max_date = landing_lines.agg(
        F.min("drop_date"), F.max("drop_date")
    ).first()
    for run in range(1, runs if min_date else 1):
        cutoff_date = min_date + (max_date - min_date) * run // runs
        live_star.apply_drops(
            mart, landing_lines.filter(col("drop_date") <= cutoff_date)
        )
    publication = live_star.apply_drops(mart, landing_lines)
    prices = publication.read(live_star.DIM_PRODUCT).select("product_key", "list_price")
    key_columns = (*ORDER_DETAIL.key, "product_key", "customer_key", "date_key")
    facts = join_dimension(
        publication.read(live_star.FACT_SALES), prices, "product_key"
    )
    return facts.select(
        *key_columns, "order_qty", "line_total", "total_due", "list_price"
    )

"""OLAP queries over the sales fact table.

``folder`` is either a published mart or a folder of raw sources, in which case the facts are
derived on the fly. Both give the same results.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import operational, warehouse
from martwright.jobs.warehouse import DIM_CUSTOMER, DIM_PRODUCT
from martwright.plans import kpis, olap, star
from martwright.queries._shared import clean_records
from martwright.sources.store import Snapshot, Store

_COLORS = ("Black", "Silver")


def olap_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales, quantity, orders and distinct customers from day to month to year."""
    if snapshot := _get_star_snapshot(spark, folder):
        return olap.roll_up(warehouse.read_published_facts(snapshot))
    return olap.roll_up_orders(
        star.aggregate_facts_by_order(clean_records(spark, folder))
    )


def olap_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and quantity at each level of the year, quarter, month and day hierarchy."""
    if snapshot := _get_star_snapshot(spark, folder):
        return olap.drill_down(warehouse.read_published_facts(snapshot))
    return olap.drill_down_orders(
        star.aggregate_facts_by_order(clean_records(spark, folder))
    )


def olap_slice_color(
    spark: SparkSession, folder: str, color: str = "Black"
) -> DataFrame:
    """Return monthly sales for the given product color."""
    return olap.slice_by_color(_load_facts(spark, folder, DIM_PRODUCT), color)


def olap_slice_product(
    spark: SparkSession, folder: str, name: str = "Tarn Flask Black, 750"
) -> DataFrame:
    """Return monthly sales for the given product name."""
    return olap.slice_by_product(_load_facts(spark, folder, DIM_PRODUCT), name)


def olap_dice(
    spark: SparkSession,
    folder: str,
    colors: tuple[str, ...] = _COLORS,
    first_year: int = 2022,
    last_year: int = 2024,
    online_only: bool = False,
) -> DataFrame:
    """Aggregate sales by product name and month for the given colors and year range."""
    facts = _load_facts(spark, folder, DIM_PRODUCT)
    return olap.dice(facts, colors, (first_year, last_year), online_only)


def olap_dice_top_accounts(
    spark: SparkSession,
    folder: str,
    colors: tuple[str, ...] = _COLORS,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2023, 12, 31),
    count: int = 20,
) -> DataFrame:
    """Return the top (product, month, account) groups by online sales for the given colors."""
    facts = _load_facts(spark, folder, DIM_PRODUCT, DIM_CUSTOMER)
    return olap.top_online_accounts(facts, colors, first_day, last_day, count)


def olap_top_products(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the best-selling products with their order count and average unit price."""
    if snapshot := _get_star_snapshot(spark, folder):
        return olap.top_products(
            warehouse.read_published_facts(snapshot), snapshot.read(DIM_PRODUCT), count
        )
    records = clean_records(spark, folder)
    products = records.products.selectExpr("*", "product_id AS product_key")
    return olap.top_products(star.build_denormalized_facts(records), products, count)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by year, color, territory and channel, including all subtotals."""
    return olap.cube(_load_facts(spark, folder, DIM_PRODUCT))


def product_line_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gross profit at standard cost by year and product line."""
    return olap.product_line_profit(_load_facts(spark, folder, DIM_PRODUCT))


def warehouse_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seven star schema KPIs. Order value includes tax and freight."""
    if snapshot := _get_star_snapshot(spark, folder):
        tables = DIM_PRODUCT, DIM_CUSTOMER, operational.TABLES["order_header"]
        return kpis.warehouse_kpis(
            warehouse.read_published_facts(snapshot), *map(snapshot.read, tables)
        )
    records = clean_records(spark, folder)
    facts = star.build_denormalized_facts(records)
    return kpis.warehouse_kpis(
        facts, records.products, records.customers, records.headers
    )


def _get_star_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    snapshot = Store(spark, folder).snapshot()
    return snapshot if warehouse.FACT_SALES in snapshot else None


def _load_facts(spark: SparkSession, folder: str, *dimensions: str) -> DataFrame:
    if snapshot := _get_star_snapshot(spark, folder):
        return warehouse.read_published_facts(snapshot, *dimensions)
    return star.build_denormalized_facts(clean_records(spark, folder))

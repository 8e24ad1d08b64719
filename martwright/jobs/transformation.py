"""Build the cleaned tables and the sales aggregates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, month, year

from martwright.functions.columns import alias_columns
from martwright.functions.dates import month_label
from martwright.plans import catalog, sales
from martwright.plans.cleaning import CleanedSources
from martwright.scratch import materialize
from martwright.session import map_concurrently
from martwright.sources.layouts import POSITION_COLUMN
from martwright.sources.store import Publication, Snapshot

CLEAN_PRODUCT = "clean/product"
CLEAN_CUSTOMER = "clean/customer"
CLEAN_SALES = "clean/sales"

TOP_PRODUCTS = 10


def aggregate_table(name: str) -> str:
    return f"aggregate/{name}"


def transform(publication: Publication, records: CleanedSources) -> None:
    """Write the ``clean`` product, customer and sales tables and the seven ``aggregate`` tables."""
    write_cleaned(publication, records)
    write_base_totals(publication)
    write_derived_totals(publication)


def write_cleaned(publication: Publication, records: CleanedSources) -> None:
    """Write the cleaned tables.

    Sales lines retain their position and ``customer_key``, if present, to build the fact table.
    """
    cleaned_tables = {
        CLEAN_SALES: sales.build_sales_lines(
            records.headers, records.details, POSITION_COLUMN, "customer_key"
        ),
        CLEAN_PRODUCT: records.products.drop(POSITION_COLUMN),
        CLEAN_CUSTOMER: records.customers.drop(POSITION_COLUMN),
    }
    publication.write_all(
        {
            table: publication.stamped(df, "_transformed_at")
            for table, df in cleaned_tables.items()
        }
    )


def write_base_totals(publication: Publication) -> None:
    products = publication.read(CLEAN_PRODUCT)
    lines = publication.read(CLEAN_SALES)
    builders = (
        lambda: _compute_order_totals(lines),
        lambda: {
            "sales_by_product": sales.aggregate_by_product_two_pass(lines, products)
        },
        lambda: {"product_margin": catalog.compute_margins(products)},
    )
    map_concurrently(
        publication.spark,
        lambda build: _write_aggregates(publication, build()),
        builders,
    )


def write_derived_totals(publication: Publication) -> None:
    _write_aggregates(
        publication, compute_derived_totals(read_base_totals(publication))
    )


def _write_aggregates(
    publication: Publication, tables: Mapping[str, DataFrame]
) -> None:
    publication.write_all({aggregate_table(name): df for name, df in tables.items()})


def compute_base_totals(lines: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Aggregate sales by product, customer and date. All other sales totals derive from these."""
    return {
        "sales_by_product": sales.aggregate_by_product(lines, products),
        **_compute_order_totals(lines),
    }


def _compute_order_totals(lines: DataFrame) -> dict[str, DataFrame]:
    """Pre-aggregate sales by order, then roll them up by customer and by date.

    Each order has one customer and one date, so this avoids a distinct count over the lines.
    """
    count_exprs = {"order_count": lit(1), "line_count": count("*")}
    by_order = sales.sum_sales_and_quantity(
        lines, "sales_order_id", "customer_id", "order_date", **count_exprs
    )
    orders = materialize(by_order, compression="zstd")
    return {
        "sales_by_customer": sales.aggregate_totals(orders, "customer_id"),
        "sales_by_date": sales.aggregate_totals(
            sales.filter_dated_rows(orders), "order_day"
        ),
    }


def read_base_totals(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read the base aggregates written by ``transform`` (see ``compute_base_totals``)."""
    names = ("sales_by_product", "sales_by_customer", "sales_by_date")
    return {name: snapshot.read(aggregate_table(name)) for name in names}


def compute_derived_totals(totals: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Derive top products and monthly and yearly totals from ``compute_base_totals`` output."""
    day = col("order_day")
    calendar_columns = alias_columns(
        year=year(day), month=month(day), year_month=month_label(day)
    )
    # One row per day fits in a single partition, which avoids a shuffle when grouping or sorting.
    daily_df = totals["sales_by_date"].coalesce(1).select("*", *calendar_columns)
    ranked_df = totals["sales_by_product"].orderBy(
        *sales.sales_rank_order("product_id")
    )
    return {
        "top10_products": ranked_df.limit(TOP_PRODUCTS),
        "sales_by_month": sales.aggregate_totals(
            daily_df, "year", "month", "year_month"
        ),
        "sales_by_year": sales.aggregate_totals(daily_df, "year"),
    }

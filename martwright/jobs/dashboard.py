"""Build and write the dashboard's nine chart datasets and KPI row."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from martwright.functions.columns import ColumnOrName
from martwright.jobs.transformation import compute_base_totals, compute_derived_totals
from martwright.plans import catalog, kpis, sales
from martwright.plans.cleaning import clean_and_deduplicate
from martwright.plans.validation import check_sources, count_records
from martwright.scratch import materialize_all
from martwright.session import map_concurrently
from martwright.sources.layouts import ORDER_DETAIL, ORDER_HEADER, PRODUCT
from martwright.sources.store import Publication

TOP_CUSTOMERS = 50

# Each dataset is built lazily in its writer thread, since query planning takes as long as writing.
Datasets = dict[str, Callable[[], DataFrame]]


def build_catalog_datasets(products_df: DataFrame) -> Datasets:
    """Build the datasets that depend only on the stored products."""
    sort_cols = desc("product_count"), "color"
    return {
        "product_by_color": lambda: catalog.count_by_color(products_df).orderBy(
            *sort_cols
        ),
        "list_price_dist": lambda: catalog.price_distribution(products_df),
        "cost_vs_price": lambda: catalog.cost_vs_price(products_df),
    }


def build_sales_datasets(
    products_df: DataFrame, totals: Mapping[str, DataFrame], counts_df: DataFrame
) -> Datasets:
    """Build the datasets that also depend on ``compute_base_totals`` and the record counts."""
    tables = {**totals, **compute_derived_totals(totals)}
    customers_df = totals["sales_by_customer"]

    def build_chart(name: str, *sort_cols: ColumnOrName) -> DataFrame:
        return tables[name].drop("line_count").orderBy(*sort_cols)

    product_sort = sales.sales_rank_order("product_id")
    customer_sort = sales.sales_rank_order("customer_id")
    return {
        "sales_by_product": lambda: build_chart("sales_by_product", *product_sort),
        "top10_products": lambda: tables["top10_products"].drop("line_count"),
        "sales_by_customer": lambda: build_chart(
            "sales_by_customer", *customer_sort
        ).limit(TOP_CUSTOMERS),
        "sales_by_month": lambda: build_chart("sales_by_month", "year_month"),
        "sales_by_year": lambda: build_chart("sales_by_year", "year"),
        "data_quality_summary": lambda: kpis.quality_summary(customers_df, counts_df),
        "kpi_summary": lambda: kpis.dashboard_kpis(
            products_df, customers_df, counts_df
        ),
    }


def build_datasets_from_sources(raw: Mapping[str, DataFrame]) -> Datasets:
    """Build all datasets directly from the raw sources, scanning the order lines once."""
    checks = check_sources(raw, carried=(*sales.AGGREGATION_FIELDS, "order_date"))
    headers_df, details_df = (
        checks[layout.name].first_rows for layout in (ORDER_HEADER, ORDER_DETAIL)
    )
    materialized = materialize_all(
        {
            "lines": sales.build_sales_lines(headers_df, details_df),
            "products": catalog.compute_margins(
                clean_and_deduplicate(raw[PRODUCT.name], PRODUCT)
            ),
            "counts": count_records(checks),
        }
    )
    totals = materialize_all(
        compute_base_totals(materialized["lines"], materialized["products"])
    )
    sales_datasets = build_sales_datasets(
        materialized["products"], totals, materialized["counts"]
    )
    return build_catalog_datasets(materialized["products"]) | sales_datasets


def write_datasets(publication: Publication, datasets: Datasets) -> None:
    """Write each dataset under ``dashboard``, with a CSV copy under ``dashboard_csv``."""

    def write_dataset(name: str) -> None:
        table = f"dashboard/{name}"
        publication.write(table, datasets[name]())
        publication.write(
            f"dashboard_csv/{name}", publication.read(table), format="csv"
        )

    map_concurrently(publication.spark, write_dataset, datasets)

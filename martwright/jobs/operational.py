"""Load the four normalised tables, enforcing referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.operators.joins import union_by_name
from martwright.operators.sieve import drop_orphans
from martwright.plans.cleaning import CleanedSources
from martwright.plans.outliers import with_outlier_flag
from martwright.scratch import materialize
from martwright.session import run_concurrently
from martwright.sources.layouts import (
    CUSTOMER,
    LAYOUTS,
    ORDER_DETAIL,
    ORDER_HEADER,
    POSITION_COLUMN,
    PRODUCT,
    Layout,
)
from martwright.sources.store import Publication, Snapshot

TABLES = {name: f"operational/{name}" for name in LAYOUTS}


def load(publication: Publication, records: CleanedSources) -> None:
    """Write parent tables before their children, dropping orphan rows."""

    def write_table(layout: Layout, df: DataFrame, *flag_columns: str) -> None:
        timestamped = publication.stamped(
            df.selectExpr(*layout.fields, *flag_columns), "loaded_at"
        )
        publication.write(TABLES[layout.name], timestamped)

    def enforce_foreign_keys(df: DataFrame, *parents: Layout) -> DataFrame:
        parent_keys = [
            publication.read(TABLES[parent.name]).select(*parent.key)
            for parent in parents
        ]
        return drop_orphans(df, parent_keys, POSITION_COLUMN)

    def write_products() -> None:
        products = records.products
        if "is_outlier" not in products.columns:
            products = with_outlier_flag(materialize(products), PRODUCT.outlier_columns)
        write_table(PRODUCT, products, "is_invalid_price", "is_outlier")

    def write_customers_and_orders() -> None:
        write_table(CUSTOMER, records.customers)
        write_table(ORDER_HEADER, enforce_foreign_keys(records.headers, CUSTOMER))

    run_concurrently(publication.spark, write_products, write_customers_and_orders)
    write_table(
        ORDER_DETAIL, enforce_foreign_keys(records.details, PRODUCT, ORDER_HEADER)
    )


def build_load_report(snapshot: Snapshot, records: CleanedSources) -> DataFrame:
    """Return per-table counts of candidate rows, loaded rows and foreign key rejections."""

    def count_rows(name: str, df: DataFrame, count_column: str) -> DataFrame:
        return df.select(lit(name).alias("table_name"), count("*").alias(count_column))

    candidate_counts = [
        count_rows(name, df, "candidates") for name, df in zip(TABLES, records)
    ]
    loaded_counts = [
        count_rows(name, snapshot.read(table), "loaded")
        for name, table in TABLES.items()
    ]
    return (
        union_by_name(candidate_counts + loaded_counts)
        .groupBy("table_name")
        .agg(
            F.sum("candidates").alias("candidate_rows"),
            F.sum("loaded").alias("loaded_rows"),
        )
        .withColumn("rejected_rows", col("candidate_rows") - col("loaded_rows"))
    )

"""Load and read the published star schema. The fact table is partitioned by order year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, zeroifnull

from martwright.functions.columns import alias_columns
from martwright.functions.dates import year_from_key
from martwright.functions.numbers import to_double, total
from martwright.functions.text import empty_as_null
from martwright.operators.joins import join_dimension, union_by_name
from martwright.plans import star
from martwright.plans.cleaning import CleanedSources
from martwright.session import run_concurrently
from martwright.sources.store import Publication, Snapshot

DIM_DATE = "star/dim_date"
DIM_PRODUCT = "star/dim_product"
DIM_CUSTOMER = "star/dim_customer"
FACT_SALES = "star/fact_sales"

KEYS = {
    DIM_DATE: "date_key",
    DIM_PRODUCT: "product_key",
    DIM_CUSTOMER: "customer_key",
    FACT_SALES: "fact_id",
}


def load(publication: Publication, records: CleanedSources) -> None:
    """Write all four tables, so that one commit publishes facts and dimensions together."""
    write_dimensions(publication, records)
    facts = star.build_fact_table(
        *_read_dimensions(publication), records.headers, records.details
    )
    _write_facts(publication, facts)


def write_dimensions(publication: Publication, records: CleanedSources) -> None:
    """Write the date dimension, and the product and customer dimensions with surrogate keys."""
    run_concurrently(
        publication.spark,
        lambda: publication.write(DIM_DATE, star.build_calendar(publication.spark)),
        lambda: publication.write(
            DIM_PRODUCT, star.build_product_dimension(records.products)
        ),
        lambda: publication.write(
            DIM_CUSTOMER, star.build_customer_dimension(records.customers)
        ),
    )


def with_customer_keys(snapshot: Snapshot, records: CleanedSources) -> CleanedSources:
    """Add ``customer_key`` to the order lines, sharing the shuffle of the order header join.

    Duplicate customer or order ids would fan out the join, so if there are any, ``records`` is
    returned unchanged.
    """
    customers = snapshot.read(DIM_CUSTOMER)
    orders = records.headers.select("sales_order_id", "customer_id")
    for df, join_key in ((customers, "customer_id"), (orders, "sales_order_id")):
        if not df.groupBy(join_key).count().filter("count > 1").isEmpty():
            return records
    customer_lookup = star.with_customer_key(orders, customers).drop("customer_id")
    return records._replace(
        details=join_dimension(
            records.details, customer_lookup, "sales_order_id", "left"
        )
    )


def write_facts(publication: Publication, sales_lines: DataFrame) -> dict:
    """Write the fact table using the already written dimensions. Return row count and total sales."""
    facts = star.build_fact_table_from_sales(
        *_read_dimensions(publication), sales_lines
    )
    return _write_facts(publication, facts)


def _read_dimensions(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    return snapshot.read(DIM_PRODUCT), snapshot.read(DIM_CUSTOMER)


def _write_facts(publication: Publication, facts: DataFrame) -> dict:
    return publication.write(
        FACT_SALES,
        facts.withColumn("order_year", year_from_key("date_key")),
        partition_by="order_year",
        factsales_rows=count("*"),
        total_sales=to_double(total("line_total")),
    )


def read_published_facts(snapshot: Snapshot, *dimensions: str) -> DataFrame:
    """Read the fact table joined to the given dimensions, in the form ``plans.olap`` expects."""
    dimension_dfs = {table: snapshot.read(table) for table in dimensions}
    facts = snapshot.read(FACT_SALES)
    return star.star_join(
        facts, dimension_dfs.get(DIM_PRODUCT), dimension_dfs.get(DIM_CUSTOMER)
    )


def sales_per_record(snapshot: Snapshot) -> DataFrame:
    """Return the label, list price, fact row count and sales of each published product and customer."""
    facts = snapshot.read(FACT_SALES)

    def summarize_dimension(
        entity: str, table: str, label_column: str, price: Column
    ) -> DataFrame:
        totals_df = facts.groupBy(KEYS[table]).agg(
            *alias_columns(rows=count("*"), sales=total("line_total"))
        )
        output_columns = alias_columns(
            entity=lit(entity),
            record_id=f"{entity.lower()}_id",
            label=empty_as_null(label_column),
            list_price=price,
            fact_rows=zeroifnull("rows"),
            total_sales=zeroifnull(to_double("sales")),
        )
        return (
            snapshot.read(table)
            .join(totals_df, KEYS[table], "left")
            .select(*output_columns)
        )

    products = summarize_dimension("Product", DIM_PRODUCT, "name", col("list_price"))
    return products.union(
        summarize_dimension("Customer", DIM_CUSTOMER, "account_number", lit(None))
    )


def build_key_report(snapshot: Snapshot) -> DataFrame:
    """Report each table's row count, key range and, for dimensions, key usage in the fact table."""
    facts = snapshot.read(FACT_SALES)

    def summarize_table_keys(table: str, key: str) -> DataFrame:
        stats_df = star.summarize_key_usage(
            snapshot.read(table), key, None if table == FACT_SALES else facts
        )
        return stats_df.select(
            lit(table.removeprefix("star/")).alias("table_name"), "*"
        )

    return union_by_name(
        summarize_table_keys(table, key) for table, key in KEYS.items()
    )

"""The star schema: calendar, product and customer dimensions, and the sales fact table.

A fact is an order line whose header, product and customer all exist and whose order has a date.
Surrogate keys are assigned sequentially from 1 in source order, so they are deterministic.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_format,
    isnull,
    lit,
    month,
    quarter,
    to_date,
    weekday,
    weekofyear,
    year,
)

from martwright.functions import dates
from martwright.functions.columns import ColumnOrName, alias_columns
from martwright.operators.joins import fits_broadcast, flag_matches, join_dimension
from martwright.operators.ordering import number_by_position, number_rows
from martwright.plans.cleaning import CleanedSources
from martwright.plans.outliers import with_outlier_flag
from martwright.plans.sales import (
    LINE_FIELDS,
    filter_dated_rows,
    sum_sales_and_quantity,
)
from martwright.sources.layouts import POSITION_COLUMN, PRODUCT

FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2026, 12, 31)
CALENDAR_YEARS = (FIRST_DAY.year, LAST_DAY.year)

PRODUCT_ATTRIBUTES = (
    "product_id",
    "name",
    "product_number",
    "color",
    "product_line",
    "class",
    "style",
    "size",
    "standard_cost",
    "list_price",
)
CUSTOMER_ATTRIBUTES = ("customer_id", "account_number", "territory_id", "store_id")

# Facts take their territory from the order rather than the customer.
_BUYER_ATTRIBUTES = ("customer_id", "account_number", "store_id")
_ORDER_MEASURES = ("sub_total", "tax_amt", "freight", "total_due")
_ORDER_ATTRIBUTES = (*_ORDER_MEASURES, "online_order_flag", "territory_id")


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension with one row per day. Uses ISO weeks, with Monday as day 1."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(str(start_date)), col("id").cast("int")).alias("day")
    )
    day = col("day")
    day_of_week = weekday(day) + 1
    return days.select(
        *alias_columns(
            date_key=dates.date_key(day),
            full_date=day,
            day_of_month=F.day(day),
            day_of_week=day_of_week,
            day_name=date_format(day, "EEEE"),
            week_of_year=weekofyear(day),
            month_number=month(day),
            month_name=dates.month_name(day),
            quarter=quarter(day),
            year=year(day),
            year_month=dates.month_label(day),
            year_quarter=dates.quarter_label(day),
            is_weekend=day_of_week > 5,
            is_weekday=day_of_week <= 5,
        )
    )


def with_has_orders(calendar: DataFrame, headers: DataFrame) -> DataFrame:
    """Add a ``has_orders`` flag to the calendar."""
    order_days = filter_dated_rows(headers).withColumnRenamed("order_day", "full_date")
    flagged = flag_matches(calendar, order_days, "full_date", "has_orders")
    return flagged.select(*calendar.columns, "has_orders")


def with_surrogate_key(df: DataFrame, key: str, *columns: ColumnOrName) -> DataFrame:
    """Return the given columns, preceded by a sequential surrogate key assigned in source order."""
    projected = df.select(POSITION_COLUMN, *columns)
    return number_rows(projected, key, [POSITION_COLUMN]).selectExpr(
        key, *projected.columns[1:]
    )


def product_columns() -> list[ColumnOrName]:
    """Return product attribute and lifecycle columns. A null end date means currently sold."""
    lifecycle_columns = alias_columns(
        sell_start_date=to_date("sell_start_date"),
        sell_end_date=to_date("sell_end_date"),
        is_currently_sold=isnull("sell_end_date"),
    )
    return [*PRODUCT_ATTRIBUTES, *lifecycle_columns]


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension from ``product_columns``, flagging products with outliers."""
    outlier_input_column = (
        "is_outlier" if "is_outlier" in products.columns else "weight"
    )
    dimension = with_surrogate_key(
        products, "product_key", *product_columns(), outlier_input_column
    )
    return with_outlier_flag(dimension, PRODUCT.outlier_columns).drop("weight")


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, including customers with no orders."""
    return with_surrogate_key(customers, "customer_key", *CUSTOMER_ATTRIBUTES)


def build_fact_table(
    dim_product: DataFrame,
    dim_customer: DataFrame,
    headers: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """Build the sales fact table, resolving natural keys to the dimensions' surrogate keys."""
    products = dim_product.select("product_id", "product_key")
    customers = dim_customer.select("customer_id", "customer_key")
    facts = join_fact_sources(CleanedSources(products, customers, headers, details))
    return with_surrogate_key(facts, "fact_id", *fact_columns())


def build_fact_table_from_sales(
    dim_product: DataFrame, dim_customer: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build the sales fact table from sales lines already joined to their orders.

    ``lines`` must include the source position, should be materialized, and may already have
    ``customer_key``. Large inputs are numbered in place to avoid materializing the facts twice;
    small inputs are sorted, which takes fewer stages. Both strategies produce the same keys.
    """
    keyed_lines = (
        lines
        if "customer_key" in lines.columns
        else with_customer_key(lines, dim_customer)
    )
    facts = filter_dated_rows(keyed_lines).filter("customer_key IS NOT NULL")
    facts = join_dimension(
        facts, dim_product.select("product_id", "product_key"), "product_id"
    )
    if fits_broadcast(lines):
        return with_surrogate_key(facts, "fact_id", *fact_columns())
    projected = facts.select(POSITION_COLUMN, *fact_columns())
    return number_by_position(projected, "fact_id", POSITION_COLUMN).select(
        "fact_id", *projected.columns[1:]
    )


def with_customer_key(df: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add ``customer_key`` to orders or order lines. The key is null for unmatched customers."""
    return join_dimension(
        df, dim_customer.select("customer_id", "customer_key"), "customer_id", "left"
    )


def fact_columns() -> list[ColumnOrName]:
    """Return the key and measure columns of the published fact table."""
    keys = [
        "product_key",
        "customer_key",
        dates.date_key("order_day").alias("date_key"),
    ]
    return [
        *keys,
        *(field for field in LINE_FIELDS if field != "product_id"),
        *_ORDER_ATTRIBUTES,
    ]


def build_denormalized_facts(sources: CleanedSources) -> DataFrame:
    """Build facts with product and customer attributes directly from the cleaned sources.

    Natural keys are used instead of generating surrogate keys. Catalyst prunes unused
    attributes and pushes query filters down to the dimensions.
    """
    products = sources.products.selectExpr(
        "product_id AS product_key", *PRODUCT_ATTRIBUTES
    )
    customers = sources.customers.selectExpr(
        "customer_id AS customer_key", *_BUYER_ATTRIBUTES
    )
    return join_fact_sources(sources._replace(products=products, customers=customers))


def aggregate_facts_by_order(sources: CleanedSources) -> DataFrame:
    """Aggregate facts by order, including ``order_day``, ``order_year`` and ``customer_key``.

    Lines are aggregated before the header join, so that join is one-to-one and cannot skew.
    """
    lines = join_dimension(sources.details, sources.products, "product_id", "left_semi")
    totals = sum_sales_and_quantity(lines, "sales_order_id", order_count=lit(1))
    orders = totals.join(filter_dated_rows(sources.headers), "sales_order_id")
    return join_dimension(
        orders, sources.customers, "customer_id", "left_semi"
    ).selectExpr(
        *totals.columns,
        "order_day",
        "year(order_day) AS order_year",
        "customer_id AS customer_key",
    )


def star_join(
    fact_sales: DataFrame,
    dim_product: DataFrame | None = None,
    dim_customer: DataFrame | None = None,
) -> DataFrame:
    """Denormalize a published star schema. Pass only the dimensions that the query needs."""
    facts = fact_sales.withColumn("order_day", dates.date_from_key("date_key"))
    if dim_product is not None:
        facts = join_dimension(
            facts, dim_product.select("product_key", *PRODUCT_ATTRIBUTES), "product_key"
        )
    if dim_customer is not None:
        customers = dim_customer.select("customer_key", *_BUYER_ATTRIBUTES)
        facts = join_dimension(facts, customers, "customer_key")
    return facts


def summarize_key_usage(
    table: DataFrame, key: str, facts: DataFrame | None = None
) -> DataFrame:
    """Return one row with a table's row count, key range and count of rows used by ``facts``."""
    used_key_count = lit(None)
    if facts is not None:
        table = flag_matches(table, facts, key, "is_used")
        used_key_count = count_if("is_used")
    metrics = dict(
        row_count=count("*"),
        min_key=F.min(key),
        max_key=F.max(key),
        used_keys=used_key_count,
    )
    return table.agg(
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
    )


def join_fact_sources(sources: CleanedSources) -> DataFrame:
    """Join the sources into facts, keeping all product and customer columns.

    Customers are joined to the headers, which are far fewer than the lines. Orders are joined
    last, so a downstream aggregation by order needs no additional shuffle.
    """
    headers = filter_dated_rows(sources.headers).selectExpr(
        "sales_order_id",
        "customer_id",
        "order_day",
        "year(order_day) AS order_year",
        *_ORDER_ATTRIBUTES,
    )
    lines = sources.details.selectExpr(POSITION_COLUMN, *LINE_FIELDS)
    matched_lines = join_dimension(lines, sources.products, "product_id")
    matched_orders = join_dimension(headers, sources.customers, "customer_id")
    return join_dimension(matched_lines, matched_orders, "sales_order_id")

"""Headline KPIs and threshold alerts.

``counts`` is the validation output, with one row of record counts per source. ``totals`` is any
table of sales totals that covers every order once, such as the totals per order or per customer.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from martwright.functions.columns import explode_rows, alias_columns
from martwright.functions.numbers import (
    round_to_cents,
    to_double,
    mean,
    safe_divide,
    total,
)
from martwright.operators.joins import (
    join_dimension,
    cross_join_aggregates,
    union_by_name,
)
from martwright.plans import sales

_HEADLINE_KPI_COLUMNS = (
    "total_products",
    "total_customers",
    "total_orders",
    "total_sales",
    "total_qty_sold",
    "avg_list_price",
    "avg_order_value",
)
_QUALITY_ISSUE_COLUMNS = ("invalid_records", "duplicate_records", "outlier_records")


@dataclass(frozen=True)
class AlertThresholds:
    """Alert limits: upper bounds for the two ratios and a lower bound for total sales."""

    invalid_ratio: float = 0.005
    outlier_ratio: float = 0.2
    total_sales: float = 1_000_000.0


def dashboard_kpis(
    products: DataFrame, totals: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return one row of catalog, sales and data quality KPIs. Order value sums the order lines."""
    avg_order_value = round_to_cents(
        safe_divide(F.sum("total_sales"), F.sum("order_count"))
    )
    quality_metrics = counts.agg(
        _sum_for_sources("valid_records", "product").alias("total_products"),
        _sum_for_sources("valid_records", "customer").alias("total_customers"),
        *(total(name).alias(name) for name in _QUALITY_ISSUE_COLUMNS),
    )
    kpis = cross_join_aggregates(
        quality_metrics,
        totals.agg(avg_order_value.alias("avg_order_value"), *_sales_aggregates()),
        products.agg(_avg_list_price()),
    )
    return kpis.select(
        *_HEADLINE_KPI_COLUMNS,
        *_QUALITY_ISSUE_COLUMNS,
        lit("SUCCESS").alias("run_status"),
    )


def warehouse_kpis(
    facts: DataFrame, products: DataFrame, customers: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return one row of star schema KPIs. Order value is total due, including tax and freight."""
    customer_ids = customers.select("customer_id")
    orders = join_dimension(headers, customer_ids, "customer_id", "left_semi")
    kpis = cross_join_aggregates(
        products.agg(F.count("*").alias("total_products"), _avg_list_price()),
        customer_ids.agg(F.count("*").alias("total_customers")),
        sales.compute_line_totals(facts).agg(*_sales_aggregates()),
        orders.agg(round_to_cents(mean("total_due")).alias("avg_order_value")),
    )
    return kpis.select(*_HEADLINE_KPI_COLUMNS)


def quality_summary(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Return record counts for the five categories of the data quality chart.

    The valid count covers products, customers and sales lines.
    """
    category_exprs = {
        "Valid Records": _sum_for_sources("valid_records", "product", "customer")
        + total("line_count"),
        "Invalid (Null Key)": total("invalid_records"),
        "Duplicates": total("duplicate_records"),
        "Outliers (Product)": _sum_for_sources("outlier_records", "product"),
        "Outliers (Detail)": _sum_for_sources("outlier_records", "order_detail"),
    }
    category_counts = union_by_name([counts, totals.select("line_count")]).agg(
        *alias_columns(**category_exprs)
    )
    return category_counts.unpivot([], None, "category", "record_count")


def alerts(
    totals: DataFrame,
    counts: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return one alert row per subject and metric, fired or not. Empty sources have no ratios."""

    def build_metric(metric: str, value: Column) -> dict[str, Column]:
        threshold = lit(float(getattr(thresholds, metric)))
        return {"metric": lit(metric), "actual_value": value, "threshold": threshold}

    ratio_metrics = [
        build_metric("invalid_ratio", col("invalid_records") / col("total_records")),
        build_metric("outlier_ratio", col("outlier_records") / col("total_records")),
    ]
    source_alerts = (
        counts.filter("total_records > 0")
        .select(col("source_name").alias("subject"), explode_rows(ratio_metrics))
        .withColumn("fired", expr("actual_value > threshold"))
    )
    sales_metric = build_metric("total_sales", to_double(total("total_sales")))
    sales_alert = totals.agg(*alias_columns(subject=lit("sales"), **sales_metric))
    return source_alerts.unionByName(
        sales_alert.withColumn("fired", expr("actual_value < threshold"))
    )


def get_top_product_and_customer(
    products: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the top product by list price and top customer by sales. Ties go to the lowest ID."""

    def get_top_record(question: str, candidates: DataFrame) -> DataFrame:
        amounts = candidates.toDF("record_id", "label", "amount").filter(
            "amount IS NOT NULL"
        )
        top_record = amounts.orderBy(desc("amount"), "record_id").limit(1)
        question_col = lit(question).alias("question")
        return top_record.select(
            question_col, "record_id", "label", to_double("amount")
        )

    customer_totals = sales.aggregate_totals(orders, "customer_id").join(
        customers, "customer_id", "left"
    )
    prices = products.select("product_id", "name", "list_price")
    customer_sales = customer_totals.select(
        "customer_id", "account_number", "total_sales"
    )
    return get_top_record("highest_list_price", prices).union(
        get_top_record("highest_customer_sales", customer_sales)
    )


def _sum_for_sources(count: str, *sources: str) -> Column:
    return total(when(col("source_name").isin(*sources), col(count)))


def _avg_list_price() -> Column:
    price = col("list_price")
    return round_to_cents(mean(when(price > 0, price))).alias("avg_list_price")


def _sales_aggregates() -> list[Column]:
    return alias_columns(
        total_orders=total("order_count"),
        total_sales=round_to_cents(total("total_sales")),
        total_qty_sold=total("total_qty"),
    )

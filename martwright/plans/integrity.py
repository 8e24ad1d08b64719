"""Checks across tables and layers: foreign keys, column constraints and control totals."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    split,
    when,
    zeroifnull,
)

from martwright.functions.columns import (
    all_not_null,
    explode_rows,
    alias_columns,
    concat_matching_names,
)
from martwright.functions.numbers import to_double, total
from martwright.operators.joins import flag_matches, join_dimension, union_by_name
from martwright.operators.keys import first_rows
from martwright.plans.cleaning import (
    CleanedSources,
    clean_and_deduplicate,
    cast_columns,
)
from martwright.plans.validation import summarize_keys
from martwright.sources.layouts import (
    CUSTOMER,
    ORDER_DETAIL,
    ORDER_HEADER,
    POSITION_COLUMN,
    PRODUCT,
    Layout,
    source_label,
)

# NOT NULL and length constraints on the non-key columns of the operational tables.
NOT_NULL = {
    PRODUCT: (
        "name",
        "product_number",
        "make_flag",
        "finished_goods_flag",
        "sell_start_date",
        "modified_date",
    ),
    CUSTOMER: ("account_number", "modified_date"),
    ORDER_HEADER: (
        "order_date",
        "customer_id",
        "sub_total",
        "tax_amt",
        "freight",
        "total_due",
    ),
    ORDER_DETAIL: (
        "order_qty",
        "product_id",
        "unit_price",
        "unit_price_discount",
        "line_total",
    ),
}
MAX_LENGTH = {
    PRODUCT: {"name": 200, "product_number": 50, "color": 50, "size": 10},
    CUSTOMER: {"account_number": 20},
    ORDER_HEADER: {
        "sales_order_number": 25,
        "purchase_order_number": 25,
        "account_number": 20,
    },
    ORDER_DETAIL: {"carrier_tracking_number": 25},
}

LAYERS = ("source", "valid", "operational", "star")

# The only reason that excludes an order line from the star schema but not the operational tables.
_NO_ORDER_DATE = "NO_ORDER_DATE"


def find_orphans(sources: CleanedSources) -> DataFrame:
    """Return orphaned foreign keys in the sales data, with their row counts and sales totals.

    Order lines are aggregated by foreign key in one pass before the join to products and
    customers, so hot keys such as best sellers or marketplace customers do not skew that join.
    """
    orders = sources.headers.selectExpr(
        "sales_order_id", "customer_id", "true AS has_header"
    )
    lines = join_dimension(sources.details, orders, "sales_order_id", "left")
    is_sale = all_not_null(("product_id", "customer_id"))
    foreign_keys = alias_columns(
        detail_header=when(isnull("has_header"), col("sales_order_id")),
        sales_product=when(is_sale, col("product_id")),
        sales_customer=when(is_sale, col("customer_id")),
    )
    totals = (
        lines.unpivot("line_total", foreign_keys, "relation", "missing_id")
        .filter("missing_id IS NOT NULL")
        .groupBy("relation", "missing_id")
        .agg(
            F.count("*").alias("orphan_rows"),
            to_double(total("line_total")).alias("total_sales"),
        )
    )
    products = sources.products.selectExpr("'sales_product'", "product_id")
    customers = sources.customers.selectExpr("'sales_customer'", "customer_id")
    parent_keys = products.union(customers).toDF("relation", "missing_id")
    return totals.join(parent_keys, parent_keys.columns, "left_anti")


def with_rejection_reason(sources: CleanedSources) -> DataFrame:
    """Add ``obstacle``: the first reason an order line is excluded from the fact table, or null."""
    headers = flag_matches(
        sources.headers, sources.customers, "customer_id", "has_customer"
    )
    has_order_date = isnotnull("order_date").alias("is_dated")
    orders = headers.select("sales_order_id", "has_customer", has_order_date)
    lines = flag_matches(sources.details, sources.products, "product_id", "has_product")
    rejection_reason = (
        when(isnull("is_dated"), "NO_HEADER")
        .when(~col("has_customer"), "NO_CUSTOMER")
        .when(~col("has_product"), "NO_PRODUCT")
        .when(~col("is_dated"), _NO_ORDER_DATE)
    )
    return join_dimension(lines, orders, "sales_order_id", "left").select(
        *sources.details.columns, rejection_reason.alias("obstacle")
    )


def count_rows_by_layer(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count the products, customers and order lines in each layer, in one pass per source."""
    sources = CleanedSources(
        products=summarize_keys(raw[PRODUCT.name], PRODUCT),
        customers=summarize_keys(raw[CUSTOMER.name], CUSTOMER),
        headers=clean_and_deduplicate(raw[ORDER_HEADER.name], ORDER_HEADER),
        details=summarize_keys(raw[ORDER_DETAIL.name], ORDER_DETAIL, ["product_id"]),
    )
    always_true = lit(True)
    is_fact = isnull("obstacle")
    is_operational = is_fact | (col("obstacle") == _NO_ORDER_DATE)
    return union_by_name(
        [
            _count_layers(sources.products, PRODUCT, always_true, always_true),
            _count_layers(sources.customers, CUSTOMER, always_true, always_true),
            _count_layers(
                with_rejection_reason(sources), ORDER_DETAIL, is_operational, is_fact
            ),
        ]
    )


def _count_layers(
    key_summary: DataFrame, layout: Layout, in_operational: Column, in_star: Column
) -> DataFrame:
    """Count rows per layer from a key summary, given each layer's condition for valid rows."""
    is_valid = all_not_null(layout.key)
    counts = [
        total("copies"),
        *map(count_if, (is_valid, is_valid & in_operational, is_valid & in_star)),
    ]
    rows = (
        {
            "layer": lit(layer),
            "row_count": count,
            "lost_rows": previous_count - count,
            "matches_source": count == counts[0],
        }
        for layer, count, previous_count in zip(LAYERS, counts, [counts[0], *counts])
    )
    return key_summary.agg(lit(layout.name).alias("entity"), explode_rows(rows))


def constraint_violations(raw: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per NOT NULL or length violation in the first record of each key.

    Constraints are checked before deduplication, so only keys and violations are shuffled.
    """
    null_checks = {name: isnull(name) for name in NOT_NULL[layout]}
    length_checks = {
        name: length(name) > limit for name, limit in MAX_LENGTH[layout].items()
    }
    violations = {
        "NOT_NULL": concat_matching_names(null_checks),
        "TOO_LONG": concat_matching_names(length_checks),
    }
    checked = cast_columns(raw, layout).select(
        POSITION_COLUMN, *layout.key, *alias_columns(**violations)
    )
    column_name = explode(split("columns", ",")).alias("column_name")
    return (
        first_rows(checked, layout.key, POSITION_COLUMN)
        .unpivot(POSITION_COLUMN, list(violations), "violation", "columns")
        .select(source_label(layout), POSITION_COLUMN, column_name, "violation")
    )


def reconcile_order_totals(
    headers: DataFrame, details: DataFrame, tolerance: float
) -> DataFrame:
    """Return orders with no lines, unparseable amounts or a subtotal mismatch above tolerance."""
    line_totals = details.groupBy("sales_order_id").agg(
        *alias_columns(
            lines=F.count("*"),
            readable=F.count("line_total"),
            amount=F.sum("line_total"),
        )
    )
    total_amount = zeroifnull("amount")
    difference = col("sub_total") - total_amount
    finding = (
        when(isnull("lines"), "NO_LINES")
        .when(isnull("sub_total") | (col("readable") < col("lines")), "UNREADABLE")
        .when(F.abs(difference) > Decimal(str(tolerance)), "MISMATCH")
    )
    reconciliation = headers.join(line_totals, "sales_order_id", "left").select(
        "sales_order_id",
        finding.alias("finding"),
        zeroifnull("lines").alias("line_count"),
        "sub_total",
        to_double(total_amount).alias("lines_total"),
        to_double(difference).alias("difference"),
    )
    return reconciliation.filter("finding IS NOT NULL")

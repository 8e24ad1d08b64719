"""OLAP queries: roll-up, drill-down, slice, dice and cube.

``facts`` comes from ``star.build_denormalized_facts`` for raw sources, or from ``star.star_join``
for a published mart, where ``years`` prunes the fact table's partitions. Queries that group only
by time can also use ``orders`` from ``star.aggregate_facts_by_order``, which is cheaper to compute
from raw sources. Subtotals are computed from the finest-grained aggregate to avoid expanding the
fact rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    ifnull,
    lit,
    lower,
    month,
    quarter,
    row_number,
    trunc,
    when,
    year,
)

from martwright.functions import dates
from martwright.functions.numbers import round_to_cents, to_double, mean, percent
from martwright.functions.text import NOT_AVAILABLE, empty_as_null
from martwright.operators.ordering import get_top_rows
from martwright.plans.sales import (
    additive_sum_exprs,
    format_report,
    sales_rank_order,
    sum_sales_and_quantity,
    compute_line_totals,
    aggregate_totals,
    aggregate_totals_by_period,
)
from martwright.plans.star import CALENDAR_YEARS

YearRange = tuple[int, int]

_HIERARCHY = ("year", "quarter", "month", "day")
_CUBE_DIMENSIONS = ("year", "color", "territory_id", "online_order_flag")


def roll_up(facts: DataFrame, years: YearRange = CALENDAR_YEARS) -> DataFrame:
    """Aggregate sales, quantity, orders and distinct customers by day, month and year."""
    return _build_rollup(
        compute_line_totals(_filter_by_years(facts, years), "order_day", "customer_key")
    )


def roll_up_orders(orders: DataFrame, years: YearRange = CALENDAR_YEARS) -> DataFrame:
    """Compute the ``roll_up`` report from order-level totals."""
    return _build_rollup(_filter_by_years(orders, years))


def _build_rollup(totals: DataFrame) -> DataFrame:
    customer_count = count_distinct("customer_key")
    period_totals = aggregate_totals_by_period(
        totals, ("day", "month", "year"), unique_customers=customer_count
    )
    month_name = when(col("grain") != "year", dates.month_name("period_start"))
    return format_report(
        period_totals.select(
            "grain",
            "period",
            month_name.alias("month_name"),
            *period_totals.columns[2:],
        )
    )


def drill_down(facts: DataFrame, years: YearRange = CALENDAR_YEARS) -> DataFrame:
    """Aggregate sales and quantity by year, quarter, month and day.

    Calendar columns finer than a row's grain are null.
    """
    return _build_drilldown(
        sum_sales_and_quantity(_filter_by_years(facts, years), "order_day")
    )


def drill_down_orders(
    orders: DataFrame, years: YearRange = CALENDAR_YEARS
) -> DataFrame:
    """Compute the ``drill_down`` report from order-level totals."""
    return _build_drilldown(
        aggregate_totals(_filter_by_years(orders, years), "order_day")
    )


def _build_drilldown(daily_totals: DataFrame) -> DataFrame:
    period_totals = aggregate_totals_by_period(daily_totals, _HIERARCHY)
    level = col("grain")
    period_start = col("period_start")
    return period_totals.select(
        level.alias("level"),
        "period",
        year(period_start).alias("year"),
        when(level != "year", quarter(period_start)).alias("quarter"),
        when(level.isin("month", "day"), month(period_start)).alias("month_number"),
        when(level == "day", period_start).alias("full_date"),
        to_double("total_sales"),
        "total_qty",
    )


def slice_by_color(
    facts: DataFrame, color: str, years: YearRange = CALENDAR_YEARS
) -> DataFrame:
    """Return monthly totals for one product color."""
    sliced = _with_month(_filter_by_colors(_filter_by_years(facts, years), [color]))
    return _format_monthly_report(compute_line_totals(sliced, "year_month"))


def slice_by_product(
    facts: DataFrame, name: str, years: YearRange = CALENDAR_YEARS
) -> DataFrame:
    """Return combined monthly totals for all products that exactly match ``name``."""
    sliced = _with_month(_filter_by_years(facts, years).filter(col("name") == name))
    return sum_sales_and_quantity(sliced, "year_month").select(
        year("year_month").alias("year"),
        month("year_month").alias("month_number"),
        dates.month_name("year_month").alias("month_name"),
        to_double("total_sales"),
        "total_qty",
    )


def dice(
    facts: DataFrame, colors: Sequence[str], years: YearRange, online_only: bool = False
) -> DataFrame:
    """Return totals by product name, color and month for the given colors and years.

    Products with a null name are excluded.
    """
    diced = _filter_by_colors(_filter_by_years(facts, years), colors).filter(
        "name IS NOT NULL"
    )
    if online_only:
        diced = diced.filter("online_order_flag = 1")
    return _format_monthly_report(
        sum_sales_and_quantity(_with_month(diced), "name", "color", "year_month")
    )


def top_online_accounts(
    facts: DataFrame,
    colors: Sequence[str],
    start_date: date,
    end_date: date,
    count: int,
) -> DataFrame:
    """Return the top product name, color, month and customer account groups by online sales."""
    diced = (
        _filter_by_colors(
            _filter_by_years(facts, (start_date.year, end_date.year)), colors
        )
        .filter(col("order_day").between(start_date, end_date))
        .filter("online_order_flag = 1")
        .withColumnRenamed("name", "product_name")
    )
    group_cols = ("product_name", "color", "year_month", "account_number")
    totals = sum_sales_and_quantity(_with_month(diced), *group_cols)
    return _format_monthly_report(
        get_top_rows(totals, count, "sales_rank", sales_rank_order(*group_cols))
    )


def top_products(facts: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top products by all-time sales, joining product attributes after aggregation."""
    totals = sum_sales_and_quantity(
        facts,
        "product_key",
        order_count=count_distinct("sales_order_id"),
        avg_unit_price=round_to_cents(mean("unit_price")),
    )
    product_attributes = products.selectExpr(
        "product_key", "product_id", "name AS product_name", "color", "product_line"
    )
    product_sales = product_attributes.join(totals, "product_key").drop("product_key")
    return format_report(
        get_top_rows(product_sales, count, "sales_rank", sales_rank_order("product_id"))
    )


def cube(facts: DataFrame, years: YearRange = CALENDAR_YEARS) -> DataFrame:
    """Aggregate sales by year, color, territory and channel, with all subtotals.

    ``summed_away`` is the grouping ID: a bitmask of the rolled-up dimensions (8, 4, 2 and 1,
    respectively). An order can span multiple colors but has one value for each other dimension.
    To keep order counts additive, it is counted once per color in the per-color rows, and only
    under its first color in rows that roll up color.
    """
    filtered_facts = _filter_by_years(facts, years).withColumnRenamed(
        "order_year", "year"
    )
    order_color_totals = sum_sales_and_quantity(
        filtered_facts, "sales_order_id", *_CUBE_DIMENSIONS
    )
    color_rank = row_number().over(
        Window.partitionBy("sales_order_id").orderBy("color")
    )
    base_totals = aggregate_totals(
        order_color_totals.withColumn("is_first_color", color_rank == 1),
        *_CUBE_DIMENSIONS,
        with_color=F.count("*"),
        with_first_color=count_if("is_first_color"),
    )
    is_color_rolled_up = grouping("color") == 1
    order_count = when(is_color_rolled_up, F.sum("with_first_color")).otherwise(
        F.sum("with_color")
    )
    subtotals = base_totals.cube(*_CUBE_DIMENSIONS).agg(
        *additive_sum_exprs(base_totals),
        order_count.alias("order_count"),
        grouping_id().alias("summed_away"),
    )
    return format_report(
        subtotals.select(col("summed_away").cast("int"), *subtotals.columns[:-1])
    )


def product_line_profit(
    facts: DataFrame, years: YearRange = CALENDAR_YEARS
) -> DataFrame:
    """Compute gross profit (sales minus standard cost) by year and product line.

    Facts with a null line total, quantity or standard cost are excluded.
    """
    complete_facts = _filter_by_years(facts, years).dropna(
        subset=["line_total", "order_qty", "standard_cost"]
    )
    product_line = ifnull(empty_as_null("product_line"), lit(NOT_AVAILABLE))
    cost = F.sum(col("order_qty") * col("standard_cost"))
    totals = sum_sales_and_quantity(
        complete_facts,
        "order_year",
        product_line.alias("product_line"),
        total_cost=cost,
    )
    profit = col("total_sales") - col("total_cost")
    return totals.select(
        col("order_year").alias("year"),
        "product_line",
        "total_qty",
        to_double("total_sales"),
        to_double("total_cost"),
        to_double(profit).alias("gross_profit"),
        percent(profit, "total_sales").alias("margin_pct"),
    )


def _filter_by_years(facts: DataFrame, years: YearRange) -> DataFrame:
    return facts.filter(col("order_year").between(*years))


def _filter_by_colors(facts: DataFrame, colors: Sequence[str]) -> DataFrame:
    return facts.filter(
        lower("color").isin([color.strip().lower() for color in colors])
    )


def _with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("year_month", trunc("order_day", "month"))


def _format_monthly_report(totals: DataFrame) -> DataFrame:
    """Format monthly totals. Months are grouped as dates, then formatted only once per group."""
    return format_report(
        totals.withColumn("year_month", dates.month_label("year_month"))
    )

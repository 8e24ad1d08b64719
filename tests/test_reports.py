"""Tests for data cleaning, the data model and reports, using hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from martwright.queries import changes, cubes, dashboard, insights, model, quality
from tests.samples import make_records, values


def test_clean_products_normalizes_fields_and_flags_negative_prices(run):
    products_df = run(model.clean_products)
    assert values(
        products_df, "product_id", "name", "color", "list_price", "is_invalid_price"
    ) == [
        (10, 'Stove, "XL"', "Silver", Decimal(20), False),
        (20, "Rope", "N/A", Decimal(-5), True),
        (30, "Tent", "Black", Decimal(10), False),
    ]


def test_clean_customers_normalizes_account_numbers_and_fills_missing_ids(run):
    assert values(run(model.clean_customers)) == [
        (1, -1, -1, None, "AC-1", None, None),
        (2, -1, -1, None, "AC-2", None, None),
    ]


def test_date_dimension_uses_iso_weeks_starting_on_monday(run):
    dates_df = run(
        model.dim_date, first_day=date(2023, 1, 1), last_day=date(2023, 1, 2)
    )
    assert values(
        dates_df, "date_key", "day_of_week", "day_name", "week_of_year", "is_weekend"
    ) == [
        (20230101, 7, "Sunday", 52, True),
        (20230102, 1, "Monday", 1, False),
    ]


def test_unloaded_order_lines_include_rejection_reason(run):
    assert values(run(quality.unloaded_order_lines), "line_no", "obstacle") == [
        (8, "NO_PRODUCT"),
        (9, "NO_CUSTOMER"),
        (10, "NO_ORDER_DATE"),
        (11, "NO_HEADER"),
    ]


def test_reconciliation_counts_dropped_order_lines_per_layer(run):
    reconciliation_df = run(quality.layer_reconciliation).filter(
        "entity = 'order_detail'"
    )
    assert values(reconciliation_df, "row_count", "layer", "lost_rows") == [
        (5, "star", 1),
        (6, "operational", 3),
        (9, "valid", 2),
        (11, "source", 0),
    ]


def test_sales_cube_counts_distinct_orders_per_color_and_in_total(run):
    by_color_df = run(cubes.sales_cube).filter("summed_away IN (11, 15)")
    assert values(by_color_df, "color", "total_sales", "order_count") == [
        (None, 1100, 2),
        ("Black", 40, 2),
        ("Silver", 1060, 2),
    ]


def test_olap_dice_filters_to_online_orders(run):
    diced_df = run(cubes.olap_dice, colors=(" black",), online_only=True)
    assert values(diced_df) == [("Tent", "Black", "2023-03", 10, 1)]


def test_top_customers_breaks_ties_at_cutoff_by_lowest_id(run):
    orders = make_records(
        "sales_order_id customer_id", (999, 8), (103, 7), (102, 9), (101, 50)
    )
    top_customers_df = run(
        dashboard.top_customers, {"src_order_header": orders}, count=2
    )
    assert values(top_customers_df) == [(1, 50, 1050, 1), (2, 7, 10, 1)]


def test_sales_trend_compares_calendar_months_not_adjacent_rows(run):
    rows = [(100, 1, "2023-07-31"), (102, 1, "2024-05-01"), (101, 1, "2024-07-01")]
    orders = make_records("sales_order_id customer_id order_date", *rows)
    trend_df = run(
        dashboard.monthly_sales_trend, {"src_order_header": orders}, months=1
    )
    assert values(trend_df) == [("2024-07", 1050, None, 60, None, 1650)]


def test_outliers_exclude_iqr_boundary_values_and_constant_columns(run):
    prices = ["-1.0001", "2", "3", "4", "7"]
    products = [
        {"product_id": n, "list_price": price, "weight": "5"}
        for n, price in enumerate(prices)
    ]
    bounds_df = run(
        quality.outlier_fences, {"src_product": products, "src_order_detail": []}
    )
    assert values(
        bounds_df, "column_name", "lower_bound", "upper_bound", "outlier_count"
    ) == [
        ("list_price", -1, 7, 1),
        ("weight", 5, 5, 0),
    ]


def test_alert_thresholds_are_exclusive(run):
    alerts_df = run(
        quality.threshold_alerts,
        invalid_ratio=0.2,
        outlier_ratio=0.09,
        total_sales=1130,
    )
    assert values(alerts_df.filter("fired"), "subject", "metric") == [
        ("order_detail", "outlier_ratio")
    ]


def test_cdc_report_compares_only_selected_columns(run):
    snapshot_rows = [
        {"product_id": 30, "name": "Tent", "modified_date": datetime(2023, 1, 1)}
    ]
    report_df = run(
        changes.product_cdc_report,
        {"product_snapshot": snapshot_rows},
        compared=("name",),
    )
    assert values(report_df) == [
        (10, "NEW", None, 2),
        (20, "NEW", None, 2),
        (30, "UNCHANGED", None, 1),
    ]


def test_links_accounts_transitively_without_matching_person_id_to_store_id(run):
    links = [(4, 70, None), (3, 70, 80), (2, None, 80), (1, 80, -1), (5, None, -1)]
    accounts = {"src_customer": make_records("customer_id person_id store_id", *links)}
    groups = values(run(insights.linked_customer_accounts, accounts))
    assert groups == [(1, 1, 1), (2, 2, 3), (3, 2, 3), (4, 2, 3), (5, 5, 1)]

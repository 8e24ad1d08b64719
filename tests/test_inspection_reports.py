"""Edge-case tests for profiling, data quality and audit reports against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.queries import (
    changes,
    dashboard,
    inspection,
    maintenance,
    operations,
    quality,
)
from martwright.sources.layouts import ORDER_HEADER
from tests.samples import (
    make_export_line,
    make_product_form,
    make_records,
    requests,
    values,
)

# Synthetic requests. Customers 1 and 2 both have orders in the sample shop data.
CUSTOMER_FORMS = make_records(
    "request_id submitted_at action customer_id account_number territory_id",
    (1, datetime(2025, 7, 9), "EDIT", 2, " last ", None),
    (2, datetime(2025, 7, 1), "EDIT", 2, "early", 4),
    (4, datetime(2025, 7, 2), "DELETE", 5, None, None),
    (3, datetime(2025, 7, 2), "ADD", 5, "five", 1),
    (5, datetime(2025, 7, 3), "EDIT", 5, "gone", 1),
    (6, datetime(2025, 7, 4), "ADD", 5, " ", 2),
    (7, datetime(2025, 7, 5), "ADD", 5, "taken", 3),
    (8, datetime(2025, 7, 5), "DELETE", 1, None, None),
    (9, datetime(2025, 7, 5), "ADD", None, "nobody", None),
    (10, datetime(2025, 7, 5), "MERGE", None, None, None),
)
AUDIT_ENTRIES = [
    {"entity": "Product", "status": "SUCCESS", **entry}
    for entry in make_records(
        "entry_no logged_at action record_id new_value",
        (1, datetime(2024, 1, 1), "ADD", "7", '{"name": "First"}'),
        (2, datetime(2024, 3, 1), "EDIT", "7", '{"name": "Second"}'),
        (3, datetime(2024, 3, 1), "DELETE", "8", None),
        (4, datetime(2024, 2, 1), "ADD", "8", '{"name": "Cut sh'),
    )
]


def test_incremental_savings_counts_rows_strictly_after_watermark(run):
    timestamps = ["2024-01-01", "2024-01-01 00:00:00.001", "never", None]
    products = {"src_product": make_records("modified_date", *zip(timestamps))}
    savings = run(changes.incremental_savings, products)
    saved_pct = pytest.approx(700 / 11)
    assert values(savings.drop("watermark")) == [
        ("order_detail", datetime(2023, 3, 9), datetime(2024, 7, 2), 11, 4, saved_pct),
        (
            "product",
            datetime(2024, 1, 1),
            datetime(2024, 1, 1, 0, 0, 0, 1000),
            4,
            1,
            75,
        ),
    ]


def test_product_requests_are_validated_independently(run):
    product_requests = requests(
        make_product_form(
            "ADD", 1, list_price="0", weight=" ", days_to_manufacture="0"
        ),
        make_product_form("ADD", 1, make_flag=" 0 ", reorder_point="1"),
        make_product_form(
            "ADD", 30, make_flag="01", reorder_point="0", weight="-.0001"
        ),
        make_product_form("EDIT", None, name="\t"),
        make_product_form("DELETE", 30),
    )
    checks = run(
        maintenance.product_request_checks, {"product_requests": product_requests * 2}
    )
    assert values(checks, "request_id", "is_valid", "failed_fields") == [
        (1, True, None),
        (2, True, None),
        (3, False, "product_id,make_flag,reorder_point,weight"),
        (4, False, "name"),
    ]


def test_delete_guard_counts_raw_references_and_checks_existence_first(run):
    deletes = {
        "product_requests": requests(
            *(
                make_product_form("DELETE", product_id)
                for product_id in (30, 20, 77, None)
            )
        ),
        "customer_requests": requests({"action": "DELETE", "customer_id": 1}) * 2,
    }
    assert values(run(maintenance.delete_guard, deletes)) == [
        ("Customer", 1, 1, 2, "BLOCKED"),
        ("Product", 1, 30, 7, "BLOCKED"),
        ("Product", 2, 20, 0, "ALLOWED"),
        ("Product", 3, 77, 1, "NOT_FOUND"),
        ("Product", 4, None, 0, "NOT_FOUND"),
    ]


def test_customer_requests_are_applied_by_timestamp_then_request_id(run):
    customers = run(
        maintenance.customer_edits_apply, {"customer_requests": CUSTOMER_FORMS * 2}
    )
    assert values(customers.drop("person_id", "store_id")) == [
        (1, None, "AC-1", None, 0),
        (2, None, "last", datetime(2025, 7, 9), 2),
        (5, 2, None, datetime(2025, 7, 4), 3),
    ]


def test_customer_audit_shows_values_only_for_applied_requests(run):
    outcomes = run(
        maintenance.customer_edit_audit, {"customer_requests": CUSTOMER_FORMS}
    )
    rejections = {5: "NOT_FOUND", 7: "ALREADY_EXISTS", 8: "REFERENCED", 9: "MISSING_ID"}
    assert set(values(outcomes.drop("action", "customer_id"))) == {
        (1, "APPLIED", "early", "last", 4, None),
        (2, "APPLIED", "ac-2", "early", None, 4),
        (3, "APPLIED", None, "five", None, 1),
        (4, "APPLIED", "five", None, 1, None),
        (6, "APPLIED", None, None, None, 2),
        (10, "UNKNOWN_ACTION", None, None, None, None),
        *(
            (request_id, outcome, None, None, None, None)
            for request_id, outcome in rejections.items()
        ),
    }


def test_recent_audit_entries_are_ordered_by_timestamp_then_entry_number(run):
    entries = run(
        maintenance.recent_audit_entries, {"audit_log": AUDIT_ENTRIES}, count=3
    )
    assert values(entries, "position", "entry_no") == [(1, 3), (2, 2), (3, 4)]


@pytest.mark.parametrize(
    "moment, products",
    [
        (datetime(2023, 12, 31), []),
        (datetime(2024, 2, 29, 23, 59, 59), [("7", "First"), ("8", None)]),
        (datetime(2024, 3, 1), [("7", "Second")]),
    ],
)
def test_products_as_of_uses_half_open_validity_intervals(run, moment, products):
    actual = run(
        maintenance.products_as_of, {"audit_log": AUDIT_ENTRIES}, moment=moment
    )
    assert values(actual, "record_id", "name") == products


def test_profile_counts_blanks_as_non_null_and_rounds_null_percentage_half_up(run):
    products = make_records("color", *zip([None, "", *" " * 14]))
    profile = run(
        inspection.column_profile, {"src_product": products, "src_customer": []}
    )
    rows = values(profile.drop("data_type"))
    assert len(rows) == 69
    assert {
        ("product", "color", 5, 15, 1, 6.3),
        ("customer", "store_id", 2, 0, 0, 0),
    } < set(rows)


def test_quartiles_are_interpolated_and_single_value_has_null_stddev(run):
    lines = make_records(
        "order_qty unit_price", (1, "2.5"), (3, "n/a"), (3, None), (9, None)
    )
    summary = run(inspection.numeric_summary, {"src_order_detail": lines})
    assert values(
        summary.filter("source_name = 'order_detail'").drop("source_name")
    ) == [
        ("line_total", 0, *[None] * 7),
        ("order_qty", 4, 4, pytest.approx(12**0.5), 1, 2.5, 3, 4.5, 9),
        ("unit_price", 1, 2.5, None, *[2.5] * 5),
    ]


def test_time_ranges_skip_unparseable_timestamps(run):
    ranges = run(inspection.time_field_ranges).filter("readable_count > 0")
    earliest = datetime(2023, 3, 9)
    latest = datetime(2024, 7, 2)
    assert values(ranges) == [("order_header", "order_date", 3, earliest, latest)]


def test_blank_amounts_count_as_parse_failures_but_nulls_do_not(run):
    products = make_records("weight", *zip([None, " 1 ", " ", "1,5"]))
    parse_failures = run(inspection.unreadable_values, {"src_product": products})
    assert values(parse_failures.filter("unreadable_count > 0")) == [
        ("order_header", "order_date", 4, 1, 4),
        ("product", "weight", 3, 2, 3),
    ]


def test_categories_are_counted_after_cleaning_and_deduplication(run):
    counts = run(inspection.category_frequencies).filter(
        "column_name IN ('color', 'style')"
    )
    expected = [(None, 3), ("Black", 1), ("N/A", 1), ("Silver", 1)]
    assert values(counts, "value", "row_count") == expected


def test_source_preview_shows_first_raw_rows_by_line_number(run):
    accounts = [(9, 1, "c"), (4, None, ' "b'), (2, 7, "a")]
    customers = make_records("line_no customer_id account_number", *accounts)
    preview = run(inspection.source_preview, {"src_customer": customers}, count=2)
    assert values(preview.filter("source_name = 'customer'").drop("source_name")) == [
        (1, 2, "7\t\t\t\ta\t\t"),
        (2, 4, '\t\t\t\t "b\t\t'),
    ]


def test_landing_orders_are_padded_and_cast_or_skipped(run):
    full_line = make_export_line(
        ORDER_HEADER,
        sales_order_id=" 5 ",
        order_date="2023-02-30",
        total_due="1e2",
        comment=' "hi ',
    )
    metadata = {
        "drop_date": date(2025, 7, 7),
        "source_name": "order_header",
        "file_name": "a.tsv",
    }
    lines = [
        {**metadata, "line": line}
        for line in (full_line, full_line + "\t", "", "x\t\t2024-02-29")
    ]
    orders = run(inspection.landing_orders_typed, {"landing_lines": lines})
    assert values(
        orders, "line_no", "sales_order_id", "order_date", "total_due", "comment"
    ) == [
        (1, 5, None, 100, '"hi'),
        (4, None, datetime(2024, 2, 29), None, None),
    ]


def test_quarantined_duplicates_reference_the_retained_row(run):
    line_key = "sales_order_id, sales_order_detail_id"
    assert values(run(quality.quarantined_rows)) == [
        ("order_detail", 6, "duplicates", 100, 1, 2, f"Duplicate key: {line_key}"),
        (
            "order_detail",
            7,
            "invalid",
            100,
            None,
            None,
            f"NULL in key column(s): {line_key}",
        ),
        ("product", 4, "duplicates", 10, None, 2, "Duplicate key: product_id"),
        (
            "product",
            5,
            "invalid",
            None,
            None,
            None,
            "NULL in key column(s): product_id",
        ),
    ]


def test_null_conflicts_with_non_null_but_exact_duplicates_do_not_conflict(run):
    accounts = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, None),
        (2, "b"),
        (None, "x"),
        (None, "y"),
    ]
    customers = {"src_customer": make_records("customer_id account_number", *accounts)}
    assert values(run(quality.conflicting_duplicates, customers)) == [
        ("customer", 2, None, 3, 3, "account_number"),
        ("order_detail", 100, 1, 2, 2, "order_qty,line_total"),
        ("product", 10, None, 2, 2, "name,color,standard_cost,list_price"),
    ]


def test_outliers_are_detected_after_deduplication(run):
    # line_total has Q1 = 10 and Q3 = 30, so the duplicate row's 90 would otherwise be an outlier.
    assert values(run(quality.outlier_rows)) == [
        ("order_detail", 5, 10, 101, 3, "line_total")
    ]


def test_only_error_severity_failures_halt_a_load(run):
    rules = make_records(
        "rule_id source_name rule_type threshold severity",
        ("exactly", "product", "ROW_COUNT_MIN", 5, "ERROR"),
        ("too_many", "product", "ROW_COUNT_MAX", 4, "WARNING"),
        ("too_few", "customer", "ROW_COUNT_MIN", 3, "ERROR"),
    )
    rules = [{"rule_set": "default", **rule} for rule in rules]
    scorecard = run(quality.quality_scorecard, {"quality_rules": rules})
    assert values(scorecard) == [
        ("customer", 1, 0, 0, 1, True),
        ("product", 2, 1, 1, 0, False),
    ]


def test_orphan_references_are_reported_with_affected_sales(run):
    assert values(run(quality.orphan_references)) == [
        ("detail_header", 999, 1, 10),
        ("sales_customer", 99, 1, 10),
        ("sales_product", 77, 1, 10),
    ]


def test_constraints_count_trimmed_code_points_and_treat_blanks_as_non_null(run):
    account_numbers = [f" {'😀' * 20} ", "x" * 21, " ", None]
    customers = [
        (customer_id, number, "2024-01-01")
        for customer_id, number in enumerate(account_numbers)
    ]
    customers += [(9, "a", "soon")]
    tables = {
        "src_customer": make_records(
            "customer_id account_number modified_date", *customers
        )
    }
    violations = run(quality.constraint_violations, tables).filter(
        "source_name = 'customer'"
    )
    assert values(violations.drop("source_name")) == [
        (2, "account_number", "TOO_LONG"),
        (4, "account_number", "NOT_NULL"),
        (5, "modified_date", "NOT_NULL"),
    ]


def test_order_total_reconciliation_has_inclusive_one_cent_tolerance(run):
    totals = [(100, "60.01"), (101, "1049.9899"), (102, "n/a"), (104, None)]
    orders = {"src_order_header": make_records("sales_order_id sub_total", *totals)}
    assert values(run(quality.order_total_reconciliation, orders)) == [
        (101, "MISMATCH", 3, Decimal("1049.9899"), 1050, -0.0101),
        (102, "UNREADABLE", 1, None, 10, None),
        (104, "NO_LINES", 0, None, 0, None),
    ]


def test_product_margins_break_price_ties_by_id_and_rank_nulls_last(run):
    rows = [
        (4, "a", "1", None),
        (3, " ", "9", "5"),
        (2, None, "1", "5"),
        (1, "b", "0", "0"),
    ]
    products = {
        "src_product": make_records("product_id name standard_cost list_price", *rows)
    }
    margins = run(dashboard.product_margins, products)
    assert values(
        margins, "price_rank", "product_id", "margin", "is_priced", "is_comparable"
    ) == [
        (1, 2, 4, True, False),
        (2, 3, -4, True, True),
        (3, 1, 0, False, False),
        (4, 4, None, False, False),
    ]


def test_leaders_break_ties_by_lowest_id_and_allow_unknown_customers(run):
    tables = {
        "src_product": make_records(
            "product_id name list_price", (8, "b", "3"), (7, " a ", "3.0")
        ),
        "src_order_header": make_records(
            "sales_order_id customer_id", (100, 1), (101, 404)
        ),
    }
    assert values(run(dashboard.price_and_sales_leaders, tables)) == [
        ("highest_customer_sales", 404, None, 1050),
        ("highest_list_price", 7, "a", 3),
    ]


def test_volume_drop_threshold_is_exclusive_and_surge_threshold_is_inclusive(run):
    counts = [100, 50, 1, 24, 240, 0, 900]
    history = [
        {
            "run_id": str(day),
            "start_time": datetime(2024, 1, day),
            "status": "FAILED" if count == 1 else "SUCCESS",
            "product_records": count,
        }
        for day, count in enumerate(counts, 1)
    ]
    anomalies = run(operations.source_volume_drops, {"run_history": history * 2})
    assert values(anomalies, "run_id", "previous_count", "finding") == [
        ("4", 50, "DROP"),
        ("5", 24, "SURGE"),
        ("6", 240, "DROP"),
    ]

"""Tests for applying, auditing and rolling back synthetic product and customer requests."""

import json
import re
from decimal import Decimal

import pytest

from martwright.jobs import edits, warehouse
from martwright.jobs.mart import Mart
from martwright.jobs.trail import AUDIT_TRAIL
from martwright.plans.forms import CUSTOMERS, PRODUCTS
from martwright.queries import maintenance, refreshes
from martwright.queries.equivalents import equivalent_sql
from martwright.sources.store import Store
from tests.comparison import assert_matches_sql
from tests.samples import (
    SHOP,
    make_input_df,
    make_product_form,
    make_records,
    requests,
    make_shop_df,
    values,
    write_tables,
)

FORMS_AND_OUTCOMES = [
    (make_product_form("EDIT", 30, name="Big tent", weight="2"), "APPLIED"),
    (make_product_form("EDIT", 30, list_price="-1", name=" "), "INVALID_FORM"),
    (make_product_form("EDIT", 30, name="Huge tent", list_price="12"), "APPLIED"),
    (make_product_form("DELETE", 30), "REFERENCED"),
    (make_product_form("ADD", 30), "ALREADY_EXISTS"),
    (make_product_form("EDIT", 10, color=""), "APPLIED"),
    (make_product_form("EDIT", 20, color="Green"), "APPLIED"),
    (make_product_form("DELETE", 20), "APPLIED"),
    (make_product_form("EDIT", 20), "NOT_FOUND"),
    (make_product_form("ADD", 20, name="New rope"), "APPLIED"),
    (make_product_form("ADD", 40), "APPLIED"),
    (make_product_form("ADD", 0), "INVALID_FORM"),
    (make_product_form("ADD", None), "MISSING_ID"),
    (make_product_form("MERGE", 10), "UNKNOWN_ACTION"),
]
FORMS, OUTCOMES = zip(*FORMS_AND_OUTCOMES)


def apply_product_requests(store, request_rows: list[dict]) -> None:
    requests_df = make_input_df(store.spark, "product_requests", request_rows)
    raw_df, referencing_df = (
        make_shop_df(store.spark, name) for name in ("src_product", "src_order_detail")
    )
    edits.seed_records(store, {PRODUCTS: raw_df})
    edits.apply_requests(store, PRODUCTS, requests_df, raw_df, referencing_df)


@pytest.fixture(scope="module")
def edited(spark, tmp_path_factory):
    """Return a store that received all requests in one batch, reversed and duplicated."""
    store = Store(spark, str(tmp_path_factory.mktemp("edited")))
    apply_product_requests(store, requests(*FORMS)[::-1] * 2)
    return store


def test_every_request_is_recorded_with_its_outcome(edited):
    outcomes_df = edited.read(edits.outcomes_table(PRODUCTS))
    assert values(outcomes_df, "request_id", "outcome") == list(enumerate(OUTCOMES, 1))
    failed_fields = values(
        outcomes_df.filter("outcome = 'INVALID_FORM'"), "failed_fields"
    )
    assert failed_fields == ["name,list_price", "product_id"]


def test_edit_preserves_omitted_fields_and_add_creates_fresh_record(edited):
    products_df = edits.get_current_records(edited.snapshot(), PRODUCTS)
    assert values(
        products_df, "product_id", "name", "color", "weight", "applied_requests"
    ) == [
        (10, "Lamp", None, None, 1),
        (20, "New rope", None, None, 3),
        (30, "Huge tent", "black", Decimal(2), 2),
        (40, "Lamp", None, None, 1),
    ]
    guids = set(values(products_df.filter("product_id IN (20, 40)"), "rowguid"))
    assert len(guids) == 2 and all(
        re.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}", guid) for guid in guids
    )
    assert edited.snapshot(1).read(edits.records_table(PRODUCTS)).count() == 5


def test_applied_requests_are_audited_with_old_and_new_values(edited):
    def parse_name(record: str | None) -> str | None:
        return record and json.loads(record)["name"]

    entries = (
        edited.read(AUDIT_TRAIL)
        .filter("record_id = '20'")
        .orderBy("entry_no")
        .collect()
    )
    assert [
        (row.action, parse_name(row.old_value), parse_name(row.new_value))
        for row in entries
    ] == [
        ("EDIT", "Rope", "Lamp"),
        ("DELETE", "Lamp", None),
        ("ADD", None, "New rope"),
    ]
    assert list(json.loads(entries[0].new_value)) == list(PRODUCTS.layout.fields)
    assert edited.read(AUDIT_TRAIL).count() == OUTCOMES.count("APPLIED")


def test_version_history_reads_mart_audit_trail(spark, edited):
    versions_df = maintenance.product_version_history(spark, edited.root).filter(
        "record_id = '30'"
    )
    assert values(versions_df, "version", "name", "list_price", "is_current") == [
        (1, "Big tent", 9, False),
        (2, "Huge tent", 12, True),
    ]


def test_overlapping_batches_match_single_batch(edited, store):
    apply_product_requests(store, requests(*FORMS)[:8])
    apply_product_requests(store, requests(*FORMS)[5:])
    actual_df, expected_df = (
        edits.get_current_records(s.snapshot(), PRODUCTS) for s in (store, edited)
    )
    assert values(actual_df.drop("line_no")) == values(expected_df.drop("line_no"))
    assert len(set(values(store.read(AUDIT_TRAIL), "entry_no"))) == OUTCOMES.count(
        "APPLIED"
    )


@pytest.mark.parametrize("name", ["product_edits_apply", "product_version_history"])
def test_record_history_can_span_multiple_partitions(
    spark, awkward_tables, configure, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 24)
    result_df = getattr(maintenance, name)(spark, awkward_tables)
    assert_matches_sql(result_df, equivalent_sql()[name], awkward_tables)


def test_edits_roll_back_on_refresh_failure_and_commit_on_success(spark, tmp_path):
    def run_refresh(max_customers: int) -> list[tuple]:
        rule = ("few", "default", "customer", "ROW_COUNT_MAX", max_customers, "ERROR")
        rules = make_records(
            "rule_id rule_set source_name rule_type threshold severity", rule
        )
        folder = write_tables(
            tmp_path / f"inputs_{max_customers}",
            **SHOP,
            product_requests=requests(
                make_product_form("DELETE", 20), make_product_form("DELETE", 30)
            ),
            customer_requests=requests({"action": "ADD", "customer_id": 99}),
            quality_rules=rules,
        )
        return values(refreshes.edit_refresh_rollback(spark, folder, target=mart.root))

    mart = Mart(spark, str(tmp_path / "mart"))
    assert run_refresh(max_customers=2) == [
        ("Customer", "FAILED", "data_quality", True, 0, 1, 0, 3, 2),
        ("Product", "FAILED", "data_quality", True, 0, 1, 1, 4, 5),
    ]
    original_df = make_shop_df(spark, "src_customer")
    assert values(mart.read(edits.records_table(CUSTOMERS))) == values(original_df)
    assert warehouse.FACT_SALES not in mart.snapshot()

    assert run_refresh(max_customers=3) == [
        ("Customer", "SUCCESS", None, False, 6, 1, 0, 3, 3),
        ("Product", "SUCCESS", None, False, 6, 1, 1, 4, 4),
    ]
    assert values(mart.read(warehouse.DIM_CUSTOMER), "customer_key", "customer_id")[
        -1
    ] == (3, 99)
    statuses = [
        status for _, status in values(mart.read(AUDIT_TRAIL), "entry_no", "status")
    ]
    assert statuses == ["FAILED", "FAILED", "SUCCESS", "SUCCESS"]

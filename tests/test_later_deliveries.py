"""Tests that load synthetic requests and exports into the same mart in multiple batches."""

from random import Random

import pytest

from martwright.jobs import operational, recovery, warehouse
from martwright.jobs.mart import Mart
from martwright.jobs.refresh import Refresh
from martwright.jobs.trail import AUDIT_TRAIL
from martwright.queries import maintenance, refreshes, streams
from martwright.queries.equivalents import equivalent_sql
from martwright.sources.inputs import InputFolder
from tests import awkward
from tests.comparison import assert_matches_sql
from tests.samples import (
    SHOP,
    make_product_form,
    make_records,
    requests,
    values,
    write_tables,
)
from tests.test_refresh import PowerCut, make_stop_callback

# The next day's export adds previously unknown customer 99 and a sale of product 20 (Rope).
NEXT_DAY = SHOP | {
    "src_customer": [
        *SHOP["src_customer"],
        {"customer_id": 99, "account_number": "ac-99"},
    ],
    "src_order_detail": [
        *SHOP["src_order_detail"],
        {
            "sales_order_id": 100,
            "sales_order_detail_id": 9,
            "product_id": 20,
            "line_total": "5",
        },
    ],
}


@pytest.mark.parametrize(
    "table, names",
    [
        ("product_requests", ["product_edits_apply"]),
        ("customer_requests", ["customer_edits_apply", "customer_edit_audit"]),
    ],
)
def test_shuffled_requests_in_three_batches_match_one_batch(
    spark, store, tmp_path, table, names
):
    tables = awkward.tables(seed=5)
    Random(2).shuffle(tables[table])
    full_input_dir = write_tables(tmp_path / "whole", **tables)
    for batch in range(3):
        batch_dir = write_tables(
            tmp_path / str(batch), **tables | {table: tables[table][batch::3]}
        )
        result = getattr(maintenance, names[0])(spark, batch_dir, target=store.root)
    assert_matches_sql(result, equivalent_sql()[names[0]], full_input_dir)

    audit_count = store.read(AUDIT_TRAIL).count()
    replay_result = getattr(maintenance, names[-1])(
        spark, full_input_dir, target=store.root
    )
    assert_matches_sql(replay_result, equivalent_sql()[names[-1]], full_input_dir)
    assert store.read(AUDIT_TRAIL).count() == audit_count


def test_edits_persist_after_full_refresh_from_new_export(spark, tmp_path):
    request_tables = {
        "product_requests": requests(
            make_product_form("EDIT", 30), make_product_form("DELETE", 20)
        ),
        "customer_requests": requests({"action": "ADD", "customer_id": 5}),
    }
    mart = Mart(spark, str(tmp_path / "mart"))
    initial_inputs = InputFolder(
        spark, write_tables(tmp_path / "first", **SHOP, **request_tables)
    )
    recovery.edit_and_refresh(mart, initial_inputs, gate=None)
    assert values(mart.read(warehouse.DIM_PRODUCT), "product_id") == [10, 30]
    audit_entries = values(mart.read(AUDIT_TRAIL))

    refreshes.full_refresh(
        spark, write_tables(tmp_path / "next", **NEXT_DAY), target=mart.root
    )
    assert values(warehouse.sales_per_record(mart.snapshot())) == [
        ("Customer", 1, "AC-1", None, 3, 55),
        ("Customer", 2, "AC-2", None, 3, 1050),
        ("Customer", 5, None, None, 0, 0),
        ("Customer", 99, "AC-99", None, 1, 10),
        ("Product", 10, 'Stove, "XL"', 20, 3, 1060),
        ("Product", 20, "Rope", -5, 1, 5),
        ("Product", 30, "Lamp", 9, 3, 50),
    ]
    for table in (operational.TABLES["product"], "dashboard/sales_by_product"):
        assert values(mart.read(table).filter("product_id = 30"), "name") == ["Lamp"]
    assert len(audit_entries) == 3 and values(mart.read(AUDIT_TRAIL)) == audit_entries
    assert values(mart.history(), "mode") == ["EDIT_REFRESH", "FULL_REFRESH"]


def test_resumed_refresh_includes_edit_applied_after_interruption(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, **SHOP, product_requests=requests(make_product_form("EDIT", 30))
    )
    mart = Mart(spark, str(tmp_path / "mart"))
    inputs = InputFolder(spark, input_dir)
    with pytest.raises(PowerCut):
        Refresh(mart, inputs, on_stage=make_stop_callback("transformation")).execute()
    maintenance.product_edits_apply(spark, input_dir, target=mart.root)
    assert recovery.resume(Refresh(mart, inputs)).attempt == 2
    assert values(
        mart.read(warehouse.DIM_PRODUCT).filter("product_id = 30"), "name"
    ) == ["Lamp"]


def test_restarted_stream_picks_up_new_customers_and_orders(spark, store, tmp_path):
    def run_stream(**new_rows) -> list[tuple]:
        input_dir = write_tables(tmp_path, **new_rows)
        customers = streams.stream_customer_edits(spark, input_dir, target=store.root)
        return values(customers, "customer_id", "account_number")

    edits = [("DELETE", 1, None), ("EDIT", 3, "edited"), ("DELETE", 2, None)]
    edits = requests(*make_records("action customer_id account_number", *edits))
    accounts = make_records("line_no customer_id", (1, 1), (2, 2), (3, 3), (4, 4))
    first_result = run_stream(
        src_customer=accounts[:2], src_order_header=[], customer_requests=edits[:2]
    )
    assert first_result == [(2, None)]
    second_result = run_stream(
        src_customer=accounts[2:],
        src_order_header=accounts[:2],
        customer_requests=edits[2:],
    )
    assert second_result == [(1, None), (2, None), (3, "edited"), (4, None)]

"""Tests for watermark loads, CDC and late corrections across multiple runs on synthetic data."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, raise_error

from martwright.jobs import corrections, incremental, live_star
from martwright.jobs.trail import AUDIT_TRAIL
from martwright.plans.cleaning import PUBLISHED_PRODUCT_COLUMNS, clean_and_deduplicate
from martwright.queries import changes, model
from martwright.queries.equivalents import equivalent_sql
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import CUSTOMER, ORDER_DETAIL, ORDER_HEADER, PRODUCT
from tests.comparison import assert_matches_sql
from tests.samples import (
    SHOP,
    make_export_line,
    make_input_df,
    make_records,
    make_shop_df,
    values,
    write_tables,
)

START = datetime(2024, 1, 1)


def landed_line(
    day: int, line_no: int, order_id: object, detail_id: int, line_total: str
) -> dict:
    key = {"sales_order_id": order_id, "sales_order_detail_id": detail_id}
    return {
        "line_no": line_no,
        "drop_date": date(2025, 7, day),
        "source_name": "order_detail",
        "file_name": f"day_{day}.tsv",
        "line": make_export_line(
            ORDER_DETAIL, **key, order_qty=1, line_total=line_total
        ),
    }


def test_future_dated_product_loads_once_and_does_not_block_later_loads(spark, store):
    def run_load(*rows: tuple) -> list[tuple]:
        products = make_input_df(
            spark, "src_product", make_records("product_id modified_date", *rows)
        )
        run = incremental.load_products(store, products, START)
        written = run.read(incremental.PRODUCT_TABLE).filter(
            col("run_id") == run.run_id
        )
        return values(written, "product_id", "last_change")

    incremental.seed_products(
        store, make_input_df(spark, "product_snapshot", [{"product_id": 1}])
    )
    initial_rows = [(1, "2024-02-01"), (2, "2999-01-01"), (3, "2024-01-01")]
    assert run_load(*initial_rows) == [(1, "updated"), (2, "inserted")]
    assert run_load(*initial_rows, (4, "2024-03-01")) == [(4, "inserted")]
    assert values(store.read(incremental.PRODUCT_TABLE), "product_id") == [1, 2, 4]


def test_watermark_advances_only_on_successful_write(spark, store):
    headers = make_shop_df(spark, "src_order_header")
    details = make_shop_df(spark, "src_order_detail")
    failing_details = details.withColumn(
        "rowguid", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        incremental.extract_sales(store, headers, failing_details, START)
    assert store.snapshot().state == {}

    for _ in range(2):
        incremental.extract_sales(store, headers, details, START)
        assert values(store.read(incremental.SALES_EXTRACT), "line_no") == [1, 4, 5, 9]
        watermark = datetime(2024, 7, 2) - incremental.LATENESS
        assert store.snapshot().state["watermark/order_date"] == watermark.isoformat()


def test_subsequent_exports_do_not_drop_or_duplicate_order_lines(spark, store):
    def run_extract(orders: list[tuple], lines: list[tuple]) -> list[int]:
        headers = make_input_df(
            spark,
            "src_order_header",
            make_records("sales_order_id order_date", *orders),
        )
        details = make_input_df(
            spark, "src_order_detail", make_records("line_no sales_order_id", *lines)
        )
        run = incremental.extract_sales(store, headers, details, START)
        return values(run.read(incremental.SALES_EXTRACT), "line_no")

    orders = [
        (1, "2024-01-01"),
        (2, "2024-02-01"),
        (5, "2024-12-01"),
        (6, "2024-12-01"),
    ]
    lines = [(10, 1), (20, 2), (30, 5), (40, 9)]
    assert run_extract(orders, lines) == [20, 30]

    duplicate = "2024-12-24"
    same_day = "2024-12-01"
    late = "2024-10-01"
    very_late = "2024-03-01"
    orders += [(5, duplicate), (7, same_day), (8, late), (9, very_late)]
    lines += [(25, 6), (50, 7), (60, 8), (70, 2), (80, 1)]
    assert run_extract(orders, lines) == [20, 25, 30, 40, 50, 60, 70]
    assert store.snapshot().state["watermark/order_date/late_rows"] == 1

    appended, inserted_mid_file = (90, 2), (21, 2)
    assert run_extract(orders, [*lines, appended]) == [20, 25, 30, 40, 50, 60, 70, 90]
    assert run_extract(orders, [*lines, appended, inserted_mid_file]) == [
        20,
        21,
        25,
        30,
        40,
        50,
        60,
        70,
        90,
    ]


def test_extract_in_two_batches_matches_single_batch(spark, store, large_tables):
    headers, details = (
        InputFolder(spark, large_tables).sources(ORDER_HEADER, ORDER_DETAIL).values()
    )
    initial_headers = headers.filter(
        col("line_no") <= headers.approxQuantile("line_no", [0.9], 0.01)[0]
    )
    initial_details = details.join(
        initial_headers, "sales_order_id", "left_semi"
    ).select(details.columns)
    incremental.extract_sales(
        store, initial_headers, initial_details, changes.ORDERS_SINCE
    )
    extract = changes.incremental_sales_extract(spark, large_tables, target=store.root)
    assert_matches_sql(
        extract, equivalent_sql()["incremental_sales_extract"], large_tables
    )


def test_late_arriving_products_load_without_overwriting_newer_rows(spark, store):
    rows = [
        (1, "2024-12-01", "new"),
        (2, "2024-12-01", "same day"),
        (3, "2024-02-01", "late"),
    ]
    rows += [(1, "2024-11-01", "outdated")]
    incremental.seed_products(store, make_input_df(spark, "product_snapshot", []))
    for export in (rows[:1], rows):
        products = make_input_df(
            spark, "src_product", make_records("product_id modified_date name", *export)
        )
        incremental.load_products(store, products, START)
    assert values(store.read(incremental.PRODUCT_TABLE), "name") == [
        "late",
        "new",
        "same day",
    ]


def test_merge_products_is_idempotent(spark, store, shop_tables):
    products = model.clean_products(spark, shop_tables)
    published = make_records("product_id name", (10, "Old"), (5, "Gone"))
    incremental.seed_products(
        store, make_input_df(spark, "product_snapshot", published)
    )

    counts = incremental.merge_products(store, products).state[
        incremental.PRODUCT_CHANGES
    ]
    assert counts == {"NEW": 2, "UPDATED": 1, "DELETED": 1, "UNCHANGED": 0}
    counts = incremental.merge_products(store, products).state[
        incremental.PRODUCT_CHANGES
    ]
    assert counts == {"NEW": 0, "UPDATED": 0, "DELETED": 0, "UNCHANGED": 3}
    merged = store.read(incremental.PRODUCT_TABLE)
    assert values(merged, *PUBLISHED_PRODUCT_COLUMNS) == values(
        products, *PUBLISHED_PRODUCT_COLUMNS
    )


@pytest.mark.parametrize("batches", [[(7, 14)], [(7,), (14,), (14,)], [(14,), (7,)]])
def test_upsert_handles_combined_replayed_and_out_of_order_file_drops(
    spark, store, batches
):
    lines = [
        landed_line(7, 1, 101, 1, "7"),
        landed_line(7, 2, 500, 1, "7"),
        landed_line(14, 3, 101, 1, "14"),
        landed_line(14, 4, 101, 1, "15"),
        landed_line(14, 5, 500, 1, "n/a"),
        landed_line(14, 6, "oops", 1, "1"),
    ]
    details = make_input_df(spark, "src_order_detail", SHOP["src_order_detail"][:2])
    corrections.seed_details(store, clean_and_deduplicate(details, ORDER_DETAIL))
    for days in batches:
        batch = [line for line in lines if line["drop_date"].day in days]
        corrections.upsert_details(store, make_input_df(spark, "landing_lines", batch))

    staged = store.read(corrections.STAGED_DETAILS)
    assert values(staged, "sales_order_id", "line_total", "origin") == [
        (100, 10, "kept"),
        (101, 14, "updated"),
        (500, None, "inserted"),
    ]
    rejected = store.read(corrections.REJECTED_DETAILS)
    assert values(rejected, "line_no", "reason") == [(6, "UNREADABLE_KEY")]


def test_backfill_rewrites_only_corrected_month_partitions(spark, store, shop_tables):
    corrections.seed_sales(store, model.join_sales_lines(spark, shop_tables))
    paths_before = set(store.snapshot().paths(corrections.MONTHLY_SALES))
    lines = [
        landed_line(7, n, order_id, 1, "15")
        for n, order_id in enumerate((100, 103, 500))
    ]
    landing_lines = make_input_df(spark, "landing_lines", lines)

    assert values(corrections.backfill(store, landing_lines)) == [
        ("2023-03", 1, 60.0, 65.0, 4)
    ]
    (replaced_path,) = paths_before - set(
        store.snapshot().paths(corrections.MONTHLY_SALES)
    )
    assert replaced_path.endswith("year_month=2023-03")
    snapshot_after = store.snapshot()
    assert values(corrections.backfill(store, landing_lines)) == [
        ("2023-03", 1, 65.0, 65.0, 4)
    ]
    assert store.snapshot() == snapshot_after
    entries = values(store.read(AUDIT_TRAIL), "entry_no", "new_value")
    assert entries == [(1, '{"months": "2023-03"}')]


def test_star_load_upserts_and_retracts_facts_with_stable_surrogate_keys(
    spark, store, tmp_path
):
    landing_records = [
        (
            7,
            ORDER_DETAIL,
            dict(sales_order_id=100, sales_order_detail_id=4, product_id=55),
        ),
        (7, PRODUCT, dict(product_id=77, list_price="7")),
        (7, PRODUCT, dict(product_id="?")),
        (14, PRODUCT, dict(product_id=55, list_price="5")),
        (14, PRODUCT, dict(product_id=30, list_price="11")),
        (14, PRODUCT, dict(product_id=30, list_price="12")),
        (14, CUSTOMER, dict(customer_id=99)),
        (
            14,
            ORDER_HEADER,
            dict(sales_order_id=101, customer_id=404, order_date="2024-07-01"),
        ),
    ]
    lines = [
        {
            "drop_date": date(2025, 7, day),
            "source_name": layout.name,
            "file_name": f"{day}.tsv",
            "line": make_export_line(layout, **fields),
        }
        for day, layout, fields in landing_records
    ]
    input_dir = write_tables(tmp_path, **SHOP, landing_lines=lines)
    facts = changes.incremental_star_load(spark, input_dir, target=store.root)
    assert values(
        facts, *ORDER_DETAIL.key, "product_key", "customer_key", "list_price"
    ) == [
        (100, 1, 1, 2, 11),
        (100, 2, 2, 2, 20),
        (100, 3, 4, 2, 7),
        (100, 4, 5, 2, 5),
        (102, 1, 1, 3, 11),
    ]
    assert values(store.read(live_star.PENDING), "sales_order_id") == [
        101,
        101,
        101,
        103,
        999,
    ]
    assert values(store.read(live_star.REJECTED_LINES), "reason") == ["UNREADABLE_KEY"]
    changes.incremental_star_load(spark, input_dir, target=store.root)
    assert store.snapshot().version == 3

"""Tests for the full refresh: published tables, quality gates, failures, resume and replay."""

import logging
from dataclasses import replace

import pytest

from martwright.jobs import operational, recovery, staging, warehouse
from martwright.jobs.mart import RUNNING, Mart
from martwright.jobs.refresh import Gate, Refresh
from martwright.jobs.trail import AUDIT_TRAIL
from martwright.plans import runs
from martwright.plans.rules import Rule
from martwright.queries import cubes
from martwright.queries.index import all_queries
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import LAYOUTS
from tests.samples import SHOP, make_export_line, make_input_df, values, write_tables

FAILING_RULES = [Rule("huge_catalog", "product", "ROW_COUNT_MIN", 1e9)]
NEW_LINE = {
    "line_no": 99,
    "sales_order_id": 100,
    "sales_order_detail_id": 9,
    "product_id": 10,
}


class PowerCut(Exception):
    pass


def make_stop_callback(stop_stage: str):
    def on_stage(stage: str) -> None:
        if stage == stop_stage:
            raise PowerCut(stage)

    return on_stage


def get_mart_areas(mart: Mart) -> set[str]:
    return {table.partition("/")[0] for table in mart.snapshot().tables}


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "mart"))


@pytest.fixture
def shop(spark, tmp_path):
    """Write the sample shop sources to a per-test folder that is safe to append to."""
    return InputFolder(spark, write_tables(tmp_path / "shop", **SHOP))


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Return a mart refreshed from sample shop TSV files in which one line has too many fields."""
    folder = tmp_path_factory.mktemp("exports")
    for name, layout in LAYOUTS.items():
        lines = [make_export_line(layout, **row) for row in SHOP[f"src_{name}"]]
        malformed_lines = ["\t" * 7] if name == "customer" else []
        (folder / f"src_{name}.tsv").write_text("\n".join(lines + malformed_lines))
    mart = Mart(spark, str(folder / "mart"))
    Refresh(mart, InputFolder(spark, str(folder))).execute()
    return mart


def test_run_history_records_status_and_metrics(refreshed):
    (run,) = refreshed.history().collect()
    assert (run.status, run.dq_status, run.error_message) == (
        "SUCCESS",
        "NOT_RUN",
        None,
    )
    assert (run.product_records, run.customer_records, run.detail_records) == (5, 2, 11)
    assert (run.valid_records, run.invalid_records, run.duplicate_records) == (18, 2, 2)
    assert (run.factsales_rows, run.total_sales, run.counts_match) == (5, 1100, False)
    assert run.alerts == [
        "order_detail invalid_ratio",
        "product invalid_ratio",
        "sales total_sales",
    ]
    assert run.stages_completed[-1] == "publish" and run.start_time < run.end_time
    assert values(refreshed.read(staging.REJECTED_LINES), "source_name") == ["customer"]


def test_surrogate_keys_follow_source_order(refreshed):
    products_df = refreshed.read(warehouse.DIM_PRODUCT)
    assert values(products_df, "product_key", "product_id", "color") == [
        (1, 30, "Black"),
        (2, 10, "Silver"),
        (3, 20, "N/A"),
    ]
    key_columns = (
        "fact_id",
        "sales_order_id",
        "product_key",
        "customer_key",
        "date_key",
    )
    assert values(refreshed.read(warehouse.FACT_SALES), *key_columns) == [
        (1, 101, 1, 1, 20240701),
        (2, 100, 1, 2, 20230309),
        (3, 100, 2, 2, 20230309),
        (4, 101, 2, 1, 20240701),
        (5, 101, 2, 1, 20240701),
    ]


def test_operational_tables_have_referential_integrity(refreshed):
    products_df, _, headers_df, details_df = map(
        refreshed.read, operational.TABLES.values()
    )
    assert values(headers_df, "sales_order_id") == [100, 101, 103]
    assert values(details_df, "sales_order_id") == [100, 100, 101, 101, 101, 103]
    assert values(products_df.filter("is_invalid_price"), "product_id") == [20]
    assert details_df.columns == [*LAYOUTS["order_detail"].fields, "loaded_at"]


def test_dashboard_tables_match_their_csv_exports(refreshed):
    snapshot = refreshed.snapshot()
    tables = [table for table in snapshot.tables if table.startswith("dashboard/")]
    assert len(tables) == 10
    for table in tables:
        csv_df = snapshot.read(table.replace("dashboard", "dashboard_csv"))
        assert csv_df.collect() == snapshot.read(table).collect()
    expected_kpis = (3, 2, 4, 1130.0, 60, 15.0, 282.5, 2, 2, 1, "SUCCESS")
    assert values(snapshot.read("dashboard/kpi_summary")) == [expected_kpis]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in all_queries().items()
        if query.__module__ == cubes.__name__
    ],
)
def test_olap_results_match_between_mart_and_sources(
    spark, refreshed, shop_tables, name
):
    query = all_queries()[name]
    options = {"name": "Tent"} if name == "olap_slice_product" else {}
    mart_df, source_df = (
        query(spark, path, **options) for path in (refreshed.root, shop_tables)
    )
    assert mart_df.dtypes == source_df.dtypes
    assert values(mart_df) == values(source_df) != []


def test_strict_quality_gate_saves_rule_results_and_blocks_mart_publication(mart, shop):
    run = Refresh(mart, shop, Gate(FAILING_RULES)).execute()
    assert (run.status, run.failed_stage) == ("FAILED", "data_quality")
    assert get_mart_areas(mart) == {"raw", "zones", "quality"}
    assert values(staging.read_rule_results(mart, run.run_id), "status") == [
        "FAIL-ERROR"
    ]

    rerun = recovery.resume(Refresh(mart, shop, Gate(FAILING_RULES, strict=False)))
    assert rerun.succeeded and rerun.run_id != run.run_id
    statuses = values(mart.history(), "status", "dq_status")
    assert statuses == [("FAILED", "FAIL"), ("SUCCESS", "FAIL")]


@pytest.mark.parametrize(
    "customers", [{"src_customer": []}, {}], ids=["empty", "missing"]
)
def test_failed_health_check_aborts_before_staging(spark, mart, tmp_path, customers):
    other_tables = {
        table: rows for table, rows in SHOP.items() if table != "src_customer"
    }
    inputs = InputFolder(
        spark, write_tables(tmp_path / "in", **other_tables, **customers)
    )
    run = Refresh(mart, inputs, Gate()).execute()
    assert (run.status, run.failed_stage) == ("FAILED", "health_check")
    assert "customer" in run.error_message
    assert mart.snapshot().version == 0


def test_failure_is_recorded_logged_and_raised(spark, mart, tmp_path, caplog):
    caplog.set_level(logging.INFO, "martwright")
    with pytest.raises(FileNotFoundError):
        Refresh(mart, InputFolder(spark, str(tmp_path))).execute()
    (run,) = mart.history().collect()
    assert (run.status, run.failed_stage) == ("FAILED", "raw_staging")
    assert run.error_message.startswith("FileNotFoundError: No table src_product")

    log_df = make_input_df(
        spark, "run_log", [{"line": message} for message in caplog.messages]
    )
    assert values(runs.parse_log_runs(log_df), "run_id", "status") == [
        (run.run_id, "FAILED")
    ]


def test_resume_skips_completed_stages_and_does_not_publish_early(mart, shop, tmp_path):
    for stop_stage in ("validation", "facts", "publish"):
        with pytest.raises(PowerCut):
            recovery.resume(
                Refresh(mart, shop, on_stage=make_stop_callback(stop_stage))
            )
        assert get_mart_areas(mart) <= {"raw", "zones", "quality"}
        assert mart.last_run().failed_stage == stop_stage

    write_tables(tmp_path / "shop", src_order_detail=[NEW_LINE])
    started_stages = []
    recovery.resume(Refresh(mart, shop, on_stage=started_stages.append))
    assert started_stages == ["publish"]
    assert values(mart.read(warehouse.FACT_SALES), "fact_id") == [1, 2, 3, 4, 5]
    assert values(mart.history(), "status") == ["FAILED"] * 3 + ["SUCCESS"]
    assert len(set(values(mart.history(), "run_id"))) == 1


def test_resume_does_not_bypass_strict_quality_gate(mart, shop):
    with pytest.raises(PowerCut):
        Refresh(
            mart,
            shop,
            Gate(FAILING_RULES, strict=False),
            on_stage=make_stop_callback("facts"),
        ).execute()
    run = recovery.resume(Refresh(mart, shop, Gate(FAILING_RULES)))
    assert (run.attempt, run.failed_stage) == (2, "data_quality")
    assert "star" not in get_mart_areas(mart)


def test_resume_records_killed_attempt_as_failed(mart, shop):
    with pytest.raises(PowerCut):
        Refresh(mart, shop, on_stage=make_stop_callback("raw_staging")).execute()
    mart.save_state(
        replace(mart.last_run(), attempt=2, status=RUNNING, error_message=None)
    )
    with pytest.raises(PowerCut):
        recovery.resume(Refresh(mart, shop, on_stage=make_stop_callback("raw_staging")))
    assert values(mart.history(), "attempt", "status", "error_message")[1:] == [
        (2, "FAILED", "Ended without reporting"),
        (3, "FAILED", "PowerCut: raw_staging"),
    ]


def test_replay_ignores_later_source_changes(mart, shop, tmp_path):
    first_run = recovery.stage_only(mart, shop)
    write_tables(tmp_path / "shop", src_order_detail=[NEW_LINE])
    assert recovery.stage_only(mart, shop).figures["detail_records"] == 12

    replay_run = recovery.replay(mart, first_run.run_id)
    assert (
        replay_run.replay_of
        == first_run.run_id
        != mart.snapshot().run_id
        == replay_run.run_id
    )
    assert mart.read(warehouse.FACT_SALES).count() == 5
    (entry,) = mart.read(AUDIT_TRAIL).collect()
    assert entry.action == "REPLAY_BACKFILL" and first_run.run_id in entry.new_value


@pytest.mark.parametrize("run_id", ["ABC123", "../run_starts", "*"])
def test_replay_rejects_unknown_run_id(mart, run_id):
    with pytest.raises(LookupError):
        recovery.replay(mart, run_id)
    assert mart.snapshot().version == 0 and mart.history().isEmpty()


def test_compare_versions_detects_surrogate_key_changes(refreshed):
    publication = refreshed.begin()
    customers_df = publication.read(warehouse.DIM_CUSTOMER)
    swapped_keys_df = customers_df.withColumn(
        "customer_key", 3 - customers_df.customer_key
    )
    publication.write(warehouse.DIM_CUSTOMER, swapped_keys_df)
    report_df = recovery.compare_versions(refreshed.snapshot(), publication)
    assert values(report_df.filter("NOT matches"), "dataset", "differing_rows") == [
        ("dim_customer", 4)
    ]

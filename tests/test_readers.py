"""Tests for reading inputs in their export formats. All test files are synthetic."""

import gzip
import json
from datetime import date, datetime

import pytest

from martwright.jobs import staging
from martwright.plans.rules import Rule, load_rules
from martwright.queries import inspection, maintenance, operations
from martwright.sources import tsv
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import CUSTOMER, LAYOUTS, ORDER_HEADER
from tests.samples import make_export_line, make_shop_df, values, write_tables


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines = [f"line {number} é" if number % 7 else "" for number in range(900)]
    (tmp_path / "a.tsv").write_bytes("\r\n".join([*lines[:400], ""]).encode())
    (tmp_path / "b.tsv.gz").write_bytes(
        gzip.compress("\n".join(lines[400:500]).encode())
    )
    (tmp_path / "c.tsv").write_bytes("\n".join([*lines[500:], ""]).encode())
    numbered_df = tsv.read_lines(spark, str(tmp_path))
    assert values(numbered_df, "line_no", "line") == list(enumerate(lines, 1))
    assert values(numbered_df.filter("line = 'line 600 é'"), "line_no") == [601]


def test_ingest_pads_missing_fields_and_rejects_lines_with_extra_fields(
    store, tmp_path
):
    complete_line = make_export_line(CUSTOMER, customer_id=1, account_number=' "AC 1 ')
    export_path = tmp_path / "customers.tsv"
    export_path.write_text(
        "\n".join([complete_line, "", "2\t7", complete_line + "\t", "CustomerID"])
    )

    counts_df = staging.ingest_files(store, {"customer": str(export_path)})
    assert values(counts_df.drop("source_name", "file_name")) == [(5, 1, 1, 3, 2, 1)]
    staged_df = store.read(staging.raw_table("customer"))
    assert values(
        staged_df, "line_no", "customer_id", "person_id", "account_number"
    ) == [
        (1, 1, None, ' "AC 1 '),
        (3, 2, 7, None),
        (5, None, None, None),
    ]
    ((source_file, ingested_at),) = set(
        values(staged_df, "_source_file", "_ingested_at")
    )
    assert source_file.endswith(export_path.name) and ingested_at is not None
    rejected_df = store.read(staging.REJECTED_LINES)
    assert values(rejected_df, "line_no", "reason") == [(4, "TOO_MANY_FIELDS")]

    export_path.write_text(complete_line)
    staging.ingest_files(store, {"customer": str(export_path)})
    assert store.read(staging.raw_table("customer")).count() == 1
    assert store.read(staging.REJECTED_LINES).isEmpty()


def test_missing_export_file_raises_before_any_write(store, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.tsv"):
        staging.ingest_files(store, {"product": str(tmp_path / "nowhere.tsv")})
    assert store.snapshot().version == 0


def test_tsv_round_trip_preserves_schema_and_rows(spark, realistic_tables, tmp_path):
    original_df = (
        InputFolder(spark, realistic_tables).source(ORDER_HEADER).orderBy("line_no")
    )
    rows = original_df.drop("line_no").collect()
    lines = (make_export_line(ORDER_HEADER, **row.asDict()) for row in rows)
    single_line_records = {n: line for n, line in enumerate(lines) if "\n" not in line}
    exportable = {
        n: line for n, line in single_line_records.items() if line.count("\t") == 25
    }
    (tmp_path / "src_order_header.tsv").write_bytes(
        "\r\n".join(exportable.values()).encode()
    )

    reloaded_df = InputFolder(spark, str(tmp_path)).source(ORDER_HEADER)
    assert reloaded_df.dtypes == original_df.dtypes
    assert reloaded_df.orderBy("line_no").drop("line_no").collect() == [
        rows[n] for n in exportable
    ]


def test_reads_landing_files_from_daily_folders(spark, tmp_path):
    files = {f"2025-07-07/{source}_00.tsv": "1\t1\n" for source in LAYOUTS}
    files |= {
        "2025-07-14/customer.tsv": "\n",
        "2025-07-14/shipment.tsv": "1\n",
        "notes.txt": "x",
    }
    files |= {"2025-07-21/product_00.tsv": "", "2025-07-21/_product.tsv": "é"}
    for name, content in files.items():
        path = tmp_path / "drops" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())

    health_df = inspection.landing_file_health(spark, str(tmp_path))
    assert values(health_df.groupBy("drop_date", "drop_ready", "state").count()) == [
        (None, False, "MISSING", 4),
        (date(2025, 7, 7), True, "OK", 4),
        (date(2025, 7, 14), False, "EMPTY", 1),
        (date(2025, 7, 14), False, "MISSING", 3),
        (date(2025, 7, 21), False, "EMPTY", 1),
        (date(2025, 7, 21), False, "MISSING", 3),
    ]
    report_df = inspection.source_file_report(spark, str(tmp_path))
    assert values(report_df.filter("passed"), "size_bytes") == [1, 4, 4, 4, 4]
    assert values(
        report_df.filter("NOT passed"), "file_name", "size_bytes", "state"
    ) == [
        *[(None, 0, "MISSING")] * 6,
        ("2025-07-14/shipment.tsv", 2, "UNEXPECTED"),
        ("2025-07-21/_product.tsv", 2, "UNEXPECTED"),
        ("2025-07-21/product_00.tsv", 0, "EMPTY"),
        ("notes.txt", 1, "MISPLACED"),
    ]


def test_reads_run_history_from_json_array(spark, tmp_path):
    runs = [
        {"run_id": "A", "start_time": "2024-01-01T12:00:00+02:00", "status": "SUCCESS"},
        {
            "run_id": "B",
            "start_time": "2024-01-01T11:00:00",
            "status": "FAILED",
            "unknown": 1,
        },
    ]
    runs[0]["duration_sec"] = 2
    (tmp_path / "run_history.json").write_text(json.dumps(runs + runs[:1], indent=2))
    assert values(operations.run_statistics(spark, str(tmp_path))) == [
        (2, 1, 1, 2.0, 2.0, 2.0)
    ]
    assert values(
        operations.recent_runs(spark, str(tmp_path)), "position", "start_time"
    ) == [
        (1, datetime(2024, 1, 1, 11)),
        (2, datetime(2024, 1, 1, 10)),
    ]


def test_reads_audit_log_from_json_array_with_nested_records(spark, tmp_path):
    entry = {
        "timestamp": "2024-01-01T10:00:00",
        "action": "EDIT",
        "entity": "Product",
        "record_id": 7,
        "old_value": {"name": "Lamp", "color": "Red"},
        "new_value": {"name": "Lamp", "color": "Blue"},
        "status": "SUCCESS",
    }
    (tmp_path / "audit_log.json").write_text(json.dumps([entry], indent=2))
    changes_df = maintenance.audit_field_changes(spark, str(tmp_path))
    actual = values(
        changes_df, "entry_no", "record_id", "field_name", "old_text", "new_text"
    )
    assert actual == [(1, "7", "color", "Red", "Blue")]


def test_reads_rules_from_csv(spark, tmp_path):
    (tmp_path / "quality_rules.csv").write_text(
        "rule_id,rule_set,source_name,rule_type,column_name,threshold,severity\n"
        "few,default,product,ROW_COUNT_MAX,,9,WARNING\n"
        "named,custom,product,NULL_RATIO_MAX,name,0.5,ERROR\n"
    )
    rules = load_rules(InputFolder(spark, str(tmp_path)), ["default"])
    assert rules == [Rule("few", "product", "ROW_COUNT_MAX", 9, "WARNING")]


def test_inventory_counts_files_and_rows_and_compares_columns(spark, tmp_path):
    write_tables(
        tmp_path, src_product=[{}, {}], src_order_header=[], src_order_detail=[{}]
    )
    folder = write_tables(tmp_path, src_product=[{"line_no": 3}])
    customers_df = make_shop_df(spark, "src_customer").withColumnRenamed(
        "territory_id", "region"
    )
    customers_df.coalesce(1).write.parquet(f"{folder}/src_customer.parquet")
    inventory_df = inspection.source_inventory(spark, folder)
    assert values(inventory_df.drop("state", "zero_byte_files", "size_bytes")) == [
        ("customer", 1, 2, 7, False, "territory_id", "region"),
        ("order_detail", 1, 1, 11, True, "", ""),
        ("order_header", 1, 0, 26, True, "", ""),
        ("product", 2, 3, 25, True, "", ""),
    ]


def test_inventory_reports_missing_and_empty_sources(spark, tmp_path):
    (tmp_path / "src_product.tsv").touch()
    (tmp_path / "src_order_header.tsv").write_text("\n")
    (tmp_path / "src_customer.tsv").mkdir()
    for name, content in {"a.tsv": "1\n2\n", "b.tsv": "", "_SUCCESS": ""}.items():
        (tmp_path / "src_customer.tsv" / name).write_text(content)
    inventory_df = inspection.source_inventory(spark, str(tmp_path))
    assert values(inventory_df, *inventory_df.columns[:6]) == [
        ("customer", "FOUND", 2, 1, 4, 2),
        ("order_detail", "MISSING", 0, 0, 0, 0),
        ("order_header", "EMPTY", 1, 0, 1, 0),
        ("product", "EMPTY", 1, 1, 0, 0),
    ]

"""Streaming output is independent of micro-batch boundaries, arrival order and restarts."""

import os
from datetime import date
from random import Random

import pytest

from martwright.queries import streams
from martwright.queries.equivalents import equivalent_sql
from martwright.sources import keyed
from martwright.sources.inputs import BATCH_BYTES_SETTING, InputFolder
from martwright.sources.layouts import ORDER_HEADER
from martwright.streaming import landing
from martwright.streaming.job import StreamJob
from tests import awkward
from tests.comparison import assert_matches_sql
from tests.samples import SHOP, make_export_line, make_input_df, values, write_tables

STREAMED_TABLES = {
    streams.stream_landing_ingest: ["landing_lines"],
    streams.stream_product_upsert: ["src_product"],
    streams.stream_detail_validation: ["src_order_detail"],
    streams.stream_sales_lines: ["src_order_header", "src_order_detail"],
    streams.stream_daily_sales: ["src_order_header"],
    streams.stream_customer_edits: ["customer_requests"],
    streams.stream_log_monitor: ["run_log"],
}


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_matches_sql_with_out_of_order_rows_and_restarts(
    spark, tmp_path, configure, query
):
    configure(keyed.RANGE_WIDTH_SETTING, 30)
    tables = awkward.tables(seed=11)
    streamed = {name: tables.pop(name) for name in STREAMED_TABLES[query]}
    for rows in streamed.values():
        Random(1).shuffle(rows)

    input_dir = write_tables(tmp_path / "inputs", **tables)
    for chunk in (slice(3, None, 2), slice(4, None, 2), slice(3)):
        write_tables(
            tmp_path / "inputs",
            **{name: rows[chunk] for name, rows in streamed.items()},
        )
        result_df = query(spark, input_dir, target=str(tmp_path / "mart"))
    assert_matches_sql(result_df, equivalent_sql()[query.__name__], input_dir)


def test_landing_stages_files_exactly_once_including_late_arrivals(
    spark, store, tmp_path
):
    def ingest_file(name: str, content: str, age_in_days: int) -> list[tuple]:
        file = tmp_path / "drops" / name
        file.parent.mkdir(parents=True)
        file.write_text(content)
        os.utime(file, (file.stat().st_mtime - age_in_days * 86_400,) * 2)
        counts_df = streams.stream_landing_ingest(
            spark, str(tmp_path), target=store.root
        )
        return values(counts_df, "staged_rows", "rejected_lines", "blank_lines")

    assert ingest_file("2025-07-14/customer_00.tsv", "7\n\n8\n", age_in_days=0) == [
        (2, 0, 1)
    ]
    counts = ingest_file("2025-07-07/customer_00.tsv", "\t" * 7 + "\n9", age_in_days=30)
    assert counts == [(1, 1, 0), (2, 0, 1)]
    staged_df = store.read(landing.get_landing_table_name("raw/customer"))
    assert values(staged_df, "line_no", "customer_id") == [(1, 7), (3, 8), (5, 9)]


def test_landing_classifies_every_line_as_staged_rejected_or_blank(
    spark, store, tmp_path
):
    input_dir = tmp_path / "2020-01-01" / "in put"
    names = [
        "2025-07-07/late/customer_1+1 %.tsv",
        "2025-7-14/customer_00.tsv",
        "2025-07-07/x.tsv",
    ]
    for name in names:
        (input_dir / "drops" / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / "drops" / name).write_text("7\n\n")
    counts_df = streams.stream_landing_ingest(spark, str(input_dir), target=store.root)
    expected_counts = [(None, 1, 0, 1, 1), (date(2025, 7, 7), 1, 1, 0, 1)]
    assert values(counts_df.drop("source_name")) == expected_counts
    assert (
        values(
            store.read(landing.get_landing_table_name("raw/customer")), "_source_file"
        )
        == names[:1]
    )
    rejected_df = store.read(landing.get_landing_table_name("raw/rejected_lines"))
    expected_rejections = [("MISPLACED_FILE", names[1]), ("UNKNOWN_SOURCE", names[2])]
    assert values(rejected_df, "reason", "file_name") == expected_rejections


@pytest.mark.parametrize(
    "files", [["run_log.log"] * 2, ["run_log.log/a.log", "run_log.log/b.log"]]
)
def test_log_monitor_reads_appended_lines_and_new_files(spark, store, tmp_path, files):
    for level, name in zip(["INFO", "ERROR"], files):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        with open(tmp_path / name, "a") as log_file:
            log_file.write(f"[2023-05-01 10:00:00] [{level:8}] [job] made up\n")
        daily_counts_df = streams.stream_log_monitor(
            spark, str(tmp_path), target=store.root
        )
    assert values(daily_counts_df) == [(date(2023, 5, 1), 2, 0, 1, 0)]


def test_streams_source_from_tsv_files(spark, store, tmp_path):
    def make_line(order_id: int, total_due: int) -> str:
        fields = {
            "sales_order_id": order_id,
            "order_date": "2024-01-01",
            "total_due": total_due,
        }
        return make_export_line(ORDER_HEADER, **fields)

    (tmp_path / "src_order_header.tsv").mkdir()
    extra_field_line = make_line(3, 300) + "\t"
    for name, lines in (
        ("b", [make_line(1, 1), ""]),
        ("a", [make_line(1, 50), extra_field_line, make_line(2, 2)]),
    ):
        (tmp_path / "src_order_header.tsv" / name).write_text("\n".join(lines))
        daily_sales_df = streams.stream_daily_sales(
            spark, str(tmp_path), target=store.root
        )
    assert values(daily_sales_df, "order_count", "total_due") == [(2, 3)]
    assert values(store.read("streamed/daily_sales_rejected_lines"), "line") == [
        extra_field_line
    ]


def test_compacts_small_batches(spark, store, log_stream, monkeypatch):
    def append_batch(publication, batch_df) -> None:
        publication.append("plain", batch_df)
        publication.append("partitioned", batch_df, partition_by="line_no")

    monkeypatch.setattr("martwright.sources.store.MERGE_AT", 3)
    job = StreamJob("copy", store, log_stream, append_batch)
    job.catch_up()
    for batch_id in range(3, 20):
        job.publish(
            make_input_df(spark, "run_log", [{"line": str(batch_id)}]), batch_id
        )
    for table in ("plain", "partitioned"):
        assert len(store.snapshot().paths(table)) == 4
        assert values(store.read(table), "line") == sorted(
            [*"abc", *map(str, range(3, 20))]
        )


@pytest.fixture
def log_stream(spark, tmp_path, configure):
    """Return a stream of three log lines, one per micro-batch."""
    configure(BATCH_BYTES_SETTING, 1)
    for line in "abc":
        input_dir = write_tables(tmp_path / "inputs", run_log=[{"line": line}])
    return InputFolder(spark, input_dir).stream("run_log")


def test_failed_batch_is_applied_exactly_once_after_restart(store, log_stream):
    attempted_batches = []

    def append_with_transient_failure(publication, batch_df) -> None:
        publication.append("lines", batch_df)
        attempted_batches.append(batch_df)
        if len(attempted_batches) == 2:
            raise OSError("disk full")

    job = StreamJob("copy", store, log_stream, append_with_transient_failure)
    with pytest.raises(Exception, match="disk full"):
        job.catch_up()
    assert store.read("lines").count() == 1
    assert values(job.catch_up().read("lines"), "line") == ["a", "b", "c"]


def test_skips_replayed_batch(spark, store, log_stream):
    job = StreamJob(
        "copy",
        store,
        log_stream,
        lambda publication, batch_df: publication.append("lines", batch_df),
    )
    job.catch_up()
    replayed_df = make_input_df(spark, "run_log", [{"line": "c"}])
    job.publish(replayed_df, 2)
    assert store.read("lines").count() == 3
    with pytest.raises(RuntimeError, match="does not belong"):
        job.publish(replayed_df, 0)


def test_missing_checkpoint_raises_instead_of_skipping_rows(spark, store, tmp_path):
    input_dir = write_tables(tmp_path / "inputs", run_log=[{"line": "a"}])
    with store.publishing() as publication:
        publication.state["stream/log_monitor"] = {
            "query_id": "an earlier one",
            "batch": 0,
        }
    with pytest.raises(Exception, match="does not belong"):
        streams.stream_log_monitor(spark, input_dir, target=store.root)


def test_stream_starts_with_empty_source_directory(spark, store, tmp_path):
    (tmp_path / "src_order_header.parquet").mkdir()
    assert streams.stream_daily_sales(spark, str(tmp_path), target=store.root).isEmpty()
    write_tables(tmp_path, src_order_header=SHOP["src_order_header"])
    daily_sales_df = streams.stream_daily_sales(spark, str(tmp_path), target=store.root)
    assert values(daily_sales_df, "total_due") == [10, 55, 1100]

"""Tests for the shuffle and write volume of large steps, which their results do not reveal."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from martwright.jobs import edits, trail, transformation, warehouse
from martwright.jobs.mart import Mart
from martwright.jobs.refresh import Refresh
from martwright.operators.changes import compare_tables
from martwright.operators.ordering import number_by_position
from martwright.plans.forms import CUSTOMERS
from martwright.plans.rules import Rule, evaluate_rules
from martwright.plans.validation import check_source, assign_zones_multi_pass
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import ORDER_DETAIL
from tests.samples import values


def measure_shuffle_bytes(spark, action) -> tuple[object, int]:
    """Run an action and return its result and the number of shuffle bytes written."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return action(), get_total_shuffle_bytes() - bytes_before


def get_compression_codecs(df: DataFrame) -> set[str]:
    footers = (pq.read_metadata(uri.removeprefix("file://")) for uri in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_compare_tables_shuffles_only_rows_that_may_differ(spark):
    left_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id", "sha2(string(id), 256) AS text"
    )
    right_df = left_df.filter("id != 5").union(left_df.filter("id = 7"))
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: values(compare_tables(left_df, right_df))
    )
    assert actual == [(100_000, 100_000, 2)]
    assert 0 < shuffle_bytes < 1_000_000


def test_compare_tables_detects_value_moved_to_null_column(spark):
    df = spark.range(3).selectExpr("id AS a", "bigint(null) AS b")
    assert values(compare_tables(df, df.toDF("b", "a"))) == [(3, 3, 6)]
    assert values(compare_tables(df.limit(0), df.limit(0))) == [(0, 0, 0)]


def test_number_by_position_avoids_full_shuffle(spark):
    df = spark.range(-90_000, 90_000, 3, 2).selectExpr(
        "id", "sha2(string(id), 256) AS text"
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: number_by_position(df, "n", "id").collect()
    )
    assert sorted((row.n, row.id) for row in actual) == [
        *enumerate(range(-90_000, 90_000, 3), 1)
    ]
    assert 0 < shuffle_bytes < 500_000


def test_number_by_position_assigns_unique_numbers_to_ties(spark):
    df = spark.range(4).selectExpr("id DIV 2 AS id")
    assert values(number_by_position(df, "n", "id"), "n", "id") == [
        *enumerate([0, 0, 1, 1], 1)
    ]


@pytest.mark.parametrize("broadcast_size", ["10m", -1])
def test_multi_pass_zone_assignment_matches_check_source(
    spark, configure, awkward_tables, broadcast_size
):
    raw_df = InputFolder(spark, awkward_tables).source(ORDER_DETAIL)
    expected = values(check_source(raw_df, ORDER_DETAIL).zones())
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_size)
    assert values(assign_zones_multi_pass(raw_df, ORDER_DETAIL)) == expected


def test_refresh_compresses_order_line_tables_with_zstd(spark, tmp_path, shop_tables):
    mart = Mart(spark, str(tmp_path))
    Refresh(mart, InputFolder(spark, shop_tables)).execute()
    detail_tables = [
        f"{layer}/order_detail" for layer in ("raw", "zones", "operational")
    ]
    for table in (*detail_tables, transformation.CLEAN_SALES, warehouse.FACT_SALES):
        assert get_compression_codecs(mart.read(table)) == {"ZSTD"}
    assert "customer_key" not in mart.read(transformation.CLEAN_SALES).columns


@pytest.fixture
def accepted(spark, tmp_path, awkward_tables):
    """Return a mart in which customer requests have been staged and promoted."""
    mart = Mart(spark, str(tmp_path))
    inputs = InputFolder(spark, awkward_tables)
    requests_df = inputs.read(CUSTOMERS.requests_table)
    raw_df, referencing_df = map(inputs.source, (CUSTOMERS.layout, CUSTOMERS.used_by))
    with mart.publishing() as publication:
        edits.stage_edits(publication, CUSTOMERS, requests_df, raw_df, referencing_df)
        edits.promote_edits(publication, CUSTOMERS, requests_df)
    return mart


def test_edited_records_and_history_are_compressed_with_zstd(accepted):
    name_getters = edits.records_table, edits.outcomes_table, edits.forms_table
    for name in (
        *(get_name(CUSTOMERS) for get_name in name_getters),
        trail.AUDIT_TRAIL,
    ):
        assert get_compression_codecs(accepted.read(name)) == {"ZSTD"}


def test_duplicate_ratio_rule_shuffles_only_candidate_duplicates(spark):
    rowguid_expr = "if(id < 11, null, sha2(string(least(id, 49959)), 512)) AS rowguid"
    sources = {
        "customer": spark.range(50_000, numPartitions=2).selectExpr(rowguid_expr)
    }
    rule = Rule("unique", "customer", "DUPE_RATIO_MAX", 0, column_name="rowguid")
    (result,), shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: evaluate_rules([rule], sources)
    )
    assert result.actual_value == (10 + 40) / 50_000
    assert 0 < shuffle_bytes < 1_500_000


def test_promoted_edits_reuse_staged_files_and_survive_staging_overwrite(accepted):
    for get_name in (edits.records_table, edits.outcomes_table):
        staged_df = accepted.read(get_name(CUSTOMERS, edits.PROPOSED))
        with accepted.publishing() as publication:
            publication.write(get_name(CUSTOMERS, edits.PROPOSED), staged_df.limit(0))
        promoted_df = accepted.read(get_name(CUSTOMERS))
        assert sorted(promoted_df.inputFiles()) == sorted(staged_df.inputFiles())
        assert promoted_df.count() == staged_df.count() > 0

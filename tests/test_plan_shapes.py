"""Tests for physical plan properties that affect scalability but do not show in query results."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.jobs import warehouse
from martwright.operators.cooccurrence import find_frequent_pairs
from martwright.operators.joins import join_dimension
from martwright.operators.keys import first_rows
from martwright.operators.sieve import drop_orphans
from martwright.plans import increments, olap, sales, star
from martwright.plans.validation import check_source
from martwright.queries import cubes, dashboard, loads, model, operations
from martwright.queries._shared import clean_records
from martwright.queries.index import all_queries
from martwright.scratch import materialize
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import (
    CUSTOMER,
    ORDER_DETAIL,
    ORDER_HEADER,
    POSITION_COLUMN,
)
from tests.samples import values

REPORT_AREAS = [area.__name__ for area in (cubes, dashboard, model, operations)]


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure("spark.sql.maxMetadataStringLength", 2000)


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = get_executed_plan(
        first_rows(spark.range(9).withColumn("key", col("id") % 2), ["key"], "id")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    lines_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key", "rand(1) AS amount"
    )
    dimension_df = first_rows(
        spark.range(2000).selectExpr("id % 900 AS key", "id"), ["key"], "id"
    )
    totals_df = (
        join_dimension(lines_df, dimension_df, "key", how).groupBy("key").sum("amount")
    )
    totals_df.collect()
    assert "skew=true" in get_executed_plan(totals_df)


def test_report_prunes_unused_columns(spark, realistic_tables):
    plan = get_executed_plan(dashboard.top_customers(spark, realistic_tables))
    scanned_columns = [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: (\S+)", plan)
    ]
    assert sorted(scanned_columns) == [
        ["line_no", "sales_order_id", "customer_id"],
        [
            "line_no",
            "sales_order_id",
            "sales_order_detail_id",
            "product_id",
            "line_total",
        ],
    ]


def test_watermark_filter_is_pushed_down_to_parquet_scan(spark, realistic_tables):
    headers_df = InputFolder(spark, realistic_tables).source(ORDER_HEADER)
    plan = get_executed_plan(
        increments.get_new_orders(headers_df, datetime(2024, 6, 1))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2024-06-01\)", plan
    )


def test_validation_with_few_duplicates_does_not_shuffle_wide_rows(
    spark, realistic_tables
):
    zones_df = check_source(
        InputFolder(spark, realistic_tables).source(CUSTOMER), CUSTOMER
    ).zones()
    assert "Exchange hashpartitioning" not in get_executed_plan(zones_df)


def test_validation_with_many_duplicates_shuffles_only_duplicate_candidates(
    spark, configure, awkward_tables
):
    check = check_source(
        InputFolder(spark, awkward_tables).source(ORDER_DETAIL), ORDER_DETAIL
    )
    expected = values(check.zones())
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    zones_df = check.zones()
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Project.*\n.*Filter.*_bits",
        get_executed_plan(zones_df),
    )
    assert values(zones_df) == expected


def test_drop_orphans_with_large_parents_shuffles_only_orphan_candidates(
    spark, configure
):
    key_exprs = "nullif(id % 11, 3) AS product", "id % 50 AS order"
    lines_df = materialize(
        spark.range(500).selectExpr("id", *key_exprs, "'wide' AS payload")
    )
    parent_dfs = [spark.range(10).toDF("product"), spark.range(1, 60).toDF("order")]
    expected = [
        (n, n % 11, n % 50, "wide")
        for n in range(500)
        if n % 11 not in (3, 10) and n % 50
    ]
    assert sorted(drop_orphans(lines_df, parent_dfs, "id").collect()) == expected
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    filtered_df = drop_orphans(lines_df, parent_dfs, "id")
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Project.*\n.*Filter.*_bits",
        get_executed_plan(filtered_df),
    )
    assert sorted(filtered_df.collect()) == expected
    assert sorted(drop_orphans(lines_df, parent_dfs, "payload").collect()) == expected


def test_large_fact_table_gets_same_keys_without_sorted_copy(
    spark, configure, realistic_tables
):
    products_df, customers_df, headers_df, details_df = clean_records(
        spark, realistic_tables
    )
    lines_df = materialize(
        sales.build_sales_lines(headers_df, details_df, POSITION_COLUMN)
    )
    dimension_dfs = star.build_product_dimension(
        products_df
    ), star.build_customer_dimension(customers_df)
    baseline_df = star.build_fact_table_from_sales(*dimension_dfs, lines_df)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    no_broadcast_df = star.build_fact_table_from_sales(*dimension_dfs, lines_df)
    assert set(lines_df.inputFiles()) <= set(no_broadcast_df.inputFiles()) - set(
        baseline_df.inputFiles()
    )
    assert (no_broadcast_df.dtypes, values(no_broadcast_df)) == (
        baseline_df.dtypes,
        values(baseline_df),
    )


def test_shuffle_partitions_scale_with_pair_count(spark):
    basket_items_df = spark.range(1000 * 250).selectExpr(
        "id DIV 250 AS basket", "id % 250 AS item"
    )
    plan = get_executed_plan(find_frequent_pairs(basket_items_df, minimum=5))
    pair_count = 1000 * 250 * 249 // 2
    for key_pattern in (r"item_a#\w+, item_b#\w+", r"batch#\w+"):
        (num_partitions,) = re.findall(
            rf"Exchange hashpartitioning\({key_pattern}, (\d+)\)", plan
        )
        assert pair_count / int(num_partitions) <= 1_000_000


def test_year_range_prunes_published_fact_partitions(spark, store, shop_tables):
    loads.star_schema_load(spark, shop_tables, target=store.root)
    plan = get_executed_plan(
        olap.drill_down(warehouse.read_published_facts(store.snapshot()), (2024, 2024))
    )
    assert re.search(r"PartitionFilters: .*order_year#\d+ >= 2024", plan)
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [name for name, query in all_queries().items() if query.__module__ in REPORT_AREAS],
)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, empty_tables, name):
    plan = get_executed_plan(all_queries()[name](spark, empty_tables))
    assert not re.search("Python|InPandas|CartesianProduct|NestedLoop", plan)

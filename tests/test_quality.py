"""Tests for validation zones and data quality rules, using small sources with synthetic errors."""

from martwright.jobs import staging
from martwright.plans import rules
from martwright.plans.rules import WARNING, Rule
from martwright.sources.inputs import InputFolder
from tests.samples import make_input_df, make_records, make_shop_df, values


def test_routes_each_row_to_one_zone_and_also_keeps_outliers_as_valid(spark, store):
    details_df = make_shop_df(spark, "src_order_detail")
    with store.publishing() as publication:
        (report,) = staging.validate(publication, {"order_detail": details_df})
    assert report[4:] == (11, 1, 1, 9, 1)

    zones_df = store.read(staging.zones_table("order_detail"))
    flagged_df = zones_df.filter("zone != 'valid' OR is_outlier")
    assert values(flagged_df, "line_no", "zone", "is_outlier", "reason") == [
        (5, "outliers", True, "Outside the interquartile fences"),
        (5, "valid", True, None),
        (
            6,
            "duplicates",
            False,
            "Duplicate key: sales_order_id, sales_order_detail_id",
        ),
        (
            7,
            "invalid",
            False,
            "NULL in key column(s): sales_order_id, sales_order_detail_id",
        ),
    ]

    with store.publishing() as publication:
        staging.validate(
            publication, {"order_detail": details_df.filter("line_no < 3")}
        )
    assert (
        values(store.read(staging.zones_table("order_detail")), "zone") == ["valid"] * 2
    )


def test_reports_missing_and_extra_columns_without_raising(spark, store):
    customers_df = make_shop_df(spark, "src_customer")
    raw_dfs = {
        "customer": customers_df.drop("rowguid").selectExpr("*", "1 AS `loyalty.tier`"),
        "product": make_shop_df(spark, "src_product").drop("list_price"),
    }
    with store.publishing() as publication:
        staging.validate(publication, raw_dfs)
    columns = (
        "source_name",
        "schema_passed",
        "missing_columns",
        "extra_columns",
        "valid_records",
    )
    assert values(store.read(staging.VALIDATION_REPORT), *columns) == [
        ("customer", True, ["rowguid"], ["loyalty.tier"], 2),
        ("product", False, ["list_price"], [], 3),
    ]


def test_rule_thresholds_are_inclusive_and_invalid_rules_fail_independently(spark):
    rows = [(1, "1"), (1, "1.005"), (None, "n/a"), (None, None), (2, "1"), (3, "1")]
    raw_dfs = {
        "product": make_input_df(
            spark, "src_product", make_records("product_id list_price", *rows)
        )
    }
    expected = {
        ("ROW_COUNT_MIN", None, 6): (6, "PASS"),
        ("ROW_COUNT_MIN", None, 7): (6, "FAIL-WARNING"),
        ("ROW_COUNT_MAX", None, 6): (6, "PASS"),
        ("ROW_COUNT_MAX", None, 5): (6, "FAIL-WARNING"),
        ("NULL_RATIO_MAX", "product_id", 1 / 3): (0.333333, "PASS"),
        ("NULL_RATIO_MAX", "product_id", 0.333333): (0.333333, "FAIL-WARNING"),
        ("NULL_RATIO_MAX", "barcode", 1): (-1, "FAIL-WARNING"),
        ("DUPE_RATIO_MAX", "product_id", 0.3): (0.333333, "FAIL-WARNING"),
        ("DUPE_RATIO_MAX", "name", 0.9): (0.833333, "PASS"),
        ("OUTLIER_RATIO_MAX", None, 0): (0, "PASS"),
        ("TOTAL_SALES_MIN", "list_price", 4.005): (4.01, "PASS"),
        ("TOTAL_SALES_MIN", "list_price", 4.01): (4.01, "FAIL-WARNING"),
        ("TOTAL_SALES_MIN", None, 0): (0, "FAIL-WARNING"),
        ("COLUMN_EXISTS", "name", 1): (1, "PASS"),
        ("COLUMN_EXISTS", "line_no", 1): (0, "FAIL-WARNING"),
        ("FRESHNESS_MAX", None, 1): (-1, "FAIL-ERROR"),
        ("ROW_COUNT_MIN", None, None): (-1, "FAIL-ERROR"),
    }
    rule_set = [
        Rule("r", "product", rule_type, threshold, WARNING, column)
        for rule_type, column, threshold in expected
    ]
    results = rules.evaluate_rules(
        [*rule_set, Rule("r", "shipment", "ROW_COUNT_MIN", 0)], raw_dfs
    )
    actual = [(result.actual_value, result.status) for result in results]
    assert actual == [*expected.values(), (-1, "FAIL-ERROR")]
    expected_summary = {
        "dq_status": "FAIL",
        "dq_passed": 7,
        "dq_warnings": 8,
        "dq_errors": 3,
    }
    assert rules.summarize(results) == expected_summary


def test_built_in_rules_match_configured_default_set(
    spark, realistic_tables, shop_tables
):
    def clear_rule_ids(rule_set) -> list[dict]:
        return [vars(rule) | {"rule_id": None} for rule in rule_set]

    built_in = rules.load_rules(InputFolder(spark, shop_tables))
    configured = rules.load_rules(InputFolder(spark, realistic_tables), ["default"])
    assert clear_rule_ids(built_in) == clear_rule_ids(configured)
    assert len({rule.rule_id for rule in built_in}) == 16


def test_rule_results_are_stored_per_run(store):
    rule = Rule("enough", "product", "ROW_COUNT_MIN", 5)
    staging.save_rule_results(store, "1E5", [rule.result(4.0, False, "too few")])
    staging.save_rule_results(store, "007", [rule.result(6.0, True, "fine")])
    assert values(staging.read_rule_results(store), "run_id", "status") == [
        ("007", "PASS")
    ]
    assert values(staging.read_rule_results(store, "1E5"), "run_id", "passed") == [
        ("1E5", False)
    ]

"""Data quality: quarantine, outliers, rules, alerts and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import staging
from martwright.operators.joins import union_by_name
from martwright.operators.quantiles import approximate_quantiles
from martwright.plans import integrity, kpis, rules, sales, validation
from martwright.plans.outliers import IQR_MULTIPLIER
from martwright.queries._shared import (
    clean_orders,
    clean_records,
    load_delivered_sources,
    union_source_reports,
    open_mart,
)
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import ORDER_DETAIL, POSITION_COLUMN, PRODUCT
from martwright.sources.store import new_run_id


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return source rows quarantined for a null or duplicate key, and the row retained instead."""
    return union_source_reports(spark, folder, validation.quarantined)


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys with conflicting values, where keeping only the first row loses data."""
    return union_source_reports(spark, folder, validation.conflicting_copies)


def outlier_fences(
    spark: SparkSession, folder: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for price, weight and line amounts."""
    checks = _run_outlier_checks(spark, folder, multiplier=multiplier)
    return union_by_name(check.fence_report() for check in checks)


def approx_outlier_fences(
    spark: SparkSession, folder: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute IQR fences from one-pass approximate quartiles. Counts outside them are exact."""
    checks = _run_outlier_checks(
        spark, folder, multiplier=multiplier, quantiles=approximate_quantiles
    )
    return union_by_name(check.fence_report() for check in checks).drop("iqr")


def outlier_rows(
    spark: SparkSession, folder: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return products and order lines outside the IQR fences, with their outlier columns."""
    checks = _run_outlier_checks(
        spark, folder, multiplier=multiplier, carried=["product_id"]
    )
    return union_by_name(check.outlier_rows() for check in checks).select(
        "source_name",
        POSITION_COLUMN,
        "product_id",
        *ORDER_DETAIL.key,
        "outlier_columns"
    )


def quality_rule_results(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    rule_sets: tuple[str, ...] = (),
) -> DataFrame:
    """Evaluate the configured rules on the raw sources, save the results and read them back."""
    mart = open_mart(spark, target)
    staging.save_rule_results(
        mart, new_run_id(), _evaluate_configured_rules(spark, folder, rule_sets)
    )
    return staging.read_rule_results(mart).select(*rules.RuleResult._fields)


def quality_scorecard(
    spark: SparkSession, folder: str, rule_sets: tuple[str, ...] = ()
) -> DataFrame:
    """Count passed rules, warnings and errors per source, and flag any that block a strict load."""
    return rules.build_scorecard(
        rules.results_to_dataframe(
            spark, _evaluate_configured_rules(spark, folder, rule_sets)
        )
    )


def threshold_alerts(
    spark: SparkSession,
    folder: str,
    invalid_ratio: float = kpis.AlertThresholds.invalid_ratio,
    outlier_ratio: float = kpis.AlertThresholds.outlier_ratio,
    total_sales: float = kpis.AlertThresholds.total_sales,
) -> DataFrame:
    """Check each source's invalid and outlier ratios, and total sales, against alert thresholds."""
    _, totals, counts = _compute_kpi_inputs(spark, folder)
    thresholds = kpis.AlertThresholds(invalid_ratio, outlier_ratio, total_sales)
    return kpis.alerts(totals, counts, thresholds)


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, invalid, duplicate and outlier records for the data quality chart."""
    _, totals, counts = _compute_kpi_inputs(spark, folder)
    return kpis.quality_summary(totals, counts)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's catalog, sales and data quality KPIs as a single row."""
    return kpis.dashboard_kpis(*_compute_kpi_inputs(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find products, customers and orders that are referenced by sales rows but do not exist."""
    return integrity.find_orphans(clean_records(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned values that violate the operational tables' not-null and length constraints."""
    return union_source_reports(spark, folder, integrity.constraint_violations)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source, valid, operational and star layer row counts to show where rows are lost."""
    return integrity.count_rows_by_layer(InputFolder(spark, folder).sources())


def unloaded_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid order lines excluded from the fact table, with their first rejection reason."""
    rejected_lines = integrity.with_rejection_reason(
        clean_records(spark, folder)
    ).filter("obstacle IS NOT NULL")
    return rejected_lines.select(
        POSITION_COLUMN, *ORDER_DETAIL.key, "product_id", "line_total", "obstacle"
    )


def order_total_reconciliation(
    spark: SparkSession, folder: str, tolerance: float = 0.01
) -> DataFrame:
    """Find orders whose header subtotal cannot be reconciled with the sum of their lines."""
    return integrity.reconcile_order_totals(*clean_orders(spark, folder), tolerance)


def _evaluate_configured_rules(
    spark: SparkSession, folder: str, rule_sets: tuple[str, ...]
) -> list[rules.RuleResult]:
    configured_rules = rules.load_rules(InputFolder(spark, folder), rule_sets)
    return rules.evaluate_rules(configured_rules, load_delivered_sources(spark, folder))


def _run_outlier_checks(
    spark: SparkSession, folder: str, **options
) -> list[validation.SourceCheck]:
    raw_sources = InputFolder(spark, folder).sources(PRODUCT, ORDER_DETAIL)
    return list(validation.check_sources(raw_sources, **options).values())


def _compute_kpi_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return product prices, order totals and record counts, scanning the order lines only once."""
    raw_sources = InputFolder(spark, folder).sources()
    checks = validation.check_sources(raw_sources, carried=sales.AGGREGATION_FIELDS)
    products, _, headers, details = (check.first_rows for check in checks.values())
    return (
        products,
        sales.compute_order_totals(headers, details),
        validation.count_records(checks),
    )

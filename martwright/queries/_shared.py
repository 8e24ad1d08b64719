"""Shared helpers for loading query inputs and opening the target mart."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.mart import Mart
from martwright.jobs.trail import AUDIT_TRAIL
from martwright.operators.joins import union_by_name
from martwright.plans.cleaning import CleanedSources, clean_and_deduplicate
from martwright.scratch import scratch_path
from martwright.session import map_concurrently
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import LAYOUTS, ORDER_DETAIL, ORDER_HEADER, Layout


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return InputFolder(spark, folder).read(name)


def load_audit_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load a mart's audit trail, falling back to the input folder's ``audit_log`` table."""
    snapshot = Mart(spark, folder).snapshot()
    if AUDIT_TRAIL in snapshot:
        return snapshot.read(AUDIT_TRAIL)
    return table(spark, folder, "audit_log")


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load a mart's run history, falling back to the input folder's ``run_history`` table."""
    mart = Mart(spark, folder)
    return mart.history() if mart.last_run() else table(spark, folder, "run_history")


def load_delivered_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load each source with its delivered columns, without conforming it to its layout."""
    return {
        name: delivery.rows
        for name, delivery in InputFolder(spark, folder).deliveries().items()
    }


def union_source_reports(
    spark: SparkSession,
    folder: str,
    build_report: Callable[[DataFrame, Layout], DataFrame],
    layouts: Iterable[Layout] = LAYOUTS.values(),
) -> DataFrame:
    """Apply ``build_report`` to each raw source and union the results."""
    inputs = InputFolder(spark, folder)
    reports = map_concurrently(
        spark, lambda layout: build_report(inputs.source(layout), layout), layouts
    )
    return union_by_name(reports.values())


def clean_source(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    return clean_and_deduplicate(InputFolder(spark, folder).source(layout), layout)


def clean_sources(
    spark: SparkSession, folder: str, *layouts: Layout
) -> list[DataFrame]:
    inputs = InputFolder(spark, folder)
    return [clean_and_deduplicate(inputs.source(layout), layout) for layout in layouts]


def clean_orders(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Return the cleaned order headers and details."""
    return clean_sources(spark, folder, ORDER_HEADER, ORDER_DETAIL)


def clean_records(spark: SparkSession, folder: str) -> CleanedSources:
    return CleanedSources(*clean_sources(spark, folder, *LAYOUTS.values()))


def open_mart(spark: SparkSession, target: str | None) -> Mart:
    return Mart(spark, target or scratch_path(spark, "mart"))

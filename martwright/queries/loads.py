"""Standalone jobs for each layer of a refresh. Each returns a report on its published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from martwright.functions.numbers import to_double, total
from martwright.jobs import (
    dashboard,
    database,
    operational,
    staging,
    transformation,
    warehouse,
)
from martwright.operators.joins import union_by_name
from martwright.plans.cleaning import CleanedSources
from martwright.queries._shared import clean_records, load_delivered_sources, open_mart
from martwright.scratch import materialize_all
from martwright.session import run_concurrently
from martwright.sources.inputs import InputFolder
from martwright.sources.store import Snapshot, flatten_table_name


def stage_raw_sources(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Atomically publish raw copies of the four sources, then read them back and count rows."""
    with open_mart(spark, target).publishing() as publication:
        delivered = staging.stage_raw(
            publication, InputFolder(spark, folder).deliveries()
        )
    return staging.build_staging_report(publication, delivered)


def validate_sources(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Route source rows to the valid, invalid, duplicates and outliers zones, and return counts."""
    with open_mart(spark, target).publishing() as publication:
        staging.validate(publication, load_delivered_sources(spark, folder))
    return publication.read(staging.VALIDATION_REPORT).drop(
        "missing_columns", "extra_columns"
    )


def transform_sources(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish cleaned products, customers and sales and seven aggregates; return control totals."""
    with open_mart(spark, target).publishing() as publication:
        transformation.transform(publication, clean_records(spark, folder))
    return _compute_control_totals(publication, "clean", "aggregate")


def operational_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite the four normalised tables, and count rows rejected for foreign key violations."""
    records = clean_records(spark, folder)
    with open_mart(spark, target).publishing() as publication:
        operational.load(publication, records)
    return operational.build_load_report(publication, records)


def star_schema_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Atomically publish the three dimensions and the fact table, and report on the stored keys."""
    with open_mart(spark, target).publishing() as publication:
        warehouse.load(publication, clean_records(spark, folder))
    return warehouse.build_key_report(publication)


def dashboard_publish(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the nine chart datasets and the KPI row as Parquet and CSV; return control totals."""
    with open_mart(spark, target).publishing() as publication:
        datasets = dashboard.build_datasets_from_sources(
            InputFolder(spark, folder).sources()
        )
        dashboard.write_datasets(publication, datasets)
    return _compute_control_totals(publication, "dashboard")


def database_publish(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the operational and star tables as files, then export them to the database.

    The database is configured by ``spark.martwright.database.url``. If it is unset or
    unreachable, only the files are published, as reported in ``database_status``.
    """
    with open_mart(spark, target).publishing() as publication:
        records = CleanedSources(
            **materialize_all(clean_records(spark, folder)._asdict())
        )
        run_concurrently(
            spark,
            lambda: operational.load(publication, records),
            lambda: warehouse.load(publication, records),
        )
    status = database.export(publication, database.Database.configured(spark))
    return union_by_name(
        publication.read(table).select(
            lit(flatten_table_name(table)).alias("table_name"),
            count("*").alias("row_count"),
            lit(status).alias("database_status"),
        )
        for table in database.EXPORTED_TABLES
    )


def _compute_control_totals(snapshot: Snapshot, *layers: str) -> DataFrame:
    """Return the row count of each table in ``layers``, plus total sales for sales breakdowns."""

    def compute_totals(table: str) -> DataFrame:
        dataset = table.partition("/")[2]
        df = snapshot.read(table)
        sales_columns = [
            name for name in ("line_total", "total_sales") if name in df.columns
        ]
        total_sales = (
            total(sales_columns[0])
            if sales_columns and dataset != "kpi_summary"
            else lit(None)
        )
        return df.select(
            lit(dataset).alias("dataset"),
            count("*").alias("row_count"),
            to_double(total_sales).alias("total_sales"),
        )

    return union_by_name(
        compute_totals(table)
        for table in snapshot.tables
        if table.partition("/")[0] in layers
    )

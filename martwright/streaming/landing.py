"""Stage lines from source files as they arrive in the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from martwright.jobs import staging
from martwright.session import map_concurrently
from martwright.sources.layouts import LAYOUTS
from martwright.sources.store import Publication, Snapshot, Store
from martwright.streaming.job import StreamJob


def get_landing_table_name(table: str) -> str:
    """Return the name of a table's landing counterpart.

    Landing tables are append-only, so they are separate from the raw tables a refresh replaces.
    """
    return f"landed/{table}"


def build_landing_ingest_job(store: Store, lines: DataFrame) -> StreamJob:
    """Build a job that appends lines to one raw table per source and quarantines rejected ones."""
    return StreamJob("landing_ingest", store, lines, _stage_batch)


def read_landing_counts(snapshot: Snapshot) -> DataFrame:
    """Return counts of files and of staged, rejected and blank lines per drop date and source."""
    sums = (
        F.sum(name).alias(name)
        for name in ("staged_rows", "rejected_lines", "blank_lines")
    )
    file_counts = snapshot.read(get_landing_table_name(staging.FILE_COUNTS))
    return file_counts.groupBy("drop_date", "source_name").agg(
        count_distinct("file_name").alias("file_count"), *sums
    )


def _stage_batch(publication: Publication, batch: DataFrame) -> None:
    tables = staging.build_raw_tables(publication, batch, LAYOUTS, "drop_date")
    map_concurrently(
        publication.spark,
        lambda name: publication.append(get_landing_table_name(name), tables[name]),
        tables,
    )

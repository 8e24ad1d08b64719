"""Pipeline monitoring reports, built from the run history and the text log.

The history is read from the mart in ``folder``, falling back to the folder's ``run_history``
table, which may be a JSON array file.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import runs
from martwright.queries._shared import run_history, table


def run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return success and failure counts, and duration statistics for successful runs."""
    return runs.compute_run_statistics(run_history(spark, folder))


def recent_runs(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the latest ``count`` runs with status, duration, quality score and fact row count."""
    return runs.get_recent_runs(run_history(spark, folder), count)


def failed_run_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed runs by the stage they reached, which shows where restarts must begin."""
    return runs.count_failures_by_stage(run_history(spark, folder))


def source_volume_drops(
    spark: SparkSession,
    folder: str,
    drop_factor: float = 0.5,
    surge_factor: float = 10.0,
) -> DataFrame:
    """Find runs with a sudden spike or drop in source volume, such as from a truncated file."""
    return runs.detect_volume_anomalies(
        run_history(spark, folder), drop_factor, surge_factor
    )


def run_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each run's start, status and duration from the text log, including unfinished runs."""
    return runs.parse_log_runs(table(spark, folder, "run_log"))

"""Readers for run histories and audit logs stored as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from martwright.functions.parsing import utc_timestamp

RUN_HISTORY_SCHEMA = (
    "run_id string, start_time timestamp_ntz, end_time timestamp_ntz, duration_sec double, "
    "mode string, status string, error_message string, product_records bigint, "
    "customer_records bigint, header_records bigint, detail_records bigint, "
    "factsales_rows bigint, dq_passed int, dq_warnings int, dq_errors int, dq_status string, "
    "stages_completed array<string>"
)
AUDIT_LOG_SCHEMA = (
    "entry_no bigint, logged_at timestamp_ntz, action string, entity string, record_id string, "
    "old_value string, new_value string, run_id string, status string"
)
_AUDIT_FILE_SCHEMA = (
    "timestamp string, action string, entity string, record_id string, old_value string, "
    "new_value string, pipeline_run_id string, status string"
)


def read_run_history(
    spark: SparkSession, path: str, schema_ddl: str = RUN_HISTORY_SCHEMA
) -> DataFrame:
    """Read run records from a JSON array file or a folder of single-record JSON files."""
    runs_df = _read_json(spark, path, schema_ddl.replace("timestamp_ntz", "string"))
    return runs_df.withColumns(
        {name: utc_timestamp(name) for name in ("start_time", "end_time")}
    )


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read audit entries from a single JSON array file and number them in file order.

    ``old_value`` and ``new_value`` are nested objects in the file and JSON strings in the result.
    """
    return _read_json(spark, path, _AUDIT_FILE_SCHEMA).select(
        (monotonically_increasing_id() + 1).alias("entry_no"),
        utc_timestamp("timestamp").alias("logged_at"),
        "action",
        "entity",
        "record_id",
        "old_value",
        "new_value",
        col("pipeline_run_id").alias("run_id"),
        "status",
    )


def _read_json(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    return spark.read.json(str(path), schema_ddl, multiLine=True, mode="FAILFAST")

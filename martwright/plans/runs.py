"""Reports on the run history and the text log of past runs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    desc,
    ifnull,
    lit,
    min_by,
    regexp_extract,
    sha2,
    struct,
    substring,
    to_date,
    try_element_at,
    unhex,
    when,
    zeroifnull,
)

from martwright.functions.columns import explode_rows, alias_columns
from martwright.functions.numbers import total
from martwright.functions.parsing import timestamp
from martwright.operators.ordering import SortedRows, get_top_rows

# Maps each source to its record count column in the run history.
RECORD_COUNT_COLUMNS = {
    "product": "product_records",
    "customer": "customer_records",
    "order_header": "header_records",
    "order_detail": "detail_records",
}

# Log patterns for the run start marker, run ID, duration and standard line prefix.
START_MARKER = "PIPELINE START"
_RUN_ID_PATTERN = "Run ID: ([A-Z0-9]*)"
_DURATION_PATTERN = r"Duration: ([0-9]+\.?[0-9]*|\.[0-9]+)s"
_LINE_PREFIX_PATTERN = (
    r"^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] \[([A-Z]+) *\]"
)


def deduplicate_runs(history: DataFrame, *columns: str) -> DataFrame:
    """Return each run's ID, start time and given columns once. Assumes duplicates are identical."""
    return history.select("run_id", "start_time", *columns).distinct()


def compute_run_statistics(history: DataFrame) -> DataFrame:
    """Return one row with run counts by status and duration statistics for successful runs."""
    succeeded = col("status") == "SUCCESS"
    duration = when(succeeded, col("duration_sec"))
    return deduplicate_runs(history, "status", "duration_sec").agg(
        F.count("*").alias("total_runs"),
        count_if(succeeded).alias("successes"),
        count_if(col("status") == "FAILED").alias("failures"),
        avg(duration).alias("avg_duration_sec"),
        F.min(duration).alias("min_duration_sec"),
        F.max(duration).alias("max_duration_sec"),
    )


def get_recent_runs(history: DataFrame, count: int) -> DataFrame:
    """Return the latest runs with their data quality scores and the total run count."""
    rule_counts = ("dq_passed", "dq_warnings", "dq_errors")
    runs = deduplicate_runs(
        history, "status", "duration_sec", "factsales_rows", *rule_counts
    )
    passed, warnings, errors = (zeroifnull(name).cast("bigint") for name in rule_counts)
    return get_top_rows(
        runs, count, "position", [desc("start_time"), desc("run_id")]
    ).select(
        "position",
        "run_id",
        "start_time",
        "status",
        "duration_sec",
        concat_ws("/", passed, passed + warnings + errors).alias("dq_score"),
        "factsales_rows",
        lit(deduplicate_runs(history).count()).cast("bigint").alias("total_runs"),
    )


def count_failures_by_stage(history: DataFrame) -> DataFrame:
    """Summarize failed runs by their last completed stage."""
    last_stage = ifnull(try_element_at("stages_completed", lit(-1)), lit("none"))
    failures = history.filter("status = 'FAILED'").withColumn("last_stage", last_stage)
    runs = deduplicate_runs(failures, "last_stage", "dq_status", "duration_sec")
    return runs.groupBy("last_stage").agg(
        F.count("*").alias("failed_runs"),
        count_if(col("dq_status") == "FAIL").alias("gate_halts"),
        total("duration_sec").alias("lost_seconds"),
        F.max("start_time").alias("latest_start"),
    )


def detect_volume_anomalies(
    history: DataFrame, drop_factor: float, surge_factor: float
) -> DataFrame:
    """Find source row count drops and surges between consecutive successful runs."""
    runs = deduplicate_runs(
        history.filter("status = 'SUCCESS'"), *RECORD_COUNT_COLUMNS.values()
    )
    sources = (
        {
            "source_name": lit(source),
            "record_count": name,
            "previous_count": f"previous.{name}",
        }
        for source, name in RECORD_COUNT_COLUMNS.items()
    )
    current_count = col("record_count")
    previous_count = col("previous_count")
    is_drop = current_count < previous_count * Decimal(str(drop_factor))
    is_surge = current_count >= previous_count * Decimal(str(surge_factor))
    return (
        SortedRows.of(runs, ["start_time", "run_id"])
        .with_previous(previous=struct(*RECORD_COUNT_COLUMNS.values()))
        .rows()
        .select("run_id", "start_time", explode_rows(sources))
        .withColumn("finding", when(is_drop, "DROP").when(is_surge, "SURGE"))
        .filter("previous_count > 0 AND finding IS NOT NULL")
    )


def parse_log_runs(log: DataFrame) -> DataFrame:
    """Parse each run's start, status and duration. Runs interleave, so lines are matched by ID."""
    line, line_no = col("line"), col("line_no")
    is_start = line.contains(START_MARKER)
    is_end = line.contains("Status:") & line.contains("Duration:")
    events = log.filter(is_start | is_end).select(
        *alias_columns(
            run_id=regexp_extract(line, _RUN_ID_PATTERN, 1),
            opening=when(is_start, line_no),
            closing=when(is_end, line_no),
            logged_at=_parse_line_timestamp(),
            succeeded=line.contains("SUCCESS"),
            seconds=regexp_extract(line, _DURATION_PATTERN, 1).try_cast("double"),
        )
    )
    succeeded = min_by("succeeded", "closing")
    status = (
        when(succeeded, "SUCCESS").when(~succeeded, "FAILED").otherwise("UNFINISHED")
    )
    agg_exprs = alias_columns(
        started_at=min_by("logged_at", "opening"),
        status=status,
        duration_sec=min_by("seconds", "closing"),
    )
    return events.filter("run_id != ''").groupBy("run_id").agg(*agg_exprs)


def parse_log_entries(log: DataFrame) -> DataFrame:
    """Parse well-formed log lines into a date, level, run start flag and hash of the text."""
    entries = log.select(
        to_date(_parse_line_timestamp()).alias("log_day"),
        regexp_extract("line", _LINE_PREFIX_PATTERN, 1).alias("level"),
        col("line").contains(START_MARKER).alias("starts_run"),
        unhex(sha2("line", 256)).alias("digest"),
    )
    return entries.filter("level != '' AND log_day IS NOT NULL")


def daily_log_counts(entries: DataFrame) -> DataFrame:
    """Count lines, warnings, errors and run starts per day in ``parse_log_entries`` output."""
    return entries.groupBy("log_day").agg(
        F.count("*").alias("line_count"),
        count_if(col("level") == "WARNING").alias("warning_lines"),
        count_if(col("level") == "ERROR").alias("error_lines"),
        count_if("starts_run").alias("runs_started"),
    )


def _parse_line_timestamp() -> Column:
    return timestamp(substring("line", 2, 19))

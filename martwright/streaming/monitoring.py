"""Daily counts of log lines, warnings, errors and started runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from martwright.plans.runs import daily_log_counts, parse_log_entries
from martwright.scratch import materialize
from martwright.sources.inputs import InputFolder
from martwright.sources.keyed import KeyedTable
from martwright.sources.store import Publication, Store
from martwright.streaming.job import StreamJob, add_to_totals

DAILY_COUNTS = "streamed/log_days"

_SEEN_LINES = "streamed/log_lines"
_DAYS_PER_RANGE = 16

_READ_AT_KEY = "log_read_at"
_CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)


def build_log_monitor_job(store: Store, log_lines: DataFrame) -> StreamJob:
    """Build a job that counts well-formed run log lines, deduplicated by text."""
    return StreamJob("log_monitor", store, parse_log_entries(log_lines), _count_lines)


def count_appended_lines(store: Store, inputs: InputFolder) -> None:
    """Re-read modified log files and count their new lines.

    A file stream reads each file only once, so it misses lines appended later.
    """
    with store.publishing() as publication:
        last_read_at = publication.state.get(_READ_AT_KEY)
        now = publication.started_at.isoformat()
        modified_logs = inputs.log_written_since(
            datetime.fromisoformat(last_read_at or now) - _CLOCK_SKEW_TOLERANCE
        )
        if modified_logs is None:
            return
        if last_read_at:
            _count_lines(publication, materialize(parse_log_entries(modified_logs)))
        publication.state[_READ_AT_KEY] = now


def _count_lines(publication: Publication, batch: DataFrame) -> None:
    """Add previously unseen log lines to the daily counts.

    Duplicates share a date, so deduplication only scans the ranges covering the batch's dates.
    """
    entries = batch.withColumn("day_number", unix_date("log_day"))
    seen_table = KeyedTable(
        publication, _SEEN_LINES, ["day_number", "digest"], entries, _DAYS_PER_RANGE
    )
    new_entries = seen_table.merge(entries, rank=col("digest")).added
    add_to_totals(publication, DAILY_COUNTS, daily_log_counts(new_entries), "log_day")

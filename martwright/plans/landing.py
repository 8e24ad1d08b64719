"""Validation and parsing of file drops, read as one row per line of each file."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from martwright.functions.columns import explode_rows, alias_columns
from martwright.functions.numbers import total
from martwright.operators.joins import union_by_name
from martwright.operators.keys import first_rows
from martwright.plans.cleaning import cast_columns
from martwright.sources import tsv
from martwright.sources.layouts import LAYOUTS, POSITION_COLUMN, Layout

UNREADABLE_KEY = "UNREADABLE_KEY"
TOO_FEW_FIELDS = "TOO_FEW_FIELDS"

FILE_KEY = ["drop_date", "source_name", "file_name"]

_HANDLING_BY_PROBLEM = {
    tsv.MISPLACED_FILE: "rejected",
    tsv.TOO_MANY_FIELDS: "rejected",
    UNREADABLE_KEY: "quarantined",
    TOO_FEW_FIELDS: "padded",
}


def build_file_report(files: DataFrame) -> DataFrame:
    """Return the ``state`` of each stored file, plus a row for each source missing from a drop."""
    drop_dates = files.select("drop_date").dropna().distinct()
    expected = drop_dates.withColumn("source_name", explode(lit([*LAYOUTS])))
    missing = expected.join(files, ["drop_date", "source_name"], "left_anti")
    state = (
        when(isnull("file_name"), "MISSING")
        .when(isnull("drop_date"), "MISPLACED")
        .when(~col("source_name").isin(*LAYOUTS), "UNEXPECTED")
        .when(col("size_bytes") == 0, "EMPTY")
        .otherwise("FOUND")
    )
    status_cols = alias_columns(
        size_bytes=zeroifnull("size_bytes"), state=state, passed=state == "FOUND"
    )
    return union_by_name([files, missing]).select(*FILE_KEY, *status_cols)


def check_drop_health(
    lines: DataFrame, stored_files: DataFrame | None = None
) -> DataFrame:
    """Return size metrics and state per drop and source, and whether the whole drop is ready.

    Zero-byte files have no lines, so they can only be detected from ``stored_files``. Misplaced
    files are grouped under a null ``drop_date``, which is never marked ready.
    """
    size_metrics = {
        "file_count": lit(1),
        "line_count": count("*"),
        "byte_count": F.sum(octet_length("line") + 1),
    }
    files = lines.groupBy(*FILE_KEY).agg(*alias_columns(**size_metrics))
    if stored_files is not None:
        empty_files = stored_files.filter("size_bytes = 0 AND drop_date IS NOT NULL")
        files = union_by_name([files, empty_files.withColumn("file_count", lit(1))])

    def build_source_metrics(source: str) -> dict[str, Column]:
        matches_source = col("source_name") == source
        sums = {name: total(when(matches_source, col(name))) for name in size_metrics}
        return {"source_name": lit(source), **sums}

    state = (
        when(col("file_count") == 0, "MISSING")
        .when(col("byte_count") == col("line_count"), "EMPTY")
        .otherwise("OK")
    )
    all_ok = every(col("state") == "OK").over(Window.partitionBy("drop_date"))
    drop_ready = all_ok & isnotnull("drop_date")
    source_metrics = files.groupBy("drop_date").agg(
        explode_rows(map(build_source_metrics, LAYOUTS))
    )
    return source_metrics.withColumn("state", state).withColumn(
        "drop_ready", drop_ready
    )


def count_outcomes(classified_lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count lines by outcome. The staged count includes padded and keyless rows."""
    is_staged = tsv.has_outcome(tsv.STAGED)
    return classified_lines.groupBy(*group_cols).agg(
        count("*").alias("line_count"),
        count_if(tsv.has_outcome(tsv.BLANK)).alias("blank_lines"),
        count_if(tsv.has_outcome(tsv.REJECTED)).alias("rejected_lines"),
        count_if(is_staged).alias("staged_rows"),
        count_if(is_staged & _has_too_few_fields()).alias("padded_rows"),
        count_if(is_staged & col("keyless")).alias("keyless_rows"),
    )


def find_malformed_lines(classified_lines: DataFrame) -> DataFrame:
    """Return malformed lines, each with its most severe problem and how it is handled."""
    problem = (
        when(tsv.has_outcome(tsv.REJECTED), tsv.rejection_reason())
        .when(col("keyless"), UNREADABLE_KEY)
        .when(_has_too_few_fields(), TOO_FEW_FIELDS)
    )
    handling_exprs = (
        when(col("problem") == name, handling)
        for name, handling in _HANDLING_BY_PROBLEM.items()
    )
    return (
        classified_lines.filter(~tsv.has_outcome(tsv.BLANK))
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .select(
            POSITION_COLUMN,
            "source_name",
            "file_name",
            "field_count",
            "expected_fields",
            "problem",
            coalesce(*handling_exprs).alias("handling"),
            "line",
        )
    )


def find_unmergeable_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that cannot be merged by key, each with its ``reason``."""
    malformed = find_malformed_lines(tsv.classify_lines(lines)).filter(
        col("problem") != TOO_FEW_FIELDS
    )
    unmergeable_dfs = [
        malformed.withColumnRenamed("problem", "reason"),
        tsv.get_unknown_source_lines(lines),
    ]
    return union_by_name(unmergeable_dfs).select(
        "file_name", POSITION_COLUMN, "line", "reason"
    )


def parse_staged_rows(
    classified_lines: DataFrame, layout: Layout, *extra_cols: str
) -> DataFrame:
    """Parse one source's staged lines into typed rows. Blank and unparseable values become null."""
    return cast_columns(
        tsv.parse_raw_rows(classified_lines, layout, *extra_cols),
        layout,
        blank_as_null=True,
    )


def get_latest_rows(
    classified_lines: DataFrame, layout: Layout, fields: Iterable[str]
) -> DataFrame:
    """Return the typed ``fields`` of each valid key, from its first line in its latest drop."""
    rows = parse_staged_rows(classified_lines, layout, "drop_date").select(
        POSITION_COLUMN, *fields, "drop_date"
    )
    return first_rows(rows, layout.key, desc("drop_date"), POSITION_COLUMN)


def _has_too_few_fields() -> Column:
    return col("field_count") < col("expected_fields")

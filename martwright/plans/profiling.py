"""Data profiling for raw sources: null counts, summary statistics, value counts and a preview.

Each profile measures all its fields in one scan of the source.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from martwright.functions.columns import explode_rows, literal_array
from martwright.functions.numbers import to_double, mean
from martwright.operators.ordering import get_top_rows
from martwright.operators.quantiles import exact_quantiles
from martwright.plans.cleaning import field_readers, cast_columns
from martwright.plans.validation import check_schema
from martwright.scratch import materialize
from martwright.sources.layouts import (
    AMOUNT,
    POSITION_COLUMN,
    TIME,
    Layout,
    source_fields,
    source_label,
)

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def build_inventory(
    source_df: DataFrame, file_sizes: Sequence[int], layout: Layout
) -> DataFrame:
    """Return a one-row summary of a source as delivered.

    The state is MISSING if there are no files, or EMPTY if the files contain no rows.
    """
    schema_check = check_schema(source_df, layout)
    row_count = F.count("*")
    return source_df.agg(
        source_label(layout),
        when(row_count > 0, "FOUND")
        .otherwise("EMPTY" if file_sizes else "MISSING")
        .alias("state"),
        lit(len(file_sizes)).cast("bigint").alias("file_count"),
        lit(file_sizes.count(0)).cast("bigint").alias("zero_byte_files"),
        lit(sum(file_sizes)).cast("bigint").alias("size_bytes"),
        row_count.alias("row_count"),
        lit(len(source_fields(source_df))).alias("column_count"),
        lit(schema_check.passed).alias("schema_passed"),
        lit(",".join(schema_check.missing)).alias("missing_columns"),
        lit(",".join(schema_check.extra)).alias("extra_columns"),
    )


def null_profile(raw: DataFrame, layout: Layout) -> DataFrame:
    """Return each field's raw data type, null count and null rate. Blank strings are not null."""
    dtypes = dict(raw.dtypes)
    non_null_counts = posexplode(array(*map(F.count, layout.fields))).alias(
        "position", "non_null_count"
    )
    counts = raw.agg(F.count("*").alias("rows"), non_null_counts)
    null_count = col("rows") - col("non_null_count")
    null_pct = F.round(try_divide(100 * null_count.cast("decimal(20,0)"), "rows"), 1)
    return counts.select(
        source_label(layout),
        _label_at_position(layout.fields).alias("column_name"),
        "position",
        _label_at_position(dtypes[field] for field in layout.fields).alias("data_type"),
        "non_null_count",
        null_count.alias("null_count"),
        to_double(zeroifnull(null_pct)).alias("null_pct"),
    )


def describe_numeric_fields(
    raw: DataFrame, layout: Layout, fields: Sequence[str]
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of parseable values."""
    numeric_df = materialize(cast_columns(raw.select(*fields), layout))
    quartiles_by_field = exact_quantiles(numeric_df, fields, list(_QUARTILES.values()))

    def build_summary_stats(field: str) -> dict[str, Column]:
        value = col(field)
        quartiles = (
            quartiles_by_field[field].values
            if field in quartiles_by_field
            else [None] * len(_QUARTILES)
        )
        return {
            "value_count": F.count(value),
            "mean": to_double(mean(value)),
            "stddev": stddev_samp(value),
            "min_value": to_double(F.min(value)),
            **{
                name: to_double(lit(quartile))
                for name, quartile in zip(_QUARTILES, quartiles)
            },
            "max_value": to_double(F.max(value)),
        }

    return _aggregate_per_field(numeric_df, layout, fields, build_summary_stats)


def time_ranges(raw: DataFrame, layout: Layout) -> DataFrame:
    """Return the count, earliest and latest of the parseable values in each timestamp field."""

    def build_range_stats(field: str) -> dict[str, Column]:
        return {
            "readable_count": F.count(field),
            "earliest": F.min(field),
            "latest": F.max(field),
        }

    return _aggregate_per_field(
        cast_columns(raw, layout), layout, layout.fields_of(TIME), build_range_stats
    )


def unreadable_counts(raw: DataFrame, layout: Layout) -> DataFrame:
    """Count parse failures per amount and timestamp field, and report the first failing line.

    A parse failure is a non-null value that cleaning converts to null.
    """

    def build_failure_stats(field: str) -> dict[str, Column]:
        is_unparseable = isnotnull(field) & field_readers(layout)[field].isNull()
        failed_line_no = when(is_unparseable, col(POSITION_COLUMN))
        return {
            "filled_count": F.count(field),
            "unreadable_count": F.count(failed_line_no),
            "first_line_no": F.min(failed_line_no),
        }

    return _aggregate_per_field(
        raw, layout, layout.fields_of(AMOUNT, TIME), build_failure_stats
    )


def value_counts(df: DataFrame, layout: Layout, fields: Sequence[str]) -> DataFrame:
    """Count occurrences of each value per field, including null. Values are cast to strings."""
    string_df = df.select(*(col(field).cast("string") for field in fields))
    return (
        string_df.unpivot([], list(fields), "column_name", "value")
        .groupBy(source_label(layout), "column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def preview(raw: DataFrame, layout: Layout, count: int) -> DataFrame:
    """Return the first ``count`` rows, reconstructed as tab-separated source lines.

    The cutoff position is computed first, so the scan of the other columns can skip data past it.
    """
    (max_position,) = (
        raw.select(POSITION_COLUMN)
        .orderBy(POSITION_COLUMN)
        .limit(count)
        .agg(F.max(POSITION_COLUMN))
        .first()
    )
    fields = array(*(col(field).cast("string") for field in layout.fields))
    record = array_join(fields, "\t", null_replacement="")
    preview_rows = get_top_rows(
        raw.filter(col(POSITION_COLUMN) <= max_position),
        count,
        "position",
        [POSITION_COLUMN],
    )
    return preview_rows.select(
        source_label(layout), "position", POSITION_COLUMN, record.alias("record")
    )


def _aggregate_per_field(
    df: DataFrame,
    layout: Layout,
    fields: Iterable[str],
    build_stats: Callable[[str], dict[str, Column]],
) -> DataFrame:
    field_stats = (
        {"column_name": lit(field), **build_stats(field)} for field in fields
    )
    return df.agg(source_label(layout), explode_rows(field_stats))


def _label_at_position(labels: Iterable[str]) -> Column:
    return get(literal_array(labels, "string"), "position")

"""Readers for headerless tab-separated exports.

Files are read as plain text rather than as CSV: every tab is a delimiter, quotes are ordinary
characters, and lines with too many fields must be distinguished from lines with too few.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from martwright.functions.columns import any_of, alias_columns
from martwright.functions.parsing import integer
from martwright.functions.text import empty_as_null
from martwright.scratch import materialize
from martwright.session import literal_frame
from martwright.sources.files import Folder
from martwright.sources.layouts import (
    ID,
    INT,
    LAYOUTS,
    POSITION_COLUMN,
    Layout,
    conform_to_layout,
    source_label,
)

BLANK = "blank"
REJECTED = "rejected"
STAGED = "staged"
TOO_MANY_FIELDS = "TOO_MANY_FIELDS"
MISPLACED_FILE = "MISPLACED_FILE"
UNKNOWN_SOURCE = "UNKNOWN_SOURCE"

# Landing files are stored under a date folder, and their names start with the source name.
_DATE_FOLDER_PATTERN = r"(?s)^(?:.*/)?([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_SOURCE_NAME_PATTERN = rf"^({'|'.join(LAYOUTS)}|[^.]*)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no``, ``file_name`` and ``line`` from a UTF-8 file or all files under a folder."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"Source path does not exist: {path}")
    return number_lines(scan_lines(spark.read, path))


def read_export(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read the lines of one source's file or folder and add ``source_name``."""
    return read_lines(spark, path).select("*", source_label(layout))


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Scan ``file_name`` and ``line``. ``line_no`` holds the input split until lines are numbered.

    Lines end in LF or CRLF. A CR anywhere else is part of the field value.
    """
    return reader.text(str(path), lineSep="\n", recursiveFileLookup=True).selectExpr(
        f"struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS {POSITION_COLUMN}",
        "_metadata.file_path AS file_name",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def scan_landing_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Scan files such as ``2025-07-07/product_00.tsv``, parsing date and source from the path.

    A file outside any date folder is misplaced and has a null ``drop_date``.
    """
    lines = scan_lines(reader, path)
    root_pattern = (
        rf"^[^/]*(//[^/]*)?(/[^/]+){{{Folder(lines.sparkSession, path).depth()}}}/"
    )
    encoded_path = replace(
        regexp_replace("file_name", root_pattern, ""), lit("+"), lit("%2B")
    )
    return lines.select(
        POSITION_COLUMN, *_parse_landing_path(url_decode(encoded_path)), "line"
    )


def dropped_files(spark: SparkSession, path: str) -> DataFrame:
    """List the date, source, name and ``size_bytes`` of every landing file, even empty ones."""
    files = literal_frame(
        spark, Folder(spark, path).files(), "path string, size_bytes bigint"
    )
    return files.select(*_parse_landing_path(col("path")), "size_bytes")


def scan_export(reader: DataStreamReader, path: str, layout: Layout) -> DataFrame:
    """Return a stream of one source's raw rows, not yet numbered.

    A line with too many fields becomes a row of nulls, with the original text in the
    ``rejected`` field of its position struct.
    """
    lines = classify_lines(scan_lines(reader, path).select("*", source_label(layout)))
    position = col(POSITION_COLUMN).withField(
        "rejected", when(has_outcome(REJECTED), col("line"))
    )
    staged_columns = {
        name: when(has_outcome(STAGED), col(name)) for name in ("line", "fields")
    }
    non_blank_lines = lines.filter(~has_outcome(BLANK)).withColumns(
        {POSITION_COLUMN: position, **staged_columns}
    )
    return conform_to_layout(
        non_blank_lines.select(POSITION_COLUMN, *_build_raw_columns(layout)), layout
    )


def number_lines(scanned_lines: DataFrame, after: int = 0) -> DataFrame:
    """Number the lines of a text scan or its micro-batch, ordered by file name and position.

    The files are read once and materialized with each line's index within its task. Adding the
    row counts of all earlier input splits gives the line number, without shuffling the lines or
    requiring one task per file.
    """
    split = struct(f"{POSITION_COLUMN}.file", f"{POSITION_COLUMN}.start")
    position_columns = {POSITION_COLUMN: split, "_row": monotonically_increasing_id()}
    lines = materialize(scanned_lines.withColumns(position_columns))
    splits = lines.groupBy(POSITION_COLUMN).agg(
        *alias_columns(lines=count("*"), last_row=F.max("_row"))
    )
    last_line_no = F.sum("lines").over(Window.orderBy(POSITION_COLUMN)) + after
    offsets = splits.select(
        POSITION_COLUMN, (last_line_no - col("last_row")).alias("_shift")
    )
    # Safe to broadcast: one row per input split, no larger than Spark's split list for the scan.
    lines_with_offsets = lines.join(broadcast(offsets), POSITION_COLUMN)
    return lines_with_offsets.withColumn(
        POSITION_COLUMN, col("_row") + col("_shift")
    ).select(scanned_lines.columns)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a non-empty line, stopping at the first match."""
    return not scan_lines(spark.read, path).filter("line != ''").isEmpty()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a known ``source_name`` and assign each an outcome.

    Adds ``fields``, ``field_count``, ``expected_fields``, ``keyless``, ``misplaced`` and
    ``outcome``. Empty lines are blank, those with too many fields or from a misplaced file are
    rejected, and all others are staged.
    """
    structure_columns, validation_columns = _build_classification_columns()
    is_misplaced = isnull("drop_date") if "drop_date" in lines.columns else lit(False)
    known_source_lines = lines.filter(col("source_name").isin(*LAYOUTS))
    return known_source_lines.withColumns(
        {**structure_columns, "misplaced": is_misplaced}
    ).withColumns(validation_columns)


def parse_raw_rows(
    classified_lines: DataFrame, layout: Layout, *extra_columns: str
) -> DataFrame:
    """Parse one source's staged lines into raw rows, followed by ``extra_columns``.

    Empty fields become null, and all integers are read as bigint.
    """
    staged_lines = classified_lines.filter(
        (col("source_name") == layout.name) & has_outcome(STAGED)
    )
    source_file = col("file_name").alias("_source_file")
    return staged_lines.select(
        POSITION_COLUMN, *_build_raw_columns(layout), source_file, *extra_columns
    )


def rejected_lines(classified_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected lines with their file name and rejection reason."""
    return _select_rejected_lines(
        classified_lines.filter(has_outcome(REJECTED)),
        rejection_reason(),
        *extra_columns,
    )


def get_unknown_source_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return non-empty lines from unknown sources, with the same schema as ``rejected_lines``."""
    unknown_source_lines = lines.filter(~col("source_name").isin(*LAYOUTS)).filter(
        "line != ''"
    )
    return _select_rejected_lines(
        unknown_source_lines, lit(UNKNOWN_SOURCE), *extra_columns
    )


def rejection_reason() -> Column:
    return when(col("misplaced"), MISPLACED_FILE).otherwise(TOO_MANY_FIELDS)


def has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome


def _select_rejected_lines(
    lines: DataFrame, reason: Column, *extra_columns: str
) -> DataFrame:
    return lines.select(
        POSITION_COLUMN,
        "source_name",
        "file_name",
        "line",
        reason.alias("reason"),
        *extra_columns,
    )


def _parse_landing_path(relative_path: Column) -> list[Column]:
    drop_date = regexp_extract(relative_path, _DATE_FOLDER_PATTERN, 1).try_cast("date")
    source = regexp_extract(
        substring_index(relative_path, "/", -1), _SOURCE_NAME_PATTERN, 1
    )
    return alias_columns(
        drop_date=drop_date, source_name=source, file_name=relative_path
    )


def _extract_field(layout: Layout, field: str) -> Column:
    """Extract a field from a classified line, or null or empty if the line is too short.

    Key fields come first and are extracted as substrings, so key filters avoid a full split.
    """
    index = list(layout.fields).index(field)
    if field not in layout.key:
        return get("fields", index)
    padded = concat("line", lit("\t" * index))
    return substring_index(substring_index(padded, "\t", index + 1), "\t", -1)


@cache
def _build_raw_columns(layout: Layout) -> list[Column]:
    return [
        (integer if field_type in (ID, INT) else empty_as_null)(
            _extract_field(layout, field)
        ).alias(field)
        for field, field_type in layout.fields.items()
    ]


@cache
def _build_classification_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the line structure columns and the validation columns that depend on them."""
    expected_counts, missing_key_checks = [], []
    for name, layout in LAYOUTS.items():
        matches_source = col("source_name") == name
        expected_counts.append(when(matches_source, len(layout.fields)))
        missing_key_checks += [
            matches_source & integer(_extract_field(layout, key)).isNull()
            for key in layout.key
        ]

    # Count tabs without splitting the line so that filtering on the outcome stays cheap.
    tab_count = octet_length("line") - octet_length(replace("line", lit("\t")))
    structure_columns = {
        "fields": F.split("line", "\t"),
        "field_count": tab_count + 1,
        "expected_fields": coalesce(*expected_counts),
    }
    outcome = (
        when(col("line") == "", BLANK)
        .when(expr("misplaced OR field_count > expected_fields"), REJECTED)
        .otherwise(STAGED)
    )
    return structure_columns, {
        "keyless": any_of(missing_key_checks),
        "outcome": outcome,
    }

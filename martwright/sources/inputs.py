"""Batch and streaming readers for a folder of input tables with declared schemas."""

import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.session import apply_defaults, map_concurrently
from martwright.sources import logs, tsv
from martwright.sources.files import Folder
from martwright.sources.layouts import LAYOUTS, Layout, conform_to_layout

# Streams process a backlog in micro-batches of this size. A restart reprocesses at most one batch.
BATCH_BYTES_SETTING = "spark.martwright.bytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30

_REQUEST_SCHEMA = "request_id bigint, submitted_at timestamp_ntz, action string"

SCHEMAS = {
    **{f"src_{name}": layout.schema for name, layout in LAYOUTS.items()},
    "landing_lines": (
        "line_no bigint, drop_date date, source_name string, file_name string, line string"
    ),
    "product_snapshot": (
        "product_id bigint, name string, product_number string, color string, "
        "standard_cost decimal(18,4), list_price decimal(18,4), modified_date timestamp_ntz"
    ),
    "product_requests": (
        f"{_REQUEST_SCHEMA}, product_id bigint, name string, product_number string, make_flag string, "
        "finished_goods_flag string, color string, safety_stock_level string, "
        "reorder_point string, standard_cost string, list_price string, size string, "
        "weight string, days_to_manufacture string"
    ),
    "customer_requests": (
        f"{_REQUEST_SCHEMA}, customer_id bigint, person_id bigint, store_id bigint, "
        "territory_id bigint, account_number string"
    ),
    "audit_log": logs.AUDIT_LOG_SCHEMA,
    "run_history": logs.RUN_HISTORY_SCHEMA,
    "run_log": "line_no bigint, line string",
    "quality_rules": (
        "rule_id string, rule_set string, source_name string, rule_type string, "
        "column_name string, threshold double, severity string"
    ),
}

# Export file or folder to fall back to when a table is not available as Parquet.
_EXPORT_NAMES = {
    **{f"src_{name}": f"src_{name}.tsv" for name in LAYOUTS},
    "landing_lines": "drops",
    "audit_log": "audit_log.json",
    "run_history": "run_history.json",
    "run_log": "run_log.log",
    "quality_rules": "quality_rules.csv",
}


class SourceDelivery(NamedTuple):
    """A source's rows (with ``_source_file``), size and, for text exports, rejected lines."""

    rows: DataFrame
    size_bytes: int
    rejected_lines: DataFrame | None = None


class InputFolder:
    """Reads input tables named ``<table>.parquet``, each a single file or a folder of files.

    Also supports TSV for sources, a folder of file drops for landing lines, CSV for quality rules,
    JSON arrays for the run history and audit log, and plain text for the run log. ``exports``
    overrides source locations by mapping source names to TSV files or folders.
    """

    def __init__(
        self, spark: SparkSession, path: str, exports: Mapping[str, str] | None = None
    ):
        apply_defaults(spark)
        self.spark = spark
        self._folder = Folder(spark, path)
        self._exports = {
            f"src_{name}": str(path) for name, path in (exports or {}).items()
        }

    def locate(self, table: str) -> str | None:
        """Return the path of a table, or None if it is missing."""
        if table in self._exports:
            path = self._exports[table]
            return path if Folder(self.spark, path).exists() else None
        for name in filter(None, (f"{table}.parquet", _EXPORT_NAMES.get(table))):
            if self._folder.exists(name):
                return f"{self._folder.path}/{name}"
        return None

    def read(self, table: str) -> DataFrame:
        path, schema = self._path(table), SCHEMAS[table]
        if path.endswith(".parquet"):
            return self.spark.read.schema(schema).parquet(path)
        match table:
            case "landing_lines":
                return tsv.number_lines(tsv.scan_landing_files(self.spark.read, path))
            case "run_history":
                return logs.read_run_history(self.spark, path)
            case "audit_log":
                return logs.read_audit_log(self.spark, path)
            case "run_log":
                return tsv.read_lines(self.spark, path).drop("file_name")
            case "quality_rules":
                return self.spark.read.csv(path, schema, header=True, mode="FAILFAST")
        layout = LAYOUTS[table.removeprefix("src_")]
        return conform_to_layout(
            self.delivery(layout).rows.drop("_source_file"), layout
        )

    def source(self, layout: Layout) -> DataFrame:
        """Read the raw rows of one source."""
        return self.read(f"src_{layout.name}")

    def sources(self, *layouts: Layout) -> dict[str, DataFrame]:
        """Read the raw rows of the given sources (all four by default), keyed by source name."""
        return {
            layout.name: self.source(layout) for layout in layouts or LAYOUTS.values()
        }

    def has_rows(self, layout: Layout) -> bool:
        """Check whether a source exists and is non-empty, without a full scan."""
        path = self.locate(f"src_{layout.name}")
        if path is None:
            return False
        if path.endswith(".parquet"):
            return not self.source(layout).isEmpty()
        return tsv.has_content(self.spark, path)

    def delivery(self, layout: Layout) -> SourceDelivery:
        """Read a source with its columns as delivered, for staging and schema checks."""
        path = self._path(f"src_{layout.name}")
        size_bytes = Folder(self.spark, path).size_bytes()
        if path.endswith(".parquet"):
            raw_df = self.spark.read.parquet(path)
            return SourceDelivery(
                raw_df.selectExpr("*", "_metadata.file_path AS _source_file"),
                size_bytes,
            )
        lines_df = tsv.classify_lines(tsv.read_export(self.spark, path, layout))
        return SourceDelivery(
            tsv.parse_raw_rows(lines_df, layout),
            size_bytes,
            tsv.rejected_lines(lines_df),
        )

    def file_sizes(self, layout: Layout) -> list[int]:
        """Return each source file's size in bytes, excluding hidden files such as ``_SUCCESS``."""
        path = self.locate(f"src_{layout.name}")
        files = Folder(self.spark, path).files() if path else ()
        return [size for name, size in files if not re.search(r"(^|/)[._]", name)]

    def dropped_files(self) -> DataFrame | None:
        """List the landing files, or return None if the landing lines are a Parquet table."""
        path = self._path("landing_lines")
        return (
            None if path.endswith(".parquet") else tsv.dropped_files(self.spark, path)
        )

    def log_written_since(self, cutoff: datetime) -> DataFrame | None:
        """Read lines from run log files modified after ``cutoff`` (UTC). Return None for Parquet."""
        path = self._path("run_log")
        modified_after = cutoff.isoformat(timespec="seconds")
        reader = self.spark.read.options(modifiedAfter=modified_after, timeZone="UTC")
        return (
            None
            if path.endswith(".parquet")
            else tsv.scan_lines(reader, path).select("line")
        )

    def deliveries(self, sources: Iterable[str] = LAYOUTS) -> dict[str, SourceDelivery]:
        return map_concurrently(
            self.spark, lambda name: self.delivery(LAYOUTS[name]), sources
        )

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and future files.

        Rows from text files have no line numbers yet; ``StreamJob`` assigns them per micro-batch.
        """
        path = self._path(table)
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.spark.conf.get(
                BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
            ),
            # By default Spark ignores files more than a week older than the latest file.
            maxFileAge="36500d",
        )
        # File streams require a folder or a glob, so use a glob to also support a single file.
        parent, separator, name = path.rstrip("/").rpartition("/")
        pattern = f"{parent}{separator}{{{name}}}"
        if path.endswith(".parquet"):
            return reader.schema(SCHEMAS[table]).parquet(pattern)
        if table == "landing_lines":
            return tsv.scan_landing_files(reader, path)
        if table == "run_log":
            return tsv.scan_lines(reader, pattern).drop("file_name")
        if table.startswith("src_"):
            return tsv.scan_export(reader, pattern, LAYOUTS[table.removeprefix("src_")])
        raise ValueError(f"Cannot stream {path}")

    def _path(self, table: str) -> str:
        path = self.locate(table)
        if path is None:
            location = self._exports.get(table, self._folder.path)
            raise FileNotFoundError(f"No table {table} at {location}")
        return path

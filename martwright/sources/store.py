"""Atomic publication of plain Parquet and CSV tables.

Tables are always written to new folders. They become visible atomically when a small manifest
listing their folders is added to the store. Nothing is overwritten or deleted, so a failed job
leaves the published version unchanged and every earlier version stays readable.
"""

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.functions.columns import alias_columns, quoted
from martwright.functions.dates import timestamp_ntz_literal, utc_now
from martwright.scratch import NO_SUCCESS_MARKER_OPTIONS, scratch_scope
from martwright.session import apply_defaults, map_concurrently, literal_frame
from martwright.sources.files import Folder, Journal

# Use RFC 4180 quoting and disable trimming so that CSV tables hold the same values as Parquet.
_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
_READ_OPTIONS = {"parquet": {}, "csv": {**_CSV, "multiLine": "true", "nullValue": "\0"}}

# The v2 writer delta-encodes IDs. Zstandard level 1 is the fastest and compresses GUIDs best.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

MERGE_AT = 8
_MERGE_MARKER = "m"


class ConcurrentPublicationError(RuntimeError):
    """Another job published one of the same tables while this one was running."""


def new_run_id() -> str:
    return uuid.uuid4().hex[:12].upper()


def flatten_table_name(table: str) -> str:
    """A table's name in SQL and in a database: 'star/fact_sales' becomes 'star_fact_sales'."""
    return table.replace("/", "_")


@dataclass(frozen=True)
class TableFiles:
    """The schema and data folders of one table version. Paths are relative to the table root."""

    columns: dict[str, str]
    folders: list[str]
    format: str = "parquet"
    partition_by: str | None = None

    def folders_of(self, partitions: Collection) -> list[str]:
        partition_names = {f"{self.partition_by}={value}" for value in partitions}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]


@dataclass
class Snapshot:
    """The tables and job state of a store at one version."""

    store: "Store"
    version: int = 0
    run_id: str | None = None
    tables: dict[str, TableFiles] = field(default_factory=dict)
    state: dict = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def paths(self, table: str, partitions: Collection | None = None) -> list[str]:
        """Return the paths of a table's data folders, for readers other than Spark."""
        if table not in self.tables:
            raise KeyError(
                f"No table {table!r} in version {self.version} of {self.store.root}"
            )
        files = self.tables[table]
        folders = files.folders if partitions is None else files.folders_of(partitions)
        relative_paths = (posixpath.normpath(f"{table}/{folder}") for folder in folders)
        return [f"{self.store.root}/{path}" for path in relative_paths]

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partition values."""
        paths = self.paths(table, partitions)
        files = self.tables[table]
        schema = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in files.columns.items()
        )
        if not paths:
            return literal_frame(self.spark, [], schema)
        reader = self.spark.read.format(files.format).schema(schema)
        if not files.partition_by:
            return reader.load(paths, **_READ_OPTIONS[files.format])
        df = reader.load(paths, basePath=f"{self.store.root}/{table}")
        return df.selectExpr(*map(quoted, files.columns))

    def create_views(self) -> None:
        """Register every table as a temporary view so that SQL sees one consistent version."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(flatten_table_name(table))


class Publication(Snapshot):
    """A store transaction. It reads its own writes, which others see only after ``commit``."""

    def __init__(self, base: Snapshot, run_id: str):
        super().__init__(
            base.store, base.version, run_id, dict(base.tables), dict(base.state)
        )
        self.started_at = utc_now()
        self._base = base

    def stamped(self, rows: DataFrame, column: str) -> DataFrame:
        """Add this run's processing timestamp, which is the same across all of its tables."""
        return rows.withColumn(column, timestamp_ntz_literal(self.started_at))

    def create(
        self, table: str, like: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create an empty table with the schema of ``like`` if the table does not exist."""
        self.tables.setdefault(
            table, TableFiles(dict(like.dtypes), [], partition_by=partition_by)
        )

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        format: str = "parquet",
        rows_per_file: int | None = None,
        **metrics: Column,
    ) -> dict:
        """Replace a table and return ``metrics``, observed during the write with no extra scan."""
        observation = Observation()
        observed_df = (
            rows.observe(observation, *alias_columns(**metrics)) if metrics else rows
        )
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        files = TableFiles(dict(rows.dtypes), [], format, partition_by)
        self.tables[table] = replace(
            files, folders=self._save(table, observed_df, files, **options)
        )
        return observation.get if metrics else {}

    def _save(
        self,
        table: str,
        rows: DataFrame,
        like: TableFiles,
        compaction_level: int = 0,
        **options,
    ) -> list[str]:
        """Write rows to a new folder whose name encodes their compaction level."""
        folder = f"write_id={_MERGE_MARKER * compaction_level}w{uuid.uuid4().hex[:16]}"
        path = f"{self.store.root}/{table}/{folder}"
        if like.format == "parquet" and table.startswith(self.store.packed_tables):
            options |= COMPRESSED_PARQUET_OPTIONS
        writer = rows.write.options(
            **NO_SUCCESS_MARKER_OPTIONS, **_WRITE_OPTIONS[like.format], **options
        )
        writer.save(path, like.format, partitionBy=like.partition_by)
        if not like.partition_by:
            return [folder]
        partitions = Folder(self.spark, path).names(f"{like.partition_by}=*")
        return [f"{folder}/{partition}" for partition in partitions]

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several unpartitioned tables concurrently."""
        map_concurrently(
            self.spark, lambda table: self.write(table, tables[table]), tables
        )

    def link(self, table: str, source: str) -> None:
        """Replace a table with a shallow clone of the unpartitioned ``source`` table."""
        files = self.tables[source]
        if files.partition_by:
            raise ValueError(f"Cannot link to the partitioned table {source!r}")
        shared_folders = [
            posixpath.relpath(f"/{source}/{folder}", f"/{table}")
            for folder in files.folders
        ]
        self.tables[table] = replace(files, folders=shared_folders)

    def drop_column(self, table: str, column: str) -> None:
        """Drop a column from a Parquet table's schema without rewriting its files."""
        files = self.tables[table]
        retained_columns = {
            name: data_type
            for name, data_type in files.columns.items()
            if name != column
        }
        self.tables[table] = replace(files, columns=retained_columns)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        replacing: Collection = (),
        **metrics: Column,
    ) -> dict:
        """Append rows, overwriting the partitions in ``replacing``. Other files are retained."""
        existing = self.tables.get(table)
        observed_metrics = self.write(table, rows, partition_by, **metrics)
        if existing:
            added = self.tables[table]
            replaced_folders = set(existing.folders_of(replacing))
            retained_folders = [
                folder for folder in existing.folders if folder not in replaced_folders
            ]
            self.tables[table] = replace(
                added, folders=retained_folders + added.folders
            )
        return observed_metrics

    def compact(self, table: str) -> None:
        """Compact the small files left by repeated appends into a few large files."""
        folders = self.tables[table].folders
        self._merge(table, folders, max(map(_count_merges, folders), default=0) + 1)

    def merge_small_folders(self, table: str) -> None:
        """Compact a partition's folders once at least ``MERGE_AT`` share a compaction level.

        With this tiered compaction, both the folder count and the number of rewrites per row
        grow only logarithmically with the number of appends.
        """
        for level in range(
            max(map(_count_merges, self.tables[table].folders), default=0) + 1
        ):
            by_partition = defaultdict(list)
            for folder in self.tables[table].folders:
                if _count_merges(folder) == level:
                    by_partition[folder.partition("/")[2]].append(folder)
            to_compact = [
                path
                for group in by_partition.values()
                if len(group) >= MERGE_AT
                for path in group
            ]
            if to_compact:
                self._merge(table, to_compact, level + 1)

    def _merge(self, table: str, folders: list[str], compaction_level: int) -> None:
        files = self.tables[table]
        df = Snapshot(self.store, tables={table: replace(files, folders=folders)}).read(
            table
        )
        partition_columns = [files.partition_by] if files.partition_by else []
        compacted_folders = self._save(
            table, df.hint("rebalance", *partition_columns), files, compaction_level
        )
        retained_folders = sorted(set(files.folders) - set(folders))
        self.tables[table] = replace(
            files, folders=retained_folders + compacted_folders
        )

    def written(self) -> dict[str, TableFiles]:
        """Return the tables with uncommitted writes."""
        return _get_changed_entries(self._base.tables, self.tables)

    def include(self, other: "Publication") -> None:
        """Include another publication's uncommitted tables in this one's commit."""
        tables = other.written()
        _check_write_conflicts(tables, other._base.tables, self._base.tables)
        self.tables.update(tables)

    def commit(self) -> None:
        """Publish all writes atomically, on top of any non-conflicting concurrent commits."""
        tables = self.written()
        state = _get_changed_entries(self._base.state, self.state)
        if not tables and not state:
            return
        while True:
            latest = self.store.snapshot()
            _check_write_conflicts(tables, self._base.tables, latest.tables)
            _check_write_conflicts(state, self._base.state, latest.state)
            merged = latest.tables | tables, latest.state | state
            new_snapshot = Snapshot(
                self.store, latest.version + 1, self.run_id, *merged
            )
            if self.store.add_version(new_snapshot):
                break
        self.version = new_snapshot.version
        self._base = Snapshot(
            self.store, tables=dict(self.tables), state=dict(self.state)
        )


def _count_merges(folder: str) -> int:
    return folder.partition("/")[0].count(_MERGE_MARKER)


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {
        name: value for name, value in dict(after).items() if before.get(name) != value
    }


def _check_write_conflicts(pending_writes: dict, before: dict, after: dict) -> None:
    if conflicts := pending_writes.keys() & _get_changed_entries(before, after).keys():
        raise ConcurrentPublicationError(
            f"Published by another run meanwhile: {sorted(conflicts)}"
        )


class Store:
    """A folder of versioned tables on shared storage."""

    # Parquet tables with these name prefixes are written with ``COMPRESSED_PARQUET_OPTIONS``.
    packed_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Journal(spark, f"{self.root}/manifests")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """The newest version, or an earlier one. Version 0 is the empty store."""
        version = self._manifests.newest() if version is None else version
        if version == 0:
            return Snapshot(self)
        manifest = self._manifests.read(version)
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return Snapshot(self, version, manifest["run_id"], tables, manifest["state"])

    def add_version(self, snapshot: Snapshot) -> bool:
        """Write a manifest. Return False if another job already committed that version."""
        tables = {name: asdict(files) for name, files in snapshot.tables.items()}
        manifest = {
            "run_id": snapshot.run_id,
            "tables": tables,
            "state": snapshot.state,
        }
        return self._manifests.add(snapshot.version, manifest)

    def read(self, table: str) -> DataFrame:
        """Read a table's latest version. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(table)

    def begin(self, run_id: str | None = None) -> Publication:
        return Publication(self.snapshot(), run_id or new_run_id())

    @contextmanager
    def publishing(self, run_id: str | None = None) -> Iterator[Publication]:
        """Commit the block's writes if it succeeds, and clean up its scratch data."""
        publication = self.begin(run_id)
        with scratch_scope(self.spark):
            yield publication
        publication.commit()

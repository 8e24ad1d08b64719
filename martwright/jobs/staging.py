"""Staging layer: raw copies of the sources, their validation zones and data quality rule results."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit

from martwright.operators.joins import union_by_name
from martwright.plans.cleaning import CleanedSources, standardise_records
from martwright.plans.landing import count_outcomes
from martwright.plans.rules import RuleResult, results_to_dataframe, summarize
from martwright.plans.validation import (
    DUPLICATES,
    INVALID,
    OUTLIERS,
    VALID,
    ZONES,
    check_schema,
    assign_zones_multi_pass,
)
from martwright.session import map_concurrently, literal_frame
from martwright.sources import tsv
from martwright.sources.inputs import SourceDelivery
from martwright.sources.layouts import (
    LAYOUTS,
    POSITION_COLUMN,
    Layout,
    conform_to_layout,
    source_fields,
)
from martwright.sources.store import Publication, Snapshot, Store

log = logging.getLogger(__name__)

REJECTED_LINES = "raw/rejected_lines"
FILE_COUNTS = "raw/file_counts"
VALIDATION_REPORT = "quality/validation_report"
RULE_RESULTS = "quality/rule_results"

_FEWEST_ROWS_PER_FILE = 25_000
_FEWEST_BYTES_PER_ROW = 20

_REPORT_SCHEMA = (
    "source_name string, schema_passed boolean, missing_columns array<string>, "
    "extra_columns array<string>, total_records bigint, invalid_records bigint, "
    "duplicate_records bigint, valid_records bigint, outlier_records bigint"
)


class SourceReport(NamedTuple):
    """One row of the validation report. Outliers are also counted as valid."""

    source_name: str
    schema_passed: bool
    missing_columns: list[str]
    extra_columns: list[str]
    total_records: int
    invalid_records: int
    duplicate_records: int
    valid_records: int
    outlier_records: int


def raw_table(source: str) -> str:
    return f"raw/{source}"


def zones_table(source: str) -> str:
    """Return the name of the table that holds a source's rows, partitioned by ``zone``."""
    return f"zones/{source}"


def stage_raw(
    publication: Publication, sources: Mapping[str, SourceDelivery]
) -> dict[str, int]:
    """Write a raw copy of each source and return its row count, verified by reading it back.

    A source with fewer partitions than cores is split into more files, so that downstream
    stages can use every core.
    """
    cores = publication.spark.sparkContext.defaultParallelism

    def stage_source(source: str) -> int:
        raw_df = publication.stamped(sources[source].rows, "_ingested_at")
        rows_per_core = sources[source].size_bytes // (_FEWEST_BYTES_PER_ROW * cores)
        options = {
            "rows_per_file": max(rows_per_core, _FEWEST_ROWS_PER_FILE),
            "read": count("*"),
        }
        source_count = publication.write(raw_table(source), raw_df, **options)["read"]
        staged_count = publication.read(raw_table(source)).count()
        if staged_count != source_count:
            raise OSError(
                f"Read {source_count} rows of {source} but found {staged_count} staged"
            )
        return source_count

    rejected_dfs = [
        delivery.rejected_lines
        for delivery in sources.values()
        if delivery.rejected_lines is not None
    ]
    if rejected_dfs:
        publication.write(REJECTED_LINES, union_by_name(rejected_dfs))
    return map_concurrently(publication.spark, stage_source, sources)


def build_staging_report(
    snapshot: Snapshot, source_counts: Mapping[str, int]
) -> DataFrame:
    """Reconcile ``source_counts`` with the published raw tables, per source and in a 'total' row."""

    def build_source_summary(source: str) -> DataFrame:
        staged_df = snapshot.read(raw_table(source))
        return staged_df.select(
            lit(source).alias("source_name"),
            lit(source_counts[source]).alias("source_rows"),
            count("*").alias("staged_rows"),
            lit(len(source_fields(staged_df))).alias("column_count"),
        )

    return (
        union_by_name(map(build_source_summary, source_counts))
        .rollup("source_name")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("staged_rows").alias("staged_rows"),
            F.sum("column_count").cast("int").alias("column_count"),
            every(col("source_rows") == col("staged_rows")).alias("counts_match"),
        )
        .fillna({"source_name": "total"})
    )


def build_raw_tables(
    publication: Publication,
    lines: DataFrame,
    sources: Iterable[str],
    *extra_columns: str,
) -> dict[str, DataFrame]:
    """Return each source's raw rows, the rejected lines and the per-file counts, by table name."""
    lines = publication.stamped(lines, "_ingested_at")
    metadata_columns = (*extra_columns, "_ingested_at")
    classified_df = tsv.classify_lines(lines)
    unknown_df = tsv.get_unknown_source_lines(lines, *metadata_columns)
    return {
        **{
            raw_table(name): tsv.parse_raw_rows(
                classified_df, LAYOUTS[name], *metadata_columns
            )
            for name in sources
        },
        REJECTED_LINES: tsv.rejected_lines(classified_df, *metadata_columns).union(
            unknown_df
        ),
        FILE_COUNTS: count_outcomes(
            classified_df, *extra_columns, "source_name", "file_name"
        ),
    }


def ingest_files(store: Store, exports: Mapping[str, str]) -> DataFrame:
    """Overwrite raw tables from TSV files and return each file's line counts by outcome.

    ``exports`` maps source names to a file or a directory of files. A missing path fails the job
    before anything is published.
    """

    def read_source(source: str) -> DataFrame:
        return tsv.read_export(store.spark, exports[source], LAYOUTS[source])

    with store.publishing() as publication:
        lines = union_by_name(
            map_concurrently(store.spark, read_source, exports).values()
        )
        publication.write_all(build_raw_tables(publication, lines, exports))
    return publication.read(FILE_COUNTS)


def validate(
    publication: Publication, raw_dfs: Mapping[str, DataFrame]
) -> list[SourceReport]:
    """Overwrite each source's four zones in a single write and report the row count per zone.

    Missing or extra columns are reported but do not fail the job. Missing ones are null-filled.
    """

    def validate_source(source: str) -> SourceReport:
        layout = LAYOUTS[source]
        table = zones_table(source)
        schema_check = check_schema(raw_dfs[source], layout)
        if schema_check.missing or schema_check.extra:
            log.warning(
                "%s lacks %s and has extra %s",
                source,
                schema_check.missing,
                schema_check.extra,
            )
        zones_df = assign_zones_multi_pass(
            conform_to_layout(raw_dfs[source], layout), layout
        )
        count_exprs = {zone: count_if(col("zone") == zone) for zone in ZONES}
        zone_counts = publication.write(table, zones_df, "zone", **count_exprs)
        disjoint_counts = [zone_counts[zone] for zone in (INVALID, DUPLICATES, VALID)]
        return SourceReport(
            source,
            *schema_check,
            sum(disjoint_counts),
            *disjoint_counts,
            zone_counts[OUTLIERS],
        )

    reports = list(
        map_concurrently(publication.spark, validate_source, raw_dfs).values()
    )
    publication.write(
        VALIDATION_REPORT, literal_frame(publication.spark, reports, _REPORT_SCHEMA)
    )
    return reports


def valid_records(snapshot: Snapshot) -> CleanedSources:
    """Read and clean the valid zones. They are already deduplicated, so no shuffle is needed."""

    def read_valid_zone(layout: Layout) -> DataFrame:
        valid_df = snapshot.read(zones_table(layout.name), [VALID])
        flag_columns = ["is_outlier"] if layout.outlier_columns else []
        return standardise_records(
            valid_df.selectExpr(POSITION_COLUMN, *layout.fields, *flag_columns), layout
        )

    return CleanedSources(
        *map_concurrently(snapshot.spark, read_valid_zone, LAYOUTS.values()).values()
    )


def save_rule_results(store: Store, run_id: str, results: Sequence[RuleResult]) -> None:
    """Save the results under the run id and their summary in the store's state.

    They are committed separately, so they persist even if a later step fails.
    """
    with store.publishing(run_id) as publication:
        results_df = results_to_dataframe(store.spark, results).withColumn(
            "run_id", lit(run_id)
        )
        timestamped_df = publication.stamped(results_df, "checked_at")
        publication.append(RULE_RESULTS, timestamped_df, "run_id", replacing=[run_id])
        publication.state[RULE_RESULTS] = {"run_id": run_id, **summarize(results)}


def read_rule_results(store: Store, run_id: str | None = None) -> DataFrame:
    """Read a run's rule results, defaulting to the most recently checked run."""
    snapshot = store.snapshot()
    return snapshot.read(
        RULE_RESULTS, [run_id or snapshot.state[RULE_RESULTS]["run_id"]]
    )

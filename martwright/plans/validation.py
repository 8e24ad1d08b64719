"""Schema, key and outlier validation for raw sources, and row-level zone assignment."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from martwright.functions.columns import (
    all_not_null,
    any_of,
    explode_rows,
    alias_columns,
    concat_matching_names,
)
from martwright.functions.numbers import total
from martwright.operators.joins import fits_broadcast, join_dimension, union_by_name
from martwright.operators.quantiles import QuantileMethod, exact_quantiles
from martwright.operators.sieve import bloom_left_join, split_by_bloom_filter
from martwright.plans.cleaning import field_readers, cast_columns
from martwright.plans.outliers import (
    IQR_MULTIPLIER,
    Fence,
    find_fences,
    is_outside_any_fence,
)
from martwright.scratch import materialize
from martwright.session import map_concurrently, literal_frame
from martwright.sources.layouts import (
    LAYOUTS,
    POSITION_COLUMN,
    Layout,
    source_fields,
    source_label,
)

ZONES = VALID, INVALID, DUPLICATES, OUTLIERS = (
    "valid",
    "invalid",
    "duplicates",
    "outliers",
)

_FENCE_MEASURES = ("q1", "q3", "iqr", "lower_bound", "upper_bound")
_FENCE_REPORT_SCHEMA = (
    "source_name string, column_name string, value_count bigint, q1 double, q3 double, "
    "iqr double, lower_bound double, upper_bound double, outlier_count bigint"
)


class SchemaCheck(NamedTuple):
    """Column differences between a source and its layout. Only missing required columns fail."""

    passed: bool
    missing: list[str]
    extra: list[str]


def check_schema(raw: DataFrame, layout: Layout) -> SchemaCheck:
    actual_fields = source_fields(raw)
    missing = [field for field in layout.fields if field not in actual_fields]
    extra = [column for column in actual_fields if column not in layout.fields]
    return SchemaCheck(set(layout.required).isdisjoint(missing), missing, extra)


def summarize_keys(
    raw: DataFrame, layout: Layout, carried: Collection[str] = ()
) -> DataFrame:
    """Return the row count (``copies``) and first position for each key, including null keys.

    Any ``carried`` fields in the layout are cast and taken from each key's first row.
    All record counts can be derived from this single narrow aggregation.
    """
    fields = [
        name for name in layout.fields if name in carried and name not in layout.key
    ]
    typed_df = cast_columns(raw.select(POSITION_COLUMN, *layout.key, *fields), layout)
    return typed_df.groupBy(*layout.key).agg(
        count("*").alias("copies"),
        F.min(POSITION_COLUMN).alias(POSITION_COLUMN),
        *(min_by(name, POSITION_COLUMN).alias(name) for name in fields),
    )


def find_duplicate_keys(key_summary: DataFrame, layout: Layout) -> DataFrame:
    """Return non-null duplicate keys and their ``kept_line_no`` from ``summarize_keys`` output."""
    duplicate_keys = key_summary.filter("copies > 1").filter(all_not_null(layout.key))
    return duplicate_keys.select(
        *layout.key, col(POSITION_COLUMN).alias("kept_line_no")
    )


def with_zone(raw: DataFrame, layout: Layout, duplicate_keys: DataFrame) -> DataFrame:
    """Add each row's ``zone``, ``reason`` and, for duplicate keys, ``kept_line_no``.

    Only ``duplicate_keys`` (from ``find_duplicate_keys``) is joined back, and it should be
    materialized. If it is small enough to broadcast, no wide rows are shuffled. Otherwise only
    rows that pass a Bloom filter on those keys are shuffled.
    """
    if fits_broadcast(duplicate_keys):
        joined = join_dimension(raw, duplicate_keys, layout.key, "left")
    else:
        joined = bloom_left_join(raw, duplicate_keys, *layout.key)
    return _assign_zones(joined.selectExpr(*raw.columns, "kept_line_no"), layout)


def _assign_zones(df: DataFrame, layout: Layout) -> DataFrame:
    has_null_key = ~all_not_null(layout.key)
    is_duplicate = col(POSITION_COLUMN) > col("kept_line_no")
    key_names = ", ".join(layout.key)
    zone = when(has_null_key, INVALID).when(is_duplicate, DUPLICATES).otherwise(VALID)
    reason = when(has_null_key, f"NULL in key column(s): {key_names}").when(
        is_duplicate, f"Duplicate key: {key_names}"
    )
    return df.withColumns({"zone": zone, "reason": reason})


def quarantined(raw: DataFrame, layout: Layout) -> DataFrame:
    """Return the position, key, zone and reason of every quarantined row."""
    keys = raw.select(POSITION_COLUMN, *layout.key)
    duplicate_keys = find_duplicate_keys(summarize_keys(keys, layout), layout)
    zoned_df = _assign_zones(
        join_dimension(keys, duplicate_keys, layout.key, "left"), layout
    )
    return zoned_df.filter(col("zone") != VALID).select(
        source_label(layout),
        POSITION_COLUMN,
        "zone",
        *_generic_key(layout),
        "kept_line_no",
        "reason",
    )


def conflicting_copies(raw: DataFrame, layout: Layout) -> DataFrame:
    """Return duplicate keys with conflicting values, and the fields that differ.

    Exact duplicates are safe to drop, but keeping only the first of these rows loses information.
    A field conflicts if its min and max differ or it is null in only some of the key's rows.
    """
    duplicate_keys = materialize(
        find_duplicate_keys(summarize_keys(raw, layout), layout)
    )
    row_count = count("*")
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, row_count - 1)
        for name in layout.fields
        if name not in layout.key
    }
    agg_exprs = alias_columns(
        kept_line_no=F.min(POSITION_COLUMN),
        copies=row_count,
        differing_fields=concat_matching_names(conflict_conditions),
    )
    return (
        join_dimension(raw, duplicate_keys, layout.key, "left_semi")
        .groupBy(source_label(layout), *_generic_key(layout))
        .agg(*agg_exprs)
        .filter("differing_fields IS NOT NULL")
    )


def _generic_key(layout: Layout) -> list[Column]:
    """Map a source's key to ``key_id`` and ``key_line_id`` (null except for order lines)."""
    key_id, key_line_id = (*layout.key, lit(None).cast("bigint"))[:2]
    return alias_columns(key_id=key_id, key_line_id=key_line_id)


@dataclass(frozen=True)
class SourceCheck:
    """Key and outlier validation results for one raw source, returned by ``check_source``."""

    raw: DataFrame
    layout: Layout
    keys: DataFrame
    fences: list[Fence]

    @property
    def first_rows(self) -> DataFrame:
        """The key, position, outlier columns and carried fields of the valid rows."""
        return self.keys.filter(all_not_null(self.layout.key))

    def counts(self) -> DataFrame:
        """Return one row of record counts. Outliers are also counted as valid."""
        has_key = all_not_null(self.layout.key)
        row_count = col("copies")
        return self.keys.agg(
            source_label(self.layout),
            total(row_count).alias("total_records"),
            total(when(~has_key, row_count)).alias("invalid_records"),
            total(when(has_key, row_count - 1)).alias("duplicate_records"),
            count_if(has_key).alias("valid_records"),
            count_if(has_key & is_outside_any_fence(self.fences)).alias(
                "outlier_records"
            ),
        )

    def outlier_rows(self) -> DataFrame:
        """Return valid rows with outliers, listing the affected columns in ``outlier_columns``."""
        outlier_columns = concat_matching_names(
            {fence.column: fence.outside() for fence in self.fences}
        )
        return self.first_rows.filter(is_outside_any_fence(self.fences)).select(
            source_label(self.layout), "*", outlier_columns.alias("outlier_columns")
        )

    def fence_report(self) -> DataFrame:
        """Return one row per IQR fence with its exact outlier count."""
        if not self.fences:
            return literal_frame(self.raw.sparkSession, [], _FENCE_REPORT_SCHEMA)
        rows = (
            {
                "column_name": lit(fence.column),
                "value_count": count(fence.column),
                **{name: lit(float(getattr(fence, name))) for name in _FENCE_MEASURES},
                "outlier_count": count_if(fence.outside()),
            }
            for fence in self.fences
        )
        return self.first_rows.agg(source_label(self.layout), explode_rows(rows))

    def zones(self) -> DataFrame:
        """Return every raw row with ``zone``, ``reason``, ``kept_line_no`` and ``is_outlier``.

        Outliers stay in the valid zone and appear a second time in the outlier zone.
        """
        duplicate_keys = materialize(find_duplicate_keys(self.keys, self.layout))
        return _with_outliers(
            with_zone(self.raw, self.layout, duplicate_keys), self.layout, self.fences
        )


def assign_zones_multi_pass(raw: DataFrame, layout: Layout) -> DataFrame:
    """Assign zones like ``SourceCheck.zones``, using extra scans so most rows shuffle only keys."""
    duplicate_counts = raw.groupBy(*layout.key).count().filter("count > 1")
    candidates, _ = split_by_bloom_filter(raw, duplicate_counts, *layout.key)
    duplicate_keys = materialize(
        find_duplicate_keys(summarize_keys(candidates, layout), layout)
    )
    zoned_df = with_zone(raw, layout, duplicate_keys)
    fences = []
    if columns := layout.outlier_columns:
        amounts = cast_columns(
            zoned_df.filter(col("zone") == VALID).select(*columns), layout
        )
        materialized_df = materialize(amounts, compression="zstd")
        fences = find_fences(materialized_df, columns, IQR_MULTIPLIER, exact_quantiles)
    return _with_outliers(zoned_df, layout, fences)


def _with_outliers(
    zoned_df: DataFrame, layout: Layout, fences: list[Fence]
) -> DataFrame:
    zone = col("zone")
    readers = field_readers(layout)
    is_out_of_bounds = any_of(fence.outside(readers[fence.column]) for fence in fences)
    target_zones = when(col("is_outlier"), array(zone, lit(OUTLIERS))).otherwise(
        array(zone)
    )
    reason = when(zone == OUTLIERS, "Outside the interquartile fences")
    return (
        zoned_df.withColumn("is_outlier", (zone == VALID) & is_out_of_bounds)
        .withColumn("zone", explode(target_zones))
        .withColumn("reason", coalesce(reason, "reason"))
    )


def check_source(
    raw: DataFrame,
    layout: Layout,
    carried: Collection[str] = (),
    multiplier: float = IQR_MULTIPLIER,
    quantiles: QuantileMethod = exact_quantiles,
) -> SourceCheck:
    """Summarize a source by key and compute IQR fences for any outlier columns.

    A summary that includes non-key fields is read more than once, so it is materialized.
    """
    key_summary = summarize_keys(raw, layout, (*layout.outlier_columns, *carried))
    if set(key_summary.columns).isdisjoint(layout.fields.keys() - layout.key):
        return SourceCheck(raw, layout, key_summary, fences=[])
    key_summary = materialize(key_summary)
    valid_df = key_summary.filter(all_not_null(layout.key))
    fences = find_fences(valid_df, layout.outlier_columns, multiplier, quantiles)
    return SourceCheck(raw, layout, key_summary, fences)


def check_sources(raw: Mapping[str, DataFrame], **options) -> dict[str, SourceCheck]:
    """Run ``check_source`` on all sources concurrently and return the results by source name."""
    spark = next(iter(raw.values())).sparkSession
    return map_concurrently(
        spark, lambda name: check_source(raw[name], LAYOUTS[name], **options), raw
    )


def count_records(checks: Mapping[str, SourceCheck]) -> DataFrame:
    """Return the record counts for every checked source."""
    return union_by_name(check.counts() for check in checks.values())

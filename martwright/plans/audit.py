"""Audit log queries: latest entries, field-level changes and product version history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, isnull, map_zip_with, struct

from martwright.functions.columns import alias_columns
from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.parsing import amount, json_object
from martwright.operators.ordering import SortedRows, get_top_rows

_RECORD_COLUMNS = ("old_value", "new_value")


def get_latest_entries(entries: DataFrame, count: int) -> DataFrame:
    """Return the latest entries, numbered newest first, with the two long JSON columns last."""
    latest_df = get_top_rows(
        entries, count, "position", [desc("logged_at"), desc("entry_no")]
    )
    return latest_df.select(
        *(name for name in latest_df.columns if name not in _RECORD_COLUMNS),
        *_RECORD_COLUMNS
    )


def extract_field_changes(entries: DataFrame) -> DataFrame:
    """Return one row per changed field of each successful edit, skipping malformed JSON."""
    edits = _deduplicate_entries(
        entries.filter("action = 'EDIT' AND status = 'SUCCESS'")
    )
    value_pairs = map_zip_with(
        json_object("old_value"),
        json_object("new_value"),
        lambda field, old, new: struct(*alias_columns(old_text=old, new_text=new)),
    )
    return (
        edits.select("*", explode(value_pairs).alias("field_name", "change"))
        .filter(
            "field_name != 'modified_date' AND NOT (change.old_text <=> change.new_text)"
        )
        .select(
            "entry_no", "field_name", "entity", "record_id", "logged_at", "change.*"
        )
    )


def build_product_versions(entries: DataFrame) -> DataFrame:
    """Build SCD Type 2 product history. Each version is valid until the next edit or deletion."""
    changes = entries.filter(
        "entity = 'Product' AND status = 'SUCCESS' AND record_id IS NOT NULL "
        "AND action IN ('ADD', 'EDIT', 'DELETE')"
    )
    states = (
        _deduplicate_entries(changes)
        .withColumn("state", json_object("new_value"))
        .select(
            "record_id",
            "entry_no",
            col("logged_at").alias("valid_from"),
            (col("action") != "DELETE").alias("is_version"),
            "state.name",
            "state.color",
            amount("state.list_price").alias("list_price"),
        )
    )
    return (
        SortedRows.of(states, ["valid_from", "entry_no"], key="record_id")
        .with_next(valid_to=col("valid_from"))
        .with_earlier_count("earlier_versions", col("is_version"))
        .rows()
        .filter("is_version")
        .select(
            "record_id",
            (col("earlier_versions") + 1).cast("int").alias("version"),
            "entry_no",
            "valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
            "name",
            "color",
            "list_price",
        )
    )


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each record that was valid at ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    has_started = col("valid_from") <= as_of_ts
    has_ended = col("valid_to") <= as_of_ts
    return versions.filter(has_started & (col("is_current") | ~has_ended))


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries that differ only in ``entry_no``, keeping the lowest number."""
    dedup_cols = [column for column in entries.columns if column != "entry_no"]
    return entries.groupBy(dedup_cols).agg(F.min("entry_no").alias("entry_no"))

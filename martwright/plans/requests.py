"""The effect of add, edit and delete requests when all are applied in order of submission.

No request has to wait for the outcome of the one before it. After a valid add a record is there,
and after a permitted delete it is gone, whether or not that request was accepted. So presence,
and then every field, is just the last value set on an earlier row of the same id, which
``SortedRows`` finds in parallel even if most requests are for a single id.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    regexp_replace,
    struct,
    to_json,
    upper,
    when,
    zeroifnull,
)

from martwright.functions.columns import alias_columns
from martwright.functions.dates import time_text
from martwright.functions.parsing import integer
from martwright.functions.text import trimmed_or_null
from martwright.operators.joins import flag_matches, join_dimension, union_by_name
from martwright.operators.keys import first_rows
from martwright.operators.ordering import SortedRows
from martwright.plans.cleaning import cast_columns
from martwright.plans.forms import ADD, DELETE, EDIT, Entity, failed_fields, is_action
from martwright.sources.layouts import ID, INT, POSITION_COLUMN

APPLIED = "APPLIED"

# The export's time text ends at milliseconds, so the exact time of an edit is kept beside it.
EDITED_AT = "edited_at"


class _FieldGroup(NamedTuple):
    """Fields of a record that an applied add or edit sets together, if the condition holds."""

    fields: list[str]
    condition: Column


def was_applied() -> Column:
    return col("outcome") == APPLIED


def replay_requests(
    entity: Entity, records: DataFrame, requests: DataFrame, users: DataFrame
) -> DataFrame:
    """The ``outcome`` of every request, given the raw records and the rows that use them.

    Applied requests carry their ``old_record`` and ``new_record``; ``position`` orders the
    requests of an id.
    """
    is_valid = isnull("failed_fields")
    is_used = col("is_used")
    was_present = col("was_present").eqNullSafe(True)
    creates = is_action(ADD) & is_valid
    removes = is_action(DELETE) & ~is_used
    outcome = (
        when(~is_action(ADD, EDIT, DELETE), "UNKNOWN_ACTION")
        .when(isnull(entity.id), "MISSING_ID")
        .when(is_action(ADD) & was_present, "ALREADY_EXISTS")
        .when(~is_action(ADD) & ~was_present, "NOT_FOUND")
        .when(is_action(DELETE) & is_used, "REFERENCED")
        .when(~is_valid, "INVALID_FORM")
        .otherwise(APPLIED)
    )

    groups = _field_groups(entity)
    sets = [
        when(was_applied() & group.condition, struct(*group.fields)) for group in groups
    ]
    before = {f"before_{n}": values for n, values in enumerate(sets)}
    after = {
        f"after_{n}": coalesce(values, f"before_{n}") for n, values in enumerate(sets)
    }
    group_of = {field: n for n, group in enumerate(groups) for field in group.fields}

    def record(moment: str, absent_on: str) -> Column:
        fields = (
            f"{moment}_{group_of[field]}.{field}" for field in _record_columns(entity)
        )
        return when(was_applied() & ~is_action(absent_on), struct(*fields))

    return (
        _build_timeline(entity, records, requests, users)
        .with_position("position")
        .with_previous(was_present=when(creates, True).when(removes, False))
        .with_columns(outcome=outcome)
        .with_previous(**before)
        .with_columns(**after)
        .rows()
        .filter("request_id IS NOT NULL")
        .select(
            "position",
            "request_id",
            "submitted_at",
            "action",
            entity.id,
            "outcome",
            "failed_fields",
            record("before", absent_on=ADD).alias("old_record"),
            record("after", absent_on=DELETE).alias("new_record"),
        )
    )


def apply_outcomes(
    entity: Entity, records: DataFrame, outcomes: DataFrame, last_line: int
) -> DataFrame:
    """The raw records after the applied requests. Added ones are placed after ``last_line``."""
    latest = (
        outcomes.filter(was_applied())
        .groupBy(entity.id)
        .agg(
            F.max("position").alias("position"),
            max_by("new_record", "position").alias("state"),
        )
    )
    present = (
        latest.filter("state IS NOT NULL")
        .select("position", "state.*")
        .withColumn(
            POSITION_COLUMN, coalesce(POSITION_COLUMN, col("position") + last_line)
        )
        .drop("position")
    )
    untouched = join_dimension(
        records, latest.select(entity.id), entity.id, "left_anti"
    )
    return union_by_name([present, untouched])


def format_for_display(entity: Entity, records: DataFrame) -> DataFrame:
    """Edited records typed as a form shows them: blank text is null and case is kept."""
    shown = cast_columns(records, entity.layout, blank_as_null=True)
    if EDITED_AT not in records.columns:
        return shown
    return shown.withColumn("modified_date", coalesce(EDITED_AT, "modified_date")).drop(
        EDITED_AT
    )


def with_applied_count(
    entity: Entity, records: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """The records with the number of their id's ``applied_requests``."""
    counts = outcomes.filter(was_applied()).groupBy(entity.id).count()
    counted = records.join(counts, entity.id, "left")
    return counted.withColumn("applied_requests", zeroifnull("count")).drop("count")


def build_audit_entries(entity: Entity, outcomes: DataFrame) -> DataFrame:
    """One entry per applied request, with both records as JSON objects of strings."""
    as_text = (
        "struct<"
        + ", ".join(f"{field}: string" for field in entity.layout.fields)
        + ">"
    )

    def as_json(record: str) -> Column:
        fields = col(record).dropFields(POSITION_COLUMN, EDITED_AT)
        return to_json(fields.cast(as_text), {"ignoreNullFields": "false"})

    return outcomes.filter(was_applied()).select(
        "position",
        col("submitted_at").alias("logged_at"),
        "action",
        lit(entity.name).alias("entity"),
        col(entity.id).cast("string").alias("record_id"),
        as_json("old_record").alias("old_value"),
        as_json("new_record").alias("new_value"),
    )


def _record_columns(entity: Entity) -> list[str]:
    return [POSITION_COLUMN, *entity.layout.fields, EDITED_AT]


def _field_groups(entity: Entity) -> list[_FieldGroup]:
    """An add sets every field. An edit sets those of the form, but optional ones only if sent."""
    always = [*entity.form_fields, "modified_date", EDITED_AT]
    editable = {*always, *entity.optional_fields}
    fixed = [field for field in _record_columns(entity) if field not in editable]
    adds = is_action(ADD)
    optional = (
        _FieldGroup([one], adds | col(f"sent_{one}")) for one in entity.optional_fields
    )
    return [_FieldGroup(always, lit(True)), _FieldGroup(fixed, adds), *optional]


def _form_values(entity: Entity) -> dict[str, Column]:
    """What a request writes into a record, in the layout of the raw export."""
    readers = {ID: col, INT: integer}
    values = {
        field: readers.get(entity.layout.fields[field], trimmed_or_null)(field)
        for field in (*entity.form_fields, *entity.optional_fields)
    }
    # Derived from the request, so that a retried task hands out the same one again.
    digest = upper(md5(concat_ws("/", lit(entity.name), "request_id", "submitted_at")))
    return values | {
        "rowguid": regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        "modified_date": time_text("submitted_at"),
        EDITED_AT: col("submitted_at"),
    }


def _build_timeline(
    entity: Entity, records: DataFrame, requests: DataFrame, users: DataFrame
) -> SortedRows:
    """The requests of each id in order. A stored record leads them, as an add without a time."""
    faults = when(is_action(ADD, EDIT), failed_fields(entity.rules()))
    sent = {f"sent_{field}": isnotnull(field) for field in entity.optional_fields}
    checked = requests.withColumn("failed_fields", faults).distinct()
    steps = checked.select(
        entity.id,
        "request_id",
        "submitted_at",
        "action",
        "failed_fields",
        *alias_columns(**sent, **_form_values(entity)),
    )
    steps = flag_matches(steps, users, entity.id, "is_used")

    requested = join_dimension(
        records, requests.select(entity.id).distinct(), entity.id, "left_semi"
    )
    stored = first_rows(requested, [entity.id], POSITION_COLUMN).withColumn(
        "action", lit(ADD)
    )
    return SortedRows.of(
        union_by_name([steps, stored]), ["submitted_at", "request_id"], key=entity.id
    )

"""Persist product and customer edit requests and replay them over the current export.

No outcome is final. A late-arriving request can change the outcome of every later request for the
same id, and so can a new export: a delete no longer applies once orders reference the id. The
submitted forms are therefore retained permanently, and each batch and refresh recomputes the
outcomes and edited records from the full history. The audit trail is append-only, with one entry
per request, written when it is first applied.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martwright.jobs import trail
from martwright.operators.joins import join_dimension, union_by_name
from martwright.operators.keys import first_rows
from martwright.plans import requests
from martwright.plans.forms import Entity
from martwright.session import run_concurrently
from martwright.sources.layouts import POSITION_COLUMN
from martwright.sources.store import Publication, Snapshot, Store

# Table prefixes for active edits and for those staged by the latest refresh (promoted on success).
MAINTAINED, PROPOSED = "maintained", "proposed"


def forms_table(entity: Entity) -> str:
    """Return the name of the table of all ingested requests, deduplicated but unmodified."""
    return f"{MAINTAINED}/{entity.layout.name}_forms"


def records_table(entity: Entity, area: str = MAINTAINED) -> str:
    """Return the name of the table of edited records, which keeps the raw source schema."""
    return f"{area}/{entity.layout.name}"


def outcomes_table(entity: Entity, area: str = MAINTAINED) -> str:
    """Return the name of the table of current request outcomes and rejection reasons."""
    return f"{area}/{entity.requests_table}"


def seed_records(store: Store, raw: Mapping[Entity, DataFrame]) -> None:
    """Publish the unedited sources as the baseline version, skipping tables that already exist."""
    tables = {records_table(entity): df for entity, df in raw.items()}
    with store.publishing() as publication:
        publication.write_all(
            {name: tables[name] for name in tables if name not in publication}
        )


def apply_requests(
    store: Store, entity: Entity, submitted: DataFrame, raw: DataFrame, users: DataFrame
) -> Publication:
    """Atomically publish the edited records, request outcomes and audit entries.

    ``users`` holds the raw order rows; ids that they reference cannot be deleted.
    """
    with store.publishing() as publication:
        forms = _get_all_requests(publication, entity, submitted)
        run_concurrently(
            store.spark,
            partial(_replay_requests, publication, entity, forms, raw, users),
            partial(_append_new_requests, publication, entity, submitted),
        )
        audit_edits(publication, entity, publication.read(outcomes_table(entity)))
    return publication


def stage_edits(
    publication: Publication,
    entity: Entity,
    submitted: DataFrame | None,
    raw: DataFrame,
    users: DataFrame,
) -> int:
    """Stage an export with the stored and ``submitted`` requests applied; return its row count."""
    forms = _get_all_requests(publication, entity, submitted)
    return _replay_requests(publication, entity, forms, raw, users, PROPOSED)


def promote_edits(
    publication: Publication, entity: Entity, submitted: DataFrame | None
) -> None:
    """Promote the staged edits from the proposed tables to the maintained tables."""
    for get_table_name in (records_table, outcomes_table):
        publication.link(get_table_name(entity), get_table_name(entity, PROPOSED))
    if submitted is not None:
        _append_new_requests(publication, entity, submitted)
    audit_edits(publication, entity, publication.read(outcomes_table(entity)))


def audit_edits(
    publication: Publication,
    entity: Entity,
    outcomes_df: DataFrame,
    status: str = trail.SUCCESS,
) -> None:
    """Append applied requests to the audit trail, skipping those already logged as successful."""
    audited_table = f"{MAINTAINED}/{entity.layout.name}_audited"
    applied_df = outcomes_df.filter(requests.was_applied())
    if audited_table in publication:
        applied_df = applied_df.join(
            publication.read(audited_table), "request_id", "left_anti"
        )
    trail.append_entries(
        publication, requests.build_audit_entries(entity, applied_df), status
    )
    if status == trail.SUCCESS:
        publication.append(audited_table, applied_df.select("request_id"))


def get_current_records(snapshot: Snapshot, entity: Entity) -> DataFrame:
    """Return one typed row per id, with the number of requests applied to it."""
    formatted_df = requests.format_for_display(
        entity, snapshot.read(records_table(entity))
    )
    records_df = first_rows(formatted_df, [entity.id], POSITION_COLUMN)
    return requests.with_applied_count(
        entity, records_df, snapshot.read(outcomes_table(entity))
    )


def _filter_new_requests(
    snapshot: Snapshot, entity: Entity, submitted: DataFrame
) -> DataFrame:
    if forms_table(entity) not in snapshot:
        return submitted
    return join_dimension(
        submitted, snapshot.read(forms_table(entity)), "request_id", "left_anti"
    )


def _get_all_requests(
    snapshot: Snapshot, entity: Entity, submitted: DataFrame | None
) -> DataFrame:
    stored_dfs = (
        [snapshot.read(forms_table(entity))] if forms_table(entity) in snapshot else []
    )
    return union_by_name(
        stored_dfs
        if submitted is None
        else [*stored_dfs, _filter_new_requests(snapshot, entity, submitted)]
    )


def _append_new_requests(
    publication: Publication, entity: Entity, submitted: DataFrame
) -> None:
    publication.append(
        forms_table(entity),
        _filter_new_requests(publication, entity, submitted).distinct(),
    )


def _replay_requests(
    publication: Publication,
    entity: Entity,
    forms: DataFrame,
    raw: DataFrame,
    users: DataFrame,
    area: str = MAINTAINED,
) -> int:
    outcomes_name = outcomes_table(entity, area)
    publication.write(
        outcomes_name, requests.replay_requests(entity, raw, forms, users)
    )
    max_position = raw.agg(F.max(POSITION_COLUMN)).first()[0] or 0
    edited_df = requests.apply_outcomes(
        entity, raw, publication.read(outcomes_name), max_position
    )
    return publication.write(
        records_table(entity, area), edited_df, records=count("*")
    )["records"]

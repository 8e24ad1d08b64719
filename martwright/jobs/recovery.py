"""Rerun a refresh to resume it, apply edits, replay raw copies or check idempotency."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, lit

from martwright.jobs import edits, staging, trail, warehouse
from martwright.jobs.mart import RUNNING, Mart, Run
from martwright.jobs.refresh import (
    DATA_QUALITY,
    EDITS,
    RAW_STAGING,
    STAGING_ONLY,
    Gate,
    Refresh,
)
from martwright.operators.changes import compare_tables
from martwright.operators.joins import union_by_name
from martwright.plans.forms import ENTITIES
from martwright.plans.runs import RECORD_COUNT_COLUMNS
from martwright.session import map_concurrently
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import LAYOUTS
from martwright.sources.store import Publication, Snapshot

RERUN_CHECK = "quality/rerun_check"

_COMPARED_TABLES = {
    **{f"raw_{source}": staging.raw_table(source) for source in LAYOUTS},
    "dim_product": warehouse.DIM_PRODUCT,
    "dim_customer": warehouse.DIM_CUSTOMER,
    "fact_sales": warehouse.FACT_SALES,
}


def resume(refresh: Refresh) -> Run:
    """Resume the mart's last run if it was interrupted; otherwise start a new one.

    A run that failed the quality gate is not resumed: its sources must be corrected and reread.
    An attempt that was killed before recording its outcome is added to the history as FAILED.
    """
    last_run = refresh.mart.last_run()
    if last_run is None or last_run.succeeded:
        return refresh.execute()
    if last_run.status == RUNNING:
        failure_details = {
            "failed_stage": last_run.stage,
            "error_message": "Ended without reporting",
        }
        refresh.mart.add_to_history(
            replace(last_run, status=trail.FAILED, **failure_details)
        )
    if last_run.failed_stage == DATA_QUALITY or last_run.mode != refresh.run.mode:
        return refresh.execute()
    if last_run.figures.get("dq_errors") and DATA_QUALITY in last_run.stages_completed:
        # A non-strict gate allowed errors, so re-evaluate with this attempt's gate.
        last_run.stages_completed.remove(DATA_QUALITY)
    return replace(refresh, run=last_run).execute()


def edit_and_refresh(mart: Mart, inputs: InputFolder, gate: Gate | None) -> Run:
    """Apply product and customer edit requests, and refresh the mart from the edited export.

    The edits are published in the same commit as the mart. If the refresh fails, the previous
    sources therefore remain in effect, the requests stay open, and the audit trail shows the
    edits as FAILED.
    """
    edits.seed_records(
        mart, {entity: inputs.source(entity.layout) for entity in ENTITIES}
    )
    run = Run(mode="EDIT_REFRESH")
    requests = {entity: inputs.read(entity.requests_table) for entity in ENTITIES}
    try:
        return Refresh(mart, inputs, gate, requests=requests, run=run).execute()
    finally:
        if not run.succeeded and EDITS in run.stages_completed:
            run_snapshot = Snapshot(mart, tables=run.tables)
            with mart.publishing(run.run_id) as publication:
                for entity in ENTITIES:
                    outcomes = run_snapshot.read(
                        edits.outcomes_table(entity, edits.PROPOSED)
                    )
                    edits.audit_edits(publication, entity, outcomes, trail.FAILED)


def stage_only(mart: Mart, inputs: InputFolder) -> Run:
    """Stage raw copies of the current sources under a run id that can be replayed."""
    return Refresh(mart, inputs, run=Run(mode=STAGING_ONLY)).execute()


def replay(mart: Mart, run_id: str, gate: Gate | None = None) -> Run:
    """Rebuild and publish the mart, as a new run, from the raw copies of an earlier one."""
    original_run = mart.run(run_id)
    if RAW_STAGING not in original_run.stages_completed:
        raise LookupError(f"Run {run_id} stopped before it had staged its sources")
    run = Run(
        mode="REPLAY",
        replay_of=run_id,
        stages_completed=[RAW_STAGING],
        figures={
            name: original_run.figures[name] for name in RECORD_COUNT_COLUMNS.values()
        },
        tables={
            table: original_run.tables[table]
            for table in map(staging.raw_table, LAYOUTS)
        },
    )

    def audit_replay(publication: Publication) -> None:
        trail.record_action(publication, "REPLAY_BACKFILL", replay_of=run_id)

    # The health check reads the live sources, which a replay must not access.
    replay_gate = replace(gate, check_health=False) if gate else None
    return Refresh(
        mart, inputs=None, gate=replay_gate, before_commit=audit_replay, run=run
    ).execute()


def compare_versions(first: Snapshot, second: Snapshot) -> DataFrame:
    """Compare the raw and star schema tables of two snapshots, including surrogate keys."""

    def compare_dataset(dataset: str) -> DataFrame:
        table = _COMPARED_TABLES[dataset]
        versions = (
            snapshot.read(table).drop("_ingested_at") for snapshot in (first, second)
        )
        return compare_tables(*versions).select(
            lit(dataset).alias("dataset"),
            col("first_rows").alias("first_run_rows"),
            col("second_rows").alias("second_run_rows"),
            "differing_rows",
            (col("differing_rows") == 0).alias("matches"),
        )

    return union_by_name(
        map_concurrently(first.spark, compare_dataset, _COMPARED_TABLES).values()
    )


def check_rerun(mart: Mart, inputs: InputFolder) -> DataFrame:
    """Refresh twice, compare the outputs and record the idempotency result in the audit trail."""
    first_run = Refresh(mart, inputs).execute()
    first_snapshot = mart.snapshot()
    second_run = Refresh(mart, inputs).execute()
    with mart.publishing(second_run.run_id) as publication:
        report = compare_versions(first_snapshot, mart.snapshot())
        is_idempotent = publication.write(RERUN_CHECK, report, same=every("matches"))[
            "same"
        ]
        status = trail.SUCCESS if is_idempotent else trail.FAILED
        trail.record_action(
            publication, "IDEMPOTENCY_TEST", status, compared_with=first_run.run_id
        )
    return publication.read(RERUN_CHECK)

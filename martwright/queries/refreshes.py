"""Full mart refreshes, with quality gate, restart, replay, idempotency and rollback variants."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from martwright.functions.dates import month_label
from martwright.functions.numbers import to_double, total
from martwright.jobs import edits, recovery, trail, warehouse
from martwright.jobs.mart import Mart, Run
from martwright.jobs.refresh import EDITS, Gate, Refresh
from martwright.operators.joins import cross_join_aggregates, union_by_name
from martwright.plans.forms import ENTITIES, Entity
from martwright.plans.requests import was_applied
from martwright.plans.rules import load_rules
from martwright.plans.runs import RECORD_COUNT_COLUMNS
from martwright.queries._shared import open_mart
from martwright.scratch import scratch_path
from martwright.session import map_concurrently, literal_frame
from martwright.sources.inputs import InputFolder
from martwright.sources.store import Snapshot


class _SimulatedFailure(Exception):
    """Failure injected to test restarting a refresh."""


def full_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild the whole mart, from raw staging to dashboard datasets, and return a run summary.

    ``counts_match`` is false if some order lines are missing from the fact table. This is a
    warning and does not fail the run.
    """
    mart = open_mart(spark, target)
    run = Refresh(mart, InputFolder(spark, folder)).execute()
    return _get_run_record(mart, run).select(
        *RECORD_COUNT_COLUMNS.values(),
        "valid_records",
        "invalid_records",
        "duplicate_records",
        "outlier_records",
        col("factsales_rows").alias("fact_rows"),
        "total_sales",
        "counts_match",
        "status",
    )


def guarded_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    skip_health_checks: bool = False,
    soft_gate: bool = False,
) -> DataFrame:
    """Rebuild the mart only if the sources pass the health check and the default quality rules.

    A halted run publishes no mart tables and reports the stage that failed.
    """
    mart = open_mart(spark, target)
    inputs = InputFolder(spark, folder)
    checks = load_rules(inputs, ["default"])
    gate = Gate(checks, check_health=not skip_health_checks, strict=not soft_gate)
    run = Refresh(mart, inputs, gate).execute()
    return _get_run_record(mart, run).select(
        "status",
        "failed_stage",
        *_gate_outcome_columns(),
        zeroifnull("factsales_rows").alias("fact_rows"),
        zeroifnull("total_sales").alias("total_sales"),
    )


def quality_gate_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh with all configured rules in strict and soft mode, and report published row counts.

    Each mode uses a temporary mart seeded with the product snapshot and an empty fact table.
    """
    inputs = InputFolder(spark, folder)
    base_path = scratch_path(spark, "gates")
    checks = load_rules(inputs)

    def run_gate_mode(mode: str) -> DataFrame:
        mart = Mart(spark, f"{base_path}/{mode}", history=f"{base_path}/run_history")
        with mart.publishing() as publication:
            publication.write(warehouse.DIM_PRODUCT, inputs.read("product_snapshot"))
            publication.create(
                warehouse.FACT_SALES, literal_frame(spark, [], "fact_id bigint")
            )
        gate = Gate(checks, check_health=False, strict=mode == "strict")
        run = Refresh(mart, inputs, gate).execute()
        snapshot = mart.snapshot()
        return cross_join_aggregates(
            _get_run_record(mart, run).select(
                lit(mode).alias("mode"), "status", *_gate_outcome_columns()
            ),
            snapshot.read(warehouse.DIM_PRODUCT).agg(
                count("*").alias("published_products")
            ),
            snapshot.read(warehouse.FACT_SALES).agg(
                count("*").alias("published_facts")
            ),
        )

    return union_by_name(
        map_concurrently(spark, run_gate_mode, ("strict", "soft")).values()
    )


def refresh_restart(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    stop_before: str = "facts",
) -> DataFrame:
    """Simulate a failure before a stage, resume the refresh, and return fact totals by year."""
    mart = open_mart(spark, target)
    inputs = InputFolder(spark, folder)

    def inject_failure(stage: str) -> None:
        if stage == stop_before:
            raise _SimulatedFailure(f"stopped before {stage}")

    with suppress(_SimulatedFailure):
        Refresh(mart, inputs, on_stage=inject_failure).execute()
    recovery.resume(Refresh(mart, inputs))
    order_count = count_distinct("sales_order_id").alias("order_count")
    return _compute_fact_totals(mart, col("order_year"), order_count)


def replay_from_raw(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the mart from a run's staged raw data, and return fact totals by month.

    If ``run_id`` is omitted, stage the folder's sources in a new run and replay that run.
    """
    mart = open_mart(spark, target)
    recovery.replay(
        mart, run_id or recovery.stage_only(mart, InputFolder(spark, folder)).run_id
    )
    customer_count = count_distinct("customer_key").alias("customer_count")
    return _compute_fact_totals(
        mart, month_label("order_day").alias("year_month"), customer_count
    )


def rerun_idempotency_check(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the same mart twice and count the rows that differ between the two runs."""
    return recovery.check_rerun(open_mart(spark, target), InputFolder(spark, folder))


def edit_refresh_rollback(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply product and customer edits, refresh with the quality gate, and roll back on failure.

    Returns one row per entity, with its source row count after the edits and its current row count.
    """
    mart = open_mart(spark, target)
    inputs = InputFolder(spark, folder)
    run = recovery.edit_and_refresh(mart, inputs, Gate(load_rules(inputs, ["default"])))
    run_summary_df = _get_run_record(mart, run).select(
        col("status").alias("run_status"),
        "failed_stage",
        (col("status") != trail.SUCCESS).alias("rolled_back"),
        zeroifnull("factsales_rows").alias("fact_rows"),
    )

    def summarize_edits(entity: Entity) -> DataFrame:
        outcomes_df = literal_frame(spark, [], "outcome string")
        if EDITS in run.stages_completed:
            proposed_table = edits.outcomes_table(entity, edits.PROPOSED)
            outcomes_df = Snapshot(mart, tables=run.tables).read(proposed_table)
        edited_row_count = run.figures.get(RECORD_COUNT_COLUMNS[entity.layout.name], 0)
        return cross_join_aggregates(
            run_summary_df.select(lit(entity.name).alias("entity"), "*"),
            outcomes_df.agg(
                count_if(was_applied()).alias("accepted_requests"),
                count_if(~was_applied()).alias("rejected_requests"),
                lit(edited_row_count).cast("bigint").alias("edited_rows"),
            ),
            mart.read(edits.records_table(entity)).agg(
                count("*").alias("rows_in_force")
            ),
        )

    return union_by_name(map(summarize_edits, ENTITIES))


def _get_run_record(mart: Mart, run: Run) -> DataFrame:
    return mart.history().filter(col("run_id") == run.run_id)


def _gate_outcome_columns() -> list[Column]:
    count_columns = ("dq_passed", "dq_warnings", "dq_errors")
    return [
        col("dq_status"),
        *(zeroifnull(name).cast("bigint").alias(name) for name in count_columns),
    ]


def _compute_fact_totals(
    mart: Mart, period: Column, distinct_count: Column
) -> DataFrame:
    facts_df = warehouse.read_published_facts(mart.snapshot())
    return facts_df.groupBy(period).agg(
        count("*").alias("fact_rows"),
        distinct_count,
        total("order_qty").alias("total_qty"),
        to_double(total("line_total")).alias("total_sales"),
    )

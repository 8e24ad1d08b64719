"""Full refresh of the mart from the four source exports.

Raw copies and zones are published as soon as they are complete, so that a failed run can be
inspected. Everything after the quality gate is published in a single final commit. Run state is
checkpointed at every stage, and a restart skips completed stages.
Previously accepted manual edits are applied to every export before validation.
"""

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, concat_ws, when

from martwright.functions.columns import quoted
from martwright.jobs import (
    dashboard,
    edits,
    operational,
    staging,
    transformation,
    warehouse,
)
from martwright.jobs.mart import Mart, Run
from martwright.operators.joins import union_by_name
from martwright.plans import kpis, rules
from martwright.plans.cleaning import CleanedSources
from martwright.plans.forms import ENTITIES, Entity
from martwright.plans.runs import RECORD_COUNT_COLUMNS, START_MARKER
from martwright.scratch import scratch_scope
from martwright.session import map_concurrently, run_concurrently
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import LAYOUTS, LINEAGE_COLUMNS, conform_to_layout
from martwright.sources.store import Publication

log = logging.getLogger(__name__)

ALERTS = "quality/alerts"
RAW_STAGING = "raw_staging"
EDITS = "edits"
DATA_QUALITY = "data_quality"

# Run mode that only stages raw copies for later replay.
STAGING_ONLY = "STAGING_ONLY"

# ``plans.runs`` parses these two messages to reconstruct a run from a text log.
_RUN_START_MESSAGE = f"{START_MARKER}  |  Run ID: %s"
_RUN_END_MESSAGE = "Run ID: %s  Status: %s  Duration: %ss"

_ZONE_COUNTS = (
    "valid_records",
    "invalid_records",
    "duplicate_records",
    "outlier_records",
)


class DataQualityError(Exception):
    """Raised when the sources fail a health check or a blocking data quality rule."""


@dataclass(frozen=True)
class Gate:
    """Data quality gate settings. Unless ``strict``, rule errors are recorded but do not block."""

    checks: Sequence[rules.Rule] = rules.DEFAULT_RULES
    check_health: bool = True
    strict: bool = True


def _stage(name: str) -> Callable:
    """Wrap a ``Refresh`` method as a stage, merging any returned metrics into ``run.figures``."""

    def decorator(method: Callable) -> Callable:
        @wraps(method)
        def wrapper(refresh: "Refresh", *args) -> None:
            refresh.run_stage(name, lambda: method(refresh, *args))

        return wrapper

    return decorator


@dataclass
class Refresh:
    """One attempt at rebuilding a mart.

    ``requests`` are new edit forms, committed only if the run succeeds. ``on_stage`` is called
    before each stage starts, and aborts the run if it raises. ``before_commit`` can add writes to
    the final publication so that they are committed atomically with the mart.
    """

    mart: Mart
    inputs: InputFolder | None
    gate: Gate | None = None
    thresholds: kpis.AlertThresholds = kpis.AlertThresholds()
    requests: Mapping[Entity, DataFrame] = field(default_factory=dict)
    on_stage: Callable[[str], None] | None = None
    before_commit: Callable[[Publication], None] | None = None
    run: Run = field(default_factory=Run)

    def __post_init__(self):
        self._run_lock = threading.Lock()

    def execute(self) -> Run:
        """Run the remaining stages and add the attempt to the history.

        A quality gate failure returns the run as FAILED. Any other failure is recorded and raised.
        """
        run, error_message = self.run, None
        run.begin_attempt()
        self._publication.tables.update(run.tables)
        self._start_over_if_edited()
        self.mart.note_start(run)
        log.info(_RUN_START_MESSAGE, run.run_id)
        try:
            self._run_stages()
        except DataQualityError as dq_error:
            error_message = str(dq_error)
        except BaseException as error:
            error_message = f"{type(error).__name__}: {error}"
            raise
        finally:
            run.end_attempt(error_message)
            self.mart.add_to_history(run)
            self.mart.save_state(run)
            log.info(_RUN_END_MESSAGE, run.run_id, run.status, run.duration_sec)
        return run

    def run_stage(self, name: str, action: Callable[[], dict | None]) -> None:
        """Run a stage unless it is already complete, updating the run state before and after."""
        run = self.run
        if name in run.stages_completed:
            return
        log.info("Entering %s", name)
        with self._run_lock:
            run.stage = name
            self.mart.save_state(run)
        try:
            if self.on_stage:
                self.on_stage(name)
            with scratch_scope(self.mart.spark):
                metrics = action()
        except BaseException:
            run.failed_stage = run.failed_stage or name
            raise
        with self._run_lock:
            run.figures |= metrics or {}
            run.tables |= self._publication.written()
            run.stages_completed.append(name)

    def _start_over_if_edited(self) -> None:
        """Invalidate stages after raw staging if edit requests arrived since the last attempt."""
        run, publication = self.run, self._publication
        tables = (edits.forms_table(entity) for entity in ENTITIES)
        latest_paths = [
            path
            for table in tables
            if table in publication
            for path in publication.paths(table)[-1:]
        ]
        if run.newest_forms != latest_paths and RAW_STAGING in run.stages_completed:
            del run.stages_completed[run.stages_completed.index(RAW_STAGING) + 1 :]
        run.newest_forms = latest_paths

    def _run_stages(self) -> None:
        if self.gate and self.gate.check_health:
            self._check_health()
        self._stage_raw()
        if self.run.mode == STAGING_ONLY:
            return
        if self._edited_entities:
            self._apply_edits()
        self._validate()
        if self.gate:
            self._apply_gate()

        spark = self.mart.spark
        records = staging.valid_records(self._publication)

        def write_reports() -> None:
            self._aggregate()
            run_concurrently(spark, self._write_dashboard, self._raise_alerts)

        def write_star_and_reports() -> None:
            self._write_dimensions(records)
            self._transform(records)
            run_concurrently(
                spark, write_reports, self._write_facts, self._write_catalog_charts
            )

        run_concurrently(
            spark, write_star_and_reports, lambda: self._load_operational(records)
        )
        self._publish()

    @_stage("health_check")
    def _check_health(self) -> None:
        has_rows = map_concurrently(
            self.mart.spark, self.inputs.has_rows, LAYOUTS.values()
        )
        if unhealthy_sources := [
            layout.name for layout in has_rows if not has_rows[layout]
        ]:
            raise DataQualityError(
                f"Sources that are missing or empty: {', '.join(unhealthy_sources)}"
            )

    @_stage(RAW_STAGING)
    def _stage_raw(self) -> dict:
        counts = staging.stage_raw(self._publication, self.inputs.deliveries())
        self._publish_staging()
        return {RECORD_COUNT_COLUMNS[source]: count for source, count in counts.items()}

    @_stage(EDITS)
    def _apply_edits(self) -> dict:
        def stage_entity_edits(entity: Entity) -> int:
            raw_df, referencing_df = (
                conform_to_layout(
                    self._publication.read(staging.raw_table(layout.name)), layout
                ).drop(*LINEAGE_COLUMNS)
                for layout in (entity.layout, entity.used_by)
            )
            return edits.stage_edits(
                self._publication,
                entity,
                self.requests.get(entity),
                raw_df,
                referencing_df,
            )

        counts = map_concurrently(
            self.mart.spark, stage_entity_edits, self._edited_entities
        )
        return {
            RECORD_COUNT_COLUMNS[entity.layout.name]: count
            for entity, count in counts.items()
        }

    @_stage("validation")
    def _validate(self) -> dict:
        reports = staging.validate(self._publication, self._sources)
        self._publish_staging()
        totals = {
            name: sum(getattr(report, name) for report in reports)
            for name in _ZONE_COUNTS
        }
        return totals | {
            "outliers": {
                report.source_name: report.outlier_records for report in reports
            }
        }

    @_stage(DATA_QUALITY)
    def _apply_gate(self) -> None:
        outliers = self.run.figures["outliers"]
        results = rules.evaluate_rules(self.gate.checks, self._sources, outliers)
        staging.save_rule_results(self.mart, self.run.run_id, results)
        for result in results:
            if not result.passed:
                log.warning("%s %s: %s", result.status, result.rule_id, result.message)
        self.run.figures |= rules.summarize(results)
        if self.gate.strict and (error_count := self.run.figures["dq_errors"]):
            raise DataQualityError(f"Stopped by {error_count} blocking rule(s)")

    @_stage("transformation")
    def _transform(self, records: CleanedSources) -> None:
        keyed_records = warehouse.with_customer_keys(self._publication, records)
        transformation.write_cleaned(self._publication, keyed_records)

    @_stage("aggregates")
    def _aggregate(self) -> None:
        transformation.write_base_totals(self._publication)

    @_stage("operational")
    def _load_operational(self, records: CleanedSources) -> None:
        operational.load(self._publication, records)

    @_stage("dimensions")
    def _write_dimensions(self, records: CleanedSources) -> None:
        warehouse.write_dimensions(self._publication, records)

    @_stage("facts")
    def _write_facts(self) -> dict:
        sales_lines = self._publication.read(transformation.CLEAN_SALES)
        metrics = warehouse.write_facts(self._publication, sales_lines)
        fact_count = metrics["factsales_rows"]
        line_count = self.run.figures["detail_records"]
        if fact_count != line_count:
            log.warning(
                "Only %d of %d order lines became facts", fact_count, line_count
            )
        return metrics | {"counts_match": fact_count == line_count}

    @_stage("catalog_charts")
    def _write_catalog_charts(self) -> None:
        products = self._publication.read(transformation.CLEAN_PRODUCT)
        dashboard.write_datasets(
            self._publication, dashboard.build_catalog_datasets(products)
        )

    @_stage("dashboard")
    def _write_dashboard(self) -> None:
        publication = self._publication

        def write_sales_charts() -> None:
            datasets = dashboard.build_sales_datasets(
                publication.read(transformation.CLEAN_PRODUCT),
                transformation.read_base_totals(publication),
                publication.read(staging.VALIDATION_REPORT),
            )
            dashboard.write_datasets(publication, datasets)

        run_concurrently(
            self.mart.spark,
            write_sales_charts,
            lambda: transformation.write_derived_totals(publication),
        )

    @_stage("alerts")
    def _raise_alerts(self) -> dict:
        alerts = kpis.alerts(
            self._publication.read(transformation.aggregate_table("sales_by_customer")),
            self._publication.read(staging.VALIDATION_REPORT),
            self.thresholds,
        )
        alert_names = collect_list(
            when(col("fired"), concat_ws(" ", "subject", "metric"))
        )
        fired_alerts = sorted(
            self._publication.write(ALERTS, alerts, fired=alert_names)["fired"]
        )
        for alert in fired_alerts:
            log.warning("Alert: %s", alert)
        return {"alerts": fired_alerts}

    @_stage("publish")
    def _publish(self) -> None:
        self._publication.drop_column(transformation.CLEAN_SALES, "customer_key")
        for entity in self._edited_entities:
            edits.promote_edits(self._publication, entity, self.requests.get(entity))
        if self.before_commit:
            self.before_commit(self._publication)
        self._publication.commit()

    def _publish_staging(self) -> None:
        """Commit the staging tables, tracking them on the run so it can be resumed or replayed."""
        self.run.tables |= self._publication.written()
        self._publication.commit()

    @cached_property
    def _publication(self) -> Publication:
        return self.mart.begin(self.run.run_id)

    @cached_property
    def _edited_entities(self) -> list[Entity]:
        publication = self._publication
        return [
            entity
            for entity in ENTITIES
            if entity in self.requests or edits.forms_table(entity) in publication
        ]

    @cached_property
    def _sources(self) -> dict[str, DataFrame]:
        """The staged sources with edits applied, projected to their original columns."""
        sources = {
            name: self._publication.read(staging.raw_table(name)) for name in LAYOUTS
        }
        for entity in self._edited_entities:
            schema_template = sources[entity.layout.name].limit(0)
            edited = self._publication.read(edits.records_table(entity, edits.PROPOSED))
            columns = map(quoted, schema_template.columns)
            sources[entity.layout.name] = union_by_name(
                [schema_template, edited]
            ).select(*columns)
        return sources

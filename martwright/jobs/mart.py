"""Data mart storage: published tables, persisted run state and run history."""

from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import utc_now
from martwright.jobs.trail import AUDIT_TRAIL, FAILED, SUCCESS
from martwright.session import literal_frame
from martwright.sources import logs
from martwright.sources.files import Folder, Journal
from martwright.sources.store import Store, TableFiles, new_run_id

RUNNING = "RUNNING"

HISTORY_COLUMNS = (
    f"{logs.RUN_HISTORY_SCHEMA}, attempt int, failed_stage string, replay_of string, "
    "valid_records bigint, invalid_records bigint, duplicate_records bigint, "
    "outlier_records bigint, total_sales double, counts_match boolean, alerts array<string>"
)


@dataclass
class Run:
    """The state of a refresh, with everything needed to resume it after an interruption.

    ``stage`` is the last stage started, ``figures`` holds the stage metrics and ``tables`` the
    tables written, published or not. Timings refer to the latest ``attempt``, and ``newest_forms``
    identifies the manual requests that were visible to that attempt.
    """

    run_id: str = field(default_factory=new_run_id)
    mode: str = "FULL_REFRESH"
    replay_of: str | None = None
    attempt: int = 0
    start_time: str | None = None
    end_time: str | None = None
    duration_sec: float | None = None
    status: str = RUNNING
    stage: str | None = None
    failed_stage: str | None = None
    error_message: str | None = None
    stages_completed: list[str] = field(default_factory=list)
    figures: dict = field(default_factory=dict)
    tables: dict[str, TableFiles] = field(default_factory=dict)
    newest_forms: list[str] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return self.status == SUCCESS

    def begin_attempt(self) -> None:
        self.attempt += 1
        self.start_time, self.end_time, self.duration_sec = (
            utc_now().isoformat(),
            None,
            None,
        )
        self.status, self.failed_stage, self.error_message = RUNNING, None, None

    def end_attempt(self, error_message: str | None) -> None:
        start = datetime.fromisoformat(self.start_time)
        end = utc_now()
        self.end_time, self.duration_sec = end.isoformat(), round(
            (end - start).total_seconds(), 1
        )
        self.status, self.error_message = (
            FAILED if error_message else SUCCESS
        ), error_message


class Mart(Store):
    """A store populated by refresh runs. Several marts may share a ``history`` folder.

    State and history are written without Spark jobs, so cluster failures can still be recorded.
    """

    # Exclude dimensions: Spark broadcasts by file size, and millions of compressed keys look small.
    packed_tables = (
        "raw/",
        "zones/",
        "clean/",
        "operational/",
        "star/fact_sales",
        "proposed/",
        "maintained/",
        AUDIT_TRAIL,
    )

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        super().__init__(spark, root)
        self._starts = Journal(spark, f"{self.root}/run_starts")
        self._history = Folder(spark, history or f"{self.root}/run_history")

    def note_start(self, run: Run) -> None:
        """Save the run's state and register it as the mart's latest run."""
        self.save_state(run)
        self._starts.append(run.run_id)

    def save_state(self, run: Run) -> None:
        self._states(run.run_id).append(asdict(run))

    def run(self, run_id: str) -> Run:
        """Return the latest saved state of a run."""
        state = self._states(run_id).latest() if run_id.isalnum() else None
        if state is None:
            raise LookupError(f"No run {run_id} in {self.root}")
        tables = {name: TableFiles(**files) for name, files in state["tables"].items()}
        return Run(**state | {"tables": tables})

    def last_run(self) -> Run | None:
        """Return the state of the most recently started run, or None for a new mart."""
        run_id = self._starts.latest()
        return self.run(run_id) if run_id else None

    def add_to_history(self, run: Run) -> None:
        """Add the run's latest attempt to the history if it is not already recorded."""
        state = asdict(run)
        del state["tables"], state["newest_forms"]
        record = {"dq_status": "NOT_RUN", **state.pop("figures"), **state}
        self._history.create_json(f"{run.run_id}-{run.attempt}.json", record)

    def history(self) -> DataFrame:
        """Return one row per attempt, in the schema expected by the ``plans.runs`` reports."""
        if not self._history.exists():
            return literal_frame(self.spark, [], HISTORY_COLUMNS)
        return logs.read_run_history(self.spark, self._history.path, HISTORY_COLUMNS)

    def _states(self, run_id: str) -> Journal:
        return Journal(self.spark, f"{self.root}/run_states/{run_id}")

"""Scratch tables for intermediate results, stored in a folder shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.session import map_concurrently
from martwright.sources.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Tables are only read after their write has returned, so _SUCCESS markers are unnecessary.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_lock = threading.RLock()
_scoped_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch_folder", default=None
)
_application_folders: dict[str, ScratchFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
        return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> ScratchFolder:
    with _lock:
        shared_path = get_shared_folder(spark)
        if shared_path not in _application_folders:
            _application_folders[shared_path] = ScratchFolder(spark, shared_path)
        return _application_folders[shared_path]


def _get_current_folder(spark: SparkSession) -> ScratchFolder:
    return _scoped_folder.get() or _get_application_folder(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    return f"{_get_current_folder(spark).path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete the scratch tables created inside the block when it exits.

    Yields a ``materialize`` bound to the enclosing scope, for results that must outlive the block.
    """
    materialize_in_parent = partial(copy_context().run, materialize)
    folder = ScratchFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield materialize_in_parent
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(frame: DataFrame, **write_options: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    The stored copy survives executor loss, has a known size for join planning and allows column
    pruning on later reads.
    """
    return _write_and_read_back(
        frame, scratch_path(frame.sparkSession, "table"), write_options
    )


def _write_and_read_back(
    frame: DataFrame, path: str, write_options: Mapping[str, str]
) -> DataFrame:
    frame.write.options(**NO_SUCCESS_MARKER_OPTIONS, **write_options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest checkpoint.

    Checkpoints belong to the scratch scope in which this object was created.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._home = _get_current_folder(spark).path
        self._newest: ScratchFolder | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint the next state, then delete the previous checkpoint."""
        previous_folder, self._newest = self._newest, ScratchFolder(
            self._spark, self._home
        )
        checkpointed_df = _write_and_read_back(
            state_df, f"{self._newest.path}/state", {}
        )
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


def materialize_all(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently."""
    spark = next(iter(frames.values())).sparkSession
    return map_concurrently(spark, lambda name: materialize(frames[name]), frames)

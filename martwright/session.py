"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

Key = TypeVar("Key")
Result = TypeVar("Result")

RUNTIME_DEFAULTS = {
    # Let AQE split skewed join partitions even when the next step groups by the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so skewed partitions are slow even at small byte sizes.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Write directly to zone or year partitions, avoiding a sort that would spill to disk.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Keep Arrow batches small: Python workers hold several copies outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates several times more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for mart jobs. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library's runtime defaults without overriding existing session settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure in argument order, if any.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    # Each thread gets its own copy of the caller's job group, scheduler pool and scratch scope.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Apply ``action`` to each key using ``run_concurrently``, and return the results by key."""
    actions = {key: partial(action, key) for key in keys}
    return dict(zip(actions, run_concurrently(spark, *actions.values())))

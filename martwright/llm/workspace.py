"""Scratch space for operators whose intermediate data is as large as the corpus."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.scratch import scratch_scope
from martwright.session import apply_defaults

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Open a ``scratch_scope`` that deletes each step's shuffle files once its table is written.

    Later steps read that table from shared storage, so the files are not needed for recovery.
    """
    apply_defaults(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark) as keep:
            yield keep
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

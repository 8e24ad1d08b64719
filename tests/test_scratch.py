"""Tests for the lifecycle and cleanup of intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

from martwright.scratch import IterationCheckpointer, materialize, scratch_scope


def is_materialized(df) -> bool:
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_scratch_scope_deletes_intermediate_tables_but_retains_result(spark):
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            intermediate_df = materialize(spark.range(3))
            result_df = retain(intermediate_df)
        assert not is_materialized(intermediate_df) and result_df.count() == 3
    assert not is_materialized(result_df)


def test_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(3))
    with scratch_scope(spark):
        second_df = checkpointer.advance(first_df.union(first_df))
    assert not is_materialized(first_df) and second_df.count() == 6

"""Tests for Spark session defaults and concurrent actions."""

import threading

import pytest

from martwright.session import (
    RUNTIME_DEFAULTS,
    apply_defaults,
    map_concurrently,
    run_concurrently,
)


def test_defaults_do_not_override_existing_session_config(spark, configure):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    assert spark.conf.get(key) == RUNTIME_DEFAULTS[key]
    configure(key, 9)
    apply_defaults(spark)
    assert spark.conf.get(key) == "9"


def test_threads_inherit_local_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def set_owner(name: str) -> tuple[str, str]:
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert map_concurrently(spark, set_owner, "ab") == {
        "a": ("caller", "a"),
        "b": ("caller", "b"),
    }


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

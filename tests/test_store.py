"""Tests for atomic table publication and the scratch storage used by jobs."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from martwright.scratch import materialize, scratch_scope, get_shared_folder
from martwright.session import map_concurrently, literal_frame
from martwright.sources import keyed
from martwright.sources.store import ConcurrentPublicationError
from tests.samples import values


def publish(store, **row_counts: int) -> None:
    with store.publishing() as publication:
        publication.write_all(
            {name: store.spark.range(n) for name, n in row_counts.items()}
        )


def test_publication_is_atomic_and_retains_previous_versions(spark, store):
    publish(store, a=1, b=1)
    with store.publishing() as publication:
        publication.write("a", spark.range(2))
        assert (publication.read("a").count(), store.read("a").count()) == (2, 1)
        publication.write("b", spark.range(0))
    assert (store.read("a").count(), store.read("b").count()) == (2, 0)
    assert store.snapshot(1).read("b").count() == 1


def test_failed_write_publishes_neither_tables_nor_state(spark, store):
    publish(store, a=1, b=1)
    with pytest.raises(Exception, match="disk full"), store.publishing() as publication:
        publication.write("a", spark.range(5))
        publication.state["watermark"] = 5
        publication.write("b", spark.range(5).filter(raise_error("disk full").isNull()))
    snapshot = store.snapshot()
    assert (snapshot.version, snapshot.state, snapshot.read("a").count()) == (1, {}, 1)


def test_concurrent_commits_to_different_tables_do_not_lose_updates(spark, store):
    map_concurrently(spark, lambda name: publish(store, **{name: 1}), "abcd")
    assert sorted(store.snapshot().tables) == list("abcd")


def test_conflicting_commit_to_same_table_is_rejected(spark, store):
    stale_publication = store.begin()
    stale_publication.write("a", spark.range(1))
    publish(store, a=2)
    with pytest.raises(ConcurrentPublicationError):
        stale_publication.commit()
    assert store.read("a").count() == 2


def test_csv_round_trip_preserves_values(spark, store):
    texts = [' say "hi", twice ', "two\nlines", "back\\slash", "", None, "café"]
    rows = [(text, Decimal("0.0001"), datetime(2024, 3, 10, 2, 30)) for text in texts]
    schema = "name string, price decimal(18,4), at timestamp_ntz"
    df = literal_frame(spark, [*rows, ("bare", None, None)], schema)
    with store.publishing() as publication:
        publication.write("copy", df, format="csv")
    assert values(store.read("copy")) == values(df)


def test_merge_appends_new_keys_and_rewrites_only_partitions_with_replaced_rows(
    spark, store, configure
):
    configure(keyed.RANGE_WIDTH_SETTING, 10)
    existing_rows = [(n, 5, "stored") for n in range(-10, 30, 2)]
    schema = "id bigint, rank int, note string"
    keyed.seed(store, ["id"], {"t": literal_frame(spark, existing_rows, schema)})
    paths_before = set(store.snapshot().paths("t"))

    configure(keyed.RANGE_WIDTH_SETTING, 1000)
    new_row = (-3, 9, "new")
    updated_row = (14, 1, None)
    ignored_rows = [
        (2, 5, "tie"),
        (22, 6, "worse"),
        (14, 2, "second best"),
        (None, 0, "keyless"),
    ]
    incoming_df = literal_frame(spark, [*ignored_rows, new_row, updated_row], schema)
    with store.publishing() as publication:
        changes = keyed.KeyedTable(publication, "t", ["id"]).merge(
            incoming_df, col("rank")
        )
        assert values(changes.added) == [new_row, updated_row]
        assert values(changes.displaced) == [(14, 5, "stored")]

    unchanged_rows = [row for row in existing_rows if row[0] != 14]
    assert values(store.read("t").drop(keyed.RANGE_COLUMN)) == sorted(
        [*unchanged_rows, new_row, updated_row]
    )
    (rewritten_path,) = paths_before - set(store.snapshot().paths("t"))
    assert len(paths_before) == 4 and rewritten_path.endswith("id_range=1")


def test_range_partition_count_is_fixed_at_first_table_creation(
    spark, store, configure
):
    configure(keyed.RANGE_WIDTH_SETTING, 1)
    configure(keyed.RANGE_COUNT_SETTING, 10_000)
    schema = "id bigint, rank int"
    large_id = keyed.DEFAULT_RANGE_COUNT + 1
    keyed.seed(
        store, ["id"], {"t": literal_frame(spark, [(1, 5), (large_id, 5)], schema)}
    )
    paths_before = set(store.snapshot().paths("t"))

    configure(keyed.RANGE_COUNT_SETTING, 2)
    with store.publishing() as publication:
        table = keyed.KeyedTable(publication, "t", ["id"])
        table.merge(literal_frame(spark, [(large_id, 1)], schema), col("rank"))
    assert values(store.read("t").drop(keyed.RANGE_COLUMN)) == [(1, 5), (large_id, 1)]
    (rewritten_path,) = paths_before - set(store.snapshot().paths("t"))
    assert rewritten_path.endswith(f"id_range={large_id}")


def test_compaction_preserves_rows_and_leaves_one_folder_per_partition(spark, store):
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    with store.publishing() as publication:
        for _ in range(3):
            publication.append("t", df, partition_by="part")
        assert len(publication.paths("t")) == 6
        publication.compact("t")
    assert len(store.read("t").inputFiles()) == 2
    assert values(store.read("t")) == sorted(values(df) * 3)


def test_deleting_old_manifest_does_not_affect_latest_snapshot(store):
    for row_count in range(1, 12):
        with store.publishing() as publication:
            publication.state["rows"] = row_count
    Path(store.root, "manifests", "0000000001.json").unlink()
    assert (store.snapshot().version, store.snapshot().state) == (11, {"rows": 11})


def test_views_are_pinned_to_snapshot_version(spark, store):
    publish(store, **{"star/numbers": 3})
    store.snapshot().create_views()
    publish(store, **{"star/numbers": 5})
    assert spark.sql("SELECT count(*) FROM star_numbers").first()[0] == 3


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) == checkpoint_dir
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(checkpoint_dir)
    assert not scratch_file.exists()
    assert values(outer_df) == [0, 1]

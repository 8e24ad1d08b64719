"""Tables with upserts and deletes by key, whose cost scales with the change, not the table size.

Tables are range-partitioned on the first key column. IDs are assigned in increasing order, so
a batch touches few partitions, and only those are scanned for its keys. New keys are appended.
A partition is rewritten only if one of its rows is deleted or replaced.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, pmod

from martwright.operators.keys import first_rows
from martwright.scratch import materialize
from martwright.session import map_concurrently
from martwright.sources.store import Publication, Store

# Read when a store's first keyed table is created, and fixed for that store from then on.
RANGE_WIDTH_SETTING = "spark.martwright.idRangeWidth"
DEFAULT_RANGE_WIDTH = 65_536
# Range numbers wrap modulo this value, which caps the partition count even for sparse IDs.
RANGE_COUNT_SETTING = "spark.martwright.idRangeCount"
DEFAULT_RANGE_COUNT = 4096

RANGE_COLUMN = "id_range"


class MergeResult(NamedTuple):
    """The rows upserted by a merge, and the existing rows they replaced."""

    added: DataFrame
    displaced: DataFrame


class KeyedTable:
    """A keyed table in a publication, created empty with the schema of ``like`` if missing."""

    def __init__(
        self,
        publication: Publication,
        name: str,
        key: Sequence[str],
        like: DataFrame | None = None,
        width: int | None = None,
    ):
        state = publication.state
        conf = publication.spark.conf
        if "id_range_width" not in state:
            state["id_range_count"] = int(
                conf.get(RANGE_COUNT_SETTING, str(DEFAULT_RANGE_COUNT))
            )
            state["id_range_width"] = int(
                conf.get(RANGE_WIDTH_SETTING, str(DEFAULT_RANGE_WIDTH))
            )
        width = width or state["id_range_width"]
        range_count = state.get("id_range_count", DEFAULT_RANGE_COUNT)
        self._publication = publication
        self._name = name
        self._key = list(key)
        self._id = col(key[0])
        self._range = pmod(floor(self._id / width), range_count).cast("int")
        if like is not None:
            publication.create(
                name,
                like.withColumn(RANGE_COLUMN, self._range),
                partition_by=RANGE_COLUMN,
            )

    def near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose ID is in ``df``, pruned by partition and ID bounds."""
        id_bounds = self._spans(df)
        min_id = min((low for low, _ in id_bounds.values()), default=None)
        max_id = max((high for _, high in id_bounds.values()), default=None)
        return self._read(id_bounds).filter(self._id.between(min_id, max_id))

    def append(self, df: DataFrame) -> None:
        self._write(df, replacing=())

    def update(self, added: DataFrame, removed: DataFrame) -> None:
        """Delete the keys in ``removed``, which should already exist, and insert ``added``.

        The anti join avoids a shuffle if the removed keys are small enough for Spark to broadcast.
        """
        affected_ranges = self._spans(removed)
        retained_df = self._read(affected_ranges).join(removed, self._key, "left_anti")
        self._write(
            retained_df.unionByName(added.select(retained_df.columns)),
            replacing=affected_ranges,
        )

    def merge(self, incoming_df: DataFrame, rank: Column) -> MergeResult:
        """Upsert the row with the lowest ``rank`` per non-null key. Ties keep the existing row."""
        deduplicated_df = first_rows(incoming_df, self._key, rank)
        if self._is_empty():
            self.append(deduplicated_df)
            return MergeResult(added=self._read(), displaced=self._read(ranges=()))
        existing_df = self.near(incoming_df)
        existing_rank = col("_held")
        existing_ranks_df = existing_df.select(*self._key, rank.alias("_held"))
        joined_df = deduplicated_df.join(existing_ranks_df, self._key, "left")
        upserts_df = materialize(
            joined_df.filter(existing_rank.isNull() | (rank < existing_rank))
        )
        updates_df = upserts_df.filter(existing_rank.isNotNull())
        self.update(added=upserts_df, removed=updates_df)
        return MergeResult(
            upserts_df.drop("_held"),
            existing_df.join(updates_df, self._key, "left_semi"),
        )

    def _is_empty(self) -> bool:
        return not self._publication.paths(self._name)

    def _spans(self, df: DataFrame) -> dict[int, tuple[int, int]]:
        """Return the min and max ID of ``df`` per range, or an empty dict if the table is empty."""
        if self._is_empty():
            return {}
        by_range = df.filter(self._id.isNotNull()).groupBy(self._range)
        id_bounds = by_range.agg(F.min(self._id), F.max(self._id)).collect()
        return {range_id: (min_id, max_id) for range_id, min_id, max_id in id_bounds}

    def _read(self, ranges: Collection[int] | None = None) -> DataFrame:
        return self._publication.read(self._name, ranges).drop(RANGE_COLUMN)

    def _write(self, df: DataFrame, replacing: Collection[int]) -> None:
        """Write few files per range. Unlike a repartition, a rebalance also splits large ranges."""
        columns = list(self._publication.tables[self._name].columns)
        rebalanced_df = (
            df.withColumn(RANGE_COLUMN, self._range)
            .select(columns)
            .hint("rebalance", RANGE_COLUMN)
        )
        self._publication.append(self._name, rebalanced_df, RANGE_COLUMN, replacing)


def seed(store: Store, key: Sequence[str], tables: Mapping[str, DataFrame]) -> None:
    """Publish the initial version of each keyed table that does not yet exist in the store."""
    with store.publishing() as publication:

        def seed_table(name: str) -> None:
            KeyedTable(publication, name, key, like=tables[name]).append(tables[name])

        map_concurrently(
            store.spark,
            seed_table,
            [name for name in tables if name not in publication],
        )

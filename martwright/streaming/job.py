"""Exactly-once streaming writes to a store.

These jobs must never drop late data, so there is no watermark for state eviction. Job state is
kept in store tables, and each micro-batch is merged into them by key. The batch ID is committed
in the same manifest as the tables, so a batch that Spark redelivers after a restart is detected
and skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.columns import any_of, alias_columns
from martwright.functions.numbers import total
from martwright.session import literal_frame
from martwright.sources import tsv
from martwright.sources.files import Folder
from martwright.sources.layouts import POSITION_COLUMN
from martwright.sources.store import Publication, Snapshot, Store


@dataclass(frozen=True)
class StreamJob:
    """Applies each micro-batch of ``rows`` to a store, tracking progress under ``name``."""

    name: str
    store: Store
    rows: DataFrame
    apply: Callable[[Publication, DataFrame], None]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with Spark ``trigger`` options, such as ``processingTime="1 minute"``."""
        writer = self.rows.writeStream.foreachBatch(self.publish).trigger(**trigger)
        return writer.start(checkpointLocation=self._checkpoint.path)

    def catch_up(self) -> Snapshot:
        """Process all data that arrived since the last call and return the resulting snapshot.

        If no data has ever arrived, an empty batch is published so that the tables exist.
        """
        self.start(availableNow=True).awaitTermination()
        if self._state_key not in self.store.snapshot().state:
            self.publish(
                literal_frame(self.store.spark, [], self.rows.schema.toDDL()), -1
            )
        return self.store.snapshot()

    def publish(self, batch: DataFrame, number: int) -> None:
        """Apply a micro-batch idempotently, skipping it if it is already committed."""
        query_id = self._checkpoint.read_json("metadata")["id"]
        with self.store.publishing() as publication:
            last_commit = publication.state.get(self._state_key)
            if last_commit and (
                last_commit["query_id"] != query_id or last_commit["batch"] > number
            ):
                raise RuntimeError(
                    f"The checkpoint of {self.name} does not belong to its tables"
                )
            if not last_commit or last_commit["batch"] < number:
                self.apply(publication, self._numbered(publication, batch))
                for table in publication.written():
                    publication.merge_small_folders(table)
                publication.state[self._state_key] = {
                    "query_id": query_id,
                    "batch": number,
                }

    def _numbered(self, publication: Publication, batch: DataFrame) -> DataFrame:
        """Number text file rows, continuing from earlier batches, and quarantine rejected lines."""
        if not dict(batch.dtypes).get(POSITION_COLUMN, "").startswith("struct"):
            return batch
        df = batch
        line_count_key = f"{self._state_key}/lines"
        has_rejected_field = "rejected" in batch.schema[POSITION_COLUMN].dataType.names
        if has_rejected_field:
            df = df.withColumn("_origin", col(POSITION_COLUMN))
        line_offset = publication.state.get(line_count_key, 0)
        df = tsv.number_lines(df, after=line_offset)
        publication.state[line_count_key] = line_offset + df.count()
        if not has_rejected_field:
            return df
        reason = lit(tsv.TOO_MANY_FIELDS)
        rejection_columns = alias_columns(
            file_name="_origin.file", line="_origin.rejected", reason=reason
        )
        rejected_df = df.select(POSITION_COLUMN, *rejection_columns).filter(
            "line IS NOT NULL"
        )
        publication.append(f"streamed/{self.name}_rejected_lines", rejected_df)
        return df.filter("_origin.rejected IS NULL").drop("_origin")

    @property
    def _checkpoint(self) -> Folder:
        return Folder(self.store.spark, f"{self.store.root}/progress/{self.name}")

    @property
    def _state_key(self) -> str:
        return f"stream/{self.name}"


def add_to_totals(
    publication: Publication, table: str, deltas: DataFrame, *group_keys: str
) -> None:
    """Add deltas to a small table of running totals, dropping groups whose totals are all zero."""
    publication.create(table, like=deltas)
    measures = {
        name: data_type for name, data_type in deltas.dtypes if name not in group_keys
    }
    sums = (
        total(name).cast(data_type).alias(name) for name, data_type in measures.items()
    )
    totals = deltas.unionByName(publication.read(table)).groupBy(*group_keys).agg(*sums)
    publication.write(table, totals.filter(any_of(col(name) != 0 for name in measures)))

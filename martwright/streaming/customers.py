"""Maintain a customer table from a stream of add, edit and delete requests.

A late-arriving request can change the outcome of every later request for that customer. The full
request history is therefore kept, and each batch's customers are replayed from their original
records.
"""

from pyspark.sql import DataFrame

from martwright.operators.joins import join_dimension, union_by_name
from martwright.operators.keys import first_rows
from martwright.plans import requests
from martwright.plans.forms import CUSTOMERS
from martwright.scratch import materialize
from martwright.session import map_concurrently, literal_frame
from martwright.sources import keyed
from martwright.sources.keyed import KeyedTable
from martwright.sources.layouts import CUSTOMER, POSITION_COLUMN
from martwright.sources.store import Publication, Snapshot, Store
from martwright.streaming.job import StreamJob

CURRENT_CUSTOMERS = "streamed/customer"

_ORIGINAL_CUSTOMERS = "streamed/customer_originals"
_BUYERS = "streamed/customer_buyers"
_REQUESTS = "streamed/customer_requests"


def build_customer_edits_job(
    store: Store,
    request_stream: DataFrame,
    raw_customers: DataFrame,
    raw_headers: DataFrame,
) -> StreamJob:
    """Build a job that applies requests to exported customers. Those with orders are protected.

    Each start syncs the current export and replays requests for the customers that changed.
    """
    export_tables = {
        _ORIGINAL_CUSTOMERS: first_rows(raw_customers, CUSTOMER.key, POSITION_COLUMN),
        _BUYERS: raw_headers.select("customer_id").dropna().distinct(),
    }
    if CURRENT_CUSTOMERS in store.snapshot():
        with store.publishing() as publication:
            _sync_export(publication, export_tables)
    else:
        empty_requests = literal_frame(store.spark, [], request_stream.schema.toDDL())
        derived_tables = {
            CURRENT_CUSTOMERS: _format_for_display(export_tables[_ORIGINAL_CUSTOMERS]),
            _REQUESTS: empty_requests,
        }
        keyed.seed(store, CUSTOMER.key, export_tables | derived_tables)
    return StreamJob(
        "customer_edits",
        store,
        request_stream.dropna(subset="customer_id"),
        _ingest_requests,
    )


def read_current_customers(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(CURRENT_CUSTOMERS).drop(keyed.RANGE_COLUMN)


def _sync_export(publication: Publication, export_tables: dict[str, DataFrame]) -> None:
    def sync_table(table: str) -> DataFrame:
        source_df = materialize(export_tables[table])
        target_df = publication.read(table).drop(keyed.RANGE_COLUMN)
        combined_df = union_by_name([source_df, target_df]).drop(POSITION_COLUMN)
        unmatched_df = (
            combined_df.groupBy(combined_df.columns).count().filter("count = 1")
        )
        changed_ids = materialize(unmatched_df.select("customer_id").distinct())
        if not changed_ids.isEmpty():
            upserts_df = source_df.join(changed_ids, "customer_id", "left_semi")
            KeyedTable(publication, table, CUSTOMER.key).update(
                upserts_df, removed=changed_ids
            )
        return changed_ids

    changes = map_concurrently(publication.spark, sync_table, export_tables).values()
    affected_ids = materialize(union_by_name(changes).distinct())
    if not affected_ids.isEmpty():
        _replay_requests(publication, affected_ids)


def _ingest_requests(publication: Publication, batch: DataFrame) -> None:
    KeyedTable(publication, _REQUESTS, CUSTOMER.key).append(batch)
    _replay_requests(publication, materialize(batch.select("customer_id").distinct()))


def _replay_requests(publication: Publication, affected_ids: DataFrame) -> None:
    originals, buyers, request_history = (
        KeyedTable(publication, table, CUSTOMER.key).near(affected_ids)
        for table in (_ORIGINAL_CUSTOMERS, _BUYERS, _REQUESTS)
    )
    affected_requests = join_dimension(
        request_history, affected_ids, "customer_id", "left_semi"
    )
    outcomes = materialize(
        requests.replay_requests(CUSTOMERS, originals, affected_requests, buyers)
    )
    records = originals.join(affected_ids, "customer_id", "left_semi")
    updated_records = requests.apply_outcomes(CUSTOMERS, records, outcomes, last_line=0)
    KeyedTable(publication, CURRENT_CUSTOMERS, CUSTOMER.key).update(
        added=_format_for_display(updated_records), removed=affected_ids
    )


def _format_for_display(records: DataFrame) -> DataFrame:
    return requests.format_for_display(CUSTOMERS, records).drop(POSITION_COLUMN)

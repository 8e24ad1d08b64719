"""Incremental loads, based on a high-watermark or a comparison with the previous snapshot."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from martwright.functions.columns import alias_columns
from martwright.functions.dates import timestamp_ntz_literal
from martwright.operators.changes import DELETED, NEW, STATUSES, UPDATED
from martwright.operators.joins import flag_matches, join_dimension
from martwright.operators.keys import first_rows
from martwright.plans import increments
from martwright.plans.catalog import capture_product_changes
from martwright.plans.cleaning import PUBLISHED_PRODUCT_COLUMNS, cast_columns
from martwright.scratch import materialize
from martwright.sources import keyed
from martwright.sources.layouts import ORDER_DETAIL, POSITION_COLUMN, PRODUCT
from martwright.sources.store import Publication, Snapshot, Store

log = logging.getLogger(__name__)

PRODUCT_TABLE = "incremental/product"
PRODUCT_CHANGES = "incremental/product_changes"
SALES_EXTRACT = "incremental/order_detail"

# Watermark lag behind the latest row. Orders can be entered several weeks after their order date.
LATENESS = timedelta(days=90)


class Watermark:
    """Track the ``time`` up to which a load is considered complete, committed with the publication.

    The watermark lags the latest row by ``lateness``. It ignores future-dated rows, so a mistyped
    year cannot advance it past all the data. Timestamps alone cannot identify new rows, so the id
    and timestamp of every row processed since ``start`` are stored. Rows that arrive behind the
    watermark are therefore still loaded, and are counted under ``late_rows`` in the state.
    """

    def __init__(
        self,
        publication: Publication,
        time_column: str,
        start: datetime,
        lateness: timedelta,
    ):
        self._publication = publication
        self._column = time_column
        self._lateness = lateness
        self._name = f"watermark/{time_column}"
        saved_start = publication.state.setdefault(
            f"{self._name}/start", start.isoformat()
        )
        self.start = datetime.fromisoformat(saved_start)
        self.time = datetime.fromisoformat(
            publication.state.get(self._name, saved_start)
        )

    def take(self, rows_since_start: DataFrame, id_column: str) -> DataFrame:
        """Advance the watermark and return the rows, flagging unprocessed ones as ``is_new``."""
        publication = self._publication
        key_columns = [id_column, self._column]
        df = rows_since_start.withColumn("is_new", lit(True))
        if self._name in publication:
            processed = publication.read(self._name).withColumn("is_new", lit(False))
            df = rows_since_start.join(processed, key_columns, "left").fillna(
                {"is_new": True}
            )
        df = materialize(df)
        event_time = col(self._column)
        metrics = publication.append(
            self._name,
            df.filter("is_new").select(key_columns).distinct(),
            newest=F.max(
                when(
                    event_time <= timestamp_ntz_literal(publication.started_at),
                    event_time,
                )
            ).cast("string"),
            late=count_if(event_time <= timestamp_ntz_literal(self.time)),
        )
        if metrics["late"]:
            log.warning(
                "%d rows arrived behind the %s of %s",
                metrics["late"],
                self._name,
                self.time,
            )
        max_event_time = (
            datetime.fromisoformat(metrics["newest"])
            if metrics["newest"]
            else self.time
        )
        advance = max(max_event_time - self.time - self._lateness, timedelta(0))
        publication.state[self._name] = (self.time + advance).isoformat()
        publication.state[f"{self._name}/late_rows"] = metrics["late"]
        return df


def seed_products(store: Store, snapshot: DataFrame) -> None:
    """Initialise the product table from a snapshot if the table does not exist."""
    keyed.seed(
        store,
        PRODUCT.key,
        {PRODUCT_TABLE: _with_change_metadata(snapshot, lit("kept"), None)},
    )


def load_products(
    store: Store,
    raw_products: DataFrame,
    start: datetime,
    lateness: timedelta = LATENESS,
) -> Publication:
    """Upsert the product rows modified after ``start`` that no earlier run has loaded.

    For each product, rows dated at or after its earliest new row are deduplicated, keeping the
    first in source order.
    """
    with store.publishing() as publication:
        watermark = Watermark(publication, "modified_date", start, lateness)
        since_start = increments.get_modified_products(raw_products, watermark.start)
        products = watermark.take(since_start, "product_id")
        earliest_changes = (
            products.filter("is_new")
            .groupBy("product_id")
            .agg(F.min("modified_date").alias("since"))
        )
        modified = join_dimension(products, earliest_changes, "product_id").filter(
            "modified_date >= since"
        )

        table = keyed.KeyedTable(publication, PRODUCT_TABLE, PRODUCT.key)
        deduplicated = first_rows(modified, PRODUCT.key, POSITION_COLUMN)
        upserts = materialize(
            flag_matches(
                deduplicated, table.near(earliest_changes), "product_id", "is_known"
            )
        )
        change_type = when(col("is_known"), "updated").otherwise("inserted")
        table.update(
            _with_change_metadata(upserts, change_type, publication.run_id),
            removed=upserts.filter("is_known"),
        )
    return publication


def extract_sales(
    store: Store,
    raw_headers: DataFrame,
    raw_details: DataFrame,
    start: datetime,
    lateness: timedelta = LATENESS,
) -> Publication:
    """Append the unextracted raw lines of orders placed after ``start`` as a single increment.

    A line is identified by its order id and its position in the export, which must be stable. The
    scan covers orders that are new or after the watermark, plus lines past the last extracted
    position. If the line count up to that position has changed, older orders are scanned too.
    """

    def count_lines_up_to(position: int | None) -> int:
        return raw_details.filter(col(POSITION_COLUMN) <= position).count()

    with store.publishing() as publication:
        watermark = Watermark(publication, "order_date", start, lateness)
        since_start = increments.get_new_orders(raw_headers, watermark.start)
        orders = orders_to_scan = watermark.take(since_start, "sales_order_id")
        last_position, previous_count = publication.state.get(SALES_EXTRACT, (None, 0))
        if (
            last_position is not None
            and count_lines_up_to(last_position) == previous_count
        ):
            is_recent = col("order_date") > timestamp_ntz_literal(watermark.time)
            orders_to_scan = orders.filter(col("is_new") | is_recent)

        # Both predicates are pushed down, so the scans skip most of the export and the extract.
        order_id = col("sales_order_id")
        scan_filter = order_id.between(
            *orders_to_scan.agg(F.min(order_id), F.max(order_id)).first()
        )
        if last_position is not None:
            scan_filter |= col(POSITION_COLUMN) > last_position
        order_ids = orders.select(order_id).distinct()
        lines = join_dimension(
            raw_details.filter(scan_filter), order_ids, "sales_order_id", "left_semi"
        )
        if SALES_EXTRACT in publication:
            extracted = publication.read(SALES_EXTRACT).filter(scan_filter)
            lines = lines.join(
                extracted, ["sales_order_id", POSITION_COLUMN], "left_anti"
            )

        increment = cast_columns(lines, ORDER_DETAIL).withColumn(
            "run_id", lit(publication.run_id)
        )
        max_position = greatest(F.max(POSITION_COLUMN), lit(last_position))
        metrics = publication.append(SALES_EXTRACT, increment, last=max_position)
        publication.state[SALES_EXTRACT] = [
            metrics["last"],
            count_lines_up_to(metrics["last"]),
        ]
    return publication


def write_changes(publication: Publication, changes: DataFrame) -> dict[str, int]:
    """Write each product's CDC status and save the row count per status in the state."""
    counts = {status: count_if(col("cdc_status") == status) for status in STATUSES}
    publication.state[PRODUCT_CHANGES] = publication.write(
        PRODUCT_CHANGES, changes, **counts
    )
    return publication.state[PRODUCT_CHANGES]


def merge_products(store: Store, products: DataFrame) -> Publication:
    """Apply inserts, updates and deletes so the product table matches the cleaned products."""
    with store.publishing() as publication:
        write_changes(
            publication,
            capture_product_changes(products, publication.read(PRODUCT_TABLE)),
        )
        changes = publication.read(PRODUCT_CHANGES)
        status = col("cdc_status")
        keyed.KeyedTable(publication, PRODUCT_TABLE, PRODUCT.key).update(
            added=_with_change_metadata(
                changes.filter(status.isin(NEW, UPDATED)), status, publication.run_id
            ),
            removed=changes.filter(status.isin(UPDATED, DELETED)),
        )
    return publication


def read_products_after_run(
    snapshot: Snapshot, change_column: str, untouched: str
) -> DataFrame:
    """Return the product table as of a run, with that run's change type for each row."""
    change_type = when(col("run_id") == snapshot.run_id, col("last_change")).otherwise(
        untouched
    )
    return snapshot.read(PRODUCT_TABLE).select(
        *PUBLISHED_PRODUCT_COLUMNS, change_type.alias(change_column)
    )


def _with_change_metadata(
    products: DataFrame, change_type: Column, run_id: str | None
) -> DataFrame:
    """Select the published product columns and add the change type and run id."""
    metadata_columns = alias_columns(
        last_change=change_type, run_id=lit(run_id).cast("string")
    )
    return products.select(*PUBLISHED_PRODUCT_COLUMNS, *metadata_columns)

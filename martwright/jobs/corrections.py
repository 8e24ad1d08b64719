"""Upsert late-arriving order lines from file drops by key, or backfill them by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    ifnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from martwright.functions.dates import month_label
from martwright.functions.numbers import to_double, total
from martwright.jobs import trail
from martwright.operators.joins import union_by_name
from martwright.plans import landing
from martwright.scratch import materialize
from martwright.session import literal_frame, run_concurrently
from martwright.sources import keyed, tsv
from martwright.sources.layouts import ORDER_DETAIL, POSITION_COLUMN
from martwright.sources.store import Publication, Store

STAGED_DETAILS = "corrected/order_detail"
REJECTED_DETAILS = "corrected/rejected_lines"
MONTHLY_SALES = "corrected/sales"

UNDATED = "undated"

_KEY = list(ORDER_DETAIL.key)
_CORRECTED_COLUMNS = ("order_qty", "line_total")


def seed_details(store: Store, details_df: DataFrame) -> None:
    """Initialize the staged order lines from cleaned details, unless the table already exists."""
    seed_df = _prepare_for_corrections(details_df).withColumn("origin", lit("kept"))
    keyed.seed(store, _KEY, {STAGED_DETAILS: seed_df})


def upsert_details(store: Store, landed_df: DataFrame) -> Publication:
    """Upsert landed order lines into the staged table by key.

    Each row stores its drop date, so drops can be applied individually, repeatedly or out of order.
    """
    lines_df = _filter_detail_lines(landed_df)
    with store.publishing() as publication:
        run_concurrently(
            store.spark,
            lambda: _merge_latest(publication, tsv.classify_lines(lines_df)),
            lambda: append_rejected_lines(publication, REJECTED_DETAILS, lines_df),
        )
    return publication


def seed_sales(store: Store, lines_df: DataFrame) -> None:
    """Write sales lines partitioned by order month, unless the table already exists."""
    if MONTHLY_SALES in store.snapshot():
        return
    month = ifnull(month_label(to_date("order_date")), lit(UNDATED))
    seed_df = _prepare_for_corrections(lines_df).withColumns(
        {"corrected_by": lit(None).cast("string"), "year_month": month}
    )
    with store.publishing() as publication:
        publication.write(MONTHLY_SALES, _rebalance_by_month(seed_df), "year_month")


def backfill(store: Store, landed_df: DataFrame) -> DataFrame:
    """Correct the quantity and total of stored sales lines, rewriting only affected partitions.

    Returns each month that has a correction, with its totals before and after. Corrections that
    were already applied are reported, but cause no rewrite or additional audit entry.
    """
    with store.publishing() as publication:
        corrections_df = materialize(
            _get_corrections(publication.read(MONTHLY_SALES), landed_df)
        )
        stats = (
            corrections_df.groupBy("year_month")
            .agg(F.count("*"), bool_or("is_new"))
            .collect()
        )
        line_counts = {month: count for month, count, _ in stats}
        before_df = publication.read(MONTHLY_SALES, line_counts)
        if months := sorted(month for month, _, is_new in stats if is_new):
            pending_df = corrections_df.filter("is_new").select(*_KEY, "correction")
            corrected_df = _apply_corrections(
                publication.read(MONTHLY_SALES, months), pending_df, publication.run_id
            )
            publication.append(
                MONTHLY_SALES,
                _rebalance_by_month(corrected_df),
                "year_month",
                replacing=months,
            )
            trail.record_action(publication, "REPLAY_BACKFILL", months=",".join(months))
    counts_df = literal_frame(
        store.spark, line_counts.items(), "year_month string, lines bigint"
    )
    return _build_backfill_report(
        counts_df, before_df, publication.read(MONTHLY_SALES, line_counts)
    )


def append_rejected_lines(
    publication: Publication, table: str, landed_df: DataFrame
) -> None:
    """Append landed lines that cannot be merged to ``table``, skipping those already in it."""
    rejected_df = landing.find_unmergeable_lines(landed_df)
    if table in publication:
        rejected_df = rejected_df.join(
            publication.read(table), ["file_name", POSITION_COLUMN], "left_anti"
        )
    publication.append(table, rejected_df)


def _filter_detail_lines(landed_df: DataFrame) -> DataFrame:
    return landed_df.filter(col("source_name") == ORDER_DETAIL.name)


def _rebalance_by_month(sales_df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files. Unlike repartitioning, this splits skewed months."""
    return sales_df.hint("rebalance", "year_month")


def _prepare_for_corrections(lines_df: DataFrame) -> DataFrame:
    """Add a null ``drop_date`` and widen ``order_qty`` to bigint to fit any corrected quantity."""
    return lines_df.withColumns(
        {
            "order_qty": col("order_qty").cast("bigint"),
            "drop_date": lit(None).cast("date"),
        }
    )


def _merge_latest(publication: Publication, classified_df: DataFrame) -> None:
    latest_df = materialize(
        landing.get_latest_rows(classified_df, ORDER_DETAIL, ORDER_DETAIL.fields)
    )
    staged_table = keyed.KeyedTable(publication, STAGED_DETAILS, _KEY)
    stored_df = staged_table.near(latest_df)

    # Later drops take precedence, then earlier positions. Rows with no drop date rank lowest.
    recency = struct("drop_date", (-col(POSITION_COLUMN)).alias("earliness"))
    existing_df = stored_df.select(
        *_KEY, recency.alias("held_recency"), col("origin").alias("held_origin")
    )
    was_seeded = col("held_origin").isin("kept", "updated")
    changes_df = materialize(
        latest_df.join(existing_df, _KEY, "left")
        .filter(isnull("held_recency") | (recency > col("held_recency")))
        .withColumn("origin", when(was_seeded, "updated").otherwise("inserted"))
    )
    staged_table.update(
        added=changes_df, removed=changes_df.filter("held_origin IS NOT NULL")
    )


def _get_corrections(sales_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the key, month, ``correction`` and ``is_new`` flag of dated sales lines in a drop."""
    classified_df = tsv.classify_lines(_filter_detail_lines(landed_df))
    latest_df = landing.get_latest_rows(
        classified_df, ORDER_DETAIL, [*_KEY, *_CORRECTED_COLUMNS]
    )
    values = struct(*_CORRECTED_COLUMNS, "drop_date")
    incoming_df = latest_df.select(*_KEY, values.alias("correction"))
    return (
        sales_df.filter(col("year_month") != UNDATED)
        .join(incoming_df, _KEY)
        .filter("drop_date IS NULL OR drop_date <= correction.drop_date")
        .select(
            *_KEY,
            "year_month",
            "correction",
            (values != col("correction")).alias("is_new"),
        )
    )


def _apply_corrections(
    sales_df: DataFrame, corrections_df: DataFrame, run_id: str
) -> DataFrame:
    correction = col("correction")
    new_values = {name: correction[name] for name in (*_CORRECTED_COLUMNS, "drop_date")}
    new_values["corrected_by"] = lit(run_id)
    updated_columns = {
        name: when(correction.isNull(), col(name)).otherwise(new_value)
        for name, new_value in new_values.items()
    }
    joined_df = sales_df.join(corrections_df, _KEY, "left")
    return joined_df.withColumns(updated_columns).select(sales_df.columns)


def _build_backfill_report(
    counts_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    combined_df = union_by_name(
        [
            counts_df,
            after_df,
            before_df.selectExpr("year_month", "line_total AS earlier_total"),
        ]
    )
    return combined_df.groupBy("year_month").agg(
        total("lines").alias("corrected_lines"),
        to_double(total("earlier_total")).alias("sales_before"),
        to_double(total("line_total")).alias("sales_after"),
        total("order_qty").alias("qty_after"),
    )

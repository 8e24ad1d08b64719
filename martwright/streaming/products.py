"""Maintain a product table from a stream of export rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from martwright.functions.dates import timestamp_ntz_literal
from martwright.plans.cleaning import PUBLISHED_PRODUCT_COLUMNS, standardise_records
from martwright.sources import keyed
from martwright.sources.layouts import POSITION_COLUMN, PRODUCT
from martwright.sources.store import Publication, Snapshot, Store
from martwright.streaming.job import StreamJob

PRODUCTS = "streamed/product"


def build_product_upsert_job(
    store: Store, raw_products: DataFrame, snapshot_df: DataFrame
) -> StreamJob:
    """Build a job that upserts raw product rows into a table seeded from ``snapshot_df``."""
    seed_df = snapshot_df.select(
        *PUBLISHED_PRODUCT_COLUMNS, lit(None).cast("bigint").alias(POSITION_COLUMN)
    )
    keyed.seed(store, PRODUCT.key, {PRODUCTS: seed_df})
    updates_df = standardise_records(raw_products, PRODUCT).select(
        *PUBLISHED_PRODUCT_COLUMNS, POSITION_COLUMN
    )
    return StreamJob("product_upsert", store, updates_df, _upsert)


def read_current_products(snapshot: Snapshot) -> DataFrame:
    """Read the product table with each row's ``origin``: snapshot or stream."""
    origin = when(isnull(POSITION_COLUMN), "snapshot").otherwise("stream")
    return snapshot.read(PRODUCTS).select(
        *PUBLISHED_PRODUCT_COLUMNS, origin.alias("origin")
    )


def _upsert(publication: Publication, batch: DataFrame) -> None:
    """Upsert a batch, keeping the row with the latest ``modified_date`` for each product.

    Ties go to the snapshot row, whose position is null, then to the lowest line number.
    """
    age = timestamp_ntz_literal(datetime.max) - col("modified_date")
    product_table = keyed.KeyedTable(publication, PRODUCTS, PRODUCT.key)
    product_table.merge(
        batch.filter("modified_date IS NOT NULL"), rank=struct(age, POSITION_COLUMN)
    )

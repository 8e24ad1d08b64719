"""A star schema that is updated incrementally from file drops.

Its tables are stored under ``live_star``, separate from those a full refresh overwrites and rekeys.
Rows are deduplicated by key, keeping the first line of the latest drop. Surrogate keys are assigned
in order of first appearance and never change. Order lines with a missing order, product, customer
or date are held in ``pending`` and retried on every run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_date, zeroifnull

from martwright.functions.columns import ColumnOrName
from martwright.jobs.corrections import append_rejected_lines
from martwright.operators.joins import join_dimension, union_by_name
from martwright.operators.keys import first_rows
from martwright.operators.ordering import number_rows
from martwright.plans import landing, sales, star
from martwright.plans.cleaning import CleanedSources, standardise_records
from martwright.scratch import materialize
from martwright.session import map_concurrently, run_concurrently
from martwright.sources import tsv
from martwright.sources.keyed import KeyedTable
from martwright.sources.layouts import (
    CUSTOMER,
    INT,
    LAYOUTS,
    ORDER_DETAIL,
    ORDER_HEADER,
    POSITION_COLUMN,
    PRODUCT,
    Layout,
)
from martwright.sources.store import Publication, Store

DIM_DATE = "live_star/dim_date"
DIM_PRODUCT = "live_star/dim_product"
DIM_CUSTOMER = "live_star/dim_customer"
FACT_SALES = "live_star/fact_sales"
PENDING = "live_star/pending"
REJECTED_LINES = "live_star/rejected_lines"

_APPLIED_FILES = "live_star/applied_files"
_TABLES = {
    PRODUCT: DIM_PRODUCT,
    CUSTOMER: DIM_CUSTOMER,
    ORDER_HEADER: "live_star/order_header",
    ORDER_DETAIL: "live_star/order_detail",
}
_LINE_KEY = list(ORDER_DETAIL.key)


def seed(store: Store, sources: CleanedSources) -> None:
    """Initialise the star schema from the cleaned sources if it does not exist."""
    if FACT_SALES in store.snapshot():
        return
    seed_dfs = (df.withColumn("drop_date", lit(None).cast("date")) for df in sources)
    with store.publishing() as publication:
        publication.write(DIM_DATE, star.build_calendar(store.spark))
        _merge_new_records(publication, dict(zip(LAYOUTS.values(), seed_dfs)))


def apply_drops(store: Store, landed_lines: DataFrame) -> Publication:
    """Merge files that are new or have grown into all tables, and publish in a single commit."""
    with store.publishing() as publication:
        files = landed_lines.groupBy(*landing.FILE_KEY).count()
        publication.create(_APPLIED_FILES, like=files)
        files = materialize(files.subtract(publication.read(_APPLIED_FILES)))
        if not files.isEmpty():
            file_key = struct(*landing.FILE_KEY).alias("file")
            lines = join_dimension(
                landed_lines.select("*", file_key),
                files.select(file_key),
                "file",
                "left_semi",
            )
            lines = materialize(lines.drop("file"))
            classified = tsv.classify_lines(lines)
            new_records = {
                layout: standardise_records(
                    tsv.parse_raw_rows(classified, layout, "drop_date"), layout
                )
                for layout in LAYOUTS.values()
            }
            run_concurrently(
                store.spark,
                lambda: _merge_new_records(publication, new_records),
                lambda: append_rejected_lines(publication, REJECTED_LINES, lines),
                lambda: publication.append(_APPLIED_FILES, files),
            )
    return publication


def _merge_new_records(
    publication: Publication, new_records: dict[Layout, DataFrame]
) -> None:
    def get_table(layout: Layout, like: DataFrame | None = None) -> KeyedTable:
        return KeyedTable(publication, _TABLES[layout], layout.key, like)

    def merge_source(layout: Layout) -> DataFrame:
        bigint_casts = {
            field: col(field).cast("bigint") for field in layout.fields_of(INT)
        }
        df = (
            new_records[layout]
            .dropna(subset=list(layout.key))
            .withColumns(bigint_casts)
        )
        df = materialize(
            df.select(*_get_layout_columns(layout), "drop_date", POSITION_COLUMN)
        )
        if layout in (PRODUCT, CUSTOMER):
            df = _with_surrogate_keys(publication, layout, df)
        return get_table(layout, like=df).merge(df, rank=_recency_sort_key()).added

    changed = map_concurrently(publication.spark, merge_source, new_records)
    orders = changed[ORDER_HEADER]
    order_lines = join_dimension(
        get_table(ORDER_DETAIL).near(orders), orders, "sales_order_id", "left_semi"
    )
    affected_lines = materialize(
        first_rows(
            union_by_name([changed[ORDER_DETAIL], order_lines]),
            _LINE_KEY,
            POSITION_COLUMN,
        )
    )
    publication.create(PENDING, like=affected_lines)
    lines = affected_lines.unionByName(
        publication.read(PENDING).join(affected_lines, _LINE_KEY, "left_anti")
    )

    sources = CleanedSources(
        publication.read(DIM_PRODUCT).select("product_id", "product_key"),
        publication.read(DIM_CUSTOMER).select("customer_id", "customer_key"),
        get_table(ORDER_HEADER).near(lines),
        lines,
    )
    facts = materialize(star.join_fact_sources(sources).select(*star.fact_columns()))
    fact_table = KeyedTable(publication, FACT_SALES, _LINE_KEY, like=facts)
    stale_keys = materialize(
        fact_table.near(affected_lines)
        .join(affected_lines, _LINE_KEY, "left_semi")
        .select(_LINE_KEY)
    )
    run_concurrently(
        publication.spark,
        lambda: fact_table.update(added=facts, removed=stale_keys),
        lambda: publication.write(PENDING, lines.join(facts, _LINE_KEY, "left_anti")),
    )


def _get_layout_columns(layout: Layout) -> list[ColumnOrName]:
    columns_by_layout = {
        PRODUCT: star.product_columns(),
        CUSTOMER: star.CUSTOMER_ATTRIBUTES,
        ORDER_HEADER: sales.ORDER_FIELDS,
        ORDER_DETAIL: sales.LINE_FIELDS,
    }
    return list(columns_by_layout[layout])


def _recency_sort_key() -> Column:
    negated_days = zeroifnull(-unix_date("drop_date"))
    return struct(
        isnull("drop_date").alias("exported"),
        negated_days.alias("days"),
        POSITION_COLUMN,
    )


def _with_surrogate_keys(
    publication: Publication, layout: Layout, df: DataFrame
) -> DataFrame:
    """Add surrogate keys, reusing existing ones and assigning sequential keys to new ids."""
    table, (natural_key,), surrogate_key = (
        _TABLES[layout],
        layout.key,
        f"{layout.name}_key",
    )
    schema_template = df.withColumn(surrogate_key, lit(0).cast("bigint"))
    existing_keys = (
        KeyedTable(publication, table, layout.key, schema_template)
        .near(df)
        .select(natural_key, surrogate_key)
    )
    first_seen = df.groupBy(natural_key).agg(
        F.min(struct("drop_date", POSITION_COLUMN)).alias("first")
    )
    new_keys = number_rows(
        first_seen.join(existing_keys, natural_key, "left_anti"),
        surrogate_key,
        ["first", natural_key],
    )
    key_offset = publication.state.get(table, 0)
    publication.state[table] = key_offset + new_keys.count()
    return join_dimension(
        df,
        existing_keys.union(
            new_keys.select(natural_key, col(surrogate_key) + key_offset)
        ),
        natural_key,
    )

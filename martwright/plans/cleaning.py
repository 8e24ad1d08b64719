"""Cast, standardise and deduplicate raw source records."""

from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, ifnull, lit, upper

from martwright.functions.parsing import amount, timestamp
from martwright.functions.text import standard_color, trimmed, trimmed_or_null
from martwright.operators.keys import first_rows
from martwright.sources.layouts import (
    AMOUNT,
    CUSTOMER,
    POSITION_COLUMN,
    PRODUCT,
    TEXT,
    TIME,
    Layout,
)

MISSING_ID = -1

# Product table columns maintained by incremental loads and change data capture.
PUBLISHED_PRODUCT_COLUMNS = (
    "product_id",
    "name",
    "product_number",
    "color",
    "standard_cost",
    "list_price",
    "modified_date",
)


class CleanedSources(NamedTuple):
    """The four source tables, cleaned and deduplicated by key."""

    products: DataFrame
    customers: DataFrame
    headers: DataFrame
    details: DataFrame


@cache
def field_readers(layout: Layout, blank_as_null: bool = False) -> Mapping[str, Column]:
    """Return a parsing expression per raw string field. Cached because every plan needs them."""
    parsers = {
        TEXT: trimmed_or_null if blank_as_null else trimmed,
        AMOUNT: amount,
        TIME: timestamp,
    }
    return {
        name: parsers[field_type](name)
        for name, field_type in layout.fields.items()
        if field_type in parsers
    }


def cast_columns(
    raw_df: DataFrame, layout: Layout, blank_as_null: bool = False
) -> DataFrame:
    """Trim strings and parse amounts and timestamps.

    Unparseable values become null. Other columns pass through unchanged.
    """
    return _replace_columns(raw_df, field_readers(layout, blank_as_null))


def standardise_records(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Cast columns, standardise colors and account numbers, and fill null person/store IDs with -1.

    Products also get ``is_invalid_price``: a negative price or cost is flagged, not dropped.
    """
    df = _replace_columns(raw_df, _standardisation_exprs(layout))
    if layout is PRODUCT:
        is_invalid_price = expr("(list_price < 0 OR standard_cost < 0) IS TRUE")
        return df.withColumn("is_invalid_price", is_invalid_price)
    return df


def clean_and_deduplicate(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Standardise records and keep the first row for each non-null key.

    Casting before the shuffle reduces shuffle size and prevents a downstream filter on a typed
    column from making Spark parse the string a second time.
    """
    return first_rows(standardise_records(raw_df, layout), layout.key, POSITION_COLUMN)


@cache
def _standardisation_exprs(layout: Layout) -> Mapping[str, Column]:
    exprs = dict(field_readers(layout))
    if layout is PRODUCT:
        exprs["color"] = standard_color("color")
    if layout is CUSTOMER:
        exprs["account_number"] = upper(exprs["account_number"])
        exprs |= {
            name: ifnull(name, lit(MISSING_ID)) for name in ("person_id", "store_id")
        }
    return exprs


def _replace_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns({name: exprs[name] for name in df.columns if name in exprs})

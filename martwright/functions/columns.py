"""Helpers for building column expressions shared across the plans."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    from_json,
    inline,
    lit,
    nullif,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote an external column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [as_column(col).alias(name) for name, col in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Build a generator column that emits one row per mapping, with its keys as column names."""
    return inline(array(*(struct(*alias_columns(**row)) for row in rows)))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this sends all values to the JVM in one call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none match."""
    labels = (when(condition, name) for name, condition in conditions.items())
    return nullif(concat_ws(",", *labels), lit(""))

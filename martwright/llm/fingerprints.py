"""Content hashes used as compact join keys, so results can be shuffled without the full text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, struct, substring, unhex

from martwright.functions.columns import ColumnOrName


def fingerprint(column: ColumnOrName) -> Column:
    """Hash a string or binary column to a 128-bit join or grouping key. Nulls stay null."""
    return unhex(substring(sha2(column, 256), 1, 32))


def fingerprint_rows(docs: DataFrame, content_col: ColumnOrName = "text") -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions and add a fingerprint ``key``."""
    return docs.select(struct("*").alias("row"), fingerprint(content_col).alias("key"))

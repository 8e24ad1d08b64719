"""Change data capture (CDC) between two versions of a keyed table, and full-table comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from martwright.functions.columns import (
    any_of,
    alias_columns,
    concat_matching_names,
    quoted,
)
from martwright.functions.numbers import total
from martwright.functions.text import null_as_empty
from martwright.operators.joins import cross_join_aggregates
from martwright.scratch import materialize

NEW = "NEW"
UPDATED = "UPDATED"
DELETED = "DELETED"
UNCHANGED = "UNCHANGED"
STATUSES = (NEW, UPDATED, DELETED, UNCHANGED)

_CHECKSUM_BUCKETS = 1024


def capture_changes(
    source: DataFrame,
    target: DataFrame,
    key_columns: Sequence[str],
    compared: Sequence[str],
) -> DataFrame:
    """Assign a CDC status to every key in either table. Keys must be unique within each table.

    Returns the target's columns, ``cdc_status`` and ``changed_columns``. New and updated rows take
    their values from the source and the rest from the target, so dropping deleted rows gives the
    merged table. Comparison is null-safe and treats null and the empty string as equal.
    """
    dtypes = dict(target.dtypes)
    new, old = col("_new"), col("_old")

    def has_changed(name: str) -> Column:
        if dtypes[name] == "string":
            return null_as_empty(new[name]) != null_as_empty(old[name])
        return ~new[name].eqNullSafe(old[name])

    row = struct(*target.columns)
    joined = source.select(*key_columns, row.alias("_new")).join(
        target.select(*key_columns, row.alias("_old")), list(key_columns), "full"
    )
    changed_columns = concat_matching_names(
        {name: has_changed(name) for name in compared}
    )
    status = (
        when(old.isNull(), NEW)
        .when(new.isNull(), DELETED)
        .when(isnull("changed_columns"), UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        joined.withColumn(
            "changed_columns", when(new.isNotNull() & old.isNotNull(), changed_columns)
        )
        .withColumn("cdc_status", status)
        .withColumn(
            "_row", when(col("cdc_status").isin(NEW, UPDATED), new).otherwise(old)
        )
        .select("_row.*", "cdc_status", "changed_columns")
    )


def compare_tables(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row of ``first_rows``, ``second_rows`` and ``differing_rows`` counts.

    Counts include duplicates. Rows are hashed into buckets, and a bucket is considered equal if its
    row count and two 64-bit checksums match on both sides. Only rows in mismatched buckets are
    shuffled and compared by value. Both tables are read twice, so they should be materialized.
    """
    combined = first.selectExpr("*", "1 AS _side").unionByName(
        second.selectExpr("*", "-1 AS _side")
    )
    columns = [*map(quoted, first.columns)]
    side = col("_side")
    # Spark's hashes skip nulls, so include null flags to detect a value moving to a null column.
    bucket_hash, *digests = (
        xxhash64(lit(seed), *columns, *map(isnull, columns)) for seed in range(3)
    )
    bucketed = combined.withColumn("_bucket", pmod(bucket_hash, lit(_CHECKSUM_BUCKETS)))
    # Sum the 32-bit halves separately so a bucket can hold 2^31 rows without overflow.
    halves = [
        shiftright(digest, shift).bitwiseAND(2**32 - 1)
        for digest in digests
        for shift in (0, 32)
    ]
    aggregates = alias_columns(
        first_rows=count_if(side > 0),
        second_rows=count_if(side < 0),
        differs=any_of(F.sum(side * term) != 0 for term in (1, *halves)),
    )
    buckets = materialize(bucketed.groupBy("_bucket").agg(*aggregates))
    candidates = bucketed.join(
        broadcast(buckets.filter("differs")), "_bucket", "left_semi"
    )
    count_diffs = candidates.groupBy(columns).agg(F.sum(side).alias("_surplus"))
    return cross_join_aggregates(
        buckets.agg(
            *alias_columns(
                first_rows=total("first_rows"), second_rows=total("second_rows")
            )
        ),
        count_diffs.agg(total(F.abs("_surplus")).alias("differing_rows")),
    )

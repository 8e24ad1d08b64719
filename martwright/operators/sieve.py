"""Bloom filter joins that avoid shuffling a large table when few of its rows match.

The lookup side's join keys are hashed into a fixed-size Bloom filter, which is broadcast. Only rows
that pass the filter enter the exact join. With too many keys, the false positive rate rises and
this degrades to a regular shuffle join, but the result is the same.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from martwright.functions.columns import quoted
from martwright.operators.joins import fits_broadcast, join_dimension, union_by_name
from martwright.scratch import materialize

# Maximum filter size in 64-bit words (one per row), enough for about 30 million keys.
FILTER_WORDS = 2**21


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``lookup_df``'s keys."""
    digest = xxhash64(*key)
    word_index = digest.bitwiseAND(FILTER_WORDS - 1)
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), _extract_six_bits(digest, shift)
        )
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    # Align the key types, because equal numbers of different types hash differently.
    lookup_keys = lookup_df.select(
        [col(name).try_cast(rows.schema[name].dataType) for name in key]
    )
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    columns = [quoted(name) for name in rows.columns]
    return joined_df.filter(might_match).select(columns), joined_df.filter(
        ~might_match
    ).select(columns)


def bloom_left_join(rows: DataFrame, lookup_df: DataFrame, *key: str) -> DataFrame:
    """Left join to ``lookup_df``, which must have one row per key, using a Bloom prefilter.

    Both inputs are scanned twice, so they should be materialized.
    """
    candidates, unmatched_df = split_by_bloom_filter(rows, lookup_df, *key)
    return join_dimension(candidates, lookup_df, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def drop_orphans(
    rows: DataFrame, parents: Sequence[DataFrame], id_col: str
) -> DataFrame:
    """Keep rows that match every parent on all of that parent's columns. Null keys never match.

    Orphans are expected to be rare. Unless all parents can be broadcast, orphans are detected from
    the join keys alone, and only rows that may share an orphan's ``id_col`` are shuffled in full.
    """

    def semi_join_parents(df: DataFrame) -> DataFrame:
        for parent_keys in parents:
            df = join_dimension(df, parent_keys, parent_keys.columns, "left_semi")
        return df.select(*map(quoted, rows.columns))

    def find_orphan_candidates(parent_keys: DataFrame) -> DataFrame:
        if fits_broadcast(parent_keys):
            return join_dimension(rows, parent_keys, parent_keys.columns, "left_anti")
        unmatched_keys = (
            rows.select(parent_keys.columns)
            .distinct()
            .join(parent_keys, parent_keys.columns, "left_anti")
        )
        return split_by_bloom_filter(rows, unmatched_keys, *parent_keys.columns)[0]

    if all(map(fits_broadcast, parents)):
        return semi_join_parents(rows)
    candidate_ids = (
        find_orphan_candidates(parent_keys).select(id_col) for parent_keys in parents
    )
    candidates, valid_df = split_by_bloom_filter(
        rows, materialize(union_by_name(candidate_ids)), id_col
    )
    return valid_df.union(semi_join_parents(candidates))


def _extract_six_bits(digest: Column, shift: int) -> Column:
    return shiftright(digest, shift).bitwiseAND(63).cast("int")

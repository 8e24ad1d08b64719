"""A generalised suffix array built by prefix doubling, and its longest common prefix (LCP) intervals.

Each iteration ranks all suffixes by twice as many symbols as the previous one, by pairing a
suffix's rank with that of the suffix half that length ahead (Manber and Myers, 1993). Only distinct
pairs are sorted, so a prefix shared by many suffixes does not skew the sort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lead,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.operators.joins import join_dimension
from martwright.operators.ordering import SortedRows
from martwright.scratch import IterationCheckpointer, materialize

SUFFIX_KEY = ["sequence", "offset"]


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Build a suffix array over each ``sequence``'s ``symbols``, an array of any orderable type.

    Returns ``sequence``, ``offset`` (zero-based), ``place`` (one-based) and ``lcp``, the length of
    the prefix shared with the preceding suffix. Equal suffixes are ordered by sequence.
    """
    levels = _rank_by_prefix_doubling(sequences)
    checkpointer = IterationCheckpointer(sequences.sparkSession)
    suffixes = (
        SortedRows.of(
            levels[-1].select(*SUFFIX_KEY, "remaining", "rank"), ["rank", *SUFFIX_KEY]
        )
        .with_position("place")
        .with_previous(before=struct("rank", *SUFFIX_KEY))
        .rows()
        .withColumn("lcp", expr("if(rank = before.rank, remaining, 0)"))
    )
    # Extend the LCP by progressively shorter blocks, using their ranks to test equality. Comparing
    # three consecutive blocks allows every other level to be skipped.
    equal_blocks = """
        CASE WHEN (own.rank = other.rank) IS NOT TRUE THEN 0
             WHEN (own.next = other.next) IS NOT TRUE THEN 1
             WHEN (own.third = other.third) IS NOT TRUE THEN 2 ELSE 3 END
    """
    for level in reversed(range(0, len(levels) - 1, 2)):
        ranks = (
            levels[level]
            .filter("shared")
            .select(*SUFFIX_KEY, struct("rank", "next", "third"))
        )
        for qualifier, alias in (("", "own"), ("before.", "other")):
            join_condition = expr(
                f"{qualifier}sequence = at_sequence AND {qualifier}offset + lcp = at_offset"
            )
            blocks = ranks.toDF("at_sequence", "at_offset", alias)
            suffixes = suffixes.join(blocks, join_condition, "left").drop(
                "at_sequence", "at_offset"
            )
        extended_lcp = expr(f"least(lcp + {1 << level} * ({equal_blocks}), remaining)")
        suffixes = checkpointer.advance(
            suffixes.withColumn("lcp", extended_lcp).drop("own", "other")
        )
    return suffixes.select(*SUFFIX_KEY, "place", "lcp")


def find_later_occurrences(suffixes: DataFrame, max_depth: int) -> DataFrame:
    """Return all but the earliest suffix of each LCP interval at depths 1 to ``max_depth``.

    Each row includes the full ``length`` of its interval's common prefix, which may be much
    longer, and the ``source_sequence`` of the earliest suffix.
    """
    depths = range(1, max_depth + 1)
    boundaries = {
        f"start_{depth}": when(col("lcp") < depth, col("place")) for depth in depths
    }
    starts = array(*(coalesce(boundary, name) for name, boundary in boundaries.items()))
    members = materialize(
        SortedRows.of(suffixes, ["place"])
        .with_previous(**boundaries)
        .rows()
        .select(*suffixes.columns, posexplode(starts).alias("depth", "start"))
    )
    inner_lcp = when(col("place") > col("start"), col("lcp"))
    intervals = members.groupBy("depth", "start").agg(
        *alias_columns(length=F.min(inner_lcp), earliest=F.min(struct(*SUFFIX_KEY)))
    )
    repeats = join_dimension(
        members, intervals.filter("length IS NOT NULL"), ["depth", "start"]
    )
    return repeats.filter(struct(*SUFFIX_KEY) != col("earliest")).select(
        *SUFFIX_KEY, "length", col("earliest.sequence").alias("source_sequence")
    )


def _rank_by_prefix_doubling(sequences: DataFrame) -> list[DataFrame]:
    """Rank suffixes by their first 1, 2, 4... symbols, until only equal suffixes share a rank.

    ``shared`` is false for a unique rank, and ``tied`` is false once a rank cannot split further.
    """
    ranked = sequences.select(
        "sequence",
        size("symbols").alias("size"),
        posexplode("symbols").alias("offset", "rank"),
    ).selectExpr(
        *SUFFIX_KEY,
        "size - offset AS remaining",
        "rank",
        "true AS shared",
        "true AS tied",
    )
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    levels = []
    while True:
        prefix_length = 1 << len(levels)
        next_rank, third_rank = (
            lead("rank", n * prefix_length).over(sequence_window) for n in (1, 2)
        )
        level = materialize(
            ranked.withColumns({"next": next_rank, "third": third_rank})
        )
        levels.append(level)
        if level.filter("tied").isEmpty():
            return levels
        paired = level.select(
            *SUFFIX_KEY, "remaining", struct("rank", "next").alias("pair")
        )
        is_shared = count("*") > 1
        # Ids increase across sorted partitions, which is enough as ranks need not be consecutive.
        pair_ranks = (
            paired.groupBy("pair")
            .agg(
                *alias_columns(
                    shared=is_shared,
                    tied=is_shared & (F.max("remaining") > 2 * prefix_length),
                )
            )
            .orderBy("pair.rank", "pair.next")
            .withColumn("rank", monotonically_increasing_id())
        )
        ranked = paired.join(pair_ranks, "pair").drop("pair")

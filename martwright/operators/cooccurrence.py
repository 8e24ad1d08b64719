"""Exact co-occurrence counts for item pairs that meet a minimum support.

Enumerating all pairs is quadratic in the size of the largest basket. Two lossless pruning rules
avoid this. First, an item in fewer than ``minimum`` baskets cannot be in a frequent pair. Second, a
pair that shares ``minimum`` baskets shares one outside each item's ``minimum - 1`` largest. An
item's largest oversized baskets can therefore be withheld from candidate generation and only probed
for candidates generated elsewhere (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from martwright.functions.numbers import to_double, total
from martwright.operators.joins import join_dimension, union_by_name
from martwright.scratch import materialize
from martwright.session import run_concurrently

_PAIR_COLUMNS = ["item_a", "item_b"]

# Target number of pairs per task. Affects partitioning only, not the result.
PAIRS_PER_TASK = 1_000_000
_BATCHES_PER_TASK = 32


def find_frequent_pairs(
    basket_items: DataFrame, minimum: int, tile_size: int = 256
) -> DataFrame:
    """Find pairs sharing at least ``minimum`` baskets, given distinct ``basket``, ``item`` rows.

    Returns ``item_a`` < ``item_b``, their ``shared`` basket count, the per-item basket counts
    ``baskets_a`` and ``baskets_b``, and ``lift``. ``basket_items`` is read several times, so it
    should be materialized. Baskets larger than ``tile_size`` are treated as oversized; this affects
    only how the work is partitioned.
    """
    frequent_items, basket_count = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(
            basket_items.groupBy("item").count().filter(col("count") >= minimum)
        ),
        basket_items.select("basket").distinct().count,
    )
    filtered = join_dimension(basket_items, frequent_items, "item", "left_semi")
    basket_sizes = (
        filtered.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    with_sizes = materialize(join_dimension(filtered, basket_sizes, "basket"))

    pairs = _count_shared_baskets(with_sizes, minimum, tile_size).filter(
        col("shared") >= minimum
    )
    for side in "ab":
        pairs = join_dimension(
            pairs,
            frequent_items.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
        )
    lift = (
        to_double("shared") * basket_count / (to_double("baskets_a") * col("baskets_b"))
    )
    return pairs.select(
        *_PAIR_COLUMNS, "shared", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_shared_baskets(
    basket_items: DataFrame, minimum: int, tile_size: int
) -> DataFrame:
    """Count ``shared`` baskets per candidate pair. Counts of at least ``minimum`` are exact."""
    oversized = basket_items.filter(col("size") > tile_size)
    if oversized.isEmpty():
        return _count_candidate_pairs(basket_items, tile_size)
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    withheld = materialize(
        oversized.withColumn("place", size_rank).filter(col("place") < minimum)
    )
    candidates = _count_candidate_pairs(
        basket_items.join(withheld, ["basket", "item"], "left_anti"), tile_size
    )
    viable_candidates = materialize(_prune_candidates(candidates, withheld, minimum))
    matches = _match_oversized_baskets(
        viable_candidates, oversized.select("basket", "item")
    )
    counts = viable_candidates.select(matches.columns).union(matches)
    return counts.groupBy(_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _count_candidate_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count item pairs, splitting baskets into tiles so no task holds a whole large basket.

    Spark sizes tasks by input bytes, which is a poor predictor of how many pairs they generate.
    The total pair count is therefore computed first and used to set the number of partitions.
    """
    num_tiles = ceil(col("size") / tile_size).cast("int")
    by_tile = basket_items.groupBy(
        "basket", pmod(F.hash("item"), num_tiles).alias("tile")
    )
    tiles = materialize(by_tile.agg(collect_list("item").alias("items")))
    basket_sizes = tiles.groupBy("basket").agg(F.sum(size("items")).alias("size"))
    pair_count = basket_sizes.agg(total(expr("size * (size - 1) DIV 2"))).first()[0]
    parallelism = basket_items.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(pair_count / PAIRS_PER_TASK))

    other_tiles = tiles.toDF("basket", "other_tile", "others")
    cross_tile_pairs = tiles.join(other_tiles, "basket").filter("tile < other_tile")
    tile_pairs = union_by_name(
        [cross_tile_pairs, tiles.selectExpr("*", "tile AS other_tile")]
    )
    batch = pmod(
        xxhash64("basket", "tile", "other_tile"),
        lit(num_partitions * _BATCHES_PER_TASK),
    )
    pairs = (
        tile_pairs.withColumn("batch", batch)
        .repartition(num_partitions, "batch")
        .withColumn("item", explode("items"))
        .withColumn("other", explode(coalesce("others", "items")))
        .filter("tile < other_tile OR item < other")
        .selectExpr(
            "batch", "least(item, other) AS item_a", "greatest(item, other) AS item_b"
        )
    )
    # Pre-aggregate each batch within its partition, so even a pair in every basket shuffles few rows.
    partial_counts = pairs.groupBy("batch", *_PAIR_COLUMNS).count().drop("batch")
    return (
        partial_counts.repartition(num_partitions, *_PAIR_COLUMNS)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("count").alias("shared"))
    )


def _prune_candidates(
    candidates: DataFrame, withheld: DataFrame, minimum: int
) -> DataFrame:
    """Keep pairs that could reach ``minimum`` with the baskets in ``held_a`` and ``held_b``."""
    # These lists are bounded because each item has fewer than ``minimum`` withheld baskets.
    withheld_by_item = withheld.groupBy("item").agg(collect_list("basket"))
    pairs = candidates
    for side in "ab":
        pairs = join_dimension(
            pairs,
            withheld_by_item.toDF(f"item_{side}", f"held_{side}"),
            f"item_{side}",
            "left",
        )
    withheld_counts = (zeroifnull(array_size(f"held_{side}")) for side in "ab")
    return pairs.filter(col("shared") + least(*withheld_counts) >= minimum)


def _match_oversized_baskets(candidates: DataFrame, oversized: DataFrame) -> DataFrame:
    """Return one row per pair and shared basket that was withheld for either item."""
    probes = candidates.select(
        *_PAIR_COLUMNS, explode(array_union("held_a", "held_b")).alias("basket")
    )
    for item_column in _PAIR_COLUMNS:
        probes = join_dimension(
            probes,
            oversized.toDF("basket", item_column),
            ["basket", item_column],
            "left_semi",
        )
    return probes.select(*_PAIR_COLUMNS, lit(1).alias("shared"))

"""Near duplicates by the exact Jaccard similarity of their word shingles.

A document's set is its distinct shingles of ``width`` words, compared by 63-bit hashes. With fewer
words the whole sequence is one shingle. A null or blank text has an empty set and links with
nothing, not even with its own copies. Every row is a document, also if it repeats another.

Equal texts are joined as one. Texts that share a signature (see ``prefixes``) form a bucket, and
a bucket is never expanded into its pairs. Its members are first verified against its most typical
one, which connects nearly all of a group of copies. Only buckets that still span several groups
are then verified further, across those groups, in tiles of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    asc_nulls_last,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from martwright.functions.columns import alias_columns
from martwright.llm import arrays
from martwright.llm.fingerprints import fingerprint, fingerprint_rows
from martwright.llm.groups import find_link_components, relabel_components
from martwright.llm.prefixes import build_prefix_signatures
from martwright.llm.word_batches import build_word_batches
from martwright.llm.workspace import workspace
from martwright.operators.joins import join_dimension
from martwright.operators.sieve import split_by_bloom_filter
from martwright.scratch import materialize, scratch_scope

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# The shingles on each side of a tile. Counting some more for each set also bounds their number.
BLOCK_SHINGLES = 2**19
_SHINGLES_PER_SET = 200


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that can be reached by links, null if all of them are.
    """
    with workspace(docs.sparkSession) as keep:
        members = _JaccardIndex(docs, threshold, width).grouped_members()
        lowest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        grouped = join_dimension(members, lowest, "component")
        return keep(
            grouped.select("doc_id", col("size").alias("n_shingles"), "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """One unchanged row of each group: that of the smallest id, with ties broken by content."""
    with workspace(docs.sparkSession) as keep:
        members = _JaccardIndex(docs, threshold, width).grouped_members()
        groups = members.groupBy("component").agg(
            count("*").alias("rows"),
            F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias("first"),
        )
        texts = members.select("key", "component").distinct()
        copied = join_dimension(texts, groups.filter("rows > 1"), "component")
        verdicts = keep(copied.selectExpr("key", "key = first AS stays"))
    suspects, others = split_by_bloom_filter(fingerprint_rows(docs), verdicts, "key")
    judged = join_dimension(suspects, verdicts, "key", "left")
    order = Window.partitionBy("key").orderBy(
        asc_nulls_last("row.doc_id"), to_json("row")
    )
    staying = judged.filter("stays").withColumn("place", row_number().over(order))
    firsts = staying.filter("place = 1")
    alone = judged.filter("stays IS NULL").select("row").union(others.select("row"))
    return alone.union(firsts.select("row")).select("row.*")


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """``left_id``, ``right_id`` and ``similarity`` of every link between different texts.

    A text goes by the smallest id of its copies. The result grows with the square of a group of
    near copies, so this is for inspection; the groups themselves do not need it.
    """
    with workspace(docs.sparkSession) as keep:
        join = _JaccardIndex(docs, threshold, width)
        links = join.every_link()
        ids = join.members.groupBy("node").agg(F.min("doc_id"))
        for side in ("left", "right"):
            links = join_dimension(links, ids.toDF(side, f"{side}_id"), side)
        ends = "left_id", "right_id"
        ordered = alias_columns(left_id=least(*ends), right_id=greatest(*ends))
        return keep(links.select(*ordered, "similarity"))


class _JaccardIndex:
    """The index of one corpus. A text is a ``node``, numbered like the first row that holds it."""

    def __init__(self, docs: DataFrame, threshold: float, width: int):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "Need a threshold in (0, 1] and shingles of at least one word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        with scratch_scope(docs.sparkSession) as keep:
            key = fingerprint(nvl("text", lit(""))).alias("key")
            batches = build_word_batches(docs, "doc_id", key)
            rows = batches.select("batch", posexplode("documents")).selectExpr(
                "batch", "batch + pos AS number", "col.*"
            )
            originals = rows.groupBy("key").agg(
                *alias_columns(batch=F.min("batch"), node=F.min("number"))
            )
            self.members = keep(join_dimension(rows, originals, "key").drop("batch"))
            self._sets = keep(
                build_prefix_signatures(batches, originals, width, self._threshold)
            )
        self._shared = self._sets.filter(size("shared") > 0).select(
            "node", "size", "shared"
        )
        self._postings = materialize(self._shared_buckets())

    def grouped_members(self) -> DataFrame:
        """``doc_id``, ``key``, ``size`` and ``component`` of every row."""
        around_pivots = find_link_components(self._pivot_links())
        nodes = relabel_components(
            self._sets.selectExpr("node", "size", "node AS component"), around_pivots
        )
        unverified = self._postings.filter("node != pivot AND members > 2")
        if not unverified.isEmpty():
            nodes = relabel_components(
                nodes, find_link_components(self._tile_links(unverified, around_pivots))
            )
        members = join_dimension(self.members, nodes, "node").selectExpr(
            "doc_id", "key", "size", "if(size > 0, component, number) AS component"
        )
        return materialize(members)

    def every_link(self) -> DataFrame:
        """``left``, ``right`` and ``similarity`` of all similar nodes."""
        return self._tile_links(self._postings, components=None)

    def _shared_buckets(self) -> DataFrame:
        """The postings, with their bucket's size and pivot. Of equal buckets one is kept."""
        postings = self._sets.select(
            "node", "rarity", explode("signatures").alias("signature")
        )
        buckets = (
            postings.groupBy("signature")
            .agg(
                count("*").alias("members"),
                bit_xor(xxhash64("node")).alias("member_digest"),
                F.min(struct("rarity", "node"))["node"].alias("pivot"),
            )
            .filter("members > 1")
            .groupBy("pivot", "members", "member_digest")
            .agg(F.min("signature").alias("signature"))
        )
        return join_dimension(postings, buckets, "signature").drop(
            "rarity", "member_digest"
        )

    def _pivot_links(self) -> DataFrame:
        pairs = self._postings.filter("node != pivot").select(
            *alias_columns(left="pivot", right="node")
        )
        pairs = pairs.distinct()
        for side in ("left", "right"):
            pairs = join_dimension(
                pairs, self._shared.toDF(side, f"{side}_size", f"{side}_set"), side
            )
        overlap = size(array_intersect("left_set", "right_set")).cast("long")
        return pairs.filter(
            _meets_jaccard_threshold(
                overlap, expr("left_size + right_size"), self._threshold
            )
        )

    def _blocks(self, postings: DataFrame, components: DataFrame | None) -> DataFrame:
        """The nodes around each pivot, cut into blocks. Its largest component gets its own."""
        nodes = postings.groupBy("node").agg(F.min("pivot").alias("pivot"))
        nodes = join_dimension(
            nodes, self._sets.selectExpr("node", "size", "node AS component"), "node"
        )
        nodes = materialize(
            nodes if components is None else relabel_components(nodes, components)
        )
        volume = F.sum(col("size") + _SHINGLES_PER_SET).alias("volume")
        families = (
            nodes.groupBy("pivot", "component")
            .agg(volume)
            .groupBy("pivot")
            .agg(
                *alias_columns(
                    total=F.sum("volume"), largest=F.max(struct("volume", "component"))
                )
            )
        )
        in_largest = col("component") == col("largest.component")
        rest = col("total") - col("largest.volume")
        peers = when(in_largest, col("largest.volume")).otherwise(rest)
        part = pmod(xxhash64("node"), ceil(peers / BLOCK_SHINGLES))
        block = xxhash64("pivot", in_largest, part).alias("block")
        return materialize(
            join_dimension(nodes, families, "pivot").select("node", "component", block)
        )

    def _tile_links(
        self, postings: DataFrame, components: DataFrame | None
    ) -> DataFrame:
        """Links between the given components, or else between single nodes.

        Two blocks make a tile if they meet in a bucket, unless both bring only members of its main
        component. A set is thus shipped once per block that it is compared with.
        """
        blocks = self._blocks(postings, components)
        every_link = components is None
        only_component = when(
            F.min("component") == F.max("component"), F.min("component")
        )
        meetings = materialize(
            join_dimension(postings, blocks, "node")
            .groupBy("signature", "block")
            .agg(*alias_columns(nodes=count("*"), only=only_component))
        )
        main = F.max(when(isnotnull("only"), struct("nodes", "only")))["only"]
        mains = meetings.groupBy("signature").agg(main.alias("only"))
        strays = join_dimension(meetings, mains, ["signature", "only"], "left_anti")
        tiles = (
            join_dimension(
                meetings, strays.selectExpr("signature", "block AS other"), "signature"
            )
            .selectExpr("least(block, other) AS low", "greatest(block, other) AS high")
            .distinct()
            .withColumn("block", explode(array_distinct(array("low", "high"))))
        )
        threshold = self._threshold
        return (
            tiles.join(join_dimension(blocks, self._shared, "node"), "block")
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _verify_tile(tile, threshold, every_link),
                "left long, right long, similarity double",
            )
        )


def _meets_jaccard_threshold(overlap, both_sizes, threshold: Fraction):
    """The test in whole numbers, for columns and for arrays."""
    return (
        overlap * threshold.denominator >= (both_sizes - overlap) * threshold.numerator
    )


def _verify_tile(tile: pa.Table, threshold: Fraction, every_link: bool) -> pa.Table:
    """Unless ``every_link`` is wanted, sets that are connected already are not compared.

    Which links are found then depends on the order, which has to be the same in every attempt.
    """
    tile = tile.sort_by("node")
    components, sizes, blocks = (
        arrays.numbers(tile[c]) for c in ("component", "size", "block")
    )
    shingles, lengths = arrays.flatten(tile["shared"])
    distinct, shingles = np.unique(shingles, return_inverse=True)
    borders = arrays.lengths_to_offsets(lengths)
    marked = np.zeros(len(distinct), bool)
    groups = components.copy()
    waiting = np.ones(len(sizes), bool)
    diagonal = tile["low"][0] == tile["high"][0]
    lefts = [components[:0]]
    rights = [components[:0]]
    similarities = [np.zeros(0)]
    names, counts = np.unique(components, return_counts=True)
    for probe in np.flatnonzero(components != names[counts.argmax()]):
        waiting[probe] = False
        feasible = _meets_jaccard_threshold(
            np.minimum(lengths, lengths[probe]), sizes + sizes[probe], threshold
        )
        facing = diagonal | (blocks != blocks[probe])
        others = np.flatnonzero(waiting & feasible & facing & (groups != groups[probe]))
        if not len(others):
            continue

        own = shingles[borders[probe] : borders[probe + 1]]
        marked[own] = True
        hits = marked[shingles[arrays.expand_ranges(borders[others], lengths[others])]]
        marked[own] = False
        overlaps = np.add.reduceat(
            hits, arrays.lengths_to_offsets(lengths[others])[:-1], dtype=np.int64
        )
        both_sizes = sizes[others] + sizes[probe]
        linked = _meets_jaccard_threshold(overlaps, both_sizes, threshold)

        lefts.append(np.full(linked.sum(), components[probe]))
        rights.append(components[others[linked]])
        similarities.append((overlaps / (both_sizes - overlaps))[linked])
        if not every_link:
            groups[np.isin(groups, groups[others[linked]])] = groups[probe]
    columns = map(np.concatenate, (lefts, rights, similarities))
    return pa.table(list(columns), names=["left", "right", "similarity"])

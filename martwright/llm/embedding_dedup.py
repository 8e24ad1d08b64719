"""Cluster near-duplicate embeddings into connected components by cosine similarity.

Identical vectors are deduplicated before the search, and links come from a recall-audited neighbour
graph (see ``neighbour_graph``). A vector is saturated if its neighbour list is full. A link between
two saturated vectors may be missing from both lists, so they are compared exactly across
components, and linked components are merged. Their links are then counted exactly within each
component without being materialized: any two vectors within half the threshold angle of the
component's centroid must be linked, and the rest are compared in tiles.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from martwright.functions.columns import alias_columns
from martwright.llm.arrays import numbers
from martwright.llm.groups import find_link_components, relabel_components
from martwright.llm.neighbour_graph import (
    RecallAudit,
    NNDescentConfig,
    Vectors,
    iter_threshold_edges,
)
from martwright.llm.workspace import workspace
from martwright.operators.joins import flag_matches, join_dimension
from martwright.operators.ordering import number_rows
from martwright.scratch import materialize

TILE = 1024
_COSINE_TOLERANCE = 1e-9
# arccos loses half of the significant digits for cosines near 1.
_ANGLE_TOLERANCE = 1e-5


def cluster_embeddings(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Assign each row to a cluster of near-duplicate embeddings.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least
    the threshold. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true if that is the row's own id. Vectors that are null, empty or zero, or contain a null or
    non-finite value, have no links. Vectors of different dimensions are never linked. Duplicate
    rows are linked to each other.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = coalesce(is_finite & exists("embedding", lambda x: x != 0), lit(False))
    df = embeddings.select("vec_id", "embedding")
    with workspace(embeddings.sparkSession) as persist:
        distinct = df.filter(is_valid).groupBy("embedding")
        distinct = distinct.agg(
            *alias_columns(copies=count("*"), first_id=F.min("vec_id"))
        )
        vectors = number_rows(distinct, "node", [xxhash64("embedding"), "embedding"])
        audit = RecallAudit(vectors, config)
        for links in iter_threshold_edges(vectors, config):
            nodes, link_counts = _compute_components_and_link_counts(
                vectors, links, config
            )
            if (recall := audit.recall(link_counts)) >= config.min_recall:
                break
        else:
            raise RuntimeError(
                f"The neighbour graph reached a recall of only {recall:.3f}"
            )

        component_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        enriched = join_dimension(
            join_dimension(nodes, link_counts, "node", "left"),
            component_ids,
            "component",
        )
        assignments = join_dimension(
            df.filter(is_valid), enriched, "embedding"
        ).selectExpr(
            "vec_id", "zeroifnull(links) + copies - 1 AS n_links", "component_id"
        )
        clusters = persist(
            assignments.union(df.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id"))
        )
    is_canonical = col("vec_id").eqNullSafe(col("component_id"))
    return clusters.withColumns({"kept": is_canonical, "audited_recall": lit(recall)})


def _compute_components_and_link_counts(
    vectors: DataFrame, links: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors labelled by ``component``, and the ``links`` count for each ``node``.

    Link counts include duplicate rows of each neighbour.
    """
    saturated_ids = (
        links.groupBy("node").count().filter(col("count") >= config.max_neighbours)
    )
    components = find_link_components(
        links.select(*alias_columns(left="neighbour", right="node"))
    )
    nodes = relabel_components(vectors.withColumn("component", col("node")), components)
    nodes = materialize(flag_matches(nodes, saturated_ids, "node", "saturated"))
    counts = _count_unsaturated_links(links, nodes)
    saturated = nodes.filter("saturated")
    if not saturated.isEmpty():
        component_links = materialize(
            _find_component_links(saturated, config.threshold)
        )
        if not component_links.isEmpty():
            nodes = materialize(
                relabel_components(nodes, find_link_components(component_links))
            )
        counts = counts.union(_count_saturated_links(nodes, config.threshold))
    return nodes, materialize(counts.groupBy("node").agg(F.sum("links").alias("links")))


def _find_component_links(saturated: DataFrame, threshold: float) -> DataFrame:
    """Find component pairs (``left``, ``right``) connected by a link between saturated nodes.

    Components are split into blocks, which are compared only if their bounding balls are close.
    """
    block_counts = saturated.groupBy("component").agg(
        ceil(count("*") / TILE).alias("blocks")
    )
    block = struct("component", pmod(xxhash64("node"), col("blocks")).alias("number"))
    members = join_dimension(saturated, block_counts, "component").select(
        block.alias("block"), "embedding"
    )
    members = materialize(members)
    schema = "block struct<component: long, number: long>, centre array<double>, radius double"
    bounding_balls = materialize(
        members.groupBy("block").applyInArrow(_compute_bounding_ball, schema)
    )
    pair_sides = materialize(
        _find_candidate_block_pairs(bounding_balls, threshold)
    ).selectExpr(
        "left", "right", "stack(2, true, left, false, right) AS (is_left, block)"
    )
    return (
        pair_sides.join(members, "block")
        .groupBy("left", "right")
        .applyInArrow(
            lambda tile: _find_tile_link(tile, threshold), "left long, right long"
        )
    )


def _compute_bounding_ball(members: pa.Table) -> pa.Table:
    """Compute a block's ``centre`` and ``radius``, the largest angle from centre to any member."""
    vectors = Vectors(members["embedding"])
    unit_vectors = vectors.rows / vectors.norms[:, None]
    vector_sum = unit_vectors.sum(axis=0)
    norm = np.linalg.norm(vector_sum)
    centre = vector_sum / norm if norm > _COSINE_TOLERANCE else unit_vectors[0]
    radius = _cosines_to_angles(unit_vectors @ centre).max()
    return pa.table(
        {"block": members["block"][:1], "centre": [centre], "radius": [radius]}
    )


def _find_candidate_block_pairs(
    bounding_balls: DataFrame, threshold: float
) -> DataFrame:
    """Find block pairs (``left``, ``right``) from different components that could be linked."""
    max_angle = math.acos(threshold) + _ANGLE_TOLERANCE
    n_bands = math.ceil(bounding_balls.count() / TILE)

    def find_close_pairs(tile: pa.Table) -> pa.Table:
        left, right = _split_tile(tile)
        distances = _cosines_to_angles(
            Vectors(left["centre"]).cosines(Vectors(right["centre"]))
        )
        distances -= numbers(left["radius"])[:, None] + numbers(right["radius"])
        is_ordered = numbers(left["component"])[:, None] < numbers(right["component"])
        left_idx, right_idx = np.nonzero(is_ordered & (distances <= max_angle))
        return pa.table(
            {
                "left": left["block"].take(left_idx),
                "right": right["block"].take(right_idx),
            }
        )

    block_type = bounding_balls.schema["block"].dataType.simpleString()
    return (
        bounding_balls.withColumn("own", pmod(xxhash64("block"), lit(n_bands)))
        .withColumn("other", explode(expr(f"sequence(0L, {n_bands - 1}L)")))
        .selectExpr(
            *bounding_balls.columns,
            "block.component",
            "stack(2, true, own, other, false, other, own) AS (is_left, left_band, right_band)",
        )
        .groupBy("left_band", "right_band")
        .applyInArrow(find_close_pairs, f"left {block_type}, right {block_type}")
    )


def _find_tile_link(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = (Vectors(side["embedding"]) for side in _split_tile(tile))
    link = pa.table(
        {name: [tile[name][0]["component"].as_py()] for name in ("left", "right")}
    )
    return link if (left.cosines(right) >= threshold).any() else link.slice(0, 0)


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_left = numbers(tile["is_left"])
    return tile.filter(is_left), tile.filter(~is_left)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _count_unsaturated_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return partial link counts per node for unsaturated pairs, including duplicates."""
    unsaturated = nodes.filter("NOT saturated").select("node", "copies")
    symmetric_links = links.union(links.select("neighbour", "node")).distinct()
    weighted_links = join_dimension(
        symmetric_links, unsaturated.toDF("neighbour", "links"), "neighbour"
    )
    return join_dimension(weighted_links, unsaturated, "node", "left_semi").select(
        "node", "links"
    )


def _count_saturated_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return partial link counts per node for pairs with a saturated node, including duplicates."""
    max_abs = array_max(transform("embedding", lambda x: F.abs(x).cast("double")))
    scaled = nodes.withColumn("scaled", _divide_vector("embedding", max_abs))
    normalized = scaled.withColumn(
        "unit", _divide_vector("scaled", sqrt(_dot("scaled", "scaled")))
    )
    centroids = (
        normalized.filter("saturated")
        .select("component", posexplode_outer("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre"))
    )
    core_threshold = math.cos(math.acos(threshold) / 2) + _COSINE_TOLERANCE
    is_central = _dot("unit", "centre") > core_threshold * sqrt(
        _dot("centre", "centre")
    )
    flagged = join_dimension(normalized, centroids, "component").withColumn(
        "core", col("saturated") & is_central
    )
    flagged = materialize(flagged.select(*nodes.columns, "core"))
    component_sizes = flagged.groupBy("component").agg(
        F.sum(when(col("core"), col("copies"))).alias("core_copies"),
        ceil(count_if(~col("core")) / TILE).alias("outer_blocks"),
        ceil(count_if("saturated") / TILE).alias("saturated_blocks"),
    )
    flagged = join_dimension(flagged, component_sizes, "component")

    def replicate_to_tiles(members: DataFrame, side: str, other_side: str) -> DataFrame:
        return members.select(
            *nodes.columns,
            "core",
            lit(side).alias("side"),
            pmod(xxhash64("node"), f"{side}_blocks").alias(f"{side}_block"),
            explode(expr(f"sequence(0, {other_side}_blocks - 1)")).alias(
                f"{other_side}_block"
            ),
        )

    tile_link_counts = (
        replicate_to_tiles(flagged.filter("NOT core"), "outer", "saturated")
        .unionByName(
            replicate_to_tiles(
                flagged.filter("saturated AND outer_blocks > 0"), "saturated", "outer"
            )
        )
        .groupBy("component", "outer_block", "saturated_block")
        .applyInArrow(
            lambda tile: _count_tile_links(tile, threshold), "node long, links long"
        )
    )
    return tile_link_counts.union(
        flagged.filter("core").selectExpr("node", "core_copies - copies")
    )


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _divide_vector(vector_col: str, divisor: Column) -> Column:
    return zip_with(
        vector_col, array_repeat(divisor, size(vector_col)), lambda x, y: x / y
    )


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    is_outer = numbers(tile["side"]) == "outer"
    outer = tile.filter(is_outer)
    saturated = tile.filter(~is_outer)
    adjacency = (
        Vectors(outer["embedding"]).cosines(Vectors(saturated["embedding"]))
        >= threshold
    )
    adjacency &= numbers(outer["node"])[:, None] != numbers(saturated["node"])
    # Saturated non-core pairs appear twice, so count only the outer side to avoid double counting.
    appears_once = ~numbers(outer["saturated"])[:, None] | numbers(saturated["core"])
    links = adjacency @ numbers(saturated["copies"]), numbers(outer["copies"]) @ (
        adjacency & appears_once
    )
    nodes = numbers(outer["node"]), numbers(saturated["node"])
    return pa.table({"node": np.concatenate(nodes), "links": np.concatenate(links)})

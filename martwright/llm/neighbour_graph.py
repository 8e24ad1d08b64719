"""An NN-descent nearest-neighbour graph of each vector's neighbours above a similarity threshold.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011). Neighbour lists are initialised by random hyperplane projection. Each
iteration then compares every vector's forward and reverse neighbours with each other. A list
doubles in capacity when it fills up with links (edges that meet the threshold). Comparisons run
within fixed-size cells, so neither hub nodes nor large groups of duplicates cause task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.columns import alias_columns
from martwright.llm import arrays
from martwright.operators.joins import join_dimension
from martwright.operators.ordering import number_rows
from martwright.scratch import IterationCheckpointer, materialize

CELL_SIZE = 256
_AUDIT_BLOCK_SIZE = 1024
# Larger samples are broadcast in batches of about this many vectors.
_AUDIT_BATCH_SIZE = 16_384
_NUM_HYPERPLANES = 62
# NN-descent has converged once at most this fraction of the links of unsaturated nodes is new.
_SETTLED = 0.002


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for the NN-descent search and its recall audit.

    Neighbour lists start at ``neighbours`` entries and double up to ``max_neighbours``; a vector
    with that many links is saturated. The audit compares about ``audit_size`` vectors with all
    others by brute force, and grows the sample until ``audit_linked`` of them are linked but not
    saturated, or no vectors remain. While recall is below ``min_recall``, the search is retried
    with twice the list size and new ``projections``. It raises after ``attempts`` failed attempts.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 64
    projections: int = 12
    audit_size: int = 2000
    min_recall: float = 0.95
    attempts: int = 4
    seed: int = 0
    audit_linked: int = 200

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or not 0 < self.neighbours <= self.max_neighbours < CELL_SIZE
        ):
            raise ValueError(
                f"Need a threshold in (0, 1] and lists of 1 to {CELL_SIZE - 1} neighbours"
            )
        if min(self.audit_size, self.attempts) < 1:
            raise ValueError("Need at least one audited vector and one attempt")


class Vectors:
    """A task-local batch of finite, non-zero vectors. Vectors of different lengths never match."""

    def __init__(self, embeddings: arrays.ArrowArray):
        values, self.lengths = arrays.flatten(embeddings)
        rows = np.zeros((len(self.lengths), self.lengths.max(initial=1)))
        rows[np.arange(rows.shape[1]) < self.lengths[:, None]] = values
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        self.rows = np.ldexp(
            rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.rows, axis=1)

    def cosines(self, other: "Vectors") -> np.ndarray:
        dim = min(self.rows.shape[1], other.rows.shape[1])
        cosines = self.rows[:, :dim] @ other.rows[:, :dim].T
        cosines /= np.outer(self.norms, other.norms)
        cosines[self.lengths[:, None] != other.lengths] = -np.inf
        return cosines


def iter_threshold_edges(
    vectors: DataFrame, config: NNDescentConfig
) -> Iterator[DataFrame]:
    """Yield the links (``node``, ``neighbour``) between numbered vectors after each attempt.

    A node with ``max_neighbours`` links may have more that are not returned. Each attempt releases
    the previous attempt's result.
    """
    graph = _NeighbourGraph(vectors, config)
    for attempt in range(config.attempts):
        graph.list_size = min(config.neighbours << attempt, config.max_neighbours)
        graph.seed(config.projections << attempt)
        graph.join_neighbours()
        while not graph.has_settled():
            graph.join_neighbours()
        yield graph.links()


class RecallAudit:
    """Ground-truth link counts for a sample of numbered vectors, computed by brute force.

    The sample grows when links are rare, as only a full scan can prove that there are none.
    """

    def __init__(self, vectors: DataFrame, config: NNDescentConfig):
        total = vectors.count()
        checkpointer = IterationCheckpointer(vectors.sparkSession)
        sample_key = pmod(xxhash64("node", lit(config.seed)), lit(total))
        self._saturated = col("partners") >= config.max_neighbours
        self._truth = vectors.selectExpr(
            "node", "0L AS partners", "0L AS true_links"
        ).limit(0)
        n_audited = n_linked = 0
        while n_audited < total and (
            n_audited < config.audit_size or n_linked < config.audit_linked
        ):
            batch_size = min(max(n_audited, config.audit_size), _AUDIT_BATCH_SIZE)
            sample = vectors.filter(
                sample_key.between(n_audited, n_audited + batch_size - 1)
            )
            counts = _count_true_links(vectors, sample, config.threshold)
            self._truth = checkpointer.advance(self._truth.union(counts))
            n_audited = n_audited + batch_size
            n_linked = self._truth.filter(~self._saturated).count()

    def recall(self, link_counts: DataFrame) -> float:
        """Return the mean recall per ``node``, given its ``links`` count including duplicates.

        Large clusters are easy to find and would mask missed pairs, so saturated and unsaturated
        vectors are averaged separately and the lower mean is returned.
        """
        joined = join_dimension(self._truth, link_counts, "node", "left")
        mean_recall = avg(zeroifnull("links") / col("true_links")).alias("share")
        means = joined.groupBy(self._saturated).agg(mean_recall).collect()
        return min((mean.share for mean in means), default=1.0)


class _NeighbourGraph:
    def __init__(self, vectors: DataFrame, config: NNDescentConfig):
        self.list_size = config.neighbours
        self._vectors = vectors.select("node", "embedding")
        self._descent = config
        edge_exprs = "node", "node AS neighbour", "1d AS cosine", "0 AS found_in"
        self._edges = vectors.selectExpr(*edge_exprs).limit(0)
        self._linked = col("cosine") >= config.threshold
        self._generations = IterationCheckpointer(vectors.sparkSession)
        self._passes = 0

    def links(self) -> DataFrame:
        return self._edges.filter(self._linked).select("node", "neighbour")

    def has_settled(self) -> bool:
        """Check convergence: the last iteration added almost no links to unsaturated nodes."""
        n_new = count_if(col("found_in") == self._passes - 1)
        by_node = self._edges.filter(self._linked).groupBy("node")
        link_counts = by_node.agg(*alias_columns(links=count("*"), new=n_new))
        unsaturated = link_counts.filter(col("links") < self._descent.max_neighbours)
        return not unsaturated.agg(F.sum("new") > _SETTLED * F.sum("links")).first()[0]

    def seed(self, n_projections: int) -> None:
        """Seed the graph by comparing vectors that sort together by random hyperplane hash."""
        seed = [self._descent.seed, self._passes]

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = Vectors(batch["embedding"])
                for projection_id in range(n_projections):
                    rng = np.random.default_rng([*seed, projection_id])
                    planes = rng.normal(size=(vectors.rows.shape[1], _NUM_HYPERPLANES))
                    sign_bits = vectors.rows @ planes > 0
                    yield pa.record_batch(
                        {
                            "node": batch["node"],
                            "area": vectors.lengths * n_projections + projection_id,
                            "code": sign_bits @ (1 << np.arange(_NUM_HYPERPLANES)),
                        }
                    )

        self._compare(
            self._vectors.mapInArrow(project, "node long, area long, code long")
        )

    def join_neighbours(self) -> None:
        """Run the local join, comparing each node's neighbours with each other.

        Linked nodes have nearly the same neighbours, so their candidates are pooled under the
        lowest node id. A pool larger than a cell is split differently in each iteration.
        """
        min_node = least("node", F.min(when(self._linked, col("neighbour"))))
        pools = self._edges.groupBy("node").agg(min_node.alias("area"))
        adjacency = self._edges.selectExpr(
            "stack(3, node, node, node, neighbour, neighbour, node) AS (node, member)"
        )
        members = (
            join_dimension(adjacency, pools, "node")
            .selectExpr("member AS node", "area")
            .distinct()
        )
        self._compare(members.withColumn("code", xxhash64("node", lit(self._passes))))

    def _compare(self, members: DataFrame) -> None:
        config, list_size = self._descent, self.list_size
        numbered = number_rows(members, "place", ["area", "code", "node"])
        shift = self._passes * 101 % CELL_SIZE
        cells = numbered.selectExpr(
            "node", f"(place - 1 + {shift}) div {CELL_SIZE} AS cell"
        )
        min_cosine = when(count("*") >= list_size, F.min("cosine")).alias("worst")
        with_cutoff = join_dimension(
            self._vectors, self._edges.groupBy("node").agg(min_cosine), "node", "left"
        )
        candidates = (
            join_dimension(cells, with_cutoff.fillna({"worst": -2.0}), "node")
            .groupBy("cell")
            .applyInArrow(
                lambda cell: _propose_neighbours(cell, config, list_size),
                "node long, neighbour long, cosine double",
            )
            .withColumn("found_in", lit(self._passes))
        )
        self._edges = self._generations.advance(
            self._best(self._edges.union(candidates))
        )
        self._passes += 1

    def _best(self, edges: DataFrame) -> DataFrame:
        """Keep each node's top edges. All links rank equally, with ties going to the lowest id."""
        node_window = Window.partitionBy("node")
        score = least("cosine", lit(self._descent.threshold))
        return (
            edges.groupBy("node", "neighbour")
            .agg(*alias_columns(cosine=F.max("cosine"), found_in=F.min("found_in")))
            .withColumn(
                "place",
                row_number().over(node_window.orderBy(score.desc(), "neighbour")),
            )
            .filter(col("place") <= self._descent.max_neighbours)
            .withColumn(
                "room", self._capacity(count_if(self._linked).over(node_window))
            )
            .filter("place <= room")
            .select(edges.columns)
        )

    def _capacity(self, n_links: Column) -> Column:
        """Return the list size, doubled until it exceeds the link count."""
        doublings = floor(log2(greatest(2 * n_links / self.list_size, lit(1))))
        return self.list_size * F.pow(2, doublings)


def _propose_neighbours(
    cell: pa.Table, config: NNDescentConfig, list_size: int
) -> pa.Table:
    """Return each node's links within a cell, plus nearest neighbours that improve its list."""
    nodes, row_indices = np.unique(arrays.numbers(cell["node"]), return_index=True)
    cell = cell.take(row_indices)
    vectors = Vectors(cell["embedding"])
    cosines = vectors.cosines(vectors)
    np.fill_diagonal(cosines, -np.inf)
    is_linked = cosines >= config.threshold
    kth = max(len(nodes) - list_size, 0)
    is_nearest = cosines >= np.partition(cosines, kth, axis=1)[:, [kth]]
    is_nearest &= cosines > arrays.numbers(cell["worst"])[:, None]
    src, dst = np.nonzero(
        is_nearest | is_linked & (is_linked.cumsum(axis=1) <= config.max_neighbours)
    )
    return pa.table(
        {"node": nodes[src], "neighbour": nodes[dst], "cosine": cosines[src, dst]}
    )


def _count_true_links(
    vectors: DataFrame, sample: DataFrame, threshold: float
) -> DataFrame:
    """Count ``partners`` and ``true_links`` (including duplicates) for each linked sample node."""
    sample = sample.select("node", "embedding")
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(sample.toArrow())

    def iter_blocks(
        rows: pa.Table | pa.RecordBatch,
    ) -> Iterator[pa.Table | pa.RecordBatch]:
        return (
            rows.slice(start, _AUDIT_BLOCK_SIZE)
            for start in range(0, len(rows), _AUDIT_BLOCK_SIZE)
        )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_blocks = [
            (
                arrays.numbers(rows["node"]),
                Vectors(rows["embedding"]),
                np.zeros((2, len(rows)), int),
            )
            for rows in iter_blocks(broadcast_sample.value)
        ]
        for block in chain.from_iterable(map(iter_blocks, batches)):
            block_vectors = Vectors(block["embedding"])
            copies = arrays.numbers(block["copies"])
            for nodes, sample_vectors, totals in sample_blocks:
                is_linked = sample_vectors.cosines(block_vectors) >= threshold
                is_linked &= nodes[:, None] != arrays.numbers(block["node"])
                has_links = is_linked.any(axis=1)
                totals[:, has_links] += (
                    is_linked[has_links].sum(axis=1),
                    is_linked[has_links] @ copies,
                )
        for nodes, _, (partners, links) in sample_blocks:
            counts = pa.record_batch(
                {"node": nodes, "partners": partners, "links": links}
            )
            yield counts.filter(partners > 0)

    return (
        vectors.select("node", "embedding", "copies")
        .mapInArrow(count_links, "node long, partners long, links long")
        .groupBy("node")
        .agg(*alias_columns(partners=F.sum("partners"), true_links=F.sum("links")))
    )

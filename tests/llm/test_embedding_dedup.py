import math

import numpy as np
import pytest

from martwright.llm import embedding_dedup, neighbour_graph
from martwright.llm.embedding_dedup import cluster_embeddings
from martwright.llm.neighbour_graph import NNDescentConfig
from martwright.session import literal_frame
from tests.llm.corpora import collect_sorted_rows, with_conflicting_columns


def make_embeddings_df(spark, rows):
    df = literal_frame(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df.coalesce(3))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def find_duplicates_by_brute_force(vectors):
    adjacency = vectors @ vectors.T >= 0.9
    component_ids = np.arange(len(vectors))
    while (
        (min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1))
        != component_ids
    ).any():
        component_ids = min_ids
    return adjacency.sum(axis=1) - 1, component_ids


def run_embedding_dedup(spark, vectors, config=NNDescentConfig()):
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), config
    )
    return clusters_df.orderBy("vec_id").toPandas()


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(2500, 48)))
    above = rotate_vectors(rng, base_vectors[:300], 0.901)
    below = rotate_vectors(rng, base_vectors[-300:], 0.899)
    vectors = np.r_[base_vectors, above, below]
    result, (link_counts, _) = run_embedding_dedup(
        spark, vectors, NNDescentConfig(projections=2)
    ), find_duplicates_by_brute_force(vectors)
    assert (
        result.n_links <= link_counts
    ).all() and result.n_links.sum() >= 0.93 * link_counts.sum()
    assert result.audited_recall[0] == pytest.approx(
        result.n_links.sum() / link_counts.sum(), abs=0.03
    )


def test_link_counts_are_exact_for_clusters_above_neighbour_limit(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 100)
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.normal(size=(200, 32)))
    cluster_specs = [
        (0, 400, 0.995),
        (0, 60, 0.95),
        (0, 20, 0.893),
        (1, 30, 0.99),
        (2, 65, 0.99),
    ]
    clusters = [
        rotate_vectors(rng, base_vectors[[centre] * size], cosine)
        for centre, size, cosine in cluster_specs
    ]
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, *clusters, base_vectors[[0] * 50], clusters[1][:9]]
        )
    )
    result, (link_counts, component_ids) = run_embedding_dedup(
        spark, vectors
    ), find_duplicates_by_brute_force(vectors)
    assert result.n_links.tolist() == link_counts.tolist()
    assert result.component_id.tolist() == component_ids.tolist()
    assert (result.kept == (result.vec_id == component_ids)).all()


def test_merges_large_clusters_connected_by_single_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 200)
    rng = np.random.default_rng(5)

    def make_unit_vectors(*degrees):
        angles = np.radians(degrees)
        return np.c_[np.cos(angles), np.sin(angles), np.zeros((len(angles), 14))]

    # The similarity threshold equals 25.8 degrees, so the last cluster narrowly fails to connect.
    clusters = rotate_vectors(
        rng, make_unit_vectors(0, 40, 80, 120, 160).repeat(500, axis=0), 0.9999
    )
    vectors = np.r_[clusters, make_unit_vectors(8, 32, 48, 72, 88, 112, 127, 153)]
    result, (link_counts, component_ids) = run_embedding_dedup(
        spark, vectors
    ), find_duplicates_by_brute_force(vectors)
    assert result.kept.sum() == 2
    assert result.component_id.tolist() == component_ids.tolist()
    assert result.n_links.tolist() == link_counts.tolist()


def test_large_cluster_does_not_inflate_audited_recall(spark):
    rng = np.random.default_rng(6)
    base_vectors = normalize_vectors(rng.normal(size=(4000, 48)))
    near_duplicates = rotate_vectors(rng, base_vectors[:20], 0.901)
    cluster = rotate_vectors(rng, base_vectors[[-1] * 1500], 0.995)
    result = run_embedding_dedup(
        spark,
        np.r_[near_duplicates, base_vectors, cluster],
        NNDescentConfig(projections=1, audit_size=500),
    )
    recall = result.n_links[:40].mean()
    assert recall >= 0.95, f"reported {result.audited_recall[0]}"
    assert result.audited_recall[0] == pytest.approx(recall)


def test_recall_audit_counts_links_above_neighbour_limit(spark):
    rows = [(node, [1.0, node / 1000], 2) for node in range(101)]
    vectors_df = literal_frame(
        spark, rows, "node long, embedding array<double>, copies long"
    )
    audit = neighbour_graph.RecallAudit(vectors_df, NNDescentConfig())
    assert audit.recall(vectors_df.selectExpr("node", "128 AS links")) == pytest.approx(
        128 / 200
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0, 0.0]), (23, [9.0, 3.0, 3.0, 1.0]), (24, [-1.0, 0.0])]
    expected = [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (None, 3, 20, False)]
    expected += [(22, 1, 22, True), (23, 1, 22, False), (24, 0, 24, True)]
    expected += [(n, 0, n, True) for n in range(len(invalid_embeddings))]
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, [*enumerate(invalid_embeddings), *rows])
    )
    assert collect_sorted_rows(
        clusters_df.drop("audited_recall")
    ) == collect_sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).collect() == []

"""Tests that compare DataFrame operators with plain Python results on multi-partition data."""

from collections import Counter
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from martwright.operators import sieve
from martwright.operators.changes import capture_changes, compare_tables
from martwright.operators.clustering import k_means, standardize_features
from martwright.operators.components import connected_components
from martwright.operators.cooccurrence import find_frequent_pairs
from martwright.operators.joins import flag_matches, cross_join_aggregates
from martwright.operators.keys import first_rows
from martwright.operators.ordering import (
    SortedRows,
    number_by_position,
    number_rows,
    paginate,
)
from martwright.operators.quantiles import exact_quantiles
from martwright.session import literal_frame
from tests.samples import values


@pytest.fixture
def many_blocks(configure):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_deduplication_keeps_entire_first_row_and_drops_null_keys(spark):
    rows = [
        (1, 1, 9, "late"),
        (1, 1, 2, None),
        (1, 2, 5, "only"),
        (1, None, 1, "keyless"),
    ]
    df = literal_frame(spark, rows, "a int, b int, line int, note string")
    assert values(first_rows(df, ["a", "b"], "line")) == [
        (1, 1, 2, None),
        (1, 2, 5, "only"),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, many_blocks):
    ids = Random(1).sample(range(-(10**15), 10**15), 500)
    numbered = number_rows(
        literal_frame(spark, zip(ids), "id bigint"), "n", [desc("id")]
    )
    assert values(numbered, "n", "id") == list(enumerate(sorted(ids, reverse=True), 1))


def test_number_by_position_handles_bucket_boundaries_at_every_level(
    spark, many_blocks
):
    boundaries = [
        sign * 2**bits + n
        for sign in (1, -1)
        for bits in (16, 32, 48)
        for n in (-1, 0, 1)
    ]
    random_ids = Random(1).sample(range(-(2**50), 2**50), 300)
    ids = sorted(
        {*boundaries, *random_ids, *range(-3, 200_000, 999), 1 - 2**63, 2**63 - 1}
    )
    df = literal_frame(spark, zip([*ids[::-1], None]), "id bigint")
    assert values(number_by_position(df, "n", "id"), "n", "id") == [
        *enumerate([None, *ids], 1)
    ]
    assert values(number_by_position(df.limit(0), "n", "id")) == []


@pytest.mark.parametrize("filter_words", [2, sieve.FILTER_WORDS])
def test_bloom_left_join_is_exact_even_with_saturated_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", filter_words)
    left = spark.range(500).selectExpr("nullif(id, 3) AS key")
    right = spark.range(0, 900, 9).selectExpr("int(id) AS key", "-id AS found")
    expected = {n: -n if n % 9 == 0 else None for n in range(500) if n != 3} | {
        None: None
    }
    joined_rows = sieve.bloom_left_join(left, right, "key").collect()
    assert len(joined_rows) == 500 and dict(joined_rows) == expected


def test_bloom_filter_splits_candidates_from_unmatched_rows(spark):
    df = spark.range(10_000).selectExpr("id div 100 AS a", "id % 100 AS b")
    candidates, unmatched = sieve.split_by_bloom_filter(
        df, df.filter("a = b"), "a", "b"
    )
    assert (candidates.count(), unmatched.count()) == (100, 9900)


def test_lag_lead_and_running_count_span_partitions_of_skewed_key(spark, many_blocks):
    rng = Random(2)
    rows = [
        (
            rng.choice([None, None, 1, 2, 2, 2, 3]),
            step,
            step if rng.random() < 0.03 else None,
        )
        for step in range(400)
    ]
    result = (
        SortedRows.of(
            literal_frame(spark, rows, "k int, step int, v int"), ["step"], key="k"
        )
        .with_previous(previous=col("v"))
        .with_next(following=col("v"))
        .with_earlier_count("seen", isnotnull("v"))
        .rows()
    )

    def build_expected_row(key, step):
        non_null = [v for k, _, v in rows if k == key and v is not None]
        earlier = [v for v in non_null if v < step]
        later = [v for v in non_null if v > step]
        return step, max(earlier, default=None), min(later, default=None), len(earlier)

    actual = values(result, "step", "previous", "following", "seen")
    assert actual == [build_expected_row(key, step) for key, step, _ in rows]


@pytest.mark.parametrize(
    "rows, page, shown_page, page_count, positions",
    [
        (7, 2, 2, 3, [4, 5, 6]),
        (7, 99, 3, 3, [7]),
        (7, -1, 1, 3, [1, 2, 3]),
        (0, 2, 1, 1, []),
        (12_001, 4_000, 4_000, 4_001, [11_998, 11_999, 12_000]),
    ],
)
def test_pagination(spark, many_blocks, rows, page, shown_page, page_count, positions):
    actual = values(paginate(spark.range(rows), ["id"], page, page_size=3))
    assert actual == [(n, n - 1, rows, page_count, shown_page) for n in positions]


def test_quantiles_are_exact_for_any_distribution(spark):
    rng, step = Random(3), Decimal("0.0001")
    samplers = {
        "wide": lambda: rng.randrange(-(10**18) + 1, 10**18) * step,
        "crowded": lambda: 10**13
        + rng.choice([0, 0, 0, 10**9])
        + rng.randrange(99) * step,
        "mostly_zero": lambda: rng.choice([Decimal(0), Decimal(0), None, -step, step]),
        "constant": lambda: Decimal(7),
        "missing": lambda: None,
    }
    columns = {
        name: [sample() for _ in range(1002)] for name, sample in samplers.items()
    }
    schema = ", ".join(f"{name} decimal(18,4)" for name in columns)
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    actual = exact_quantiles(
        literal_frame(spark, zip(*columns.values()), schema), [*samplers], probabilities
    )

    def interpolate(sorted_values: list, probability: float) -> Decimal:
        rank, fraction = divmod(Decimal(str(probability)) * (len(sorted_values) - 1), 1)
        lower = sorted_values[int(rank)]
        upper = sorted_values[int(rank) + bool(fraction)]
        return lower + (upper - lower) * fraction

    assert actual.keys() == columns.keys() - {"missing"}
    for name, quantiles in actual.items():
        sorted_values = sorted(value for value in columns[name] if value is not None)
        assert quantiles == (
            len(sorted_values),
            tuple(interpolate(sorted_values, p) for p in probabilities),
        )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = Random(4).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(-5, 40)),
        (70, 70),
        (71, None),
    ]
    actual = connected_components(
        literal_frame(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    expected = dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(-4, 40), 50], -5
    )
    assert dict(values(actual)) == expected


@pytest.mark.parametrize("minimum, tile_size", [(3, 256), (3, 4), (1, 4)])
def test_finds_all_frequent_pairs_with_oversized_baskets(spark, minimum, tile_size):
    rng = Random(5)
    baskets = [
        sorted(rng.sample(range(25), size)) for size in [25, 20, 12, 9, 6] + [3, 1] * 15
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = literal_frame(spark, basket_items, "basket int, item int")
    actual = find_frequent_pairs(df, minimum, tile_size)

    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert values(actual) == [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in sorted(pair_counts.items())
        if count >= minimum
    ]


def get_cluster_assignments(
    spark, points: list[tuple], k: int, partitions: int = 3
) -> list[int]:
    indexed_points = [(n, *point) for n, point in enumerate(points)]
    df = literal_frame(spark, indexed_points, "n int, a double, b double").repartition(
        partitions
    )
    clustered = k_means(
        standardize_features(df, {"x": col("a"), "y": col("b")}), ["x", "y"], k
    )
    return [cluster for _, cluster in values(clustered, "n", "cluster")]


def test_k_means_recovers_known_clusters_regardless_of_partitioning(spark):
    rng = Random(6)
    centroids = [(0, 0), (10, 0), (0, 10)] * 60
    points = [(rng.gauss(a, 1), rng.gauss(b, 1)) for a, b in centroids]
    assignments = get_cluster_assignments(spark, points, k=3)
    assert len(set(assignments)) == len(set(zip(assignments, centroids))) == 3
    assert get_cluster_assignments(spark, points, k=3, partitions=7) == assignments


def test_k_means_uses_one_cluster_per_distinct_point(spark):
    near_duplicates = [(0.0, 1.0), (0.001, 1.0), (0.002, 1.0), (50.0, 1.0)] * 5
    assert len(set(get_cluster_assignments(spark, near_duplicates, k=4))) == 4
    assert len(set(get_cluster_assignments(spark, [(1.0, 1.0)] * 5, k=4))) == 1


def test_capture_changes_compares_only_specified_columns(spark):
    schema = "id int, name string, price int, note string"
    target = [(1, "a", 1, "old"), (2, "", None, "old"), (3, "c", 3, "old")]
    source = [(1, "A", None, "new"), (2, None, None, "new"), (4, "d", 4, "new")]
    dfs = (literal_frame(spark, rows, schema) for rows in (source, target))
    changes = capture_changes(*dfs, ["id"], compared=["price", "name"])
    assert values(changes, "id", "note", "cdc_status", "changed_columns") == [
        (1, "new", "UPDATED", "price,name"),
        (2, "old", "UNCHANGED", None),
        (3, "old", "DELETED", None),
        (4, "new", "NEW", None),
    ]


def test_compare_tables_accounts_for_duplicates_and_nulls(spark):
    left = literal_frame(spark, [(1, None), (1, None), (2, 2)], "a int, b int")
    right = literal_frame(spark, [(1, None), (None, 1), (2, 2), (2, 2)], "a int, b int")
    assert values(compare_tables(left, right)) == [(3, 4, 3)]


def test_flag_matches_does_not_duplicate_rows_or_match_null_keys(spark):
    left = literal_frame(spark, [[None], [1], [2]], "id int")
    right = literal_frame(spark, [[None], [1], [1]], "id int")
    flagged = flag_matches(left, right, "id", "found")
    assert values(flagged) == [(None, False), (1, True), (2, False)]


def test_cross_join_aggregates_preserves_null_results(spark):
    left = spark.range(3).agg(F.count("*").alias("rows"))
    right = spark.range(0).agg(F.max("id").alias("top"))
    assert values(cross_join_aggregates(left, right)) == [(3, None)]

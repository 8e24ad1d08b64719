from fractions import Fraction
from itertools import combinations

import pytest

from martwright.llm import jaccard_join, prefixes, word_batches
from martwright.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    make_documents_df,
    mutate_text,
    collect_sorted_rows,
    prose,
    tokenize,
)


def shingles(text):
    tokens = tokenize(text)
    return {tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4))} - {()}


def links(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 75 * (len(a) + len(b) - overlap):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def find_groups_by_brute_force(rows):
    labels = list(range(len(rows)))
    for i, j, _ in links(rows):
        labels = [labels[i] if g == labels[j] else g for g in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), g in zip(rows, labels)
            if g == label and doc_id is not None
        ]
        for label in labels
    ]
    return [
        (doc_id, len(shingles(text)), min(ids, default=None))
        for (doc_id, text), ids in zip(rows, member_ids)
    ]


@pytest.fixture
def crowded(rng, monkeypatch):
    """Build variants on both sides of the threshold, an edit chain and texts sharing a passage."""
    monkeypatch.setattr(word_batches, "BATCH_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 4000)
    monkeypatch.setattr(prefixes, "FREQUENT_FROM", (4, 64))
    monkeypatch.setattr(prefixes, "_SHINGLES_PER_BUCKET_BITS", 12)
    base_text = prose(rng, 120)
    shared_passage = prose(rng, 60)
    chain = [prose(rng, 90)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], rng.randint(1, 3)))
    texts = chain + [mutate_text(rng, base_text, rng.randint(1, 6)) for _ in range(120)]
    texts += [f"{shared_passage} {prose(rng, rng.randint(5, 25))}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    return list(zip(rng.sample(range(1000), len(texts)), dict.fromkeys(texts)))


def test_groups_match_brute_force(spark, crowded):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, crowded))
    assert collect_sorted_rows(groups_df) == collect_sorted_rows(
        find_groups_by_brute_force(crowded)
    )


def test_pairs_match_brute_force(spark, crowded):
    expected = [
        (*sorted([crowded[i][0], crowded[j][0]]), similarity)
        for i, j, similarity in links(crowded)
    ]
    assert collect_sorted_rows(
        find_similar_pairs(make_documents_df(spark, crowded))
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 10), Fraction(1)])
def test_sets_at_the_threshold_share_a_signature(rng, threshold):
    for _ in range(1500):
        union_size = rng.randint(1, 90)
        overlap = -(-union_size * threshold.numerator // threshold.denominator)
        width_choices = rng.choice([[3], [2], [2, 3], [1, 2, 3]])
        tokens = sorted(
            (rng.choice(width_choices), rng.getrandbits(62)) for _ in range(union_size)
        )
        # The worst case is that the sets differ in their rarest shingles.
        if rng.random() < 0.5:
            rng.shuffle(tokens)
        exclusive = tokens[: union_size - overlap]
        shared = tokens[union_size - overlap :]
        split_index = rng.randint(0, len(exclusive))
        signature_sets = []
        for members in (
            sorted(exclusive[:split_index] + shared),
            sorted(exclusive[split_index:] + shared),
        ):
            widths, hashes = zip(*members)
            signature_sets.append(
                prefixes.signatures(hashes, widths, len(members), threshold)
            )
        assert signature_sets[0] & signature_sets[1]


def test_handles_edge_case_rows(spark, rng):
    long_text = prose(rng, 60_000)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, ""), (5, " \t\n")],
        *[(6, "Hi there"), (7, "hi\vTHERE "), (8, "hi there you"), (9, "É"), (10, "é")],
        *[(11, "a b c d e f g"), (12, "a b c d e f g h"), (13, "a\xa0b c d e f g")],
        *[
            (14, "twice"),
            (14, "twice"),
            (14, "other"),
            (None, "twice"),
            (None, "nameless"),
        ],
        *[
            (16, long_text),
            (15, mutate_text(rng, long_text, 500)),
            (17, "x " * 5000),
            (18, "x " * 5),
        ],
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df)
    ) == collect_sorted_rows(find_groups_by_brute_force(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 13, 14, 14, None, 15, 17]
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == collect_sorted_rows(
        zip(expected_ids)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_input_without_tokens(spark, rows):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert collect_sorted_rows(groups_df) == [(doc_id, 0, doc_id) for doc_id, _ in rows]

from itertools import combinations

import pytest

from martwright.llm import decontamination
from martwright.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from martwright.session import literal_frame
from tests.llm.corpora import (
    make_documents_df,
    mutate_text,
    collect_sorted_rows,
    prose,
    with_conflicting_columns,
    generate_words,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        literal_frame(spark, items, "item_id long, text string")
    )


def overlaps_by_brute_force(text, item):
    doc_words, item_words = text.split(), item.split()
    return any(
        sum(a != b for a, b in zip(doc_words[i : i + 13], item_words[j : j + 13])) <= 2
        for i in range(len(doc_words) - 12)
        for j in range(len(item_words) - 12)
    )


@pytest.fixture(params=["compared", "looked up"])
def either_way(request, monkeypatch):
    if request.param == "looked up":
        monkeypatch.setattr(decontamination, "CROWDED_ABOVE", 0)


def test_contamination_flags_match_brute_force(spark, rng, either_way):
    items = [prose(rng, rng.randint(13, 30)) for _ in range(4)]
    variants = (
        mutate_text(rng, rng.choice(items), rng.randint(0, 8)) for _ in range(200)
    )
    texts = [f"{prose(rng, 3)} {variant}" for variant in variants]
    texts += [" ".join(items[0].split()[:count]) for count in (11, 12, 13)]
    for replaced_positions in combinations(range(13), 2):
        window = enumerate(items[1].split()[:13])
        texts.append(
            " ".join("x" if n in replaced_positions else word for n, word in window)
        )
    docs_df = make_documents_df(spark, enumerate(texts))
    flagged_df = flag_contaminated(docs_df, make_benchmark_df(spark, enumerate(items)))
    expected = [
        any(overlaps_by_brute_force(text, item) for item in items) for text in texts
    ]
    assert [row.contaminated for row in sorted(flagged_df.collect())] == expected
    assert 20 < expected.count(False) and all(expected[-78:])


def test_finds_overlaps_at_any_offset_in_long_text(spark, rng):
    item = generate_words(rng, 20)
    filler = generate_words(rng, 60_000)
    offsets = [0, 493, 500, 511, 512, 60_000]
    rows = [(n, " ".join(filler[:n] + item + filler[n : n + 30])) for n in offsets]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(9, " ".join(item))])
    )
    assert sorted(map(tuple, overlaps_df.collect())) == [(n, 9, n, 20) for n in offsets]


def test_disjoint_spans_of_same_item_are_not_merged(spark, rng):
    item = generate_words(rng, 90)
    text = " ".join(item[:15] + generate_words(rng, 55) + item[70:])
    docs_df = make_documents_df(spark, [(1, text)])
    benchmark_df = make_benchmark_df(spark, [(9, " ".join(item))])
    # Each span extends by two words because up to two mismatches are allowed.
    assert collect_sorted_rows(find_overlaps(docs_df, benchmark_df)) == [
        (1, 9, 0, 17),
        (1, 9, 68, 22),
    ]
    assert collect_sorted_rows(flag_contaminated(docs_df, benchmark_df)) == [
        (1, True, 22, 9)
    ]


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, rng):
    prefix = prose(rng, 7)
    items = [f"{prefix} {prose(rng, 20)}" for _ in range(2000)]
    texts = [f"{prose(rng, 3)} {prefix} {prose(rng, 20)}" for _ in range(5000)]
    texts[:2] = items[1500], f"{prefix} x {' '.join(items[700].split()[8:12])} x"
    docs_df = make_documents_df(spark, enumerate(texts))
    overlaps_df = find_overlaps(docs_df, make_benchmark_df(spark, enumerate(items)))
    assert collect_sorted_rows(overlaps_df) == [(0, 1500, 0, 27), (1, 700, 0, 13)]


def test_short_item_matches_with_any_single_substitution(
    spark, rng, either_way, caplog
):
    items = {length: generate_words(rng, length) for length in range(6, 13)}
    variants = [
        (length, " ".join(["so", *item[:n], "x", *item[n + 1 :], "then"]))
        for length, item in items.items()
        for n in range(length)
    ]
    benchmark_df = make_benchmark_df(
        spark, [(length, " ".join(item)) for length, item in items.items()]
    )
    actual = collect_sorted_rows(
        find_overlaps(make_documents_df(spark, variants), benchmark_df)
    )
    assert actual == collect_sorted_rows((n, n, 1, n) for n, _ in variants if n >= 8)
    assert "Not searched: 2 items of under 8 words" in caplog.messages


def test_handles_edge_case_rows(spark, rng, either_way):
    item = prose(rng, 15)
    short_item = prose(rng, 8)
    too_short_item = prose(rng, 7)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (2, item),
            (1, item),
            (None, short_item),
            (3, too_short_item),
            (4, None),
            (5, ""),
        ],
    )
    contaminated = [(1, item.upper().replace(" ", ",\n"))] * 2 + [
        (None, item),
        (2, f"so {short_item}."),
    ]
    contaminated += [(8, mutate_text(rng, short_item, 1))]
    clean = [
        (1, "same id"),
        (3, mutate_text(rng, short_item, 2)),
        (4, too_short_item),
        (5, None),
        (6, ""),
        (7, "?!"),
    ]
    docs_df = make_documents_df(spark, contaminated + clean + clean[:1])
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    expected = [(1, True, 15, 1)] * 2 + [(None, True, 15, 1), (2, True, 8, None)]
    expected += [(8, True, 8, None)]
    expected += [(doc_id, False, 0, None) for doc_id, _ in clean + clean[:1]]
    assert collect_sorted_rows(flagged_df) == collect_sorted_rows(expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        clean_df.select("doc_id", "text")
    ) == collect_sorted_rows(clean + clean[:1])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert flag_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        MatchConfig(masks=("111111",))

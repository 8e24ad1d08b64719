from collections import Counter
from os.path import commonprefix

import pytest

from martwright.llm.line_dedup import deduplicate_lines, find_repeated_runs
from martwright.llm.suffix_array import suffix_array
from martwright.session import literal_frame
from tests.llm.corpora import make_documents_df, collect_sorted_rows, prose


def deduplicate_by_brute_force(rows, min_documents=10):
    seen = set()
    doc_counts = Counter(line for _, text in rows for line in set(text.split("\n")))
    for id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                has_frequent_line = any(
                    doc_counts[line] >= min_documents for line in run
                )
                if run in seen and (
                    len(run) >= 3 or len("".join(run)) >= 50 or has_frequent_line
                ):
                    deleted.update(range(start, end))
                seen.add(run)
        yield id, "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        ), len(deleted)


def test_suffix_array_matches_naive_sort(spark, configure, rng):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [rng.choices([3, 8], k=rng.randint(1, 30)) for _ in range(12)] + [
        [3] * 21,
        [3] * 8,
    ]
    suffixes = sorted(
        (text[n:], id, n) for id, text in enumerate(texts) for n in range(len(text))
    )
    expected = [
        (id, offset, rank, len(commonprefix([prev[0], suffix])))
        for rank, (prev, (suffix, id, offset)) in enumerate(
            zip([([],), *suffixes], suffixes), 1
        )
    ]
    sequences_df = literal_frame(
        spark, enumerate(texts), "sequence long, symbols array<int>"
    )
    result_df = suffix_array(sequences_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "settings", [{}, {"min_documents": 55}, {"min_documents": 1000}]
)
def test_deduplication_matches_brute_force(spark, rng, settings):
    line_pool = [*"abcdef", "g" * 24, "h" * 25, "i" * 26, "j" * 49, "k" * 50]
    texts = [
        "\n".join(
            rng.choice([*line_pool, prose(rng, 9)]) for _ in range(rng.randint(1, 14))
        )
        for _ in range(120)
    ]
    texts += [texts[0], f"new\n{texts[1]}\na", f"{texts[2]}\n{texts[2]}"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = deduplicate_lines(
        make_documents_df(spark, rows), count_as="count", **settings
    )
    expected = deduplicate_by_brute_force(rows, **settings)
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "count")
    ) == collect_sorted_rows(expected)


def test_removes_short_footer_and_keeps_incidental_duplicates(spark, rng):
    bodies = [f"Yes.\n{prose(rng, 9)}\nYes.\n{prose(rng, 9)}" for _ in range(9)] + [
        prose(rng, 9)
    ]
    rows = [(n, f"{body}\nBack to top") for n, body in enumerate(bodies)]
    result_df = deduplicate_lines(make_documents_df(spark, rows)).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [rows[0][1], *bodies[1:]]


def test_reports_maximal_runs_with_source_document(spark):
    rows = [
        (1, "x\na\nb\nc\nd\ne\ny"),
        (2, "y\na\nb\nc\nd\ne\nx"),
        (3, "own\nx\na\nb\nc\nd\ne\ny"),
    ]
    assert collect_sorted_rows(find_repeated_runs(make_documents_df(spark, rows))) == [
        (2, 1, 5, 1),
        (3, 1, 7, 1),
    ]


def test_handles_edge_case_rows(spark, rng):
    line = prose(rng, 20)
    long_text = "\n".join(map(str, range(50_000)))
    unchanged = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "\n \n"),
        (5, line),
        (5, line),
        (8, long_text),
    ]
    duplicates = [(6, f"\nown\r\n\n  {line}\r\n\n\nend\n"), (7, line), (None, line)]
    duplicates += [(9, f"{long_text}\nmore")]
    docs_df = make_documents_df(spark, unchanged + duplicates)
    result_df = deduplicate_lines(docs_df, drop_emptied=True)
    assert result_df.dtypes == docs_df.dtypes
    expected = [*unchanged, (6, "\nown\r\n\nend\n"), (9, "more")]
    assert collect_sorted_rows(
        result_df.select("doc_id", "text")
    ) == collect_sorted_rows(expected)
    assert deduplicate_lines(docs_df.limit(0)).collect() == []


def test_long_text_with_unique_lines_can_be_filtered_after_deduplication(spark, rng):
    line = prose(rng, 20)
    unique_text = "\n".join(map(str, range(100_000)))
    rows = [(1, line), (2, f"{line}\n{unique_text}"), (3, f" \n\n\t{line}\r\n \n")]
    result_df = deduplicate_lines(
        make_documents_df(spark, rows), drop_emptied=True
    ).filter("text != 'x'")
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == [
        (1, line),
        (2, unique_text),
    ]

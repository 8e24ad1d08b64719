import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import url_filter
from martwright.llm.queries import URL_RULES
from martwright.llm.url_filter import (
    MAX_MAPPED_BYTES,
    find_entries,
    classify_urls,
    build_rule_table,
)
from martwright.session import literal_frame
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_sorted_rows,
    with_conflicting_columns,
)

LOOKUP_STRATEGIES = pytest.mark.parametrize(
    "limit", [MAX_MAPPED_BYTES, 0], ids=["mapped", "joined"]
)
RESULT_COLUMNS = ["url", "host", "path", "rule", "verdict"]


def make_pages_df(spark, urls):
    df = literal_frame(
        spark, [(url, "stale") for url in urls], "url string, host string"
    )
    return with_conflicting_columns(df.coalesce(2))


@LOOKUP_STRATEGIES
def test_classifies_example_urls(spark, limit):
    long_host = "a." * 50_000 + "net"
    expected = [
        (
            "http://M.Example.COM/en/1?x#y",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=x://a.net/es/", "example.com", "", None, "allow"),
        ("http://É.net/es", "É.net", "/es", None, "allow"),
        (f"://{long_host}/fr/\n", long_host, "/fr/\n", "net/fr/", "block"),
        ("example.net/es/", "", "", None, "allow"),
        *[("", "", "", None, "allow"), (None, "", "", None, "allow")] * 2,
    ]
    pages_df = make_pages_df(spark, [row[0] for row in expected])
    result_df = classify_urls(
        pages_df, build_rule_table(spark, URL_RULES), max_mapped_bytes=limit
    )
    assert result_df.columns == ["url", *CONFLICTING_COLUMNS, *RESULT_COLUMNS[1:]]
    assert collect_sorted_rows(result_df.select(RESULT_COLUMNS)) == collect_sorted_rows(
        expected
    )


@LOOKUP_STRATEGIES
def test_sharded_rule_lookup_matches_brute_force(spark, rng, monkeypatch, limit):
    monkeypatch.setattr(url_filter, "SHARD_BYTES", 500)

    def generate_host_and_path(max_segments):
        host = ".".join(
            rng.choices(["a", "b", "cc", "d"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/x", "/", "/yy"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(90)
    ]
    expected = []
    for host, path in (generate_host_and_path(4) for _ in range(400)):
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(matches, default=(0, 0, None, "block"))
        expected.append((f"http://{host}{path}", host, path, *best_match[2:]))
    rule_table = build_rule_table(
        spark, [*rules, (None, "a", "/"), ("allow", None, "/")]
    )
    result_df = classify_urls(
        make_pages_df(spark, [row[0] for row in expected]), rule_table, "block", limit
    )
    assert collect_sorted_rows(result_df.select(RESULT_COLUMNS)) == collect_sorted_rows(
        expected
    )


def test_hash_collisions_are_resolved_by_string_comparison():
    entries = pa.record_batch(
        {"digest": [-4, 7, 7, 7], "rule": ["a/", "b/", "c/", "d/"]}
    )
    indices = find_entries(
        entries, np.array([7, 7, -4, 9]), pa.array(["d/", "a/", "a/", "d/"])
    )
    assert indices.tolist() == [3, -1, 0, -1]


def test_handles_empty_inputs_and_rejects_invalid_rule(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), build_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    pages_df = make_pages_df(spark, ["http://a.com/"])
    assert classify_urls(pages_df, build_rule_table(spark, [])).first()[-2:] == (
        None,
        "allow",
    )
    with pytest.raises(Exception, match="Invalid rule: com/"):
        classify_urls(pages_df, build_rule_table(spark, [("deny", "com", "/")]))

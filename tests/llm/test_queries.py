"""Tests for the built-in queries and the corpus pipeline, run on generated tables."""

import html
import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martwright.llm import queries
from martwright.scratch import materialize
from martwright.session import literal_frame
from tests.llm.corpora import make_documents_df, mutate_text, collect_sorted_rows, prose
from tests.llm.test_byte_bpe import plain_encoding
from tests.llm.test_toxicity import rude


def read_column_by_id(folder, table, id_col, value_col):
    columns = pq.read_table(Path(folder, f"{table}.parquet")).to_pydict()
    return dict(zip(columns[id_col], columns[value_col]))


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.near_duplicate_groups,
            queries.NEAR_DUPLICATE_GROUPS_SQL,
            id="groups",
        ),
        pytest.param(queries.url_verdicts, queries.URL_VERDICTS_SQL, id="urls"),
    ],
)
def test_queries_match_equivalent_sql(spark, realistic_tables, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{realistic_tables}/{table}.parquet").create_view(
            table
        )
    result_df = query(spark, realistic_tables)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected.fetchall())


def test_main_texts_extracts_article_content(spark, large_tables):
    expected = {}
    for page_id, markup in read_column_by_id(
        large_tables, "pages", "page_id", "html"
    ).items():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", markup)[0])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page_id] = text, len(text)
    actual = queries.main_texts(spark, large_tables).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in actual} == expected


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_tables):
    labels = read_column_by_id(large_tables, "labels", "doc_id", "toxic")
    scores = queries.toxicity_scores(spark, large_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    held_out_rows = (row for row in scores if row.held_out and row.doc_id in labels)
    outcomes = [(labels[row.doc_id], row.predicted) for row in held_out_rows]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.85 * (tp + fn) and tp >= 0.95 * (tp + fp)


def test_token_round_trip(spark, realistic_tables):
    expected = []
    encode = plain_encoding().encode_ordinary
    for doc_id, text in read_column_by_id(
        realistic_tables, "documents", "doc_id", "text"
    ).items():
        tokens = encode(text)
        expected.append(
            (doc_id, len(tokens), digest(",".join(map(str, tokens))), digest(text))
        )
    assert collect_sorted_rows(
        queries.token_round_trip(spark, realistic_tables)
    ) == collect_sorted_rows(expected)


def write_folder(spark, folder, documents, labels, benchmark_items):
    tables = {
        "documents": make_documents_df(spark, documents).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": literal_frame(spark, labels, "doc_id long, toxic int"),
        "benchmark": literal_frame(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_pipeline_stage_removes_expected_documents(spark, rng, tmp_path):
    rows = [(n, (prose if n % 5 else rude)(rng, 100)) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(250)]
    item = prose(rng, 20)
    rows += [(301, rows[1][1]), (302, f"{rows[2][1]}\nown words")]
    rows += [(303, mutate_text(rng, rows[3][1], 1))]
    rows += [
        (304, f"{prose(rng, 40)} {item}"),
        (306, None),
        (307, ""),
        (None, "nameless"),
        rows[4],
    ]
    folder = write_folder(spark, tmp_path, rows, labels, [(1, item)])

    docs_df = queries.table(spark, folder, "documents")
    expected_ids = [id for id, _ in rows]
    removed_by_stage = [range(0, 300, 5), [301], [303, 4], [304]]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        for id in removed_ids:
            expected_ids.remove(id)
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs_df.select("doc_id")) == collect_sorted_rows(
            zip(expected_ids)
        )
    assert docs_df.filter("doc_id = 302").select("text", "n_chars").first() == (
        "own words",
        9,
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert collect_sorted_rows(
        encoded_df.filter("round_trip").select("doc_id")
    ) == collect_sorted_rows(zip(expected_ids))


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "n_chars, expected", [("7", 2), ("7L", 2), ("'seven'", "seven")]
)
def test_n_chars_is_updated_only_for_integer_types(spark, n_chars, expected):
    docs_df = make_documents_df(spark, [(1, "ab")]).selectExpr(
        "*", f"{n_chars} AS n_chars"
    )
    result_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes and result_df.first().n_chars == expected


def test_publish_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    folder = write_folder(
        spark, tmp_path / "first", [(1, "a"), (2, "b"), (3, "c")], [], []
    )
    target, calls = str(tmp_path / "target"), []

    def drop_min_doc_id(spark, docs_df, folder):
        calls.append(min(row.doc_id for row in docs_df.collect()))
        if len(calls) == 2:
            raise OSError("disk full")
        return docs_df.filter(f"doc_id > {calls[-1]}")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_min_doc_id), ("two", drop_min_doc_id)]
    )
    with pytest.raises(OSError, match="disk full"):
        corpus_pipeline.publish(spark, folder, target)
    report = corpus_pipeline.publish(spark, folder, target).collect()
    assert calls == [1, 2, 2]
    assert [row[:3] for row in report] == [("one", 3, 2), ("two", 2, 1)]
    assert collect_sorted_rows(spark.read.parquet(report[-1].path).select("text")) == [
        ("c",)
    ]
    with pytest.raises(ValueError, match="made from"):
        corpus_pipeline.publish(
            spark, write_folder(spark, tmp_path / "other", [], [], []), target
        )

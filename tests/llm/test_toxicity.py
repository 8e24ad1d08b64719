import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.llm.toxicity import ToxicityModel, drop_toxic
from martwright.session import literal_frame
from tests.llm.corpora import (
    make_documents_df,
    collect_sorted_rows,
    prose,
    with_conflicting_columns,
    generate_words,
)

# Synthetic words used as placeholders for insults.
INSULTS = ["zorb", "fratz", "bloxead", "daxtryp", "pözzer"]


def rude(rng, count):
    tokens = generate_words(rng, count) + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(tokens, len(tokens)))


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, (prose if n % 5 else rude)(rng, rng.randint(5, 300))) for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    docs_df = make_documents_df(
        spark, [*rows, rows[0], (601, None), (None, "nameless")]
    )
    edge_case_labels = [(0, 0), (1, 0), (2, None), (None, 1), (601, 0), (999, 1)]
    return ToxicityModel.fit(
        docs_df, make_labels_df(spark, labels + edge_case_labels), sample_per_class=100
    )


def test_classifies_unseen_texts(spark, rng, model):
    rows = [
        (n, (prose if n % 2 else rude)(rng, rng.randint(5, 300))) for n in range(200)
    ]
    scores = (
        make_documents_df(spark, rows).select("doc_id", model.score("text")).collect()
    )
    assert sum((score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores) >= 196


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_insults(
    spark, rng, model
):
    long_text = prose(rng, 60_000)
    clean_rows = [(1, None), (2, ""), (3, long_text), (None, "hi"), (None, "hi")]
    docs_df = make_documents_df(
        spark,
        [*clean_rows, (4, f"{long_text} BLOXEAD! {prose(rng, 20)} (Daxtryp), PÖZZER")],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        filtered_df.select("doc_id", "text")
    ) == collect_sorted_rows(clean_rows)
    assert drop_toxic(docs_df.limit(0), model).collect() == []


def test_model_fit_without_labels_predicts_non_toxic(spark, rng):
    docs_df = make_documents_df(spark, [(1, rude(rng, 30)), (2, None)])
    score = ToxicityModel.fit(docs_df, make_labels_df(spark, [])).score("text")
    min_score, max_score = (
        docs_df.select(score.alias("score")).agg(F.min("score"), F.max("score")).first()
    )
    assert 0 < min_score <= max_score < 0.5


def test_fit_accepts_label_ids_of_different_integer_type(spark, rng):
    docs_df = make_documents_df(
        spark, [(n, (prose if n % 3 else rude)(rng, 40)) for n in range(90)]
    )
    labels_df = make_labels_df(spark, [(n, int(n % 3 == 0)) for n in range(90)])
    int_id_labels_df = labels_df.withColumn("doc_id", col("doc_id").cast("int"))
    assert ToxicityModel.fit(docs_df, int_id_labels_df) == ToxicityModel.fit(
        docs_df, labels_df
    )

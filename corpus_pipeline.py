"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. Null
and empty texts pass all filters and produce no tokens. Duplicate rows that contain words are
deduplicated by the near-duplicate stage. An empty input produces an empty result.

    spark-submit corpus_pipeline.py INPUT_FOLDER TARGET_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.line_dedup import deduplicate_lines
from martwright.llm.queries import table, tokenizer, toxicity_model
from martwright.llm.toxicity import drop_toxic
from martwright.scratch import IterationCheckpointer, scratch_scope
from martwright.session import build_session, literal_frame
from martwright.sources.store import Store


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scoring 0.5 or more."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left empty.

    ``n_chars`` is recomputed if its type is int or bigint, and left unchanged otherwise.
    """
    deduped_df = deduplicate_lines(docs, drop_emptied=True)
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return deduped_df
    return deduped_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trip`` decoding check."""
    encoded_df = docs.select(
        "doc_id", "text", tokenizer(spark).round_trip("text").alias("tokens")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.decoded = binary(nvl(text, '')) AS round_trip",
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage."""
    docs = table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Run all stages, publishing each result to the target store as ``corpus/<stage>``.

    Each stage is published on completion, and a restart resumes after the last published stage.
    A target is therefore tied to one version of the input; use a new one if the documents change.
    Returns one row per ``stage`` with its ``rows_in``, ``rows_out`` and Parquet ``path``.
    """
    store = Store(spark, target)
    docs = table(spark, folder, "documents")
    report = []
    source, rows_in = folder.rstrip("/"), docs.count()
    for name, stage in STAGES:
        output_table = f"corpus/{name}"
        with store.publishing() as publication:
            if (
                stored_source := publication.state.setdefault("corpus_source", source)
            ) != source:
                raise ValueError(f"{target} holds the corpus made from {stored_source}")
            if output_table not in publication:
                publication.write(output_table, stage(spark, docs, folder))
        docs = publication.read(output_table)
        rows_out = docs.count()
        report.append((name, rows_in, rows_out, *publication.paths(output_table)))
        rows_in = rows_out
    return literal_frame(
        spark, report, "stage string, rows_in long, rows_out long, path string"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "target", help="gets each stage's result; name it again to resume a run"
    )
    options = parser.parse_args()
    publish(build_session(), options.folder, options.target).show(truncate=False)


if __name__ == "__main__":
    main()

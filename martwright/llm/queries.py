"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from martwright.functions.columns import alias_columns
from martwright.llm import jaccard_join
from martwright.llm.byte_bpe import ByteBpe
from martwright.llm.decontamination import flag_contaminated
from martwright.llm.embedding_dedup import cluster_embeddings
from martwright.llm.html_extraction import extract_main_text
from martwright.llm.language_model import score_documents
from martwright.llm.line_dedup import deduplicate_lines
from martwright.llm.secret_scan import BASE_RULES, find_secrets
from martwright.llm.toxicity import ToxicityModel
from martwright.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The crawl policy, as (verdict, host, path) tuples.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# DuckDB reference implementations of two of the queries. They are not designed to scale.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT x, y
    FROM (SELECT a.doc_id AS x, b.doc_id AS y, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = x JOIN sizes b ON b.doc_id = y
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, y FROM reached JOIN links ON x = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM documents LEFT JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, verdict FROM rules r
    WHERE ends_with('.' || urls.host, '.' || r.host) AND starts_with(urls.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Train the model on four fifths of the folder's labels, holding out the rest for testing."""
    return ToxicityModel.fit(
        docs, table(spark, folder, "labels").filter(~_is_in_fold(0, of=5))
    )


def tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return ByteBpe(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and its group at Jaccard similarity 0.75."""
    return jaccard_join.find_near_duplicate_groups(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages as allowed or blocked by the crawl policy. Unmatched pages are allowed."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, build_rule_table(spark, URL_RULES)).drop("url")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap with a benchmark item."""
    return flag_contaminated(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six sevenths of them."""
    return score_documents(
        table(spark, folder, "documents"), held_out=_is_in_fold(2, of=7)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    docs = table(spark, folder, "documents")
    score = toxicity_model(spark, docs, folder).score("text")
    scored = docs.select(
        "doc_id", *alias_columns(held_out=_is_in_fold(0, of=5), score=score)
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and cluster at cosine similarity 0.9, and whether to keep it."""
    return cluster_embeddings(table(spark, folder, "embeddings"))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and count the removed lines."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return deduplicate_lines(docs, count_as="n_removed_lines")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the three base kinds, and all ``spans``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_by_kind(*base_kinds)), 256),
            spans=format_spans("secrets"),
        ),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""

    # Spark chains this UDF with the tokenizer in one worker, so the token ids never reach the JVM.
    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, decoded in map(pa.StructArray.flatten, batches):
            joined_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), ",").cast(
                pa.binary()
            )
            fields = [
                ids.value_lengths().cast(pa.int64()),
                _sha256(joined_ids),
                _sha256(decoded),
            ]
            yield pa.StructArray.from_arrays(
                fields, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    summary = compute_digests(tokenizer(spark, tokenizer_dir).round_trip("text")).alias(
        "summary"
    )
    return (
        table(spark, folder, "documents")
        .select("doc_id", summary)
        .select("doc_id", "summary.*")
    )


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(value).hexdigest() for value in values.to_pylist()], pa.string()
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership deterministically by CRC-32 of the id string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

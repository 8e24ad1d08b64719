"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.session import literal_frame

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "key row batch node size count lines deleted place pos col _word a.b".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with the conflicting columns added."""
    return with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, text string").coalesce(3)
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("ghijklmnuvw", k=rng.randint(3, 8))) for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(generate_words(rng, count))


def mutate_text(rng: random.Random, text: str, num_substitutions: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_substitutions):
        tokens[index] = prose(rng, 1)
    return " ".join(tokens)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))


def collect_sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )

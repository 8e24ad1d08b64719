"""Finding credentials in texts through an inverted index of trigrams.

Each rule's expression gives a Boolean query over trigrams (see ``trigram_query``). The postings
are intersected accordingly, and the expression runs only on the texts that remain. A rule without
mandatory trigrams runs on all texts. All of it runs in built-in functions.

Null and empty texts hold no secrets, and repeated rows get the same result.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from martwright.functions.columns import any_of, alias_columns
from martwright.llm.fingerprints import fingerprint
from martwright.llm.trigram_query import MATCH_ALL, Query, trigram_query
from martwright.llm.workspace import workspace
from martwright.operators.joins import join_dimension
from martwright.operators.sieve import bloom_left_join
from martwright.scratch import materialize


class SecretRule(NamedTuple):
    """The leftmost, non-overlapping matches of a pattern whose ``group`` is long enough.

    The pattern must not match an empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to a telling name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """The inverted index: a ``trigram`` and the ``key`` of a text that holds it, in either case.

    An index of all trigrams can be stored and serves any later rules. For a single scan it is
    enough to index the trigrams that its rules ask for.
    """
    pattern = "(?s)(?=(...))" if trigrams is None else _build_trigram_pattern(trigrams)
    found = array_distinct(regexp_extract_all(lower("text"), lit(pattern), 1))
    return _fingerprint_texts(docs).select(explode(found).alias("trigram"), "key")


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """For each row ``doc_id`` and its ``secrets``: an array of ``kind``, ``start`` and ``end``.

    They are whole matches, counted in code points from 0 with the end left out, and ordered by
    start and then like the rules. ``postings`` may be a stored index of these documents.
    """
    if not rules:
        raise ValueError("Need at least one rule")
    with workspace(docs.sparkSession) as keep:
        in_order = sort_array(collect_list(struct("start", "rule", "end")))
        spans = _spans(_find_candidates(docs, rules, postings), rules)
        found = keep(spans.groupBy("key").agg(in_order.alias("spans")))
    kinds = array(*(lit(rule.kind) for rule in rules))
    secrets = transform(
        coalesce("spans", array()),
        lambda at: struct(
            *alias_columns(kind=kinds[at["rule"]], start=at["start"], end=at["end"])
        ),
    )
    ids = docs.select("doc_id", fingerprint("text").alias("key"))
    return join_dimension(ids, found, "key", "left").select(
        "doc_id", secrets.alias("secrets")
    )


def _fingerprint_texts(docs: DataFrame) -> DataFrame:
    return docs.filter("text != ''").select(fingerprint("text").alias("key"), "text")


def _build_trigram_pattern(trigrams: Collection[str]) -> str:
    """A pattern for all occurrences, also overlapping ones, that fails early at other places."""

    def spelled(characters) -> str:
        return "".join(rf"\x{ord(character):02x}" for character in characters)

    guard = "".join(f"[{spelled(sorted(set(column)))}]" for column in zip(*trigrams))
    branches = (
        f"{spelled(first)}(?:{'|'.join(spelled(trigram[1:]) for trigram in alike)})"
        for first, alike in groupby(sorted(trigrams), key=itemgetter(0))
    )
    return f"(?={guard})(?=({'|'.join(branches)}))"


def _query_to_predicate(query: Query | str) -> Column:
    if isinstance(query, str):
        return array_contains("trigrams", query)
    parts = map(_query_to_predicate, sorted(query.parts, key=str))
    return reduce(and_ if query.needs_all else or_, parts)


def _find_candidates(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """``key`` and ``text``, once for the number of each ``rule`` that has to be verified on it."""
    queries = dict(enumerate(trigram_query(rule.pattern) for rule in rules))
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    texts, wanted = _fingerprint_texts(docs), dict.fromkeys(queries, lit(True))
    if indexed:
        trigrams = sorted(
            set().union(*(query.trigrams() for query in indexed.values()))
        )
        if postings is None:
            postings = build_trigram_index(docs, trigrams)
        verdicts = {
            f"rule_{number}": _query_to_predicate(query)
            for number, query in indexed.items()
        }
        intersected = (
            postings.filter(col("trigram").isin(trigrams))
            .groupBy("key")
            .agg(collect_set("trigram").alias("trigrams"))
            .select("key", *alias_columns(**verdicts))
            .filter(any_of(map(col, verdicts)))
        )
        texts = bloom_left_join(texts, materialize(intersected), "key")
        wanted |= {number: col(f"rule_{number}") for number in indexed}
    numbers = array_compact(
        array(*(when(yes, number) for number, yes in wanted.items()))
    )
    return texts.select("key", "text", explode(numbers).alias("rule"))


def _spans(candidates: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """A match ends where the lengths of all matches and gaps up to it add up to."""

    def measured(rule: SecretRule) -> Column:
        pattern = lit(rule.pattern)
        pieces = {
            "gap": split("text", rule.pattern),
            "match": regexp_extract_all("text", pattern, 0),
            "group": regexp_extract_all("text", pattern, rule.group),
        }
        lengths = {name: transform(texts, length) for name, texts in pieces.items()}
        return when(regexp_like("text", pattern), arrays_zip(*alias_columns(**lengths)))

    matches = coalesce(
        *(when(col("rule") == n, measured(r)) for n, r in enumerate(rules))
    )
    min_length = array(*(lit(rule.min_length) for rule in rules))[col("rule")]
    so_far = Window.partitionBy("key", "rule").orderBy("pos")
    return (
        candidates.select("key", "rule", posexplode(matches))
        .select("key", "rule", "pos", "col.*")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("match")).over(so_far))
        .filter(col("group") >= min_length)
        .withColumn("start", col("end") - col("match"))
    )

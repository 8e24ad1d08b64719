"""Deduplication of repeated runs of lines using a suffix array.

Lines are compared by fingerprint after trimming ASCII whitespace. Blank lines are not counted and
attach to the preceding line. A duplicate run is removed if it has at least ``min_lines`` lines or
``min_chars`` characters, or contains a line found in at least ``min_documents`` documents. This
removes boilerplate such as footers at any length, but keeps short lines that a few texts share by
chance. The first occurrence, ordered by ``doc_id`` and then by position, is kept, including for
repeats within one document. Null ids sort last, and different texts with the same id are ordered
by fingerprint. Rows with the same id and text are one document. Null and blank texts are unchanged.

A repeated run cannot contain a unique line, so the suffix array indexes only the spans between
unique lines, and each distinct span only once. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    asc_nulls_last,
    btrim,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from martwright.functions.columns import alias_columns, quoted
from martwright.llm.fingerprints import fingerprint, fingerprint_rows
from martwright.llm.suffix_array import SUFFIX_KEY, find_later_occurrences, suffix_array
from martwright.llm.workspace import workspace
from martwright.operators.joins import flag_matches, join_dimension
from martwright.operators.sieve import bloom_left_join
from martwright.scratch import materialize

MIN_LINES, MIN_CHARS, MIN_DOCUMENTS = 3, 50, 10

_BEFORE_NONBLANK_LINE = r"\n(?=[^\S\n]*\S)"
_NONBLANK_LINE = r"\S[^\n]*"
_WHITESPACE = " \t\n\v\f\r"


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``first_line``, ``n_lines`` and ``source_doc_id`` for each duplicate run.

    First occurrences are excluded and ``first_line`` is zero-based. Runs may overlap, but none is
    contained in another.
    """
    with workspace(docs.sparkSession) as persist:
        runs = _find_duplicate_runs(docs, min_lines, min_chars, min_documents)
        return persist(runs.select("doc_id", "first_line", "n_lines", "source_doc_id"))


def deduplicate_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    drop_emptied: bool = False,
    count_as: str | None = None,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, leaving other columns unchanged.

    If ``drop_emptied`` is set, documents that lose all their lines are dropped. ``count_as`` names
    a column to add or replace with the number of lines removed.
    """
    with workspace(docs.sparkSession) as persist:
        uncovered_lines = expr(
            "sequence(greatest(first_line, covered), first_line + n_lines - 1)"
        )
        by_document = _find_duplicate_runs(
            docs, min_lines, min_chars, min_documents
        ).groupBy("key")
        deletions = persist(
            by_document.agg(flatten(collect_list(uncovered_lines)).alias("deleted"))
        )
    has_deletions = isnotnull("deleted")
    rows = bloom_left_join(
        fingerprint_rows(docs, _document_identity()), deletions, "key"
    )
    if drop_emptied:
        n_lines = regexp_count("row.text", lit(_NONBLANK_LINE))
        rows = rows.filter(~has_deletions | (size("deleted") < n_lines))
    text = when(has_deletions, _remove_lines("row.text", "deleted")).otherwise(
        col("row.text")
    )
    row = col("row").withField("text", text)
    if count_as:
        row = row.withField(
            quoted(count_as), zeroifnull(array_size("deleted")).cast("long")
        )
    return rows.select(row.alias("row")).select("row.*")


def _document_identity() -> Column:
    return concat(nvl(col("doc_id").cast("string"), lit("")), lit(":"), "text")


def _remove_lines(text_col: str, deleted_col: str) -> Column:
    """Remove the lines whose indices are listed in ``deleted_col``.

    The lines are bound to a lambda variable so the text is split only once. With an intermediate
    column, a downstream filter on the result would make Spark inline the split for every line.
    """

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), deleted_col)
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    return transform(
        array(split(text_col, _BEFORE_NONBLANK_LINE)), join_remaining_lines
    )[0]


def _find_candidate_spans(
    docs: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> DataFrame:
    """Find each document's spans of non-unique lines that reach ``min_lines`` or ``min_chars``.

    A short line found in at least ``min_documents`` documents counts as ``min_chars`` characters.
    """
    raw_lines = split("text", _BEFORE_NONBLANK_LINE)
    line_structs = transform(
        transform(raw_lines, lambda line: btrim(line, lit(_WHITESPACE))),
        lambda line, i: struct(
            *alias_columns(line=i, symbol=fingerprint(line), chars=length(line))
        ),
    )
    documents = docs.filter("text != ''").select(
        "doc_id",
        *alias_columns(key=fingerprint(_document_identity()), lines=line_structs)
    )
    lines = documents.dropDuplicates(["key"]).select("doc_id", "key", inline("lines"))
    lines = materialize(lines.filter("chars > 0"))
    short_line_docs = (
        lines.filter(col("chars") < min_chars).select("symbol", "key").distinct()
    )
    boilerplate = (
        short_line_docs.groupBy("symbol").count().filter(col("count") >= min_documents)
    )
    repeated = lines.groupBy("symbol").count().filter("count > 1")
    repeated = flag_matches(repeated.select("symbol"), boilerplate, "symbol", "common")
    span_id = col("line") - row_number().over(Window.partitionBy("key").orderBy("line"))
    sorted_lines = sort_array(collect_list(struct("line", "symbol", "chars")))
    meets_min_length = (count("*") >= min_lines) | (F.sum("chars") >= min_chars)
    origin = struct(isnull("doc_id").alias("anonymous"), "doc_id", "key", "first_line")
    content_hash = fingerprint(array_join(transform("lines.symbol", F.hex), ""))
    return (
        join_dimension(lines, repeated, "symbol")
        .withColumn("chars", when(col("common"), min_chars).otherwise(col("chars")))
        .withColumn("skipped", span_id)
        .groupBy("key", "doc_id", "skipped")
        .agg(
            *alias_columns(
                first_line=F.min("line"),
                lines=sorted_lines,
                long_enough=meets_min_length,
            )
        )
        .filter("long_enough")
        .select(
            *alias_columns(
                content=content_hash,
                origin=origin,
                symbols="lines.symbol",
                chars="lines.chars",
            )
        )
    )


def _find_duplicate_runs(
    docs: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> DataFrame:
    """Find duplicate runs, including the internal ``key`` and ``covered`` columns.

    ``key`` identifies the document; ``covered`` is the furthest exclusive end of its earlier runs.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    spans = materialize(
        _find_candidate_spans(docs, min_lines, min_chars, min_documents)
    )
    sequences = materialize(
        spans.groupBy("content")
        .agg(F.min(struct("origin", "symbols", "chars")).alias("first"))
        .select("content", "first.*")
        .orderBy("origin")
        .withColumn("sequence", monotonically_increasing_id())
    )
    full_matches = (
        join_dimension(
            spans, sequences.selectExpr("content", "origin AS source"), "content"
        )
        .filter("origin != source")
        .selectExpr(
            "origin",
            "0 AS offset",
            "size(chars) AS length",
            "source.doc_id AS source_id",
        )
    )

    prefix_chars = transform(
        "chars", lambda _, offset: F.slice("chars", offset + 1, min_lines)
    )
    suffixes = sequences.select(
        "sequence", "origin", posexplode(prefix_chars).alias("offset", "head")
    )
    sources = sequences.selectExpr(
        "sequence AS source_sequence", "origin.doc_id AS source_id"
    )
    n_chars = aggregate(F.slice("head", 1, "length"), lit(0), lambda acc, x: acc + x)
    repeats = find_later_occurrences(suffix_array(sequences), max_depth=min_lines).join(
        suffixes, SUFFIX_KEY
    )
    repeats = repeats.filter((col("length") >= min_lines) | (n_chars >= min_chars))
    partial_matches = join_dimension(repeats, sources, "source_sequence").select(
        full_matches.columns
    )

    order_cols = "first_line", desc("n_lines"), asc_nulls_last("source_doc_id")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        full_matches.union(partial_matches)
        .selectExpr(
            "origin.doc_id",
            "origin.key",
            "origin.first_line + offset AS first_line",
            "length AS n_lines",
            "source_id AS source_doc_id",
        )
        .withColumn(
            "covered",
            zeroifnull(F.max(expr("first_line + n_lines")).over(preceding_window)),
        )
        .filter("first_line + n_lines > covered")
    )

"""Allow or block URLs by host and path, using a sorted array of rule digests.

Rules are sorted by their 64-bit xxhash and written to shard files. Each executor fetches and
memory-maps the files once, so its tasks share a single off-heap copy. Each URL is expanded into a
few candidate rule strings, whose digests are looked up by binary search. Every hit is verified
against the full rule string. The URLs are never shuffled.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    min_by,
    nvl,
    octet_length,
    pmod,
    posexplode,
    raise_error,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.columns import literal_array, alias_columns, quoted
from martwright.llm.arrays import numbers
from martwright.operators.joins import join_dimension
from martwright.scratch import get_shared_folder
from martwright.session import apply_defaults, literal_frame
from martwright.sources.files import ScratchFolder

ALLOW, BLOCK = "allow", "block"

# Rule lists above this size are joined with the URLs instead of being copied to every executor.
MAX_MAPPED_BYTES = 4 * 2**30
SHARD_BYTES = 32 * 2**20

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table for ``classify_urls`` from a short list of (verdict, host, path) rules."""
    return literal_frame(spark, rules, "verdict string, host string, path string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. Columns with these names are overwritten.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A rule's
    path must be empty, null or start with a slash. The longest match takes precedence, with ties
    broken by the longer host. If nothing matches, ``rule`` is null and the verdict is ``default``.
    A rule listed with both verdicts blocks, and a rule with no host or no verdict is ignored.
    """
    apply_defaults(pages.sparkSession)
    entries = _build_rule_entries(rules)
    label_counts, path_lengths, size_bytes = entries.agg(
        collect_set("labels"),
        collect_set("path_length"),
        zeroifnull(F.sum(octet_length("rule") + 24)),
    ).first()
    host, path = (
        regexp_extract(nvl("url", lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    parsed = pages.select(
        *alias_columns(row=struct("*"), host=_ascii_lower(host), path=path)
    )
    candidates = _candidate_rules(label_counts, path_lengths)
    if size_bytes <= max_mapped_bytes:
        shards = _write_shards(entries, size_bytes // SHARD_BYTES + 1)
        # Spark cannot pass nested lambdas to a UDF; the explode prevents them from being inlined.
        with_candidates = parsed.withColumn("candidates", explode(array(candidates)))
        classified = with_candidates.withColumn(
            "best", _first_match_in_shards(col("candidates"), shards)
        )
    else:
        classified = join_dimension(
            parsed,
            _match_rules_by_join(parsed, candidates, entries),
            ["host", "path"],
            "left",
        )
    added_columns = {
        "host": "host",
        "path": "path",
        "rule": "best.rule",
        "verdict": coalesce("best.verdict", lit(default)),
    }
    passthrough_columns = (
        f"row.{quoted(name)}"
        for name in pages.columns
        if name.lower() not in added_columns
    )
    return classified.select(*passthrough_columns, *alias_columns(**added_columns))


def find_entries(
    entries: pa.RecordBatch, digests: np.ndarray, strings: pa.Array
) -> np.ndarray:
    """Return each string's row index in ``entries`` (sorted by ``digest``), or -1 if not found."""
    sorted_digests = entries["digest"].to_numpy()
    positions, ends = (
        np.searchsorted(sorted_digests, digests, side) for side in ("left", "right")
    )
    row_indices = np.full(len(digests), -1)
    while len(pending := np.flatnonzero((positions < ends) & (row_indices < 0))):
        is_match = numbers(
            pc.equal(entries["rule"].take(positions[pending]), strings.take(pending))
        )
        row_indices[pending[is_match]] = positions[pending[is_match]]
        positions += 1
    return row_indices


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    path = nvl("path", lit(""))
    verdict = col("verdict")
    rule = concat(_ascii_lower("host"), path)
    is_valid = (
        verdict.isin(ALLOW, BLOCK) & path.rlike("^(/|$)") & ~col("host").contains("/")
    )
    validated_rule = when(is_valid, rule).otherwise(
        raise_error(concat(lit("Invalid rule: "), rule))
    )
    label_count = size(split("host", r"\."))
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            *alias_columns(
                rule=validated_rule, labels=label_count, path_length=F.length(path)
            )
        )
        .agg(when(bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict"))
    )


def _candidate_rules(
    label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Build candidate rules for the given label counts and path lengths, in precedence order."""
    lengths = F.filter(
        literal_array(path_lengths, "int"), lambda n: n <= F.length("path")
    )

    def build_host_candidates(label_count: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -label_count)

        def build_candidate(length: Column) -> Column:
            rule = concat(host, left("path", length))
            sort_keys = alias_columns(length=F.length(rule), host_length=F.length(host))
            return struct(*sort_keys, *alias_columns(rule=rule, digest=xxhash64(rule)))

        return transform(lengths, build_candidate)

    candidates = flatten(
        transform(literal_array(label_counts, "int"), build_host_candidates)
    )
    return sort_array(candidates, asc=False)


def _write_shards(entries: DataFrame, count: int) -> list[str | None]:
    """Write the rule shards and return their file names, indexed by digest modulo ``count``.

    Shards are sorted on the executors; the driver holds only one at a time.
    """
    spark = entries.sparkSession
    # Executors added later also fetch the files, so the files must outlive any scratch scope.
    folder = ScratchFolder(spark, get_shared_folder(spark))
    file_names = [None] * count
    shards = (
        entries.select(xxhash64("rule").alias("digest"), "rule", "verdict")
        .groupBy(pmod("digest", lit(count)))
        .applyInArrow(_serialize_sorted_shard, "shard long, content binary")
    )
    for shard, content in shards.toLocalIterator():
        file_names[shard] = f"{uuid.uuid4().hex}.arrow"
        folder.create(file_names[shard], bytes(content))
        spark.sparkContext.addFile(f"{folder.path}/{file_names[shard]}")
    return file_names


def _serialize_sorted_shard(key: tuple, entries: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, entries.schema) as writer:
        writer.write_table(entries.sort_by("digest").combine_chunks())
    return pa.table(
        {"shard": [key[0].as_py()], "content": [sink.getvalue().to_pybytes()]}
    )


def _first_match_in_shards(candidates: Column, shards: Sequence[str | None]) -> Column:
    @arrow_udf("rule string, verdict string")
    def probe_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapped_shards = {
            shard: pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
            for shard, name in enumerate(shards)
            if name
        }
        for batch in batches:
            flattened = batch.flatten()
            parent_indices = numbers(pc.list_parent_indices(batch))
            strings = flattened.field("rule")
            digests = numbers(flattened.field("digest"))
            shard_ids = digests % len(shards)
            verdicts = np.full(len(flattened), None)
            first_hits = np.full(len(batch), len(flattened))
            for shard, entries in mapped_shards.items():
                probe_indices = np.flatnonzero(shard_ids == shard)
                entry_indices = find_entries(
                    entries, digests[probe_indices], strings.take(probe_indices)
                )
                hits = probe_indices[entry_indices >= 0]
                verdicts[hits] = numbers(
                    entries["verdict"].take(entry_indices[entry_indices >= 0])
                )
                np.minimum.at(first_hits, parent_indices[hits], hits)
            match_indices = pa.array(first_hits, mask=first_hits == len(flattened))
            fields = [
                strings.take(match_indices),
                pa.array(verdicts, pa.string()).take(match_indices),
            ]
            yield pa.StructArray.from_arrays(fields, ["rule", "verdict"])

    return probe_shards(candidates)


def _match_rules_by_join(
    parsed: DataFrame, candidates: Column, entries: DataFrame
) -> DataFrame:
    exploded = (
        parsed.select("host", "path")
        .distinct()
        .select("*", posexplode(candidates["rule"]))
    )
    matches = join_dimension(exploded.withColumnRenamed("col", "rule"), entries, "rule")
    best_match = min_by(struct("rule", "verdict"), "pos").alias("best")
    return matches.groupBy("host", "path").agg(best_match)

"""Prefix filtering with token combinations: any two similar shingle sets share a signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Shingles are ordered
by ascending document frequency across the corpus. Similar sets differ in a bounded number of
shingles, so it is enough to index a prefix that exceeds that bound. Rare shingles are indexed
individually. Frequent ones would match every text that quotes the same passage, so they are
indexed in pairs or triples, and the prefix is extended to compensate.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from martwright.llm import arrays
from martwright.llm.word_batches import Words, iter_batches

# Minimum document frequencies for indexing a shingle in pairs and in triples, respectively.
FREQUENT_FROM = (32, 1024)

_SHINGLES_PER_BUCKET_BITS = 20
# Shingles are counted by truncated hash. The 1 in 64 that collide only get an inflated frequency.
_SPARE_BITS = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Sets(NamedTuple):
    """A batch's sorted distinct shingles, with each document's set stored as indices into them."""

    shingles: np.ndarray
    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: Words, shingle_size: int) -> "_Sets":
        counts = np.where(
            words.lengths > 0, np.maximum(words.lengths - shingle_size + 1, 1), 0
        )
        shingles, indices = np.unique(
            _shingle_hashes(words, counts, shingle_size), return_inverse=True
        )
        indices |= np.repeat(np.arange(len(counts)) << 32, counts)
        distinct, _ = arrays.run_length_encode(np.sort(indices))
        sizes = np.bincount(distinct >> 32, minlength=len(counts))
        return cls(shingles, distinct & 0xFFFFFFFF, sizes)


def build_prefix_signatures(
    batches: DataFrame, unique_docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return ``node``, ``size``, ``rarity``, ``signatures`` and ``shared`` per unique document.

    ``shared`` holds the shingles that may occur in other documents, which is all that verification
    needs. Both it and ``signatures`` are empty for a set with too many unique shingles to match.
    """
    count_bits = (batches.agg(F.sum("n_words")).first()[0] or 0).bit_length()
    dropped_bits = 63 - count_bits - _SPARE_BITS

    def count_shingles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batches(record_batches):
            sets = _Sets.of(Words.of(batch), shingle_size)
            keys, counts = arrays.sum_by_key(
                sets.shingles >> dropped_bits, np.bincount(sets.members)
            )
            buckets, lengths = arrays.run_length_encode(
                keys >> (_SHINGLES_PER_BUCKET_BITS + _SPARE_BITS)
            )
            yield pa.record_batch(
                {
                    "batch": np.full(len(buckets), batch["batch"][0].as_py()),
                    "bucket": buckets,
                    "keys": arrays.pack_sorted(keys, lengths),
                    "counts": arrays.pack(counts, lengths),
                }
            )

    def compute_batch_signatures(batch: pa.Table, batch_metadata: pa.Table) -> pa.Table:
        sets = _Sets.of(Words.of(batch), shingle_size)
        _, shingles_per_key = arrays.run_length_encode(sets.shingles >> dropped_bits)
        levels = arrays.unpack_values(
            batch_metadata.sort_by("bucket")["levels"].drop_null()
        )
        nodes = arrays.numbers(pc.list_flatten(batch_metadata["nodes"]))
        doc_indices = nodes - batch["batch"][0].as_py()
        result = _compute_signatures(
            sets, np.repeat(levels, shingles_per_key), doc_indices, threshold
        )
        return result.add_column(0, "node", pa.array(nodes, pa.int64()))

    words = batches.drop("documents")
    metadata = (
        words.mapInArrow(
            count_shingles, "batch long, bucket long, keys binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(_frequency_levels, "batch long, bucket long, levels binary")
        .unionByName(
            unique_docs.groupBy("batch").agg(collect_list("node").alias("nodes")),
            allowMissingColumns=True,
        )
    )
    schema = (
        "node long, size long, rarity float, signatures array<long>, shared array<long>"
    )
    return (
        words.groupBy("batch")
        .cogroup(metadata.groupBy("batch"))
        .applyInArrow(compute_batch_signatures, schema)
    )


def signatures(
    shingles: Sequence[int], arities: Sequence[int], size: int, threshold: Fraction
) -> set[int]:
    """Compute the signatures of a set of ``size`` shingles from those that also occur elsewhere.

    ``shingles`` must be in global order, and ``arities`` gives the combination size of each one's
    frequency class. Combinations are formed only within hash partitions (lanes) of a class, so
    their number grows linearly with the set. Two sets match on the lane count of the smaller one.
    """
    min_overlap = math.ceil(threshold * size)
    candidate_sizes = (
        1 << bits for bits in range(min_overlap.bit_length() - 1, size.bit_length())
    )
    result = set()
    for n_lanes in {_lane_count(min_size, threshold) for min_size in candidate_sizes}:
        remaining = len(shingles) - min_overlap + 1
        seen = defaultdict(list)
        for shingle, arity in zip(shingles, arities):
            if remaining <= 0:
                break
            if arity == 1 or not n_lanes:
                result.add(shingle)
                remaining -= 1
                continue
            lane = seen[arity, shingle % n_lanes]
            result.update(
                sum(others, shingle) % 2**63 for others in combinations(lane, arity - 1)
            )
            lane.append(shingle)
            remaining -= len(lane) >= arity
    return result


def _shingle_hashes(words: Words, counts: np.ndarray, shingle_size: int) -> np.ndarray:
    starts = arrays.expand_ranges(arrays.lengths_to_offsets(words.lengths)[:-1], counts)
    token_hashes = words.hashes[words.tokens]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
        has_word = np.repeat(words.lengths > offset, counts)
        np.add(
            hashes, token_hashes.take(starts, mode="clip"), out=hashes, where=has_word
        )
        starts += 1
    return (hashes >> 1).view(np.int64)


def _lane_count(size: int, threshold: Fraction) -> int:
    """Return the maximum lane count that fits a full prefix. A lane of triples costs two shingles."""
    overhead = sum(range(len(FREQUENT_FROM) + 1))
    return (math.ceil(threshold * size) - 1) // overhead


def _frequency_levels(requests: pa.Table) -> pa.Table:
    """Return floor(log2(document frequency)) for each requested key."""
    keys, lengths = arrays.unpack_sorted(requests["keys"])
    _, key_indices = np.unique(keys, return_inverse=True)
    doc_freqs = np.bincount(key_indices, arrays.unpack_values(requests["counts"]))
    levels = arrays.pack(np.log2(doc_freqs).astype(np.int32)[key_indices], lengths)
    return requests.select(["batch", "bucket"]).append_column("levels", levels)


def _compute_signatures(
    sets: _Sets, levels: np.ndarray, documents: np.ndarray, threshold: Fraction
) -> pa.Table:
    offsets = arrays.lengths_to_offsets(sets.sizes)
    sizes = sets.sizes[documents]
    shared_counts = np.diff(
        arrays.lengths_to_offsets(levels[sets.members] > 0)[offsets]
    )[documents]
    is_candidate = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    rarity = np.zeros(len(documents), np.float32)
    doc_signatures = [[]] * len(documents)
    shared = [[]] * len(documents)
    for row in np.flatnonzero(is_candidate):
        shingle_ids = sets.members[
            offsets[documents[row]] : offsets[documents[row] + 1]
        ]
        rarity[row] = -levels[shingle_ids].mean()
        shingle_ids = shingle_ids[np.argsort(levels[shingle_ids], kind="stable")][
            -shared_counts[row] :
        ]
        arities = 1 + np.searchsorted(
            FREQUENT_FROM, 1 << levels[shingle_ids], side="right"
        )
        shared[row] = sets.shingles[shingle_ids]
        signature_set = signatures(
            shared[row].tolist(), arities.tolist(), int(sizes[row]), threshold
        )
        doc_signatures[row] = np.fromiter(signature_set, np.int64)
    list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "size": sizes,
            "rarity": rarity,
            "signatures": pa.array(doc_signatures, list_type),
            "shared": pa.array(shared, list_type),
        }
    )

"""Encode a corpus as word ids and partition its bigrams into a square grid of blocks.

The vocabulary grows with the corpus, so it is never broadcast. It is partitioned into groups, and
a bigram's block is determined by the groups of its two words. Each block then needs only two
vocabulary groups, and a frequent word's bigrams are spread over a whole row or column of blocks.
A single boundary token ends every document and also serves as the context of its first word.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from martwright.llm import arrays
from martwright.llm.word_batches import (
    LARGE_ROW_WRITE_OPTIONS,
    Words,
    iter_batches,
    build_word_batches,
)
from martwright.scratch import materialize, scratch_scope

BLOCK_TOKENS = 1_500_000
_SHARD_WORDS = 1_000_000


class BatchBigrams(NamedTuple):
    """A batch's distinct bigrams, sorted by block and code, and the bigram ending at each token."""

    blocks: np.ndarray
    codes: np.ndarray
    of_token: np.ndarray
    document_of_token: np.ndarray


class BlockGrid(NamedTuple):
    """Maps a word ``id`` to group ``id % groups`` at position ``id // groups``, less than ``span``."""

    groups: int
    span: int

    def pairs(self, batch: pa.Table | pa.RecordBatch) -> BatchBigrams:
        positions, groups = np.divmod(arrays.unpack_values(batch["ids"]), self.groups)
        group_order = np.argsort(groups * self.span + positions)
        positions = positions[group_order]
        groups = groups[group_order]
        vocab_size = len(group_order)
        lengths = arrays.unpack_values(batch["lengths"])
        tokens = _append_boundary_tokens(
            arrays.unpack_values(batch["tokens"]), lengths, boundary=vocab_size - 1
        )
        tokens = _invert_permutation(group_order)[tokens]
        unique_bigrams, bigram_indices = np.unique(
            np.roll(tokens, 1) * vocab_size + tokens, return_inverse=True
        )
        contexts, words = np.divmod(unique_bigrams, vocab_size)
        blocks = groups[contexts] * self.groups + groups[words]
        order = np.argsort(
            blocks.astype(np.min_scalar_type(self.groups**2)), kind="stable"
        )
        codes = positions[contexts] * self.span + positions[words]
        return BatchBigrams(
            blocks[order],
            codes[order],
            _invert_permutation(order)[bigram_indices],
            _token_document_indices(lengths),
        )


class Corpus(NamedTuple):
    """An encoded corpus: ``batches`` holds word ``ids`` and ``vocabulary`` their training counts."""

    grid: BlockGrid
    batches: DataFrame
    vocabulary: DataFrame
    train_tokens: int
    train_types: int

    @classmethod
    def of(cls, docs: DataFrame, held_out: Column) -> "Corpus":
        with scratch_scope(docs.sparkSession) as materialize_result:
            batches = build_word_batches(docs, "doc_id", held_out.alias("held_out"))
            num_tokens = (
                batches.selectExpr("sum(n_words + size(documents))").first()[0] or 1
            )
            num_groups = math.ceil(math.sqrt(num_tokens / BLOCK_TOKENS))
            # A batch's distinct word count rarely exceeds a quarter of its token count.
            num_shards = num_groups * math.ceil(
                num_tokens / 4 / _SHARD_WORDS / num_groups
            )
            word_ids_df = materialize(
                _assign_word_ids(batches, num_groups, num_shards),
                **LARGE_ROW_WRITE_OPTIONS,
            )
            vocabulary = materialize_result(
                word_ids_df.filter("batch IS NULL").drop("batch"),
                **LARGE_ROW_WRITE_OPTIONS,
            )
            totals = vocabulary.selectExpr(
                "max(span)", "sum(tokens)", "sum(types)"
            ).first()
            span, train_tokens, train_types = (total or 0 for total in totals)
            encoded_df = materialize_result(
                _with_word_ids(batches, word_ids_df.filter("batch >= 0"), num_shards),
                **LARGE_ROW_WRITE_OPTIONS,
            )
        return cls(
            BlockGrid(num_groups, span),
            encoded_df,
            vocabulary,
            train_tokens,
            train_types,
        )

    def pair_lists(self, training_only: bool) -> DataFrame:
        """Return the bigram ``codes`` for each ``block`` and ``batch``.

        With ``training_only``, exclude held-out documents and include the bigram ``counts``.
        """
        grid = self.grid

        def extract_bigrams(
            parts: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_batches(parts):
                blocks, codes, bigram_indices, doc_indices = grid.pairs(batch)
                if training_only:
                    counts = np.bincount(
                        bigram_indices[_training_mask(batch)[doc_indices]],
                        minlength=len(codes),
                    )
                    in_training = counts > 0
                    blocks = blocks[in_training]
                    codes = codes[in_training]
                    counts = counts[in_training]
                blocks, lengths = arrays.run_length_encode(blocks)
                columns = {
                    "block": blocks,
                    "batch": np.full(len(blocks), batch["batch"][0].as_py()),
                    "codes": arrays.pack_sorted(codes, lengths),
                }
                if training_only:
                    columns["counts"] = arrays.pack(counts, lengths)
                yield pa.record_batch(columns)

        schema = (
            "block long, batch long, codes binary" + ", counts binary" * training_only
        )
        return self.batches.mapInArrow(extract_bigrams, schema)

    def pair_counts(self) -> DataFrame:
        """Count the training bigrams in each ``block``.

        ``singles`` holds the bigrams seen once. ``dishes`` holds those seen more than once, with
        their counts in ``customers``.
        """
        schema = "block long, singles binary, dishes binary, customers binary"
        bigrams_df = self.pair_lists(training_only=True)
        return materialize(
            bigrams_df.groupBy("block").applyInArrow(_merge_bigram_counts, schema),
            **LARGE_ROW_WRITE_OPTIONS,
        )


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _append_boundary_tokens(
    tokens: np.ndarray, lengths: np.ndarray, boundary: int
) -> np.ndarray:
    return np.insert(tokens, np.cumsum(lengths), boundary)


def _token_document_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)


def _training_mask(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return ~arrays.numbers(
        pc.struct_field(pc.list_flatten(batch["documents"]), "held_out")
    )


def _word_keys(words: Words, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash key per word, boundary token last, and the indices that sort them by shard."""
    keys = np.append((words.hashes >> 1).view(np.int64), 0)
    return keys, np.lexsort((keys, keys % num_shards))


def _assign_word_ids(batches: DataFrame, num_groups: int, num_shards: int) -> DataFrame:
    """Compute global word ``ids`` and training ``counts``, with one row per batch and shard.

    Each shard also emits a vocabulary row with a null ``batch``, which holds the counts of all its
    words and their positions within their ``group``.
    """

    def count_words_by_shard(
        parts: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batches(parts):
            words = Words.of(batch)
            is_training = _training_mask(batch)
            keys, order = _word_keys(words, num_shards)
            training_tokens = words.tokens[np.repeat(is_training, words.lengths)]
            counts = np.bincount(training_tokens, minlength=len(keys))
            counts[-1] = is_training.sum()
            shard_ids, lengths = arrays.run_length_encode(keys[order] % num_shards)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "batch": np.full(len(shard_ids), batch["batch"][0].as_py()),
                    "keys": arrays.pack_sorted(keys[order] // num_shards, lengths),
                    "counts": arrays.pack(counts[order], lengths),
                }
            )

    def assign_ids_in_shard(partial_counts: pa.Table) -> pa.Table:
        shard = partial_counts["shard"][0].as_py()
        keys, lengths = arrays.unpack_sorted(partial_counts["keys"])
        _, key_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(
            key_indices, arrays.unpack_values(partial_counts["counts"])
        ).astype(np.int64)
        # Frequent words get small ids, which pack into fewer bytes.
        order = np.argsort(-counts, kind="stable")
        ids = _invert_permutation(order) * num_shards + shard
        batch_rows = partial_counts.select(["shard", "batch"])
        batch_rows = batch_rows.append_column(
            "ids", arrays.pack(ids[key_indices], lengths)
        )
        batch_rows = batch_rows.append_column(
            "counts", arrays.pack(counts[key_indices], lengths)
        )
        vocabulary_row = {
            "counts": arrays.pack(counts[order]),
            "group": [shard % num_groups],
            "places": arrays.pack_sorted(ids[order] // num_groups),
            "span": [ids.max() // num_groups + 1],
            "tokens": [counts.sum()],
            "types": [np.count_nonzero(counts)],
        }
        return pa.concat_tables(
            [batch_rows, pa.table(vocabulary_row)], promote_options="default"
        )

    partial_counts_df = batches.mapInArrow(
        count_words_by_shard, "shard long, batch long, keys binary, counts binary"
    )
    return partial_counts_df.groupBy("shard").applyInArrow(
        assign_ids_in_shard,
        "shard long, batch long, ids binary, counts binary, "
        "group long, places binary, span long, tokens long, types long",
    )


def _with_word_ids(
    batches: DataFrame, word_ids_df: DataFrame, num_shards: int
) -> DataFrame:
    """Add global word ids and per-document statistics to each batch.

    The statistics are the number of tokens seen in training and the sum of log10(count + 1).
    """

    def add_word_ids(batch: pa.Table, id_lookup: pa.Table) -> pa.Table:
        words, id_lookup = Words.of(batch), id_lookup.sort_by("shard")
        inverse_order = _invert_permutation(_word_keys(words, num_shards)[1])
        ids, counts = (
            arrays.unpack_values(id_lookup[name])[inverse_order]
            for name in ("ids", "counts")
        )
        tokens = _append_boundary_tokens(
            words.tokens, words.lengths, boundary=len(ids) - 1
        )
        doc_indices = _token_document_indices(words.lengths)
        new_columns = {
            "ids": arrays.pack(ids),
            "n_known": [
                np.bincount(doc_indices, (counts > 0)[tokens]).astype(np.int64)
            ],
            "log_counts": [np.bincount(doc_indices, np.log10(counts + 1)[tokens])],
        }
        passthrough_columns = {
            name: batch[name] for name in ("batch", "documents", "tokens", "lengths")
        }
        return pa.table(passthrough_columns | new_columns)

    schema = (
        f"batch long, documents {dict(batches.dtypes)['documents']}, tokens binary, "
        "lengths binary, ids binary, n_known array<long>, log_counts array<double>"
    )
    word_ids_df = word_ids_df.select("batch", "shard", "ids", "counts")
    return (
        batches.groupBy("batch")
        .cogroup(word_ids_df.groupBy("batch"))
        .applyInArrow(add_word_ids, schema)
    )


def _merge_bigram_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = counts = np.zeros(0, np.int64)
    for part in parts:
        codes, counts = arrays.sum_by_key(
            np.concatenate([codes, arrays.unpack_sorted(part["codes"])[0]]),
            np.concatenate([counts, arrays.unpack_values(part["counts"])]),
        )
    yield pa.record_batch(
        {
            "block": part["block"][:1],
            "singles": arrays.pack_sorted(codes[counts == 1]),
            "dishes": arrays.pack_sorted(codes[counts > 1]),
            "customers": arrays.pack(counts[counts > 1]),
        }
    )

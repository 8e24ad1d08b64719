"""Tokenize a corpus once and materialize it as one row per batch of documents.

Operators that need corpus-wide counts look them up by each batch's distinct keys, so even a hot key
is shuffled once per batch rather than once per occurrence. Batches are materialized so that a
retried task reads the same batch the counts were looked up for.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, struct

from martwright.llm.arrays import numbers, pack, unpack_values
from martwright.scratch import materialize

# Target size of about a million words. A longer document produces a larger batch.
BATCH_BYTES = 6 * 2**20
_BYTES_PER_ROW = 64

# Multi-megabyte rows need small row groups and a size check after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class Words(NamedTuple):
    """A tokenized batch: distinct word hashes, tokens indexing into them, and document lengths."""

    hashes: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> "Words":
        hashes = np.frombuffer(batch["hashes"][0].as_py(), np.uint64)
        return cls(
            hashes, unpack_values(batch["tokens"]), unpack_values(batch["lengths"])
        )


def build_word_batches(docs: DataFrame, *details: Column | str) -> DataFrame:
    """Tokenize documents into batches, with one row per batch.

    Returns ``batch``, ``documents`` (each one's ``details``), ``n_words`` and the ``Words`` fields.
    Text is ASCII-lowercased and split on ASCII whitespace. Null text has no words.
    ``batch`` plus a document's index within the batch gives a unique row id.
    """
    rows = docs.select(
        monotonically_increasing_id().alias("number"),
        struct(*details).alias("details"),
        coalesce("text", lit("")).alias("text"),
    )
    schema = (
        f"batch long, documents array<{dict(rows.dtypes)['details']}>, n_words long, "
        "hashes binary, tokens binary, lengths binary"
    )
    size = BATCH_BYTES
    batches = rows.mapInArrow(
        lambda record_batches: map(_tokenize_batch, _rebatch(record_batches, size)),
        schema,
    )
    return materialize(batches, **LARGE_ROW_WRITE_OPTIONS)


def iter_batches(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iterate over a task's input as single-row record batches."""
    return (
        batch.slice(i, 1) for batch in record_batches for i in range(batch.num_rows)
    )


def _rebatch(record_batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, remaining_bytes = [], size
    for batch in record_batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                numbers(pc.binary_length(batch["text"])) + _BYTES_PER_ROW
            )
            count = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffer.append(batch.slice(0, count))
            batch = batch.slice(count)
            remaining_bytes = remaining_bytes - cumulative_bytes[count - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], size
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tokenize_batch(rows: pa.Table) -> pa.RecordBatch:
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(rows["text"].combine_chunks())
    )
    words = word_lists.flatten().cast(pa.binary())
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    doc_indices = numbers(pc.list_parent_indices(word_lists).filter(is_non_empty))
    encoded = words.filter(is_non_empty).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    details = rows["details"].combine_chunks()
    return pa.record_batch(
        {
            "batch": [rows["number"][0].as_py()],
            "documents": pa.ListArray.from_arrays([0, rows.num_rows], details),
            "n_words": [len(doc_indices)],
            "hashes": [hashes.tobytes()],
            "tokens": pack(numbers(encoded.indices)),
            "lengths": pack(np.bincount(doc_indices, minlength=rows.num_rows)),
        }
    )

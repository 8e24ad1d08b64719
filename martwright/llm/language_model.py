"""Text scoring with a hierarchical Pitman-Yor bigram model trained on the input corpus.

Follows Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes" (2006). In
Chinese restaurant process terms, each context word is a restaurant, the tokens that follow it are
its customers, and their word types are its dishes. Every table sends one customer to a shared
parent restaurant, whose base distribution is uniform over the training vocabulary plus one unknown
word. A Gibbs sweep resamples all table counts block by block (see ``seating`` and ``bigrams``),
conditioned on the previous sweep's parent, then resamples the parent, discount and strength. A
token's probability is averaged over the sweeps after burn-in.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
)

from martwright.llm import arrays, seating
from martwright.llm.bigrams import Corpus, BlockGrid
from martwright.llm.seating import Smoothing
from martwright.llm.word_batches import LARGE_ROW_WRITE_OPTIONS
from martwright.llm.workspace import workspace
from martwright.operators.joins import union_by_name
from martwright.scratch import materialize, scratch_scope

PARENT_SMOOTHING = Smoothing(discount=0.75, strength=1.0)

# Row types for sparse counts: tokens per word, customers who joined an existing table (per context
# and per word), and the seating histogram (rooms by customer count and table count).
_TOKENS, _CONTEXT, _WORD, _ROOMS = range(4)
_SEATING_HISTOGRAM_SHAPE = seating.ROOM_CAPACITY + 1, seating.ROOM_CAPACITY + 1
_EVIDENCE_SHAPE = len(seating.DISCOUNTS), len(seating.STRENGTHS)


class _SweepState(NamedTuple):
    """Global model parameters and totals after a Gibbs sweep."""

    number: int
    seed: int
    grid: BlockGrid
    smoothing: Smoothing
    uniform: float
    parent_customers: int
    parent_tables: int

    def rng(self, *stream_key: int) -> np.random.Generator:
        """Return a generator for ``stream_key`` that is deterministic across tasks and retries."""
        return np.random.default_rng(
            [self.seed, self.number, len(stream_key), *stream_key]
        )

    def totals(self, states: pa.Table, side: int, column: str) -> np.ndarray:
        predicate = (pc.field("sweep") == self.number) & (pc.field("side") == side)
        return arrays.unpack_values(
            states.select(["sweep", "side", column]).filter(predicate)[column]
        )

    def parent(self, states: pa.Table) -> np.ndarray:
        """Return the probability of each word in a block under the parent distribution."""
        word_totals = (
            self.totals(states, _WORD, column) for column in ("seated", "tables")
        )
        global_totals = self.parent_customers, self.parent_tables
        return PARENT_SMOOTHING.predict(*word_totals, *global_totals, self.uniform)

    def reseat(
        self, block: int, bigrams: np.ndarray, customers: np.ndarray, states: pa.Table
    ):
        """Sample a block's table counts for the next sweep. They are recomputed, never stored."""
        contexts, words = np.divmod(bigrams, self.grid.span)
        new_table_weights = self.smoothing.new_table_weight(
            self.totals(states, _CONTEXT, "tables"),
            self.rng(_CONTEXT, block // self.grid.groups),
        )
        weights = new_table_weights[contexts] * self.parent(states)[words]
        return seating.sample_table_counts(
            customers, weights, self.smoothing.discount, self.rng(_ROOMS, block)
        )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    burn_in: int = 3,
    samples: int = 3,
    smoothing: Smoothing | None = None,
    seed: int = 0,
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram model), ``score``
    (under the bigram model) and ``perplexity``. Text is split on ASCII whitespace, A-Z is
    lowercased, and one end token is appended; null or empty text has only the end token. Duplicate
    rows each count in training and scoring. With no training rows, every score is 0. If
    ``smoothing`` is provided, it is held fixed instead of being learned.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("Need at least one sample, and no negative burn-in")
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    with workspace(docs.sparkSession) as persist:
        corpus = Corpus.of(docs, held_out)
        with scratch_scope(docs.sparkSession) as persist_scores:
            sampler = _GibbsSampler(corpus, smoothing, seed)
            for _ in range(burn_in + samples):
                sampler.sweep()
            bigram_scores = persist_scores(
                sampler.log_probabilities(samples), **LARGE_ROW_WRITE_OPTIONS
            )
        scored = persist(_sum_per_document(corpus, bigram_scores))
    unigram_denominator = corpus.train_tokens + corpus.train_types + 1
    return scored.select(
        "document.*",
        "n_tokens",
        "n_known",
        lit(corpus.train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * math.log10(unigram_denominator)).alias(
            "base_score"
        ),
        "score",
        expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


class _GibbsSampler:
    """Gibbs sampler whose state is one materialized row of totals per vocabulary group."""

    def __init__(self, corpus: Corpus, smoothing: Smoothing | None, seed: int):
        self._corpus = corpus
        self._learns = smoothing is None
        self._model = corpus.pair_counts()
        self._words = corpus.vocabulary.select(
            "group", lit(_TOKENS).cast("long").alias("about"), "places", "counts"
        )
        self._sweeps: list[_SweepState] = []
        self._states: list[DataFrame] = []
        # Initialize with one table per customer.
        totals = 1 / (corpus.train_types + 1), corpus.train_tokens, corpus.train_types
        self._settle(
            _SweepState(0, seed, corpus.grid, smoothing or Smoothing(), *totals),
            self._words,
        )

    def sweep(self) -> None:
        prev_sweep = self._sweeps[-1]
        seating_counts = (
            self._model.drop("singles")
            .groupBy("block")
            .cogroup(self._spread(self._states[-1], with_tokens=False).groupBy("block"))
            .applyInArrow(
                lambda key, model, states: _sample_block_seating(
                    prev_sweep, key[0].as_py(), model, states
                ),
                self._words.schema,
            )
        )
        self._settle(
            prev_sweep._replace(number=prev_sweep.number + 1),
            self._words.union(seating_counts),
        )

    def log_probabilities(self, samples: int) -> DataFrame:
        """Return the bigram ``scores`` for each ``batch`` and ``block``.

        A block's model rows sort first, so its bigram lists can then be scored as a stream.
        """
        sweeps = self._sweeps[-samples - 1 :]
        states = self._states[-samples - 1 :]
        block_states = (
            self._spread(state, with_tokens=state is states[-1]) for state in states
        )
        return (
            union_by_name(
                [
                    self._model,
                    *block_states,
                    self._corpus.pair_lists(training_only=False),
                ]
            )
            .repartition("block")
            .sortWithinPartitions("block", asc_nulls_first("batch"))
            .mapInArrow(
                partial(_score_bigrams, sweeps), "batch long, block long, scores binary"
            )
        )

    def _settle(self, sweep: _SweepState, counts: DataFrame) -> None:
        """Aggregate seating counts, then resample the parent and, unless fixed, the smoothing."""

        def aggregate_totals(
            parts: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _aggregate_group_totals(sweep, parts)

        schema = (
            "group long, sweep long, tokens binary, tables binary, parent_customers binary, "
            "parent_tables binary, summary array<double>"
        )
        state = materialize(
            counts.groupBy("group").applyInArrow(aggregate_totals, schema),
            **LARGE_ROW_WRITE_OPTIONS,
        )
        sizes = [2, math.prod(_EVIDENCE_SHAPE), math.prod(_SEATING_HISTOGRAM_SHAPE)]
        sparse_summary = (
            state.select(posexplode("summary"))
            .filter("col != 0")
            .groupBy("pos")
            .sum("col")
        )
        summary, (indices, sums) = np.zeros(sum(sizes)), map(
            arrays.numbers, sparse_summary.toArrow().columns
        )
        summary[indices] = sums
        (customers, tables), log_likelihood, histogram = np.split(
            summary, np.cumsum(sizes[:-1])
        )
        smoothing = sweep.smoothing
        if self._learns and sweep.number:
            smoothing = seating.sample_smoothing(
                log_likelihood.reshape(_EVIDENCE_SHAPE),
                histogram.reshape(_SEATING_HISTOGRAM_SHAPE),
                sweep.rng(),
            )
        self._states.append(state)
        self._sweeps.append(
            sweep._replace(
                smoothing=smoothing, parent_customers=customers, parent_tables=tables
            )
        )

    def _spread(self, state: DataFrame, with_tokens: bool) -> DataFrame:
        """Replicate each group's context counts to its grid row and parent counts to its column."""
        n_groups = self._corpus.grid.groups
        replicated = state.withColumn(
            "other", explode(sequence(lit(0), lit(n_groups - 1)))
        )
        tokens_sql = "tokens" if with_tokens else "NULL"
        context_sql = (
            f"group * {n_groups} + other, sweep, {_CONTEXT}, {tokens_sql}, tables"
        )
        word_sql = f"other * {n_groups} + group, sweep, {_WORD}, parent_customers, parent_tables"
        return replicated.selectExpr(
            f"stack(2, {context_sql}, {word_sql}) AS (block, sweep, side, seated, tables)"
        )


def _sample_block_seating(
    prev_sweep: _SweepState, block: int, model: pa.Table, states: pa.Table
) -> pa.Table:
    """Resample a block's seating and count the customers who joined an existing table."""
    bigrams, _ = arrays.unpack_sorted(model["dishes"])
    customers = arrays.unpack_values(model["customers"])
    tables, histogram = prev_sweep.reseat(block, bigrams, customers, states)
    sparse_counts = [
        arrays.sum_by_key(ids, customers - tables)
        for ids in np.divmod(bigrams, prev_sweep.grid.span)
    ]
    sparse_counts.append((np.flatnonzero(histogram), histogram[histogram > 0]))
    row, column = divmod(block, prev_sweep.grid.groups)
    return pa.table(
        {
            "group": [row, column, row],
            "about": [_CONTEXT, _WORD, _ROOMS],
            "places": pa.concat_arrays(
                [arrays.pack_sorted(indices) for indices, _ in sparse_counts]
            ),
            "counts": pa.concat_arrays(
                [arrays.pack(counts) for _, counts in sparse_counts]
            ),
        }
    )


def _aggregate_group_totals(
    sweep: _SweepState, parts: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    span = sweep.grid.span
    sums = np.zeros(_ROOMS * span + math.prod(_SEATING_HISTOGRAM_SHAPE), np.int64)
    for part in parts:
        indices, lengths = arrays.unpack_sorted(part["places"])
        indices += np.repeat(arrays.numbers(part["about"]) * span, lengths)
        np.add.at(sums, indices, arrays.unpack_values(part["counts"]))
    group = part["group"][0].as_py()
    tokens, shared_by_context, shared_by_word, histogram = np.split(
        sums, [span, 2 * span, 3 * span]
    )
    tables = tokens - shared_by_context
    parent_customers = tokens - shared_by_word

    new_table_weight = PARENT_SMOOTHING.new_table_weight(
        sweep.parent_tables, sweep.rng(_WORD)
    )
    weights = np.full(span, new_table_weight * sweep.uniform)
    rng = sweep.rng(_WORD, group)
    parent_tables, _ = seating.sample_table_counts(
        parent_customers, weights, PARENT_SMOOTHING.discount, rng
    )
    log_likelihood = seating.restaurant_log_likelihood(tokens, tables)
    return pa.record_batch(
        {
            "group": [group],
            "sweep": [sweep.number],
            "tokens": arrays.pack(tokens),
            "tables": arrays.pack(tables),
            "parent_customers": arrays.pack(parent_customers),
            "parent_tables": arrays.pack(parent_tables),
            "summary": [
                np.r_[
                    parent_customers.sum(),
                    parent_tables.sum(),
                    log_likelihood.ravel(),
                    histogram,
                ]
            ],
        }
    )


class _BlockModel:
    """Predictive model from one block's samples. The first sweep only conditions the second."""

    def __init__(self, block: int, rows: pa.Table, sweeps: Sequence[_SweepState]):
        singletons, _ = arrays.unpack_sorted(rows["singles"].drop_null())
        repeated_bigrams, _ = arrays.unpack_sorted(rows["dishes"].drop_null())
        customers = arrays.unpack_values(rows["customers"].drop_null())
        # Append a sentinel that never matches to keep searchsorted indices in bounds.
        sentinel = np.iinfo(np.int64).max
        self._singles = np.append(singletons, sentinel)
        self._dishes = np.append(repeated_bigrams, sentinel)
        self._customers = customers
        self._span = sweeps[0].grid.span
        self._tokens = sweeps[-1].totals(rows, _CONTEXT, "seated")
        self._samples = [
            (
                sweep.smoothing,
                prev_sweep.reseat(block, repeated_bigrams, customers, rows)[0],
                sweep.totals(rows, _CONTEXT, "tables"),
                sweep.parent(rows),
            )
            for prev_sweep, sweep in zip(sweeps, sweeps[1:])
        ]

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        contexts, words = np.divmod(codes, self._span)
        indices = np.searchsorted(self._dishes, codes)
        repeated = np.flatnonzero(self._dishes[indices] == codes)
        indices = indices[repeated]
        customers = (
            self._singles[np.searchsorted(self._singles, codes)] == codes
        ).astype(np.int64)
        tables = customers.copy()
        probability_sum = np.zeros(len(codes))
        customers[repeated] = self._customers[indices]
        for smoothing, bigram_tables, context_tables, parent_probs in self._samples:
            tables[repeated] = bigram_tables[indices]
            probability_sum += smoothing.predict(
                customers,
                tables,
                self._tokens[contexts],
                context_tables[contexts],
                parent_probs[words],
            )
        return np.log10(probability_sum / len(self._samples)).astype(np.float32)


def _score_bigrams(
    sweeps: Sequence[_SweepState], parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for part in parts:
            keys = 2 * arrays.numbers(part["block"]) + arrays.numbers(
                part["batch"].is_valid()
            )
            keys, lengths = arrays.run_length_encode(keys)
            for key, start, length in zip(
                keys.tolist(), arrays.lengths_to_offsets(lengths), lengths
            ):
                yield divmod(key, 2), part.slice(start, length)

    for (block, is_query), keyed_slices in groupby(
        iter_keyed_slices(), key=itemgetter(0)
    ):
        record_batches = map(itemgetter(1), keyed_slices)
        if not is_query:
            model = _BlockModel(block, pa.Table.from_batches(record_batches), sweeps)
            continue
        for record_batch in record_batches:
            codes, lengths = arrays.unpack_sorted(record_batch["codes"])
            scores = np.split(model.log_probabilities(codes), np.cumsum(lengths[:-1]))
            packed_scores = pa.array([values.tobytes() for values in scores])
            yield record_batch.select(["batch", "block"]).append_column(
                "scores", packed_scores
            )


def _sum_per_document(corpus: Corpus, bigram_scores: DataFrame) -> DataFrame:
    grid = corpus.grid

    def sum_batch_scores(batch: pa.Table, batch_scores: pa.Table) -> pa.Table:
        pairs = grid.pairs(batch)
        packed_scores = batch_scores.sort_by("block")["scores"].to_pylist()
        scores = np.frombuffer(b"".join(packed_scores), np.float32)
        return pa.table(
            {
                "document": pc.list_flatten(batch["documents"]),
                "n_tokens": np.bincount(pairs.document_of_token),
                "n_known": pc.list_flatten(batch["n_known"]),
                "log_counts": pc.list_flatten(batch["log_counts"]),
                "score": np.bincount(pairs.document_of_token, scores[pairs.of_token]),
            }
        )

    document_type = corpus.batches.schema[
        "documents"
    ].dataType.elementType.simpleString()
    schema = f"document {document_type}, n_tokens long, n_known long, log_counts double, score double"
    by_batch = corpus.batches.groupBy("batch").cogroup(bigram_scores.groupBy("batch"))
    return by_batch.applyInArrow(sum_batch_scores, schema)

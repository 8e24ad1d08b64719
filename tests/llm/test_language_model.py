import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import bigrams, seating, word_batches
from martwright.llm.language_model import PARENT_SMOOTHING, score_documents
from martwright.llm.seating import Smoothing
from tests.llm.corpora import make_documents_df, prose, tokenize, generate_words


def extract_bigrams(text):
    tokens = [None, *tokenize(text), None]
    return list(zip(tokens, tokens[1:]))


class ChineseRestaurantSampler:
    """Reference Pitman-Yor Gibbs sampler that reseats one customer at a time."""

    def __init__(self, rng, smoothing, parent=None, uniform=None):
        self.rng = rng
        self.parent = parent
        self.uniform = uniform
        self.discount, self.strength = smoothing
        self.tables = defaultdict(list)
        self.customers = 0
        self.opened = 0

    def _choices(self, word):
        base_probability = (
            self.parent.probability(word) if self.parent else self.uniform
        )
        new_table_weight = (
            self.strength + self.discount * self.opened
        ) * base_probability
        return [size - self.discount for size in self.tables[word]] + [new_table_weight]

    def probability(self, word):
        return sum(self._choices(word)) / (self.strength + self.customers)

    def add(self, word):
        tables = self.tables[word]
        [table_index] = self.rng.choices(range(len(tables) + 1), self._choices(word))
        if table_index == len(tables):
            tables.append(0)
            self.opened += 1
            if self.parent:
                self.parent.add(word)
        tables[table_index] += 1
        self.customers += 1

    def remove(self, word):
        tables = self.tables[word]
        [table_index] = self.rng.choices(range(len(tables)), tables)
        tables[table_index] -= 1
        self.customers -= 1
        if not tables[table_index]:
            del tables[table_index]
            self.opened -= 1
            if self.parent:
                self.parent.remove(word)


def compute_reference_scores(rng, training_texts, texts, smoothing):
    training_bigrams = [
        bigram for text in training_texts for bigram in extract_bigrams(text)
    ]
    parent = ChineseRestaurantSampler(
        rng, PARENT_SMOOTHING, uniform=1 / (len({w for _, w in training_bigrams}) + 1)
    )
    restaurants = defaultdict(lambda: ChineseRestaurantSampler(rng, smoothing, parent))
    mean_probabilities = Counter()
    for sweep in range(20):
        for context, word in training_bigrams:
            if sweep:
                restaurants[context].remove(word)
            restaurants[context].add(word)
        if sweep >= 10:
            for context, word in {
                bigram for text in texts for bigram in extract_bigrams(text)
            }:
                mean_probabilities[context, word] += (
                    restaurants[context].probability(word) / 10
                )
    return [
        sum(math.log10(mean_probabilities[bigram]) for bigram in extract_bigrams(text))
        for text in texts
    ]


@pytest.fixture
def chained_texts(rng, monkeypatch):
    """Generate Markov chain texts (three likely successors per word) that need a 3x3 block grid."""
    monkeypatch.setattr(word_batches, "BATCH_BYTES", 8000)
    monkeypatch.setattr(bigrams, "BLOCK_TOKENS", 1000)
    monkeypatch.setattr(bigrams, "_SHARD_WORDS", 300)
    vocabulary = generate_words(rng, 300)
    successors = {word: rng.sample(vocabulary[:150], 3) for word in vocabulary}
    texts = []
    for _ in range(100):
        words = [rng.choice(vocabulary)]
        while len(words) < 70:
            words.append(
                rng.choice(successors[words[-1]] if rng.random() < 0.8 else vocabulary)
            )
        texts.append(" ".join(words))
    return texts


def test_scores_match_reference_sampler(spark, rng, chained_texts):
    smoothing = Smoothing(0.6, 2.0)
    docs_df = make_documents_df(spark, enumerate(chained_texts))
    scored_df = score_documents(
        docs_df, col("doc_id") >= 80, burn_in=2, smoothing=smoothing
    )
    expected = compute_reference_scores(
        rng, chained_texts[:80], chained_texts, smoothing
    )
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=0.01
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(
    spark, rng, chained_texts
):
    shuffled_text = " ".join(rng.sample(chained_texts[0].split(), 70))
    docs_df = make_documents_df(spark, enumerate([*chained_texts, shuffled_text]))
    *unshuffled_rows, shuffled_row = sorted(
        score_documents(docs_df, col("doc_id") >= 80).filter("held_out").collect()
    )
    assert all(row.score > row.base_score for row in unshuffled_rows)
    assert all(3 * row.perplexity < shuffled_row.perplexity for row in unshuffled_rows)


def test_token_counts_and_base_scores_for_edge_case_rows(spark, rng):
    rows = [
        (1, None),
        (2, ""),
        (3, "A a\tÉ é\xa0x"),
        (3, "A a\tÉ é\xa0x"),
        (None, "a b"),
    ]
    rows += [(4, prose(rng, 60_000)), (5, "b " * 1000), (10, "a unseen b"), (11, None)]
    held_out = [doc_id is not None and doc_id >= 10 for doc_id, _ in rows]
    tokenized_docs = [[word for _, word in extract_bigrams(text)] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    scored_df = score_documents(
        make_documents_df(spark, rows), col("doc_id") >= 10, burn_in=0, samples=1
    )
    results_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert scored_df.count() == len(rows)
    for (doc_id, _), tokens, is_held_out in zip(rows, tokenized_docs, held_out):
        base_score = pytest.approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )
        in_vocab_count = sum(token in counts for token in tokens)
        assert results_by_id[doc_id][:6] == (
            doc_id,
            is_held_out,
            len(tokens),
            in_vocab_count,
            counts.total(),
            base_score,
        )
        assert -math.inf < results_by_id[doc_id].score < 0


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_handles_empty_training_set(spark, rows):
    scored_df = score_documents(
        make_documents_df(spark, rows), lit(True), burn_in=0, samples=1
    )
    assert list(map(tuple, scored_df.collect())) == [(1, True, 3, 0, 0, 0, 0, 1)] * len(
        rows
    )


def test_sampled_table_counts_match_exact_distribution():
    discount, weight = 0.4, 0.7
    unnormalized_probs = np.array(
        [(1 - discount) * (2 - discount), 3 * (1 - discount) * weight, weight**2]
    )
    customer_counts = np.array([3] * 40_000 + [0, 1, 10**9])
    weights = np.full(len(customer_counts), weight)
    table_counts, histogram = seating.sample_table_counts(
        customer_counts, weights, discount, np.random.default_rng(1)
    )
    assert histogram[3, 1:4] / 40_000 == pytest.approx(
        unnormalized_probs / unnormalized_probs.sum(), abs=0.01
    )
    assert table_counts[-3:] == pytest.approx(
        [0, 1, 10**9 / seating.ROOM_CAPACITY], rel=1e-5
    )


def test_recovers_smoothing_parameters_from_simulated_data(rng):
    true_smoothing = Smoothing(0.5, 10.0)
    restaurants = [
        ChineseRestaurantSampler(rng, true_smoothing, uniform=1) for _ in range(300)
    ]
    histogram = np.zeros((seating.ROOM_CAPACITY + 1, seating.ROOM_CAPACITY + 1))
    for restaurant in restaurants:
        for _ in range(200):
            restaurant.add("any")
        np.add.at(histogram, (restaurant.tables["any"], 1), 1)
    table_counts = np.array([restaurant.opened for restaurant in restaurants])
    log_likelihood = seating.restaurant_log_likelihood(np.full(300, 200), table_counts)
    sampled_smoothing = seating.sample_smoothing(
        log_likelihood, histogram, np.random.default_rng(1)
    )
    assert sampled_smoothing == pytest.approx(true_smoothing)

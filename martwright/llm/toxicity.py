"""Compression-based toxicity classifier that compares sizes under two zstandard dictionaries.

Toxic documents are mostly ordinary prose, so dictionaries trained on whole documents would differ
mainly by noise. Instead, the toxic dictionary is trained on discriminative words from toxic
documents, and the ordinary dictionary on similar words from non-toxic documents. The toxic
dictionary is prefixed with the ordinary one, so non-toxic text compresses equally under both.

Each text is compressed with both dictionaries in overlapping sliding windows. The bytes saved in
its top windows are compared with a length-dependent threshold, which is calibrated by logistic
regression over all labelled documents.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    length,
    lit,
    log,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.columns import ColumnOrName, as_column, alias_columns
from martwright.llm.workspace import workspace
from martwright.operators.joins import join_dimension, union_by_name
from martwright.operators.sieve import split_by_bloom_filter
from martwright.scratch import materialize

# Maximum number of labelled ids per class used to train the dictionaries.
SAMPLE_PER_CLASS = 5000

# Below 64 bytes zstandard stores literals uncompressed, so size differences come only from matches.
WINDOW_BYTES, WINDOW_OVERLAP = 60, 20
_BEST_WINDOWS, _MAX_SAVING = 3, 15

# Words are delimited by two spaces, so even a short whole word reaches the minimum match length.
_GAP, _MIN_MATCH = b"  ", 6
_SEPARATORS = bytes(range(32)) + string.punctuation.encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Every window starts with a guaranteed match to absorb the fixed overhead of the first match. The
# compressor does not search the last bytes of its input, so texts and dictionaries end in padding.
_OPENING = bytes(range(14, 26))
_PADDING = bytes(range(1, 11))

# A discriminative word is this many times likelier in a toxic document, and statistically
# significant for the sample size. Only each document's top words are used; otherwise a group of
# near-duplicates would contribute its entire vocabulary.
_MIN_ODDS, _WORDS_PER_DOCUMENT = 20, 4
_MAX_WORD_BYTES = 40
_DICTIONARY_WORDS = 8000
_COMMON_WORDS = 200_000

_RIDGE, _MAX_NEWTON_STEPS = 0.3, 200


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, with weights for the bias, text length and top byte savings."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_per_class: int = SAMPLE_PER_CLASS,
    ) -> "ToxicityModel":
        """Train on the documents that have a ``toxic`` label (0 or 1), joined on ``doc_id``.

        Label rows with a null id or label are ignored, and an id with conflicting labels counts as
        toxic. If there are no toxic examples, every text scores below 0.5.
        """
        with workspace(docs.sparkSession):
            labels_by_doc = labels.filter(
                "doc_id IS NOT NULL AND toxic IS NOT NULL"
            ).groupBy("doc_id")
            doc_labels = materialize(
                labels_by_doc.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
            )
            texts = docs.select("doc_id", "text")
            sampled_labels = union_by_name(
                doc_labels.filter(col("toxic") == is_toxic)
                .orderBy(xxhash64("doc_id"), "doc_id")
                .limit(sample_per_class)
                for is_toxic in (True, False)
            )
            toxic_words, ordinary_words = _select_dictionary_words(
                texts.join(broadcast(sampled_labels), "doc_id")
            )
            toxic_dict = _train_dictionary(toxic_words)
            ordinary_dict = _train_dictionary(ordinary_words)
            # Pad to equal length so a match in the shared prefix has the same offset and cost.
            model = cls(
                ordinary_dict + toxic_dict, ordinary_dict + bytes(len(toxic_dict))
            )

            labelled, _ = split_by_bloom_filter(texts, doc_labels, "doc_id")
            doc_features = labelled.select(
                "doc_id", model.features("text").alias("features")
            )
            # Safe to collect: features are small integers, so there are at most about 50,000 rows.
            feature_counts = (
                join_dimension(doc_features, doc_labels, "doc_id")
                .groupBy("features", "toxic")
                .count()
            )
            return replace(model, weights=_calibrate(sorted(feature_counts.collect())))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic. Null text is scored as an empty string."""
        features = self.features(text)
        bias, *weights = self.weights
        return 1 / (
            1 + exp(-sum((features[i] * w for i, w in enumerate(weights)), lit(bias)))
        )

    def features(self, text: ColumnOrName) -> Column:
        """Return the bit length of a text's window count and the bytes saved in its top windows."""
        dictionaries = self.toxic_dictionary, self.ordinary_dictionary

        @arrow_udf("array<int>")
        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_toxic, compress_ordinary = (
                _build_compressor(content).compress for content in dictionaries
            )
            for texts in batches:
                rows = []
                for doc_text in texts.to_pylist():
                    savings = [
                        len(compress_ordinary(w)) - len(compress_toxic(w))
                        for w in _sliding_windows(doc_text)
                    ]
                    top_savings = sorted(savings + [0] * _BEST_WINDOWS, reverse=True)[
                        :_BEST_WINDOWS
                    ]
                    rows.append(
                        [
                            len(savings).bit_length(),
                            *(min(n, _MAX_SAVING) for n in top_savings),
                        ]
                    )
                yield pa.array(rows, pa.list_(pa.int32()))

        return extract_features(as_column(text).cast("binary"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold, unchanged."""
    return docs.filter(model.score("text") < threshold)


def _words(text: bytes | None) -> list[bytes]:
    return (
        (text or b"")
        .decode(errors="replace")
        .lower()
        .encode()
        .translate(_SEPARATORS_TO_SPACES)
        .split()
    )


def _sliding_windows(text: bytes | None) -> Iterator[bytes]:
    normalized = _GAP.join([b"", *_words(text), _PADDING])
    for start in range(
        0, max(1, len(normalized) - WINDOW_OVERLAP), WINDOW_BYTES - WINDOW_OVERLAP
    ):
        yield _OPENING + normalized[start : start + WINDOW_BYTES]


def _select_dictionary_words(sample: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Return discriminative toxic words and the ordinary words sharing a byte n-gram with them."""

    @arrow_udf("array<binary>")
    def extract_vocabulary(texts: pa.Array) -> pa.Array:
        vocabularies = [sorted(set(_words(text))) for text in texts.to_pylist()]
        return pa.array(vocabularies, pa.list_(pa.binary()))

    deduplicated = sample.select("toxic", col("text").cast("binary")).distinct()
    examples = materialize(
        deduplicated.select(
            "toxic",
            *alias_columns(text=xxhash64("text"), words=extract_vocabulary("text")),
        )
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    num_toxic = class_counts.get(True, 0) + 1
    num_ordinary = class_counts.get(False, 0) + 1
    occurrences = examples.select("toxic", "text", explode("words").alias("word"))
    occurrences = occurrences.filter(length("word") <= _MAX_WORD_BYTES)

    toxic_freq = count_if("toxic")
    ordinary_freq = count_if(~col("toxic"))
    expected_rate = F.count("*") / (num_toxic + num_ordinary)
    log_likelihood_ratio = sum(
        zeroifnull(count * log(count / (expected_rate * class_size)))
        for count, class_size in (
            (toxic_freq, num_toxic),
            (ordinary_freq, num_ordinary),
        )
    )
    meets_min_odds = toxic_freq / num_toxic >= _MIN_ODDS * ordinary_freq / num_ordinary
    is_significant = (toxic_freq > 1) & (log_likelihood_ratio >= math.log(num_toxic))
    word_stats = materialize(
        occurrences.groupBy("word").agg(
            when(meets_min_odds & is_significant, log_likelihood_ratio).alias(
                "evidence"
            ),
            ordinary_freq.alias("in_ordinary"),
        )
    )

    evidence_order = desc("evidence"), "word"
    text_window = Window.partitionBy("text").orderBy(*evidence_order)
    discriminative = (
        join_dimension(
            occurrences.filter("toxic"),
            word_stats.filter("evidence IS NOT NULL"),
            "word",
        )
        .withColumn("place", row_number().over(text_window))
        .filter(col("place") <= _WORDS_PER_DOCUMENT)
        .select("word", "evidence")
        .distinct()
        .orderBy(*evidence_order)
    )
    non_toxic = word_stats.filter("evidence IS NULL AND in_ordinary > 0")
    common_words = _collect_top_words(
        non_toxic.orderBy(desc("in_ordinary"), "word"), _COMMON_WORDS
    )
    toxic_words = _collect_top_words(discriminative, _DICTIONARY_WORDS)
    toxic_ngrams = {ngram for word in toxic_words for ngram in _byte_ngrams(word)}
    ordinary_words = [
        word for word in common_words if not toxic_ngrams.isdisjoint(_byte_ngrams(word))
    ]
    return toxic_words, ordinary_words[:_DICTIONARY_WORDS]


def _collect_top_words(ranked: DataFrame, count: int) -> list[bytes]:
    return [
        _GAP + word + _GAP for word in ranked.limit(count).toArrow()["word"].to_pylist()
    ]


def _byte_ngrams(word: bytes) -> Iterator[bytes]:
    return (
        word[start : start + _MIN_MATCH] for start in range(len(word) - _MIN_MATCH + 1)
    )


def _train_dictionary(words: Sequence[bytes]) -> bytes:
    if not words:
        return b""
    samples = [
        b"\0".join([*words[i : i + 50], _PADDING]) for i in range(0, len(words), 50)
    ]
    size = 2 * sum(map(len, samples)) + 2048
    # Repeat the samples because the trainer fails when given too few.
    return zstandard.train_dictionary(
        size, samples * 8, k=1024, d=8, split_point=1.0
    ).as_bytes()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, as entropy tables would only add noise."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + content + _OPENING + bytes(8),
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _calibrate(
    feature_counts: Sequence[tuple[list[int], bool, int]],
) -> tuple[float, ...]:
    """Fit a ridge logistic regression, adding an empty text as one extra non-toxic example."""
    features, labels, counts = zip(
        *feature_counts, ([1] + [0] * _BEST_WINDOWS, False, 1)
    )
    inputs = np.c_[np.ones(len(counts)), features]
    labels = np.array(labels)
    counts = np.array(counts)
    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (counts * (labels - predicted)) - _RIDGE * weights
        hessian = (inputs.T * counts * predicted * (1 - predicted)) @ inputs
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-7:
            return tuple(weights.tolist())
    raise ArithmeticError("The calibration of the toxicity scores did not converge")

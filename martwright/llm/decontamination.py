"""Detect benchmark contamination in training text, allowing for word substitutions.

Both sides are hashed with spaced seeds: masks that skip some word positions, so a substitution at
a skipped position leaves the hash unchanged. The sides are joined on the hash, and the context of
each hit is verified word by word. The masks are validated to be lossless: wherever the allowed
substitutions fall in a window, at least one mask avoids them. Only built-in functions are used.

Many items may share a phrase, such as an instruction, which produces hot seeds. Instead of joining
their hits to every such item, the surrounding windows are looked up under every mask that skips
exactly the allowed number of words. Both strategies flag the same documents.

Text is tokenized into lower-cased runs of letters and digits, so matching ignores case, punctuation
and line breaks. Null and empty texts never match, and duplicate rows get the same result.
"""

import logging
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    nvl,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from martwright.functions.columns import literal_array, alias_columns
from martwright.llm.fingerprints import fingerprint, fingerprint_rows
from martwright.llm.workspace import workspace
from martwright.operators.joins import join_dimension
from martwright.operators.sieve import bloom_left_join, split_by_bloom_filter
from martwright.scratch import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Split texts into overlapping chunks so that seed rows don't each carry a whole long document.
_CHUNK_WORDS = 512
# Seeds with more benchmark contexts than this are hot keys, matched by lookup instead of pairwise.
CROWDED_ABOVE = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchConfig:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    An item shorter than the window must match in full, with substitutions capped at one. Items with
    fewer than ``min_words`` words could match by chance, so they are skipped and their count is
    logged as a warning. Zeros in a mask mark the word positions it ignores.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self):
        placements = [
            {start + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {replaced}"
                )
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError(f"No mask fits into an item of {self.min_words} words")

    @property
    def short_substitutions(self) -> int:
        return min(self.substitutions, 1) if self.short_masks else 0

    @property
    def short_masks(self) -> tuple[str, ...]:
        """Masks that are lossless for one substitution in ``min_words`` words.

        Each mask fits at two offsets, so it can skip either of two adjacent words, as well as the
        first or last word.
        """
        length = self.min_words - 1
        return tuple(
            "1" * gap + "0" + "1" * (length - gap - 1) for gap in range(1, length, 2)
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word`` (zero-based) and ``n_words`` for each overlap.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If several items share a passage, the
    lowest ``item_id`` is reported.
    """
    with workspace(docs.sparkSession) as persist:
        overlaps = persist(_compute_overlaps(docs, benchmark, config))
    return _fingerprint_docs(docs).join(overlaps, "key").drop("key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the longest overlap's length and item per row."""
    with workspace(docs.sparkSession) as persist:
        top_item = F.min(struct(-col("n_words"), "item_id"))["item_id"]
        by_text = _compute_overlaps(docs, benchmark, config).groupBy("key")
        matches = persist(
            by_text.agg(*alias_columns(overlap_words=F.max("n_words"), item=top_item))
        )
    return join_dimension(_fingerprint_docs(docs), matches, "key", "left").select(
        "doc_id",
        isnotnull("overlap_words").alias("contaminated"),
        zeroifnull("overlap_words").cast("long").alias("overlap_words"),
        "item",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that overlap the benchmark and return the rest unchanged."""
    with workspace(docs.sparkSession) as persist:
        matches = persist(
            _compute_overlaps(docs, benchmark, config).groupBy("key").count()
        )
    return (
        bloom_left_join(fingerprint_rows(docs), matches, "key")
        .filter("count IS NULL")
        .select("row.*")
    )


def _fingerprint_docs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", fingerprint("text").alias("key"))


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0)


def _fit_match_config(config: MatchConfig, benchmark: DataFrame) -> MatchConfig:
    """Add short-item masks if the benchmark needs them, and warn about items too short to match."""
    word_count = zeroifnull(array_size(_words()))
    n_too_short, n_short = benchmark.agg(
        count_if(word_count < config.min_words),
        count_if(word_count.between(config.min_words, config.window - 1)),
    ).first()
    if n_too_short:
        _log.warning(
            "Not searched: %d items of under %d words", n_too_short, config.min_words
        )
    extra_masks = config.short_masks if n_short and config.short_substitutions else ()
    return replace(config, masks=tuple(dict.fromkeys([*config.masks, *extra_masks])))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute the overlap spans for each text fingerprint and benchmark item.

    Document seeds and their context are shuffled only if they pass the benchmark's Bloom filter.
    """
    config = _fit_match_config(config, benchmark)
    window = config.window
    context = F.slice("piece", col("at") - window + 2, 2 * window - 1)
    item_seeds = _generate_seeds(benchmark, col("item_id"), config)
    item_seeds = item_seeds.filter(col("words") >= config.min_words)
    seed_index = materialize(
        item_seeds.groupBy(
            "seed", *alias_columns(expected=context, needed=least("words", lit(window)))
        ).agg(
            F.min(struct(*alias_columns(item_id="key", item_word="word"))).alias(
                "origin"
            )
        )
    )
    candidates, _ = split_by_bloom_filter(
        _generate_seeds(docs, fingerprint("text"), config), seed_index, "seed"
    )
    hits = candidates.select("key", "word", "seed", context.alias("found"))
    hot_seeds = seed_index.groupBy("seed").count().filter(col("count") > CROWDED_ABOVE)
    if hot_seeds.isEmpty():
        windows = _match_windows_by_comparison(hits, seed_index, config)
    else:
        join_sides = materialize(hits), seed_index
        cold_sides = (
            join_dimension(side, hot_seeds, "seed", "left_anti") for side in join_sides
        )
        hot_sides = (
            join_dimension(side, hot_seeds, "seed", "left_semi") for side in join_sides
        )
        windows = _match_windows_by_comparison(*cold_sides, config).union(
            _match_windows_by_lookup(*hot_sides, config)
        )
    diagonal = expr("word - origin.item_word").alias("diagonal")
    return (
        windows.groupBy("key", "origin.item_id", "needed", diagonal)
        .agg(expr("sort_array(collect_set(word + start))").alias("starts"))
        .select("key", "item_id", inline(_merge_windows("starts", col("needed"))))
    )


def _match_windows_by_comparison(
    hits: DataFrame, seed_index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find matching windows by comparing each hit with every benchmark context of its seed.

    A window's ``start`` is relative to the seed position.
    """
    window = config.window
    # Out-of-bounds positions in either text get a cost that always exceeds the substitution limit.
    costs = zip_with(
        "found", "expected", lambda a, b: nvl((a != b).cast("int"), lit(window))
    )
    is_short = col("needed") < window
    max_cost = when(is_short, config.short_substitutions).otherwise(
        config.substitutions
    )

    def is_match(start: Column) -> Column:
        window_costs = F.slice("costs", start + window, "needed")
        return aggregate(window_costs, lit(0), lambda acc, cost: acc + cost) <= max_cost

    starts = F.filter(sequence(lit(1 - window), lit(0)), is_match)
    scored = hits.join(seed_index, "seed").withColumn("costs", costs)
    return scored.select(
        "key", "word", "origin", "needed", explode(starts).alias("start")
    )


def _match_windows_by_lookup(
    hits: DataFrame, seed_index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find matching windows by lookup, at a fixed cost per hit however common its seed is."""

    # The two sides may reach the same window from different seeds, so align on the window start.
    def shift_origin(offset: Column) -> Column:
        return col("origin").withField("item_word", col("origin.item_word") + offset)

    start = col("start")
    item_variants = _generate_window_variants(seed_index, "expected", config).filter(
        "length = needed"
    )
    lookup = materialize(
        item_variants.groupBy("variant").agg(F.min(shift_origin(start)).alias("origin"))
    )
    candidates, _ = split_by_bloom_filter(
        _generate_window_variants(hits, "found", config), lookup, "variant"
    )
    doc_variants = candidates.select("key", "word", "length", "start", "variant")
    matches = join_dimension(doc_variants, lookup, "variant").withColumn(
        "origin", shift_origin(-start)
    )
    return matches.select("key", "word", "origin", "length", "start")


def _generate_window_variants(
    seeds: DataFrame, context_col: str, config: MatchConfig
) -> DataFrame:
    """Generate one row per window containing the seed and combination of substituted positions.

    ``variant`` has those positions blanked, so two windows match if and only if they share one.
    """
    window = config.window
    short_limits = dict.fromkeys(
        range(config.min_words, window), config.short_substitutions
    )
    variant_masks = [
        [pos not in replaced for pos in range(length)]
        for length, substitutions in (
            short_limits | {window: config.substitutions}
        ).items()
        for replaced in combinations(range(length), substitutions)
    ]
    starts = literal_array(range(min(map(len, config.masks)) - window, 1), "int")

    def get_word(pos: Column | int) -> Column:
        return get(context_col, col("start") + window - 1 + pos)

    def mask_word(pos: int) -> Column:
        is_compared = get("shape", pos)
        return when(is_compared, get_word(pos)).when(~is_compared, "")

    return (
        seeds.withColumn("start", explode(starts))
        .withColumn("shape", explode(literal_array(variant_masks, "array<boolean>")))
        .withColumn("length", size("shape"))
        .filter(get_word(0).isNotNull() & get_word(col("length") - 1).isNotNull())
        .withColumn("variant", concat_ws(" ", *map(mask_word, range(window))))
    )


def _merge_windows(starts_col: str, width: Column) -> Column:
    """Merge overlapping or adjacent windows into (``first_word``, ``n_words``) spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            starts_col,
            lambda start, i: nvl(
                F.abs(get(starts_col, i + step) - start) > width, lit(True)
            ),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(
            *alias_columns(first_word=first, n_words=last + width - first)
        ),
    )


def _generate_seeds(texts: DataFrame, key: Column, config: MatchConfig) -> DataFrame:
    """Generate a ``seed`` hash for each mask at each word position.

    ``word`` is the position in the full text, and ``at`` is the index in its chunk, ``piece``.
    """
    window = config.window
    padding = array_repeat(lit(None).cast("string"), window)
    columns = alias_columns(key=key, padded=concat(padding, _words(), padding))
    padded = texts.filter("text != ''").select(*columns)
    word_count = size("padded") - 2 * window
    chunks = transform(
        sequence(lit(1), greatest(word_count, lit(1)), lit(_CHUNK_WORDS)),
        lambda start: F.slice("padded", start, _CHUNK_WORDS + 2 * window),
    )

    def hash_seed(mask: str) -> Column:
        words = [get("piece", col("at") + pos) for pos in range(len(mask))]
        selected_words = (word for word, bit in zip(words, mask) if bit == "1")
        return when(words[-1].isNotNull(), xxhash64(lit(mask), *selected_words))

    return (
        padded.select(
            "key",
            word_count.alias("words"),
            posexplode(chunks).alias("number", "piece"),
        )
        .withColumn("at", explode(sequence(lit(window), size("piece") - window - 1)))
        .withColumn("seed", explode(array(*map(hash_seed, config.masks))))
        .filter("seed IS NOT NULL")
        .withColumn("word", col("number") * _CHUNK_WORDS + col("at") - window)
    )

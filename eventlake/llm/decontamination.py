"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed is a hash of the words selected by a bit mask (Ma, Tromp and Li, 2002). Seeds at every
document position are joined with the benchmark's seeds, and each hit is verified by comparing the
surrounding words. The masks are lossless: wherever the substitutions fall in a window, at least one
mask placement avoids them all.

The benchmark is broadcast in blocks of bounded size, so corpus text and seeds are never shuffled.
Only verified overlaps leave the task that read the document.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from eventlake.functions.columns import hash_bucket, or_zero
from eventlake.llm.corpus import (
    coalesce_empty,
    read_corpus,
    row_key,
    select_texts,
    exclude_documents,
)
from eventlake.workspace import create_unique_dir, scratch_folder, materialize

WORD = r"[\p{L}\p{M}\p{N}]+"

BLOCK_WORDS = 1_000_000
SEGMENT_WORDS = 1_000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a ``window`` of aligned words with up to ``substitutions`` mismatches.

    An item shorter than the window needs the same number of matching words, or at most
    ``short_substitutions`` mismatches; ``short_masks`` add seeds for these items. Items under
    ``shortest_item`` words would match by chance, so they must equal the entire document.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1111101", "1011000111")
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("1010111",)

    def __post_init__(self) -> None:
        _validate_masks(self.masks, self.window, self.substitutions)
        if min(map(len, self.all_masks)) > self.shortest_item:
            raise ValueError(f"No mask fits an item of {self.shortest_item} words.")
        for n_words in range(self.shortest_item, self.window):
            max_substitutions = max(
                self.short_substitutions, n_words - self.window + self.substitutions
            )
            _validate_masks(self.all_masks, n_words, max_substitutions)

    @property
    def all_masks(self) -> tuple[str, ...]:
        return self.masks + self.short_masks


def _validate_masks(masks: tuple[str, ...], n_words: int, substitutions: int) -> None:
    placements = [
        {start + offset for offset in _mask_positions(mask)}
        for mask in masks
        for start in range(n_words - len(mask) + 1)
    ]
    for replaced in combinations(range(n_words), substitutions):
        if not any(placement.isdisjoint(replaced) for placement in placements):
            raise ValueError(
                f"No mask finds {n_words} words of which {replaced} are replaced."
            )


def _mask_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


def _word_hashes() -> Column:
    """Hash each word in ``text``, ignoring case, punctuation and whitespace."""
    words = regexp_extract_all(lower(coalesce_empty("text")), lit(WORD), 0)
    return transform(words, lambda word: xxhash64(word))


def _with_seeds(
    df: DataFrame,
    words_col: str,
    pos_col: str,
    config: MatchConfig,
    min_item_words: Column,
) -> DataFrame:
    """Explode into one ``seed`` row per mask and position in ``words_col`` where the mask fits.

    Seeds needed only for items shorter than ``min_item_words`` are skipped.
    """

    def is_applicable(mask: str) -> Column:
        in_bounds = col(pos_col) + len(mask) <= F.size(words_col)
        return (
            in_bounds
            if mask in config.masks
            else (min_item_words < config.window) & in_bounds
        )

    seeds = [
        when(
            is_applicable(mask),
            xxhash64(
                lit(mask_id),
                *(
                    get(words_col, col(pos_col) + offset)
                    for offset in _mask_positions(mask)
                ),
            ),
        )
        for mask_id, mask in enumerate(config.all_masks)
    ]
    requires_exact_match = (
        greatest(min_item_words, F.size(words_col)) < config.shortest_item
    )
    seeds.append(when((col(pos_col) == 0) & requires_exact_match, xxhash64(words_col)))
    return (
        df.select("*", posexplode_outer(words_col).alias(pos_col, "word"))
        .select(*df.columns, pos_col, explode(array(*seeds)).alias("seed"))
        .filter(col("seed").isNotNull())
    )


def _segment_benchmark(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Deduplicate items and split them into overlapping segments to bound broadcast block size."""
    n_words = F.size("item_words")
    last_start = greatest(n_words - config.window, lit(0)) + 1
    window_threshold = lit(config.window - config.substitutions)
    return (
        benchmark_df.groupBy(_word_hashes().alias("item_words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(n_words > 0)
        .withColumn("start", explode(sequence(lit(1), last_start, lit(SEGMENT_WORDS))))
        .select(
            "item_id",
            least(n_words - config.short_substitutions, window_threshold).alias(
                "needed"
            ),
            F.slice("item_words", "start", SEGMENT_WORDS + config.window - 1).alias(
                "item_words"
            ),
        )
    )


def _find_matching_windows(
    tokenized_df: DataFrame,
    segments_df: DataFrame,
    config: MatchConfig,
    min_item_words: int,
) -> DataFrame:
    """Return the offsets of every window around a seed hit that has enough matching words."""
    # Reference segments by key to avoid copying the word array for every seed.
    keyed_df = segments_df.withColumn("segment", xxhash64(*segments_df.columns))
    item_seeds_df = _with_seeds(
        keyed_df, "item_words", "item_place", config, F.size("item_words")
    )
    allows_partial_match = F.size("item_words") >= config.shortest_item
    hits_df = (
        _with_seeds(tokenized_df, "words", "place", config, lit(min_item_words))
        .join(broadcast(item_seeds_df.select("seed", "segment", "item_place")), "seed")
        .join(broadcast(keyed_df), "segment")
        .filter(allows_partial_match | (col("words") == col("item_words")))
    )
    shifts = lit(list(range(config.window - min(map(len, config.all_masks)) + 1)))
    start = col("place") - col("shift")
    item_start = col("item_place") - col("shift")
    word_pairs = (
        (get("words", start + offset), get("item_words", item_start + offset))
        for offset in range(config.window)
    )
    n_equal = sum(
        when(word == item_word, 1).otherwise(0) for word, item_word in word_pairs
    )
    matches_df = hits_df.withColumn("shift", explode(shifts)).filter(
        n_equal >= col("needed")
    )
    return matches_df.select(
        "doc_id",
        "row_key",
        "item_id",
        greatest(start, lit(0)).alias("start"),
        least(start + config.window, F.size("words")).alias("stop"),
        n_equal.alias("n_equal"),
    )


def find_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per overlapping pair of document (``doc_id``, ``row_key``) and ``item_id``.

    ``start`` and ``stop`` are zero-based word offsets spanning the document's matching windows,
    and ``n_equal`` is the number of matching words in the best window. Null and empty texts never
    match, and long texts are not truncated. Items with identical words are deduplicated to the
    lowest ID, and duplicate documents are reported once. Null IDs are preserved. If either input
    is empty, so is the result. The corpus is scanned once per ``block_words`` benchmark words.
    """
    spark = documents_df.sparkSession
    tokenized_df = select_texts(documents_df).select(
        "doc_id", row_key().alias("row_key"), _word_hashes().alias("words")
    )
    with scratch_folder(spark, "benchmark") as scratch_dir:
        segments_df = materialize(_segment_benchmark(benchmark_df, config), scratch_dir)
        size_stats = segments_df.agg(
            F.sum(F.size("item_words")), F.min(F.size("item_words"))
        ).first()
        n_words, min_item_words = (size or 0 for size in size_stats)
        n_blocks = max(1, math.ceil(n_words / block_words))
        block_id = hash_bucket(n_blocks, "item_words")
        match_dfs = (
            _find_matching_windows(
                tokenized_df, segments_df.filter(block_id == i), config, min_item_words
            )
            for i in range(n_blocks)
        )
        span_aggs = [F.min("start").alias("start"), F.max("stop").alias("stop")]
        overlaps_df = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("doc_id", "row_key", "item_id")
            .agg(*span_aggs, F.max("n_equal").alias("n_equal"))
        )
        return materialize(overlaps_df, create_unique_dir(spark, "overlaps"))


def drop_contaminated(documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_documents(documents_df, find_overlaps(documents_df, benchmark_df))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched item count and lowest matched item ID."""
    documents_df = select_texts(read_corpus(spark, data_dir, "documents"))
    overlap_stats_df = (
        find_overlaps(documents_df, read_corpus(spark, data_dir, "benchmark"))
        .groupBy(col("doc_id").alias("found_id"))
        .agg(count("*").alias("n_items"), F.min("item_id").alias("first_item_id"))
    )
    joined_df = documents_df.join(
        overlap_stats_df, col("doc_id").eqNullSafe(col("found_id")), "left"
    )
    is_contaminated = col("n_items").isNotNull().alias("contaminated")
    return joined_df.select(
        "doc_id", is_contaminated, or_zero("n_items"), "first_item_id"
    )

"""Quality rules with adaptive thresholds per language and source.

A fixed word length threshold suits only one language, and a fixed symbol threshold rejects entire
sources of program code. Instead, mergeable quantile sketches estimate each signal's quartiles per
language and source, and a document fails only if it is an extreme outlier within its group. Unlike
a percentile cutoff, this drops nothing from a group that is entirely clean.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from eventlake.llm.corpus import (
    let,
    coalesce_empty,
    read_corpus,
    row_key,
    exclude_documents,
)
from eventlake.operators.split_groups import BUCKET, split_by_hash
from eventlake.workspace import create_unique_dir, materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW_WORDS = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

# Q1, Q3 and every percentile above Q3.
_QUANTILES = [percent / 100 for percent in (25, *range(75, 100))]


@dataclass(frozen=True)
class Signal:
    """A document quality metric, defined as a SQL expression over the count columns.

    ``least_spread`` is a floor on the measured spread. For example, a single symbol shouldn't make
    a document an outlier just because no other document has any.
    """

    name: str
    formula: str
    least_spread: float
    has_lower_limit: bool = False
    has_upper_limit: bool = True


SIGNALS = (
    Signal("length", "ln(n_words)", 1.0, has_lower_limit=True, has_upper_limit=False),
    Signal("word_length", "word_chars / n_words", 0.75, has_lower_limit=True),
    Signal("symbols", "n_symbols / n_words", 0.04),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.125),
    Signal("repeated_words", "n_repeat_words / n_words", 0.06),
)

_GROUP_KEYS = ["lang", "source"]
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def count_features(documents: DataFrame) -> DataFrame:
    """Count words, symbols and repetitions in each document's full text, without a shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in a five-word window that occurs more than once. ``base_failed`` flags texts that are too
    short or too repetitive for any language: fewer than ten words, or more than 20% repeated.
    """
    text = coalesce_empty("text")
    words = col("words")
    lines = col("lines")
    tokenized = documents.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        *(coalesce_empty(name).alias(name) for name in _GROUP_KEYS),
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        length(concat_ws("", regexp_extract_all(text, lit(SYMBOLS), 0))).alias(
            "n_symbols"
        ),
    )
    counts = tokenized.withColumns(
        {
            "n_words": size(words).cast("long"),
            "word_chars": length(array_join(words, "")).cast("long"),
            "n_symbols": col("n_symbols").cast("long"),
            "n_lines": size(lines).cast("long"),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
            "n_repeat_words": let(_sliding_windows(words), _count_repeated_words).cast(
                "long"
            ),
        }
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return counts.drop("words", "lines").withColumn("base_failed", base_failed)


def _sliding_windows(words: Column) -> Column:
    def build_window(first_word: Column, index: Column) -> Column:
        return concat_ws(
            " ",
            first_word,
            *(words[index + offset] for offset in range(1, WINDOW_WORDS)),
        )

    n_windows = greatest(size(words) - WINDOW_WORDS + 1, lit(0))
    return transform(F.slice(words, 1, n_windows), build_window)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Most texts have none and skip the sort."""

    def find_repeat_positions(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window.text.isin(
                get(sorted_windows, index - 1).text, get(sorted_windows, index + 1).text
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).place)

    def count_covered_words(positions: Column) -> Column:
        def count_non_overlapping(position: Column, index: Column) -> Column:
            return least(get(positions, index + 1) - position, lit(WINDOW_WORDS))

        return aggregate(
            transform(positions, count_non_overlapping),
            lit(0),
            lambda total, n: total + n,
        )

    indexed_windows = transform(
        windows, lambda text, index: struct(text.alias("text"), index.alias("place"))
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    positions = let(sort_array(indexed_windows), find_repeat_positions)
    return when(has_repeats, let(positions, count_covered_words)).otherwise(0)


def _spread(quantiles: Column, min_spread: float, spread_multiplier: float) -> Column:
    """Return the interquartile range (IQR) or, if Q1 is zero, the upper tail's width when larger.

    Quartiles are uninformative for a sparse signal. The tail ends at the highest percentile within
    the IQR-based threshold, so outliers can't inflate their own threshold.
    """
    q1, q3 = quantiles[0], quantiles[1]
    iqr = greatest(q3 - q1, lit(min_spread))
    tail_end = array_max(
        F.filter(quantiles, lambda value: value <= q3 + spread_multiplier * iqr)
    )
    return greatest(iqr, when(q1 == 0, tail_end - q3))


def fit_thresholds(
    counts: DataFrame,
    signals: Sequence[Signal],
    spread_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    """Fit each signal's ``limits`` at ``spread_multiplier`` times its spread beyond its quartiles.

    Returns one row per language and source, per language (null source) and for the corpus (both
    null), provided at least ``min_group_size`` documents in the group pass the base rules. Each task
    sketches its own rows and only the sketches are shuffled, so a dominant source causes no skew.
    """

    def approx_quantiles(signal: Signal) -> Column:
        metric = expr(signal.formula)
        return percentile_approx(metric, _QUANTILES, SKETCH_ACCURACY).alias(signal.name)

    def compute_bounds(signal: Signal) -> Column:
        quantiles = col(signal.name)
        margin = spread_multiplier * _spread(
            quantiles, signal.least_spread, spread_multiplier
        )
        low = quantiles[0] - margin if signal.has_lower_limit else lit(float("-inf"))
        high = quantiles[1] + margin if signal.has_upper_limit else lit(float("inf"))
        return struct(low.alias("low"), high.alias("high")).alias(signal.name)

    return (
        counts.filter(~col("base_failed"))
        .rollup(*_GROUP_KEYS)
        .agg(count("*").alias("n_peers"), *map(approx_quantiles, signals))
        .filter(col("n_peers") >= min_group_size)
        .select(
            *_GROUP_KEYS,
            "n_peers",
            struct(*map(compute_bounds, signals)).alias("limits"),
        )
    )


def _with_thresholds(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join each document to its most specific group's thresholds, salting the key to avoid skew."""
    counts = split_by_hash(counts, "row_key")
    lang = col("lang")
    source = col("source")
    null_str = lit(None).cast("string")
    scopes = array(
        array(lang, source), array(lang, null_str), array(null_str, null_str)
    )
    group_thresholds = (
        counts.select(*_GROUP_KEYS)
        .distinct()
        .select(*_GROUP_KEYS, posexplode(scopes).alias("breadth", "scope"))
        .join(thresholds.select(array(*_GROUP_KEYS).alias("scope"), "limits"), "scope")
        .groupBy(*_GROUP_KEYS)
        .agg(min_by("limits", "breadth").alias("limits"))
    )
    salted_thresholds = (
        counts.select(*_GROUP_KEYS, BUCKET)
        .distinct()
        .join(group_thresholds, _GROUP_KEYS)
    )
    return counts.join(salted_thresholds, [*_GROUP_KEYS, BUCKET], "left")


def evaluate_quality_rules(
    documents: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    spread_multiplier: float = 3.0,
    min_group_size: int = 100,
) -> DataFrame:
    """Return each row's counts, ``base_failed``, failing signals (``outliers``) and ``kept`` flag.

    A group smaller than ``min_group_size`` falls back to its language's thresholds, then to the
    corpus's. If the corpus is also too small, only the base rules apply. A null text, language or
    source is treated as empty, and empty text fails. A value equal to its threshold passes.
    Duplicate rows count toward group statistics and each gets a result, as do rows with a null id.
    Empty input produces empty output.
    """
    work_dir = create_unique_dir(documents.sparkSession, "quality-rules")
    counts = materialize(count_features(documents), work_dir)
    thresholds = materialize(
        fit_thresholds(counts, signals, spread_multiplier, min_group_size), work_dir
    )

    def name_if_outlier(signal: Signal) -> Column:
        bounds = col("limits")[signal.name]
        metric = when(~col("base_failed"), expr(signal.formula))
        return when(~metric.between(bounds.low, bounds.high), signal.name)

    outliers = array_compact(array(*map(name_if_outlier, signals)))
    is_kept = ~col("base_failed") & (size("outliers") == 0)
    evaluated = _with_thresholds(counts, thresholds).withColumn("outliers", outliers)
    return evaluated.select(
        "doc_id", *_COUNT_COLUMNS, is_kept.alias("kept"), "outliers", "row_key"
    )


def filter_by_quality_rules(documents: DataFrame) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all columns unchanged."""
    return exclude_documents(
        documents, evaluate_quality_rules(documents).filter(~col("kept"))
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against base rules and thresholds fitted per language and source."""
    return evaluate_quality_rules(read_corpus(spark, data_dir, "documents")).drop(
        "row_key"
    )

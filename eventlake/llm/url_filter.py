"""Filter URLs with allow/block rules, falling back to an n-gram classifier when no rule matches.

One character-level model is trained on the URLs the rules allow, and another on those they block.
Each is a variable-order Markov model that interpolates contexts of zero to three characters with
Witten-Bell smoothing. A URL's score is its log-likelihood ratio per character. Held-out URLs are
used to calibrate the score into a probability.

URLs are first normalised to a 47-symbol alphabet. This limits the models to 47^4 n-grams (under five
million), so they can be broadcast and the per-character rows are never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from eventlake.functions.columns import hash_bucket, or_zero
from eventlake.llm.corpus import (
    ascii_lower,
    coalesce_empty,
    read_corpus,
    url_host,
    url_path,
)
from eventlake.workspace import create_unique_dir, scratch_folder, materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
MAX_CONTEXT_LENGTH = 3
CALIBRATION_ONE_IN = 5

# A-Z are lowercased and unlisted characters become *. ^ and $ pad the start and end.
_PLAIN_SYMBOLS = ascii_lowercase + digits + "./:?=&#-"
_PREDICTED_SYMBOLS = len(_PLAIN_SYMBOLS + "*$")

# Variance floor to avoid overconfident calibration on a few URLs with near-identical scores.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Rule:
    """Allow or block URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its ``host``, ``path``, ``rule`` and ``rule_verdict``.

    The longest matching rule takes precedence; ties are broken by rule order.
    """
    matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed_urls = pages.select(
        "page_id", "url", url_host().alias("host"), url_path().alias("path")
    )
    return parsed_urls.withColumns(
        {"rule": best_match[0], "rule_verdict": best_match[1]}
    )


def _extract_ngrams(urls: DataFrame) -> DataFrame:
    """Explode each ``url`` into one ``gram`` ending at each character and at the end marker."""
    normalised = regexp_replace(
        ascii_lower(coalesce_empty("url")), f"[^{_PLAIN_SYMBOLS}]", "*"
    )
    padded = concat(lit("^" * MAX_CONTEXT_LENGTH), normalised, lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{MAX_CONTEXT_LENGTH + 1}}}))"), 1)
    return urls.withColumn("gram", explode(ngrams)).drop("url")


def _explode_contexts(ngrams: DataFrame) -> DataFrame:
    """Emit one row per ``context`` of each n-gram's last ``symbol``, from empty to longest."""
    contexts = (
        substring("gram", MAX_CONTEXT_LENGTH + 1 - length, length)
        for length in range(MAX_CONTEXT_LENGTH + 1)
    )
    symbols = ngrams.withColumn("symbol", substring("gram", -1, 1))
    return symbols.select("*", posexplode(array(*contexts)).alias("order", "context"))


def count_symbols(urls: DataFrame) -> DataFrame:
    """Train both models by counting each ``context`` and ``symbol`` pair per ``rule_verdict``."""
    count_exprs = (
        count_if(col("rule_verdict") == label).alias(label) for label in VERDICTS
    )
    ngram_counts = _extract_ngrams(urls).groupBy("gram").agg(*count_exprs)
    sum_exprs = (F.sum(label).alias(label) for label in VERDICTS)
    return _explode_contexts(ngram_counts).groupBy("context", "symbol").agg(*sum_exprs)


def score_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the mean per-character ``log_ratio`` for each ``url_key``; positive favours allow."""
    context_stats = counts.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in VERDICTS),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in VERDICTS),
    )
    order_stats = struct(
        "order", *map(or_zero, [*VERDICTS, *context_stats.columns[1:]])
    )

    def likelihood(label: str) -> Column:
        def interpolate(backoff: Column, stats: Column) -> Column:
            total = stats[f"{label}_total"]
            n_distinct = stats[f"{label}_kinds"]
            return coalesce(
                try_divide(stats[label] + n_distinct * backoff, total + n_distinct),
                backoff,
            )

        sorted_stats = sort_array(collect_list(order_stats))
        return aggregate(sorted_stats, lit(1 / _PREDICTED_SYMBOLS), interpolate)

    ngrams = _extract_ngrams(urls.select("url_key", "url"))
    log_ratios = (
        _explode_contexts(ngrams.select("gram").distinct())
        .join(broadcast(counts), ["context", "symbol"], "left")
        .join(broadcast(context_stats), "context", "left")
        .groupBy("gram")
        .agg(log(likelihood(ALLOW) / likelihood(BLOCK)).alias("log_ratio"))
    )
    scored = ngrams.join(broadcast(log_ratios), "gram")
    return scored.groupBy("url_key").agg(avg("log_ratio").alias("log_ratio"))


def _calibrated_probability(held_out: DataFrame) -> Column:
    """Return the probability of ``allow``, assuming Gaussian class scores with a pooled variance.

    If the held-out set lacks either class, the raw score is used as the log-odds.
    """
    log_odds = col("log_ratio")
    moments = held_out.groupBy("rule_verdict").agg(
        count("*").alias("n"),
        avg(log_odds).alias("mean"),
        var_pop(log_odds).alias("var"),
    )
    class_stats = {row.rule_verdict: row for row in moments.collect()}
    if len(class_stats) == len(VERDICTS):
        allow = class_stats[ALLOW]
        block = class_stats[BLOCK]
        variance = max(
            (allow.n * allow.var + block.n * block.var) / (allow.n + block.n),
            _MIN_VARIANCE,
        )
        slope = max(allow.mean - block.mean, 0) / variance
        log_odds = slope * (log_odds - (allow.mean + block.mean) / 2) + math.log(
            allow.n / block.n
        )
    return 1 / (1 + exp(-log_odds))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model scores.

    A URL that matches no rule is allowed if its ``allow_chance`` is at least ``threshold``. Null URLs
    are treated as empty. A URL without ``://`` has an empty host and path, so it falls back to the
    models. URLs are never truncated. If no URL matches any rule, the models are identical and allow
    everything. Duplicate rows and rows with a null id are kept. Empty input produces empty output.
    """
    spark = pages.sparkSession
    urls = apply_rules(pages, rules).withColumn(
        "url_key", xxhash64("page_id", coalesce_empty("url"))
    )
    has_rule = col("rule").isNotNull()
    is_held_out = hash_bucket(CALIBRATION_ONE_IN, "url") == 0
    with scratch_folder(spark, "url-models") as scratch_dir:
        counts = materialize(
            count_symbols(urls.filter(has_rule & ~is_held_out)), scratch_dir
        )
        scored = materialize(
            urls.join(score_urls(urls, counts), "url_key"),
            create_unique_dir(spark, "urls"),
        )
    probability = _calibrated_probability(scored.filter(has_rule & is_held_out))
    verdict = coalesce(
        "rule_verdict", when(probability >= threshold, ALLOW).otherwise(BLOCK)
    )
    score_cols = ["log_ratio", probability.alias("allow_chance")]
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), *score_cols
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL as allowed or blocked, using the rules with a model fallback."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), RULES)

"""Tests that quality feature counts are exact and outlier thresholds are computed per group."""

import re
from collections import Counter

from eventlake.llm.quality_rules import (
    count_features,
    filter_by_quality_rules,
    evaluate_quality_rules,
    quality_rule_verdicts,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.observing import get_physical_plan, settings, watching_tasks


def compute_expected_counts(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def generate_text_with_symbols(seed: int) -> str:
    """Generate synthetic text with a symbol after every word except the last."""
    return generate_text(seed, 40).replace(" ", "& ")


def test_sample_counts_are_exact_and_verdicts_match_labels(spark, sample_dir):
    verdicts_df = quality_rule_verdicts(spark, sample_dir)
    rows, labels = (
        read_sample_rows(sample_dir, name) for name in ("documents", "labels")
    )
    expected = [(row["doc_id"], *compute_expected_counts(row["text"])) for row in rows]
    assert_rows_equal(verdicts_df.drop("kept", "outliers"), expected)
    rows_by_id = collect_by_id(verdicts_df)
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
    labels = [row for row in labels if not rows_by_id[row["doc_id"]]["base_failed"]]
    n_misclassified = sum(
        rows_by_id[row["doc_id"]]["kept"] != row["quality"] for row in labels
    )
    assert n_misclassified <= len(labels) / 100


def test_handles_edge_case_rows(spark):
    phrase = "one two three four five"
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        generate_text(0, 9),
        generate_text(0, 10),
        generate_text(0, 60_000) * 2,
    ]
    texts += [
        f"{phrase} {generate_text(1, n_filler_words)} {phrase}"
        for n_filler_words in (39, 40)
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    expected = [
        (doc_id, *compute_expected_counts(text), not compute_expected_counts(text)[-1])
        for doc_id, text in rows
    ]
    corpus_df = make_documents_df(spark, [*rows, (None, None)])
    assert_rows_equal(
        evaluate_quality_rules(make_documents_df(spark, rows)).drop(
            "outliers", "row_key"
        ),
        expected,
    )
    filtered_df = filter_by_quality_rules(corpus_df)
    assert filtered_df.schema == corpus_df.schema
    assert_rows_equal(
        filtered_df.select("doc_id"), [(row[0],) for row in expected if row[-1]]
    )
    assert evaluate_quality_rules(make_documents_df(spark, [])).isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(count_features(corpus_df))
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    rows = [(n, generate_text(n, 40), "en", "news") for n in range(700)]
    rows += [(n, generate_text_with_symbols(n), "en", "code") for n in range(700, 800)]
    rows += [
        (n, generate_text_with_symbols(n), None, f"site{n % 5}")
        for n in range(800, 900)
    ]
    groups = [
        ("en", "news"),
        ("en", "code"),
        ("en", "rare"),
        (None, "rare"),
        ("rare", "code"),
    ]
    probe_rows = [
        (-n, generate_text_with_symbols(n), *group)
        for n, group in enumerate(groups, start=1)
    ]
    rows_by_id = collect_by_id(
        evaluate_quality_rules(make_documents_df(spark, rows + probe_rows))
    )
    assert {n: row["outliers"] for n, row in rows_by_id.items() if not row["kept"]} == {
        n: ["symbols"] for n in (-1, -3, -5)
    }


def test_sparse_feature_threshold_allows_group_tail_but_rejects_outliers(spark):
    def generate_text_with_n_symbols(seed: int, n_symbols: int) -> str:
        """Generate synthetic text with a symbol after each of the first ``n_symbols`` words."""
        return generate_text(seed, 40).replace(" ", "& ", n_symbols)

    rows = [
        (n, generate_text_with_n_symbols(n, 1 + n % 6 if n < 60 else 0), "en", "forum")
        for n in range(300)
    ]
    rows += [(n, generate_text_with_symbols(n), "en", "forum") for n in range(300, 310)]
    rows += [
        (n, generate_text_with_n_symbols(n, 6 if n == 310 else 0), "en", "news")
        for n in range(310, 500)
    ]
    rows_by_id = collect_by_id(evaluate_quality_rules(make_documents_df(spark, rows)))
    assert {n: row["outliers"] for n, row in rows_by_id.items() if not row["kept"]} == {
        n: ["symbols"] for n in range(300, 311)
    }


def test_skewed_source_is_distributed_across_tasks(spark):
    rows = [
        (n, generate_text(n, 12), "en", "hot" if n % 2 else f"site{n % 20}")
        for n in range(30_000)
    ]
    with settings(spark, MANY_PARTITIONS_CONF), watching_tasks(spark) as tasks:
        assert evaluate_quality_rules(make_documents_df(spark, rows)).where(
            "kept"
        ).count() == len(rows)
    assert max(task.received for task in tasks) < len(rows) / 6

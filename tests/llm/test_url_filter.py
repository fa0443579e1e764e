"""Tests for URL rules and the character n-gram models that classify unmatched URLs. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from eventlake.functions.columns import hash_bucket
from eventlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    CALIBRATION_ONE_IN,
    RULES,
    Rule,
    apply_rules,
    count_symbols,
    classify_urls,
    score_urls,
    url_verdicts,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import collect_by_id, generate_text, read_sample_rows, table
from tests.observing import get_physical_plan

PAGES_SCHEMA = "page_id long, url string"

URL_RULE_CASES = [
    (
        "http://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", BLOCK),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://counterexample.org/es/", "counterexample.org", "/es/", "org/", ALLOW),
    ("x://com/fr/?u=http://a.org/", "com", "/fr/", "com/fr/", ALLOW),
    ("http://É.com/de/a\nb", "É.com", "/de/a\nb", "com/de/", BLOCK),
    ("http://example.org?to=/es/", "example.org", "", None, None),
    ("http://example.org:80/", "example.org:80", "/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def get_char_transitions(url: str | None) -> list[tuple[str, str]]:
    lowercased = (url or "").encode().lower().decode()
    padded = f"^^^{re.sub('[^a-z0-9./:?=&#-]', '*', lowercased)}$"
    return [(padded[i - 3 : i], padded[i]) for i in range(3, len(padded))]


def mean_log_likelihood(url: str | None, training_urls: list[str]) -> float:
    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        transition
        for example in training_urls
        for transition in get_char_transitions(example)
    ):
        for start in range(4):
            counts_by_context[context[start:]][symbol] += 1
    log_likelihood = 0.0
    for context, symbol in get_char_transitions(url):
        probability = 1 / 46
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in (3, 2, 1, 0))
        ):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / len(get_char_transitions(url))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = table(spark, PAGES_SCHEMA, [(1, url) for url, *_ in URL_RULE_CASES])
    assert_rows_equal(apply_rules(pages_df, RULES).drop("page_id"), URL_RULE_CASES)


def test_scores_match_witten_bell_reference(spark):
    pages_df = table(spark, PAGES_SCHEMA, enumerate(url for url, *_ in URL_RULE_CASES))
    urls_df = apply_rules(pages_df, RULES).withColumn("url_key", col("page_id"))
    verdicts = {url: verdict for url, *_, verdict in URL_RULE_CASES}
    allowed, blocked = (
        [url for url in verdicts if verdicts[url] == label] for label in (ALLOW, BLOCK)
    )
    expected = [
        mean_log_likelihood(url, allowed) - mean_log_likelihood(url, blocked)
        for url in verdicts
    ]
    scores_df = score_urls(urls_df, count_symbols(urls_df))
    assert_rows_equal(scores_df, enumerate(expected))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scores_df))


def test_models_generalize_to_unlisted_hosts(spark):
    def make_url(page_id: int, domain: str) -> str:
        topic = "free-casino-bonus" if page_id % 2 else "science/article"
        return f"https://{generate_text(page_id, 1)}.{domain}/{topic}/{generate_text(-page_id, 1)}/{page_id}"

    pages = [(n, make_url(n, f"list{n % 2}.test")) for n in range(400)]
    pages += [(n, make_url(n, "unlisted.test")) for n in range(400, 600)]
    rules = [Rule(ALLOW, "list0.test"), Rule(BLOCK, "list1.test")]
    rows_by_id = collect_by_id(
        classify_urls(table(spark, PAGES_SCHEMA, pages), rules).where("rule IS NULL")
    )
    assert {n: row["verdict"] for n, row in rows_by_id.items()} == {
        n: BLOCK if n % 2 else ALLOW for n in range(400, 600)
    }


def test_models_have_high_holdout_recall_for_every_rule(spark):
    sections = ["org/en/1", "org/en/2", "org/en/3", "org/es/4", "com/fr/5", "com/de/6"]
    urls = (
        f"http://{generate_text(n, 1)}.example.{sections[n % 6]}{n * 37 % 997}"
        for n in range(1_200)
    )
    pages_df = table(spark, PAGES_SCHEMA, enumerate(urls))
    rows_by_id = collect_by_id(classify_urls(pages_df, RULES))
    hits_by_rule = defaultdict(list)
    for page_id in collect_by_id(
        pages_df.where(hash_bucket(CALIBRATION_ONE_IN, "url") == 0)
    ):
        row = rows_by_id[page_id]
        hits_by_rule[row["rule"]].append(
            (row["allow_chance"] >= 0.5) == (row["verdict"] == ALLOW)
        )
    recalls = {rule: sum(hits) / len(hits) for rule, hits in hits_by_rule.items()}
    assert recalls == pytest.approx({rule.name: 1 for rule in RULES}, abs=0.1)


def test_sample_probabilities_are_calibrated(spark, sample_dir):
    rows = list(collect_by_id(url_verdicts(spark, sample_dir)).values())
    assert len(rows) == len(read_sample_rows(sample_dir, "pages"))
    matched_rows = [row for row in rows if row["rule"]]
    n_allowed = sum(row["verdict"] == ALLOW for row in matched_rows)
    assert sum(row["allow_chance"] for row in matched_rows) == pytest.approx(
        n_allowed, rel=0.2
    )
    n_correct = sum(
        (row["allow_chance"] >= 0.5) == (row["verdict"] == ALLOW)
        for row in matched_rows
    )
    assert n_correct > 0.8 * len(matched_rows)
    assert {row["verdict"] for row in rows if not row["rule"]} == {ALLOW, BLOCK}


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "http://a.net/" + "x🙂" * 100_000)]
    rows += [(3, "http://b.net")] * 2
    result_df = classify_urls(table(spark, PAGES_SCHEMA, rows), RULES)
    result_df = result_df.select("page_id", "verdict", "allow_chance")
    assert_rows_equal(result_df, [(page_id, ALLOW, 0.5) for page_id, _ in rows])
    tied_rules = [Rule(BLOCK, "net", "/x🙂"), Rule(ALLOW, "a.net")]
    assert (
        apply_rules(table(spark, PAGES_SCHEMA, rows[2:3]), tied_rules)
        .first()
        .rule_verdict
        == BLOCK
    )
    assert classify_urls(table(spark, PAGES_SCHEMA, []), []).isEmpty()

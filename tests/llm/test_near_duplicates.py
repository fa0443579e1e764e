"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm.minhash import MinHashConfig
from eventlake.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_words,
    read_sample_rows,
)
from tests.observing import settings, watching_tasks


def get_shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def group_duplicates_brute_force(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    neighbours = defaultdict(list)
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if (overlap := len(left_set & right_set)) and 100 * overlap >= 75 * len(
            left_set | right_set
        ):
            neighbours[left_id].append(right_id)
            neighbours[right_id].append(left_id)
    components = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def test_minhash_signatures_estimate_jaccard_similarity():
    config = MinHashConfig()
    compute_signature = config.signer()
    errors = []
    shared_bands = []
    for seed in range(200):
        words = generate_text(seed, 1_204).split()
        texts = pa.array([" ".join(words), " ".join(words[:904])])
        left_sig, right_sig = map(compute_signature, config.shingle_sets(texts))
        errors.append(np.mean(left_sig == right_sig) - 0.75)
        shared_bands.append(
            (left_sig == right_sig).reshape(config.bands, -1).all(axis=1).sum()
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035
    assert min(shared_bands) > 0
    assert np.mean(shared_bands) == pytest.approx(48 * 0.75**5, rel=0.1)


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        near_duplicate_groups(spark, sample_dir), group_duplicates_brute_force(rows)
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    base = generate_text("base", 104).split()
    chain = generate_text("chain", 400).split()
    long_text = generate_text(0, 90_000)
    texts = [" ".join(words) for words in (base, base[:79], base[26:])]
    texts += [" ".join(chain[start : start + 104]) for start in range(280, -1, -10)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "É a",
        "é a",
        "words two",
    ]
    texts += [
        long_text,
        replace_words(long_text, [7]),
        long_text[:200_000] + generate_text(1, 50_000),
    ]
    rows = list(enumerate(texts, start=-5))
    expected = group_duplicates_brute_force(rows)
    assert [component_id for _, _, component_id, _ in expected[:3]] == [-5, -5, -3]
    assert_rows_equal(group_near_duplicates(make_documents_df(spark, rows)), expected)


def test_finds_all_borderline_matches_in_large_lsh_buckets(spark):
    rng = random.Random(1)
    base = generate_text("base", 120)
    passage = generate_text("passage", 70)
    texts = [
        replace_words(base, rng.sample(range(120), rng.randint(2, 7)))
        for _ in range(250)
    ]
    texts += [f"{passage} {generate_text(seed, 30)}" for seed in range(150)]
    texts += [replace_words(text, [99], "again") for text in texts[240:260]]
    rows = list(enumerate(texts))
    # One hash per band causes many collisions, so almost no pair is alone in an LSH bucket.
    coarse_config = MinHashConfig(bands=12, band_coordinates=1)
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), coarse_config, block_shingles=4_000
    )
    assert_rows_equal(groups_df, group_duplicates_brute_force(rows))


def test_large_duplicate_groups_avoid_quadratic_shuffle(spark):
    base = generate_text("base", 60)
    texts = [generate_text("copy", 20)] * 3_000 + [
        f"{base} end{n}" for n in range(3_000)
    ]
    with settings(spark, MANY_PARTITIONS_CONF), watching_tasks(spark) as tasks:
        groups_df = group_near_duplicates(make_documents_df(spark, enumerate(texts)))
        assert_rows_equal(
            groups_df.groupBy("component_id").count(), [(0, 3_000), (3_000, 3_000)]
        )
    assert sum(task.received for task in tasks) < 200 * len(texts)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = generate_text("text", 80)
    other_text = generate_text("other", 80)
    rows = [
        (3, text, "en"),
        (3, text, "en"),
        (4, replace_words(text, [0])),
        (5, None),
        (6, None),
    ]
    corpus_df = make_documents_df(
        spark,
        [*rows, (None, other_text), (7, other_text), (7, generate_text("third", 9))],
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    expected = [(3, "en"), (5, None), (6, None), (None, None), (7, None), (7, None)]
    assert_rows_equal(deduplicated_df.select("doc_id", "lang"), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()

"""Test that spaced seeds find every overlap that a brute-force sliding-window search finds."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from eventlake.llm.decontamination import (
    MatchConfig,
    benchmark_contamination,
    drop_contaminated,
    find_overlaps,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    replace_words,
    read_sample_rows,
    table,
)
from tests.observing import watching_tasks

ITEMS_SCHEMA = "item_id long, text string"


def count_max_window_matches(text: str, item: str) -> int:
    matches = np.equal.outer(text.split(), item.split()).astype(int)
    diagonals = (
        matches.diagonal(offset) for offset in range(1 - len(matches), matches.shape[1])
    )
    return max(np.convolve(diagonal, np.ones(13, int)).max() for diagonal in diagonals)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in read_sample_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    with watching_tasks(spark) as tasks:
        actual = collect_by_id(benchmark_contamination(spark, sample_dir))
    assert {doc_id: row["n_items"] for doc_id, row in actual.items()} == expected
    assert any(expected.values())
    assert all(row["contaminated"] == bool(row["n_items"]) for row in actual.values())
    assert sum(task.received for task in tasks) < 2 * len(texts)


def test_window_matches_with_two_substitutions_but_not_three(spark):
    item = generate_text("item", 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, f"{generate_text(n, n % 4)} {replace_words(item, positions)}")
        for n, positions in enumerate(edits)
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), table(spark, ITEMS_SCHEMA, [(1, item)])
    )
    expected = [(n, 11) for n, positions in enumerate(edits) if len(positions) == 2]
    assert_rows_equal(overlaps_df.select("doc_id", "n_equal"), expected)


def test_short_item_matches_with_one_substitution_but_not_two(spark):
    items = {length: generate_text(("item", length), length) for length in range(8, 13)}
    edits = [
        (n, positions)
        for n in items
        for k in range(3)
        for positions in combinations(range(n), k)
    ]
    # Each synthetic document embeds a benchmark item with up to two words replaced.
    rows = [
        (
            n,
            f"{generate_text(n, n % 4)} {replace_words(items[length], positions)} {generate_text(-n, n % 3)}",
        )
        for n, (length, positions) in enumerate(edits)
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), table(spark, ITEMS_SCHEMA, items.items())
    )
    expected = [
        (n, length, length - len(positions))
        for n, (length, positions) in enumerate(edits)
        if len(positions) < 2
    ]
    assert_rows_equal(overlaps_df.select("doc_id", "item_id", "n_equal"), expected)


def test_item_under_eight_words_requires_full_document_match(spark):
    items = [(length, generate_text(("item", length), length)) for length in range(8)]
    rows = [(n, f"{item.upper()}?") for n, item in items]
    rows += [(10 + n, f"{item} more") for n, item in items]
    rows += [(20 + n, replace_words(item, [n - 2])) for n, item in items[2:]]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), table(spark, ITEMS_SCHEMA, items)
    ).drop("row_key")
    assert_rows_equal(overlaps_df, [(n, n, 0, n, n) for n in range(1, 8)])


def test_random_overlaps_match_brute_force_across_blocks(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["x", "y"], k=rng.randint(8, 24))) for _ in range(90)]
    rows = list(enumerate(texts[:70]))
    items = list(enumerate(texts[70:]))
    expected = [
        (doc_id, item_id, max_matches)
        for doc_id, text in rows
        for item_id, item in items
        if (max_matches := count_max_window_matches(text, item))
        >= min(11, len(item.split()) - 1)
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows),
        table(spark, ITEMS_SCHEMA, items),
        block_words=120,
    )
    assert 100 < len(expected) < 1_000
    assert_rows_equal(overlaps_df.select("doc_id", "item_id", "n_equal"), expected)


def test_edge_case_rows(spark):
    item = generate_text("item", 20)
    long_item = generate_text("long", 2_500)
    short_item = generate_text("short", 7)
    items = [
        (9, item),
        (4, item.upper()),
        (None, long_item),
        (5, short_item),
        (6, None),
        (7, ""),
    ]
    rows = [
        (1, f"{generate_text(0, 200_000)} {item}"),
        *[(2, item.title().replace(" ", ",\n"))] * 2,
    ]
    rows += [(None, " ".join(long_item.split()[994:1_007])), (3, short_item)]
    rows += [(4, f"{short_item} more")]
    corpus_df = make_documents_df(
        spark, rows + [(None, text) for text in EDGE_CASE_TEXTS]
    )
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    overlaps_df = find_overlaps(corpus_df, benchmark_df).select(
        "doc_id", "item_id", "start", "stop"
    )
    expected = [
        (1, 4, 199_998, 200_020),
        (2, 4, 0, 20),
        (None, None, 0, 13),
        (3, 5, 0, 7),
    ]
    assert_rows_equal(overlaps_df, expected)
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.schema == corpus_df.schema
    assert_rows_equal(
        clean_df.select("text"),
        [(text,) for text in [f"{short_item} more", *EDGE_CASE_TEXTS]],
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert find_overlaps(
        make_documents_df(spark, []), table(spark, ITEMS_SCHEMA, rows)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask finds"):
        MatchConfig(masks=("111111",))
    with pytest.raises(ValueError, match="No mask finds 8 words"):
        MatchConfig(short_masks=())
    with pytest.raises(ValueError, match="No mask fits"):
        MatchConfig(shortest_item=5)

"""Test the vectorized operations used inside tasks against plain Python implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm.batches import blocks, hash_tokens
from eventlake.llm.splitting import SPLIT_PATTERN, pretokenize
from eventlake.llm.suffixes import count_pages_sharing_substring, build_suffix_array

TEXTS = st.lists(
    st.text(" \n\t\r\u00a0\u2003\u3000\x85'sdlab1.é漢", max_size=30), max_size=6
)
STREAMS = st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_tokens(pa.array(["skipped", *texts])[1:])
    words = [text.encode().split() for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.tolist()))
    assert len(pairs) == len(set(sum(words, []))) == len(set(hashes.tolist()))


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_pretokenize_dictionary_encodes_split_pattern_matches(texts):
    words, word_indices = pretokenize(pa.array(["skipped", *texts])[1:])
    words = [word.decode() for word in words.to_pylist()]
    assert len(words) == len(set(words))
    decoded = [
        [words[index] for index in indices] for indices in word_indices.to_pylist()
    ]
    assert decoded == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_blocks_preserve_order_without_splitting_texts():
    texts = ["a" * size for size in (0, 90, 5_000, 0, 10, 300, 300, 1)]
    batches = [
        pa.record_batch({"text": texts[:3]}),
        pa.record_batch({"text": texts[3:]}),
    ]
    rebatched = [block["text"].to_pylist() for block in blocks(batches, 200)]
    assert sum(rebatched, []) == texts
    assert len(rebatched) > 2


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_suffix_array_sorts_all_suffixes(tokens):
    suffix_array = build_suffix_array(np.array(tokens, np.uint64)).tolist()
    assert suffix_array == sorted(range(len(tokens)), key=lambda start: tokens[start:])


@given(STREAMS, st.integers(1, 4))
@settings(deadline=None)
def test_counts_distinct_pages_sharing_substring(streams, length):
    pages = [bytes([*stream, 100 + index]) for index, stream in enumerate(streams)]
    offsets = np.cumsum([0, *map(len, pages)])
    actual = count_pages_sharing_substring(
        np.array(list(b"".join(pages)), np.uint64), offsets, length
    )
    for page, (start, stop) in zip(pages, pairwise(offsets)):
        substrings = [page[i : i + length] for i in range(len(page))]
        page_counts = [
            sum(substring in other for other in pages) for substring in substrings
        ]
        expected = [
            max(page_counts[max(i - length + 1, 0) : i + 1]) for i in range(len(page))
        ]
        assert actual[start:stop].tolist() == expected

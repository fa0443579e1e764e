"""Tests that page packing is lossless and word hashes do not collide. All pages are synthetic."""

import pyarrow as pa
import pytest

from eventlake.llm.markup import make_block_extractor, extract_text_blocks
from eventlake.llm.packed_pages import pack_pages, unpack_pages, hash_words
from tests.llm.corpora import EDGE_CASE_TEXTS

PAGES = [
    "",
    *(
        f"<nav><p><a>{text}</a>!</nav><main><p>{text}&#9;&#10;."
        for text in EDGE_CASE_TEXTS
    ),
    "",
]


def test_pack_unpack_round_trip_preserves_blocks():
    pages = [list(extract_text_blocks(page)) for page in PAGES]
    packed, _ = pack_pages(pages)
    expected = [[block._asdict() for block in blocks] for blocks in pages]
    assert unpack_pages(packed).to_pylist() == expected


def test_content_key_depends_only_on_text_and_elements():
    pages = ["<p>a b", '<p class="ad"><a>a b', "<div>a b", "<p>a<p>b", "<p>a c", ""]
    _, content_keys = pack_pages([list(extract_text_blocks(page)) for page in pages])
    assert content_keys[0] == content_keys[1]
    assert len(content_keys.unique()) == len(pages) - 1


def test_block_extractor_does_not_leak_state_between_pages():
    extract_blocks = make_block_extractor()
    pages = [*PAGES, "<p>bare", "<pre><b class=ad>code", "<b class=ad>buy"]
    assert [list(extract_blocks(page)) for page in pages] == [
        list(extract_text_blocks(page)) for page in pages
    ]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["a", "a\0 \0a a", "\0", "\0\0 🙂🙂🙂 🙂🙂", "a"],
        ["a" * size for size in range(1, 40)]
        + [" ".join("a" * size for size in range(1, 40))],
        [
            " ".join(
                "a" * position + "b" + "a" * (39 - position) for position in range(40)
            )
        ]
        * 2,
    ],
)
def test_word_hashes_match_only_for_equal_words(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(text.split()) for text in texts
    ]
    words = " ".join(texts).split()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )

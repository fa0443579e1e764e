"""Pre-tokenize texts for byte-level BPE so that each distinct word is encoded only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from eventlake.llm.batches import WHITE_SPACE, get_bytes_and_offsets

# The vocabularies define a word as a contraction or a run of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SINGLE_WORD_PATTERN = r"^ ?\p{L}+$"

# Lookup table of the UTF-8 lead bytes that can start a Unicode whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), list(WHITE_SPACE + b"\xc2\xe1\xe2\xe3")
)


def pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Return the distinct ``SPLIT_PATTERN`` matches and each text as a list of indices into them."""
    spans, span_indices = _split_distinct_spans(texts)
    is_word = pc.match_substring_regex(spans, _SINGLE_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    single_words = spans.filter(is_word).cast(pa.binary())
    split_spans = list(
        map(regex.compile(SPLIT_PATTERN).findall, spans.filter(~is_word).to_pylist())
    )
    singletons = pa.ListArray.from_arrays(
        np.arange(len(single_words) + 1), single_words
    )
    positions = (
        np.where(is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word))
        - 1
    )
    span_words = pa.concat_arrays(
        [singletons, pa.array(split_spans, singletons.type)]
    ).take(positions)
    words = span_words.values.dictionary_encode()
    word_indices = pa.ListArray.from_arrays(span_words.offsets, words.indices)
    return words.dictionary, expand_indices(span_indices, word_indices)


def _split_distinct_spans(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Split before each space or newline that ends a whitespace run; a word always starts there."""
    data, offsets = get_bytes_and_offsets(texts)
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators] = ~_IS_WHITESPACE_LEAD_BYTE.take(data[1:][separators])
    # Ignore the lookahead at a text's last byte, since it reads from the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    spans = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = spans.dictionary_encode()
    span_indices = pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), encoded.indices
    )
    return encoded.dictionary, span_indices


def expand_indices(indices: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index in ``indices`` with the elements of that row of ``lookup``."""
    expanded = lookup.take(indices.values)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(indices.offsets), expanded.values
    )

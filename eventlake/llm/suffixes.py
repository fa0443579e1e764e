"""Find substrings repeated across pages using a suffix array over their concatenated tokens."""

import numpy as np

from eventlake.llm.batches import count_unique, offsets_to_row_indices


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort the keys, packing indices into the low bits if they fit, as a plain sort is faster."""
    index_bits = len(keys).bit_length()
    if keys.min() < 0 or int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    packed = keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1)


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling.

    As in Larsson and Sadakane, each round sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(tokens))
    tied = np.arange(len(tokens))
    ranks = np.zeros(len(tokens) + 1, np.int64)
    starts, keys, depth = tied, tokens, 1
    while len(tied):
        sort_order = _argsort(keys)
        starts = starts[sort_order]
        keys = keys[sort_order]
        suffix_array[tied] = starts
        is_boundary = np.ones(len(tied) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        ranks[starts] = np.maximum.accumulate(tied * is_boundary[:-1]) + 1
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = (
            ranks[starts] * len(ranks) + ranks[np.minimum(starts + depth, len(tokens))]
        )
        depth *= 2
    return suffix_array


def compute_lcp_intervals(
    tokens: np.ndarray, page_offsets: np.ndarray, min_tokens: int, page_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP interval and each interval's count of pages in ``page_mask``.

    Suffixes that share their first ``min_tokens`` tokens are adjacent in the suffix array and form
    an interval. Each page must end in a unique sentinel token so that no common prefix crosses a
    page boundary.
    """
    suffix_array = build_suffix_array(tokens)
    starts_interval = np.arange(len(tokens)) == 0
    for depth in range(min(min_tokens, len(tokens))):
        tokens_at_depth = tokens[depth:].take(suffix_array, mode="clip")
        starts_interval[1:] |= tokens_at_depth[1:] != tokens_at_depth[:-1]
    intervals = np.empty(len(tokens), np.int64)
    intervals[suffix_array] = np.cumsum(starts_interval) - 1

    page_indices = offsets_to_row_indices(page_offsets)
    n_pages = len(page_offsets) - 1
    interval_page_keys, _ = count_unique(
        (intervals * n_pages + page_indices)[page_mask[page_indices]]
    )
    return intervals, np.bincount(
        interval_page_keys // n_pages, minlength=starts_interval.sum()
    )


def max_covering_counts(window_counts: np.ndarray, min_tokens: int) -> np.ndarray:
    """Return each token's maximum count over the windows of ``min_tokens`` that contain it."""
    max_counts = window_counts.copy()
    for shift in range(1, min_tokens):
        np.maximum(max_counts[shift:], window_counts[:-shift], out=max_counts[shift:])
    return max_counts


def count_pages_sharing_substring(
    tokens: np.ndarray, page_offsets: np.ndarray, min_tokens: int
) -> np.ndarray:
    """For each token, return the maximum number of pages sharing a substring that contains it.

    Only substrings of at least ``min_tokens`` count. Each page must end in a unique sentinel token.
    """
    page_mask = np.ones(len(page_offsets) - 1, bool)
    intervals, page_counts = compute_lcp_intervals(
        tokens, page_offsets, min_tokens, page_mask
    )
    return max_covering_counts(page_counts[intervals], min_tokens)

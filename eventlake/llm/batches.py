"""Vectorised operations on the Arrow text batches a task receives. Texts must be non-null."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

# Byte class lookup table. A token is a run of bytes of the same class; class 0 marks delimiters.
WHITESPACE_BYTE_CLASSES = np.array(
    [byte not in WHITE_SPACE for byte in range(256)], np.uint8
)

# Hashing uses about 30 bytes of memory per input byte; slices of this size fit in the CPU cache.
SLICE_BYTES = 128 * 1024

# Multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes and the ``len(texts) + 1`` row offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` each, without splitting any text."""
    cumulative_sizes = get_bytes_and_offsets(texts)[1][:-1] + np.arange(len(texts))
    starts = np.flatnonzero(np.diff(cumulative_sizes // slice_bytes, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows with a ``text`` column to about ``block_bytes`` per batch, preserving order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_batch_slices(
            batch["text"], min(block_bytes, SLICE_BYTES)
        ):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _MIX_FIRST
    values ^= values >> np.uint64(29)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(32)
    return values


def hash_tokens(
    texts: pa.Array, byte_classes: np.ndarray = WHITESPACE_BYTE_CLASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit token hashes and each text's offsets into that array."""
    data, offsets = get_bytes_and_offsets(texts)
    classes = byte_classes.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    positions = np.arange(1, len(data) + 1) - np.repeat(starts, np.diff(boundaries))
    hashes = np.add.reduceat(mix64((positions << 8 | data).view(np.uint64)), starts)
    is_token = classes[starts] != 0
    return hashes[is_token], np.searchsorted(starts[is_token], offsets)


def hash_ngrams(
    token_hashes: np.ndarray, ngram_size: int, stride: int = 1
) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive token hashes, advancing by ``stride``."""
    num_ngrams = max(len(token_hashes) - ngram_size + 1, 0)
    ngram_hashes = mix64(token_hashes[:num_ngrams:stride])
    for offset in range(1, ngram_size):
        ngram_hashes = mix64(
            ngram_hashes + token_hashes[offset : offset + num_ngrams : stride]
        )
    return ngram_hashes


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array with the given row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

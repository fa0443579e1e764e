"""Aggregate counts of 64-bit hashes across groups without shuffling most of the hashes.

Each group first emits short fingerprints. Equal hashes have equal fingerprints, so there are no
false negatives. Fingerprints can collide, so matches are only candidates, and their counts are then
summed by full hash. A list is a single row holding one group's entries for one ``bucket``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from eventlake.llm.batches import count_unique, offsets_to_row_indices

LIST_SCHEMA = "bucket long, fingerprints binary"
COUNTS_SCHEMA = "bucket long, hashes array<long>, counts binary"
SUMS_SCHEMA = f"{LIST_SCHEMA}, sums binary"

# With a million hashes in a bucket, about one in seventeen has a fingerprint collision.
_FINGERPRINT_BITS = 24
_REQUESTED_FLAG = 1 << _FINGERPRINT_BITS

_GAP, _COUNT = np.dtype("<u4"), np.dtype("<i8")


def _build_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build a key per hash: the bucket in the high 32 bits, the fingerprint in the low 32 bits."""
    return (hashes % n_buckets) << 32 | (hashes >> (64 - _FINGERPRINT_BITS)) & (
        _REQUESTED_FLAG - 1
    )


def _compress_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each list as a blob: its values' compressed high bytes, then their raw low bytes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    chunks = (
        byte_planes[:, stop - size : stop]
        for stop, size in zip(np.cumsum(sizes), sizes)
    )
    return pa.array(
        [compress(chunk[1:].tobytes()) + chunk[0].tobytes() for chunk in chunks],
        pa.binary(),
    )


def _decompress_lists(blobs: pa.ChunkedArray, dtype: np.dtype) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    arrays = []
    for blob in blobs.to_pylist():
        high_bytes = decompress(blob, allow_extra_data=True)
        size = len(high_bytes) // (dtype.itemsize - 1)
        byte_planes = np.frombuffer(blob[-size:] + high_bytes, np.uint8).reshape(
            -1, size
        )
        arrays.append(byte_planes.T.copy().view(dtype).ravel())
    return arrays


def _pack_keys(keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct 32-bit key prefixes and their delta-encoded, compressed low bits."""
    keys = np.sort(keys)
    prefixes, sizes = count_unique(keys >> 32)
    starts = np.cumsum(sizes) - sizes
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = keys[starts]
    return prefixes, _compress_lists(deltas.astype(_GAP), sizes)


def _unpack_lists(lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode fingerprint lists into flat arrays of row indices and entries."""
    entries = [
        deltas.cumsum(dtype=np.int64)
        for deltas in _decompress_lists(lists["fingerprints"], _GAP)
    ]
    row_indices = np.repeat(
        np.arange(len(entries)), [len(row_entries) for row_entries in entries]
    )
    return row_indices, np.concatenate([np.empty(0, np.int64), *entries])


def build_fingerprint_lists(
    requested_hashes: np.ndarray, other_hashes: np.ndarray, n_buckets: int
) -> pa.Table:
    """Build one fingerprint list per non-empty bucket, flagging ``requested_hashes``."""
    keys = np.append(
        _build_bucket_keys(requested_hashes, n_buckets) | _REQUESTED_FLAG,
        _build_bucket_keys(other_hashes, n_buckets),
    )
    buckets, packed = _pack_keys(keys)
    return pa.table({"bucket": buckets, "fingerprints": packed})


def candidate_lists(lists: pa.Table) -> pa.Table:
    """Filter a bucket's lists to fingerprints seen at least twice and requested at least once."""
    row_indices, entries = _unpack_lists(lists)
    fingerprints = entries & (_REQUESTED_FLAG - 1)
    matches = pc.index_in(
        fingerprints, pa.array(fingerprints[entries >= _REQUESTED_FLAG])
    )
    positions = np.flatnonzero(matches.is_valid())
    match_ids = matches.drop_null().to_numpy()
    positions = positions[np.bincount(match_ids)[match_ids] > 1]
    candidate_rows, packed = _pack_keys(
        row_indices[positions] << 32 | fingerprints[positions]
    )
    return (
        lists.drop_columns("fingerprints")
        .take(candidate_rows)
        .append_column("fingerprints", packed)
    )


def has_candidate_fingerprint(
    hashes: np.ndarray, candidates: pa.Table, n_buckets: int
) -> np.ndarray:
    """Return a boolean mask of the hashes whose fingerprint appears in ``candidates``."""
    row_indices, fingerprints = _unpack_lists(candidates)
    keys = candidates["bucket"].to_numpy()[row_indices] << 32 | fingerprints
    return np.asarray(pc.is_in(_build_bucket_keys(hashes, n_buckets), pa.array(keys)))


def build_count_lists(
    hashes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.Table:
    """Build one row per bucket with its distinct hashes in ascending order and their counts."""
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    order = np.argsort(unique_hashes % n_buckets, kind="stable")
    buckets, sizes = count_unique(unique_hashes % n_buckets)
    lists = pa.ListArray.from_arrays(np.cumsum([0, *sizes]), unique_hashes[order])
    packed = _compress_lists(np.bincount(inverse, counts).astype(_COUNT)[order], sizes)
    return pa.table({"bucket": buckets, "hashes": lists, "counts": packed})


def sum_lists(lists: pa.Table) -> pa.Table:
    """Sum counts by hash across one bucket's lists and attach the totals to each list.

    Hashes are replaced with fingerprints, which are all a group needs to look up its totals.
    """
    hash_lists = pa.concat_arrays(lists["hashes"].chunks)
    hashes = hash_lists.values.to_numpy()
    offsets = hash_lists.offsets.to_numpy()
    _, inverse = np.unique(hashes, return_inverse=True)
    totals = np.bincount(
        inverse, np.concatenate(_decompress_lists(lists["counts"], _COUNT))
    )
    _, fingerprints = _pack_keys(
        offsets_to_row_indices(offsets) << 32 | _build_bucket_keys(hashes, 1)
    )
    return (
        lists.drop_columns(["hashes", "counts"])
        .append_column("fingerprints", fingerprints)
        .append_column(
            "sums", _compress_lists(totals.astype(_COUNT)[inverse], np.diff(offsets))
        )
    )


def lookup_total_counts(
    hashes: np.ndarray, lists: pa.Table, n_buckets: int
) -> np.ndarray:
    """Look up each hash's total count in a group's lists, returning 0 for non-candidates.

    ``hashes`` must contain all of the group's hashes.
    """
    positions = np.flatnonzero(has_candidate_fingerprint(hashes, lists, n_buckets))
    unique_hashes, inverse = np.unique(hashes[positions], return_inverse=True)
    order = np.argsort(unique_hashes % n_buckets, kind="stable")
    candidate_totals = np.empty(len(unique_hashes), np.int64)
    totals = np.zeros(len(hashes), np.int64)
    candidate_totals[order] = np.concatenate(
        _decompress_lists(lists.sort_by("bucket")["sums"], _COUNT)
    )
    totals[positions] = candidate_totals[inverse]
    return totals

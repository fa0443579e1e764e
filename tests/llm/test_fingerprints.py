"""Test that fingerprints detect every queried hash with a duplicate, with few false positives."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from eventlake.llm.fingerprints import (
    candidate_lists,
    build_count_lists,
    build_fingerprint_lists,
    has_candidate_fingerprint,
    sum_lists,
    lookup_total_counts,
)


def collect_bucket_responses(
    requests: list[pa.Table], process_bucket
) -> list[pa.Table]:
    """Apply ``process_bucket`` to each bucket's lists and return one response table per sender."""
    lists = pa.concat_tables(
        request.add_column(0, "holder", pa.repeat(sender_id, len(request)))
        for sender_id, request in enumerate(requests)
    )
    buckets = reversed(lists["bucket"].unique().to_pylist())
    responses = pa.concat_tables(
        process_bucket(lists.filter(pc.field("bucket") == bucket)) for bucket in buckets
    )
    return [
        responses.filter(pc.field("holder") == sender_id)
        for sender_id in range(len(requests))
    ]


@pytest.mark.parametrize("n_buckets", [1, 7, 300])
def test_duplicate_queried_hashes_are_candidates_for_every_sender(n_buckets):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 5_000)
    hashes[:4] = [-(2**63), -1, 0, 2**63 - 1]
    queried_shared, unqueried_shared, queried_unique, first_only, second_only = (
        np.split(hashes, 5)
    )
    hashes_by_sender = [
        (
            np.append(queried_shared, queried_unique),
            np.append(unqueried_shared, first_only),
        ),
        (hashes[:0], np.concatenate([queried_shared, unqueried_shared, second_only])),
    ]
    requests = [
        build_fingerprint_lists(*sender_hashes, n_buckets)
        for sender_hashes in hashes_by_sender
    ]
    for candidates in collect_bucket_responses(requests, candidate_lists):
        is_candidate = has_candidate_fingerprint(hashes, candidates, n_buckets)
        assert is_candidate[: len(queried_shared)].all()
        assert is_candidate[len(queried_shared) :].sum() < 5


@pytest.mark.parametrize("n_buckets", [1, 7, 300])
def test_fingerprint_collisions_do_not_merge_counts(n_buckets):
    hashes_by_sender = [np.arange(-900, 500), np.arange(900, -500, -1)]
    requests = [
        build_count_lists(hashes, hashes**4, n_buckets) for hashes in hashes_by_sender
    ]
    for hashes, response in zip(
        hashes_by_sender, collect_bucket_responses(requests, sum_lists)
    ):
        totals = lookup_total_counts(np.append(hashes, 2**62), response, n_buckets)
        assert totals.tolist() == [*(hashes**4 * np.where(abs(hashes) < 500, 2, 1)), 0]

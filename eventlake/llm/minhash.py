"""Word shingle sets and their circulant MinHash signatures (Li and Li, 2022).

Classical MinHash needs one permutation per signature coordinate. Here an initial permutation
randomizes the set, and coordinate k is its minimum under a second permutation, circularly shifted
by k positions. All hash values for a shingle therefore form a contiguous slice of one lookup table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from eventlake.llm.batches import (
    count_unique,
    hash_ngrams,
    iter_batch_slices,
    hash_tokens,
)
from eventlake.llm.corpus import select_texts

UNIVERSE_BITS = 20

# Sized so that the table slices for one batch of shingles fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. ``percent`` is the Jaccard similarity threshold for shingle sets.

    With 48 bands of 5 coordinates, the false negative rate (no band in common) is about two in a
    million for pairs at exactly 75% similarity, and five in a billion at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_coordinates: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct 64-bit shingle hashes in ascending order.

        Texts are ASCII-lowercased and tokenized on ASCII whitespace. A text shorter than the
        shingle size becomes a single shingle, and a text with no words yields an empty set.
        """
        for batch_slice in iter_batch_slices(texts):
            word_hashes, offsets = hash_tokens(pc.ascii_lower(texts[batch_slice]))
            shingles = hash_ngrams(word_hashes, self.shingle_words)
            for start, stop in pairwise(offsets.tolist()):
                if stop - start >= self.shingle_words:
                    yield count_unique(shingles[start : stop - self.shingle_words + 1])[
                        0
                    ]
                else:
                    yield hash_ngrams(word_hashes[start:stop], max(stop - start, 1))

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def signer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the MinHash signature of a non-empty shingle set."""
        rng = np.random.default_rng(self.seed)
        initial_perm = rng.permutation(1 << UNIVERSE_BITS).astype(np.int32)
        hash_perm = rng.permutation(1 << UNIVERSE_BITS).astype(np.int32)
        n_hashes = self.bands * self.band_coordinates
        circulant = sliding_window_view(
            np.append(hash_perm, hash_perm[:n_hashes]), n_hashes
        )

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            indices = initial_perm[shingles >> np.uint64(64 - UNIVERSE_BITS)]
            signature = circulant[indices[:_SHINGLE_BATCH_SIZE]].min(axis=0)
            for start in range(_SHINGLE_BATCH_SIZE, len(indices), _SHINGLE_BATCH_SIZE):
                batch_min = circulant[indices[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                )
                np.minimum(signature, batch_min, out=signature)
            return signature

        return compute_signature


def sketch_documents(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, shingle set ``digest`` and LSH ``buckets``.

    Identical sets have identical digests. An empty set has a null digest and no buckets.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute_signature = config.signer()
        band_size = config.band_coordinates
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            digests = [None] * len(batch)
            signatures = np.zeros((len(batch), config.bands * band_size), np.uint64)
            for row, shingles in enumerate(config.shingle_sets(batch["text"])):
                if len(shingles):
                    sizes[row], digests[row] = len(shingles), xxhash.xxh3_128_digest(
                        shingles
                    )
                    signatures[row] = compute_signature(shingles)
            # Salt by position so that equal values in different bands hash to different buckets.
            signatures += np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(
                32
            )
            buckets = hash_ngrams(
                signatures[sizes > 0].ravel(), band_size, stride=band_size
            )
            offsets = np.append(0, np.cumsum(sizes > 0) * config.bands)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.ListArray.from_arrays(
                        offsets, buckets.view(np.int64)
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return select_texts(documents).mapInArrow(sketch_batches, schema)

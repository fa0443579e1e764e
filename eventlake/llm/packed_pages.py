"""Serialize a page's blocks into one compressed value, as the shuffle codec barely shrinks prose.

The payload is one line of text per block, then a tab, then one binary record per block. Whitespace
in block text is already collapsed, so the text never contains a newline or a tab.
"""

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from eventlake.llm.batches import get_bytes_and_offsets, mix64, offsets_to_row_indices
from eventlake.llm.markup import Block

PACKED_SCHEMA = "packed binary, content long"

_BLOCK_DTYPE = np.dtype([("element", "<i8"), ("zone", "<i4"), ("link_share", "<f8")])
_BYTE_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def pack_pages(pages: list[list[Block]]) -> tuple[pa.Array, pa.Array]:
    """Return each page's compressed blocks and a content hash of their texts and elements."""
    compress = zstandard.ZstdCompressor(level=1).compress
    packed, content_hashes = [], []
    for blocks in pages:
        lines = "".join(f"{block.text}\n" for block in blocks).encode() + b"\t"
        records = np.array([block[1:] for block in blocks], _BLOCK_DTYPE)
        packed.append(compress(lines + records.tobytes()))
        content_hashes.append(
            xxhash.xxh64_intdigest(lines + records["element"].tobytes())
        )
    return pa.array(packed, pa.binary()), pa.array(content_hashes, pa.uint64()).view(
        pa.int64()
    )


def unpack_pages(packed: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Deserialize each page into a list of structs with the fields of ``Block``."""
    decompress = zstandard.ZstdDecompressor().decompress
    pages = [decompress(page).split(b"\t", 1) for page in packed.to_pylist()]
    texts = pa.array(
        b"".join(lines for lines, _ in pages).split(b"\n")[:-1], pa.string()
    )
    records = np.frombuffer(
        b"".join(record_bytes for _, record_bytes in pages), _BLOCK_DTYPE
    )
    fields = [texts, *(records[name].copy() for name in _BLOCK_DTYPE.names)]
    offsets = np.cumsum(
        [0, *(len(record_bytes) // _BLOCK_DTYPE.itemsize for _, record_bytes in pages)]
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, Block._fields)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word of the block texts, and each text's offset into the hashes.

    Unlike ``hash_tokens``, this assumes single-space separators and reads eight bytes at a time.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.append(True, data == ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_offsets = np.searchsorted(boundaries, offsets)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries) - 1
    lengths[word_offsets[1:] - 1] += 1
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_PREFIX_MASKS.take(
            bytes_left, mode="clip"
        )
        return mix64(mix64(chunks) + bytes_left.view(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    chunk_offsets = np.append(0, np.cumsum((lengths[long_words] - 1) // 8))
    parent_indices = offsets_to_row_indices(chunk_offsets)
    word_indices = long_words[parent_indices]
    byte_offsets = 8 * (
        np.arange(1, len(parent_indices) + 1) - chunk_offsets[parent_indices]
    )
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
        ),
    )
    return hashes, word_offsets

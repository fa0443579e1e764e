"""Store token ids in compressed binary files that support random access during training.

The ids of all documents form one stream ordered by ``doc_id``, split into files at document
boundaries. A file is a sequence of chunks with a fixed number of ids. Each chunk is transposed into
byte or bit planes, and each plane is compressed as one zstandard frame, because the high-order
planes compress much better than the raw ids.

The Parquet table ``index`` has one row per file, listing its documents and frame offsets. Each task
attempt uses unique file names and the index is written last, so readers never see orphaned files
from a lost executor.
"""

import uuid
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, struct
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eventlake.llm.batches import blocks, get_bytes_and_offsets, iter_batch_slices
from eventlake.llm.corpus import read_corpus, select_texts, get_tokenizer_path
from eventlake.llm.splitting import pretokenize, expand_indices
from eventlake.operators.split_groups import split_by_number, with_running_sums
from eventlake.session import shuffle_partitions
from eventlake.sources.storage import StoragePath
from eventlake.workspace import create_unique_dir, scratch_folder, materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
FILE_TEXT_BYTES = 16 * 1024 * 1024

# Encoding uses roughly 20 times the text size in memory.
_ENCODE_BATCH_BYTES = 6 * 1024 * 1024

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, range(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")

_INDEX = "index"
_FILE_SCHEMA = (
    "task long, number long, file string, n_ids long, "
    "doc_ids array<long>, doc_offsets array<long>, frame_offsets array<long>"
)


@dataclass(frozen=True)
class Layout:
    """Binary layout of a token file: chunks of ``chunk_ids`` ids, stored as byte or bit planes."""

    id_bytes: int = 2
    chunk_ids: int = 65_536
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bytes <= 4
            or self.chunk_ids < 1
        ):
            raise ValueError(
                f"Ids have 1 to 4 bytes, planes 1 or 8 bits, chunks an id: {self}"
            )

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def write(self, file: BinaryIO, ids: np.ndarray) -> np.ndarray:
        """Write the ids and return each frame's start offset, followed by the final end offset."""
        compress = zstandard.ZstdCompressor().compress
        id_bytes = (
            ids.astype("<u4", copy=False)
            .view(np.uint8)
            .reshape(-1, 4)[:, : self.id_bytes]
        )
        frame_sizes = [0]
        for start in range(0, len(ids), self.chunk_ids):
            planes = id_bytes[start : start + self.chunk_ids].T
            if self.plane_bits == 1:
                planes = np.packbits(np.unpackbits(planes, axis=0), axis=1)
            frame_sizes += [file.write(compress(plane.tobytes())) for plane in planes]
        return np.cumsum(frame_sizes)

    def read(
        self, file: BinaryIO, frame_offsets: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, reading only the chunks that contain them."""
        decompress = zstandard.ZstdDecompressor().decompress
        chunks = range(start // self.chunk_ids, -(-stop // self.chunk_ids))
        id_bytes = np.zeros((len(chunks), self.chunk_ids, 4), np.uint8)
        for chunk, chunk_buffer in zip(chunks, id_bytes):
            offsets = frame_offsets[chunk * self.planes : (chunk + 1) * self.planes + 1]
            file.seek(offsets[0])
            frames = b"".join(
                decompress(file.read(size)) for size in np.diff(offsets).tolist()
            )
            planes = np.frombuffer(frames, np.uint8).reshape(self.planes, -1)
            if self.plane_bits == 1:
                planes = np.packbits(np.unpackbits(planes, axis=1), axis=0)[
                    :, : self.chunk_ids
                ]
            for byte_index, plane in enumerate(planes):
                chunk_buffer[: len(plane), byte_index] = plane
        return id_bytes.reshape(-1).view("<u4")[start % self.chunk_ids :][
            : stop - start
        ]


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return each text's token ids. Plain byte-level tokenizers encode each distinct word once."""
    if not _is_plain_byte_level(tokenizer):
        encodings = (
            tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
        )
        return _to_list_array(encoding.ids for encoding in encodings)
    words, word_indices = pretokenize(texts)
    data, offsets = get_bytes_and_offsets(words)
    mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
    mapped_words = (
        mapped_text[start:stop] for start, stop in pairwise(offsets.tolist())
    )
    ids_per_word = (
        [token.id for token in tokens]
        for tokens in map(tokenizer.model.tokenize, mapped_words)
    )
    return expand_indices(word_indices, _to_list_array(ids_per_word))


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, np.asarray(ids))


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    layout: Layout = Layout(),
    eos_id: int = END_ID,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Tokenize each text without truncation, append ``eos_id``, and write the ids and their index.

    ``output_dir`` must not already contain an index, and executors must be able to access it through
    Arrow. A null or empty text yields only the EOS id, and special tokens in a text are encoded as
    plain text. Null document ids sort first, ties are ordered by text, and duplicate rows are kept.
    Each file covers about ``file_text_bytes`` of text, or more if a single text exceeds that. Empty
    input produces an empty index.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        >= 256**layout.id_bytes
    ):
        raise ValueError(
            f"The ids of {tokenizer_path} don't fit into {layout.id_bytes} bytes."
        )
    output_path = StoragePath(spark, output_dir)
    if output_path.holds(_INDEX):
        raise FileExistsError(f"There are token files in {output_dir} already.")
    output_path.make_folder()
    uri = output_path.arrow_uri()
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        for file_number, block in enumerate(blocks(batches, file_text_bytes)):
            texts = block["text"]
            parts = [
                _encode(tokenizer, texts[rows])
                for rows in iter_batch_slices(texts, _ENCODE_BATCH_BYTES)
            ]
            encoded = pa.concat_arrays(parts)
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
            file_name = (
                f"tokens-{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex}.bin"
            )
            with fs.open_output_stream(f"{root}/{file_name}") as file:
                frame_offsets = layout.write(file, ids)
            arrays = (block["doc_id"], offsets + np.arange(len(offsets)), frame_offsets)
            row = {
                "task": [partition_id],
                "number": [file_number],
                "file": [file_name],
                "n_ids": [len(ids)],
            }
            for column, values in zip(
                ("doc_ids", "doc_offsets", "frame_offsets"), arrays
            ):
                row[column] = pa.ListArray.from_arrays([0, len(values)], values)
            yield pa.record_batch(row)

    partitioned = select_texts(documents).repartitionByRange("doc_id")
    ordered = partitioned.sortWithinPartitions("doc_id", "text")
    layout_struct = struct(
        *(lit(value).alias(name) for name, value in asdict(layout).items())
    )
    with scratch_folder(spark, "token-index") as scratch_dir:
        files = materialize(
            ordered.mapInArrow(write_partition, _FILE_SCHEMA), scratch_dir
        )
        sizes = split_by_number(files.select("file", "task", "number", "n_ids"), "task")
        end_offsets = with_running_sums(sizes, [], ["task", "number"], end="n_ids")
        start_offsets = end_offsets.select(
            "file", (col("end") - col("n_ids")).alias("start")
        )
        index = (
            files.drop("task", "number")
            .join(start_offsets, "file")
            .withColumn("layout", layout_struct)
        )
        index.write.parquet(f"{output_dir}/{_INDEX}")


def read_token_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each ``file``'s ``start`` offset in the stream, documents, frame offsets and ``layout``."""
    return spark.read.parquet(f"{input_dir}/{_INDEX}")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, ending with the EOS id.
    """
    uri = StoragePath(spark, input_dir).arrow_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            layout, offsets = Layout(**entry["layout"]), np.array(entry["doc_offsets"])
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                ids = layout.read(
                    file, np.array(entry["frame_offsets"]), 0, entry["n_ids"]
                )
            packed = (ids[start:stop].tobytes() for start, stop in pairwise(offsets))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(entry["doc_ids"], pa.int64()),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.array(packed, pa.binary(), size=len(offsets) - 1),
                }
            )

    index = read_token_index(spark, input_dir).repartition(shuffle_partitions(spark))
    return index.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    output_dir = create_unique_dir(spark, "token-files")
    documents = read_corpus(spark, data_dir, "documents")
    write_token_files(documents, output_dir, get_tokenizer_path(TOKENIZER_FILE))
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )

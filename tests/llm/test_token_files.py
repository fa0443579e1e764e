"""Tests that token files round-trip the exact token IDs, ordered by document ID."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlake.llm.corpus import get_tokenizer_path
from eventlake.llm.token_files import (
    TOKENIZER_FILE,
    Layout,
    read_token_files,
    read_token_index,
    token_file_round_trip,
    write_token_files,
)
from tests import observing
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    inject_task_failures,
    generate_text,
    read_sample_rows,
)


def build_expected_token_stream(
    rows: list[tuple], tokenizer_file: str = TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


@given(st.data(), st.integers(1, 4), st.integers(1, 20), st.sampled_from([1, 8]))
@settings(deadline=None)
def test_layout_round_trips_any_token_range(data, id_bytes, chunk_ids, plane_bits):
    ids = data.draw(st.lists(st.integers(0, 256**id_bytes - 1), max_size=70))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    layout = Layout(id_bytes, chunk_ids, plane_bits)
    file = io.BytesIO()
    frame_offsets = layout.write(file, np.array(ids, np.uint32))
    assert layout.read(file, frame_offsets, start, stop).tolist() == ids[start:stop]


def test_writes_one_zstd_frame_per_chunk_and_plane():
    file = io.BytesIO()
    offsets = Layout(chunk_ids=2).write(file, np.array([0x0102, 0x0304, 0x0506]))
    frames = [file.getvalue()[start:stop] for start, stop in zip(offsets, offsets[1:])]
    assert list(map(zstandard.decompress, frames)) == [b"\2\4", b"\1\3", b"\6", b"\5"]


def test_sample_checksums_match_tokenizer_output(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in build_expected_token_stream(rows)
    ]
    assert_rows_equal(token_file_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("name", "plane_bits"), [(TOKENIZER_FILE, 1), ("word_bpe_49k.json", 8)]
)
def test_edge_case_rows_round_trip_across_tasks_and_files(
    spark, tmp_path, name, plane_bits
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        *(generate_text(n, 60) for n in range(100)),
    ]
    rows = [(37 * n % 113 - 50, text) for n, text in enumerate(texts)]
    rows += [(None, "no id"), (7, "b"), (7, "a"), (7, "a")]
    output_dir = tmp_path / "token files"
    layout = Layout(3, 1_001, plane_bits)
    with observing.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        corpus_df = inject_task_failures(make_documents_df(spark, rows))
        write_token_files(
            corpus_df,
            str(output_dir),
            get_tokenizer_path(name),
            layout,
            file_text_bytes=2_000,
        )
    # Simulate the partial file that a task leaves behind when its executor is lost.
    (output_dir / "tokens-000000-0000-lost.bin").write_bytes(b"cut off")
    assert read_token_index(spark, str(output_dir)).count() > 16
    assert_rows_equal(
        read_token_files(spark, str(output_dir)),
        build_expected_token_stream(rows, name),
    )


def test_accepts_empty_input_and_rejects_id_overflow_and_existing_output(
    spark, tmp_path
):
    empty_df = make_documents_df(spark, [])
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILE)
    with pytest.raises(ValueError, match="don't fit"):
        write_token_files(empty_df, str(tmp_path), tokenizer_path, Layout(id_bytes=1))
    write_token_files(empty_df, str(tmp_path), tokenizer_path)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, str(tmp_path), tokenizer_path)

"""Test that byte-level BPE in Spark expressions matches tiktoken's IDs and round-trips the text."""

import base64
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from eventlake.llm.byte_pairs import (
    RANKS_FILE,
    Vocabulary,
    byte_pair_round_trip,
    encode_documents,
)
from eventlake.llm.corpus import get_tokenizer_path
from eventlake.llm.splitting import SPLIT_PATTERN
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    table,
)
from tests.observing import get_physical_plan


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = map(str.split, get_tokenizer_path(RANKS_FILE).read_text().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids = library.encode_ordinary(row["text"])
        hash_inputs = (",".join(map(str, ids)), row["text"])
        digests = (sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(byte_pair_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("lexicon_bytes", [0, 1_000])
def test_edge_cases_round_trip_regardless_of_lexicon_size(
    spark, ranks, library, lexicon_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50) * 3_000,
        generate_text(1, 150).replace(" ", ""),
        "ab" * 20_000,
    ]
    rows = [
        *enumerate(texts + [generate_text(n, 90) for n in range(20)]),
        (None, "twice"),
        (None, "twice"),
    ]
    vocabulary = Vocabulary(ranks)
    encoded_df = encode_documents(
        make_documents_df(spark, rows), vocabulary, 1_000, lexicon_bytes
    )
    expected = [
        (n, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert_rows_equal(
        encoded_df.withColumn("decoded", vocabulary.decode(col("ids"))), expected
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_single_and_doubled_tokens_match_tiktoken(spark, ranks, library):
    words = [token * repeats for token in ranks for repeats in (1, 2)]
    words_df = table(spark, "word binary", zip(words)).select("word").repartition(8)
    encoded_df = words_df.withColumn("ids", Vocabulary(ranks).encode(col("word")))
    assert_rows_equal(
        encoded_df, [(word, library._encode_single_piece(word)) for word in words]
    )


def test_small_vocabulary(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 257}
    )
    ids = vocabulary.encode(lit(b"abcab"))
    decoded = vocabulary.decode(lit([257, 999, 255]))
    actual_df = spark.range(1).select(ids.alias("ids"), decoded.alias("bytes"))
    assert_rows_equal(actual_df, [([97, 256, 257], b"ab\xff")])
    assert encode_documents(make_documents_df(spark, []), vocabulary).isEmpty()

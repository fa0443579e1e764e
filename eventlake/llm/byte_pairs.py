"""Byte-level BPE with merging and decoding implemented as Spark expressions.

Higher-order functions apply the ranked merges to the bytes of each distinct word. The first pass
finds the corpus's distinct words and encodes the most common ones into a lexicon of bounded size.
The second pass processes blocks of documents: it encodes each block's distinct words that are
missing from the lexicon, then reassembles the documents. Document text is never shuffled, and the
data that every task reads does not grow with the corpus. Executors must be able to access the
shared directory through Arrow.
"""

import base64
import json
from collections.abc import Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    concat,
    count,
    flatten,
    floor,
    format_string,
    from_json,
    get,
    inline,
    length,
    lit,
    log2,
    replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    split,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from eventlake.llm.batches import blocks
from eventlake.llm.corpus import let, read_corpus, select_texts, get_tokenizer_path
from eventlake.llm.splitting import pretokenize
from eventlake.session import session_with
from eventlake.sources.storage import StoragePath
from eventlake.sources.tables import empty_dataframe
from eventlake.workspace import create_unique_dir, scratch_folder, materialize

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

BLOCK_BYTES = 4 * 1024 * 1024
LEXICON_BYTES = 12 * 1024 * 1024

_ID_BITS = 20
_NO_RANK = (1 << _ID_BITS) - 1
_UNRANKED = _NO_RANK << _ID_BITS
_BUCKETS = 20_011
_MERGES_PER_FOLD = 1_000

_BLOCK_SCHEMA = (
    "words array<binary>, known_ids array<array<int>>, "
    "documents array<struct<doc_id: long, uses: array<int>>>"
)


class Vocabulary:
    """A BPE vocabulary embedded in the query plan as literals. A token's rank is also its id.

    As in any trained vocabulary, each multi-byte token must be a merge of two lower-rank tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in byte_ids or max(ranks.values()) >= _NO_RANK:
            raise ValueError(
                f"A vocabulary needs all 256 bytes, and ranks below {_NO_RANK}."
            )
        self._ranks = ranks
        # Spark map lookups are linear scans, so split the rank map into many small hash buckets.
        buckets: list[dict[int, int]] = [{} for _ in range(_BUCKETS)]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                left = ranks.get(token[:split_pos], rank)
                right = ranks.get(token[split_pos:], rank)
                if max(left, right) < rank:
                    pair = left << _ID_BITS | right
                    buckets[pair % _BUCKETS][pair] = rank
        self._rank_map = _large_literal(buckets, "array<map<string,long>>").cast(
            "array<map<long,long>>"
        )
        self._byte_ids = _large_literal(byte_ids, "array<long>")

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tiktoken rank file, which has one base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(" ") for line in Path(path).read_text().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def encode(self, word: Column) -> Column:
        """Encode a single word, given as a non-empty binary value, into token ids."""
        single_bytes = split(F.decode(word, "ISO-8859-1"), "")
        ids = transform(single_bytes, lambda byte: self._byte_ids[F.ascii(byte)])
        return let(self._rank_map, lambda rank_map: _apply_bpe_merges(ids, rank_map))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids into bytes, skipping null and unknown ids."""
        tokens: list[str | None] = [None] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            tokens[rank] = base64.b64encode(token).decode()
        # Only strings can be concatenated in linear time. The casts preserve every byte.
        lookup = _large_literal(tokens, "array<binary>").cast("array<string>")
        return array_join(transform(ids, lambda rank: get(lookup, rank)), "").cast(
            "binary"
        )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string that the optimiser constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def with_truncated_plans(df: DataFrame) -> DataFrame:
    """Return ``df`` in a session that truncates expressions in query plan descriptions.

    Spark retains and logs a description of every query, and a vocabulary inflates it to megabytes.
    """
    conf = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.debug.maxToStringFields": "1",
    }
    return empty_dataframe(session_with(df.sparkSession, conf), df.schema).union(df)


def _apply_bpe_merges(ids: Column, rank_map: Column) -> Column:
    """Merge all occurrences of the lowest-rank adjacent pair until no ranked pair remains.

    The accumulator has one packed entry per token: its id in the low bits and the rank of its pair
    with the next token in the high bits. The minimum entry is therefore the next merge, which
    affects only the adjacent entries.
    """

    def pack(left: Column, right: Column) -> Column:
        pair = shiftleft(left, _ID_BITS).bitwiseOR(right)
        rank = coalesce(rank_map[(pair % _BUCKETS).cast("int")][pair], lit(_NO_RANK))
        return shiftleft(rank, _ID_BITS).bitwiseOR(left)

    def merge_pair(entries: Column, best: Column) -> Column:
        new_id = shiftright(best, _ID_BITS)

        def update_entry(entry: Column, i: Column) -> Column:
            after_pair = get(entries, i + 2)
            return (
                when(
                    entry == best,
                    pack(
                        new_id,
                        when(after_pair == best, new_id).otherwise(
                            _token_id(after_pair)
                        ),
                    ),
                )
                .when(get(entries, i + 1) == best, pack(_token_id(entry), new_id))
                .otherwise(entry)
            )

        def should_keep(_: Column, i: Column) -> Column:
            return ~get(entries, i - 1).eqNullSafe(best)

        return F.filter(transform(entries, update_entry), should_keep)

    def merge_step(entries: Column, _: Column) -> Column:
        def merge_if_ranked(best: Column) -> Column:
            may_overlap = pack(_token_id(best), _token_id(best)) == best
            disjoint = when(
                may_overlap, _unrank_overlapping_pairs(entries, best)
            ).otherwise(entries)
            merged = let(disjoint, lambda x: merge_pair(x, best))
            return when(best < _UNRANKED, merged).otherwise(entries)

        return let(array_min(entries), merge_if_ranked)

    def merge_batch(entries: Column, _: Column) -> Column:
        # F.aggregate can't exit early, but an outer aggregate can skip an entire inner one.
        merged = aggregate(F.slice(entries, 2, _MERGES_PER_FOLD), entries, merge_step)
        return when(array_min(entries) < _UNRANKED, merged).otherwise(entries)

    def merge_all(token_ids: Column) -> Column:
        entries = transform(token_ids, lambda x, i: pack(x, get(token_ids, i + 1)))
        batches = sequence(lit(1), F.size(token_ids), lit(_MERGES_PER_FOLD))
        return transform(
            aggregate(batches, entries, merge_batch), lambda x: _token_id(x).cast("int")
        )

    return let(ids, merge_all)


def _token_id(entry: Column) -> Column:
    return entry.bitwiseAND(_NO_RANK)


def _unrank_overlapping_pairs(entries: Column, best: Column) -> Column:
    """Clear the rank of every second pair in each run of identical tokens, from left to right."""
    serialized = concat(
        lit(" "), array_join(entries.cast("array<string>"), " , "), lit(" ")
    )
    search, replacement = (
        format_string(" %d , %d ", best, x) for x in (best, _token_id(best) + _UNRANKED)
    )
    return split(replace(serialized, search, replacement), ",").cast("array<long>")


def _write_lexicon(
    texts: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int,
    max_bytes: int,
    path: str,
) -> None:
    """Write the ``word`` and ``ids`` of the words found in the most blocks, up to ``max_bytes``."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes):
            yield pa.record_batch({"word": pretokenize(block["text"])[0]})

    spark = texts.sparkSession
    frequency_tier = floor(log2(count("*"))).alias("spread")
    with scratch_folder(spark, "words") as scratch_dir:
        words = (
            texts.mapInArrow(extract_words, "word binary")
            .groupBy("word")
            .agg(frequency_tier)
        )
        words = materialize(words, scratch_dir)
        tiers = sorted(
            words.groupBy("spread").agg(F.sum(length("word"))).collect(), reverse=True
        )
        running_totals = accumulate(size for _, size in tiers)
        top_tiers = [
            tier.spread
            for tier, total in zip(tiers, running_totals)
            if total <= max_bytes
        ]
        # The input is small but CPU-intensive to encode, so repartition it across all cores.
        top_words = with_truncated_plans(words).filter(col("spread").isin(top_tiers))
        top_words = top_words.repartition(spark.sparkContext.defaultParallelism)
        top_words.select(
            "word", vocabulary.encode(col("word")).alias("ids")
        ).write.parquet(path)


def _pack_block(block: pa.RecordBatch, lexicon: pa.Table) -> pa.RecordBatch:
    """Pack a block into one row: distinct words, any cached ids and per-document word indices."""
    words, word_indices = pretokenize(block["text"])
    lexicon_indices = pc.inverse_permutation(
        pc.index_in(lexicon["word"], words), max_index=len(words)
    )
    columns = {
        "words": words,
        "known_ids": lexicon["ids"]
        .take(lexicon_indices[: len(words)])
        .combine_chunks(),
        "documents": pa.StructArray.from_arrays(
            [block["doc_id"], word_indices], ["doc_id", "uses"]
        ),
    }
    row = [
        pa.ListArray.from_arrays([0, len(column)], column)
        for column in columns.values()
    ]
    return pa.record_batch(row, list(columns))


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    lexicon_bytes: int = LEXICON_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching tiktoken's ``encode_ordinary``.

    Null or empty text produces no ids. Text larger than a block is still encoded in full. Ties
    between pairs of equal rank are broken leftmost first. Duplicate rows and rows with a null
    ``doc_id`` are encoded normally, and empty input produces empty output. ``block_bytes`` and
    ``lexicon_bytes`` never affect the result.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    path = f"{create_unique_dir(spark, 'lexicon')}/words"
    _write_lexicon(texts, vocabulary, block_bytes, lexicon_bytes, path)
    uri = StoragePath(spark, path).arrow_uri()

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = pq.read_table(
            uri, use_threads=False, pre_buffer=False
        ).combine_chunks()
        for block in blocks(batches, block_bytes):
            # Arrow's pool would otherwise retain freed memory that the executor JVM needs.
            pa.default_memory_pool().release_unused()
            yield _pack_block(block, lexicon)

    def get_or_encode(word: Column, cached_ids: Column) -> Column:
        return coalesce(cached_ids, vocabulary.encode(word))

    def assemble_documents(word_ids: Column) -> Column:
        def encode_document(document: Column) -> Column:
            ids = flatten(
                transform(document.uses, lambda word_index: word_ids[word_index])
            )
            return struct(document.doc_id.alias("doc_id"), ids.alias("ids"))

        return transform("documents", encode_document)

    word_ids = zip_with("words", "known_ids", get_or_encode)
    return texts.mapInArrow(pack_blocks, _BLOCK_SCHEMA).select(
        inline(let(word_ids, assemble_documents))
    )


def with_round_trip_digests(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the comma-separated ``ids`` and the decoded bytes."""
    ids = col("ids")
    return encoded_df.withColumns(
        {
            "n_tokens": F.size(ids).cast("long"),
            "ids_sha256": sha2(btrim(to_json(ids), lit("[]")), 256),
            "decoded_sha256": sha2(vocabulary.decode(ids), 256),
        }
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(RANKS_FILE))
    encoded_df = encode_documents(read_corpus(spark, data_dir, "documents"), vocabulary)
    return with_round_trip_digests(encoded_df, vocabulary).drop("ids")

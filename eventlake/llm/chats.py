"""Format chat logs for training, dropping conversations that are a prefix of a longer one.

A service that logs each request stores a snapshot of the conversation after every turn. Training on
such a log would repeat the first turns many times. To deduplicate, we compute a rolling hash for
every prefix and use an anti join to drop conversations whose full hash matches another's prefix.

The rolling hash is a sum of per-turn hashes that include the position, so conversations of any
length can be processed in chunks. The text is shuffled once; all joins shuffle only hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from eventlake.llm.corpus import let, coalesce_empty, read_corpus
from eventlake.operators.split_groups import BUCKET, with_running_sums
from eventlake.workspace import cached, create_unique_dir, scratch_folder, materialize

UNKNOWN_ROLE = "unknown"
PART_BITS = 10

_LAST_CHUNK = 2**63 - 1
_HASH_COLUMNS = ["first_half", "second_half"]
_CHUNK_KEY = ["chat", BUCKET]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.after_text))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = transform(
            turns, lambda turn: concat(self.header(turn), self.body(turn))
        )
        return array_join(rendered, "")

    def trained_spans(self, turns: Column) -> Column:
        """Return ``start``/``stop`` code point offsets of each rendered ``trained_role`` body."""

        def append_span(spans: Column, turn: Column) -> Column:
            prev_stop = coalesce(try_element_at(spans, lit(-1)).stop, lit(0))
            start = prev_stop + length(self.header(turn))
            stop = start + length(self.body(turn))
            return concat(
                spans, array(struct(start.alias("start"), stop.alias("stop")))
            )

        def filter_trained_spans(spans: Column) -> Column:
            return F.filter(spans, lambda _, i: turns[i].role == self.trained_role)

        empty_spans = array().cast("array<struct<start: int, stop: int>>")
        return let(aggregate(turns, empty_spans, append_span), filter_trained_spans)


def _chunk_conversations(conversations_df: DataFrame) -> DataFrame:
    """Chunk each ``chat`` by turn number range into sorted, deduplicated ``turns`` arrays."""
    turn = col("turn").cast("long")
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    message = struct(
        turn.alias("turn"), role.alias("role"), coalesce_empty("text").alias("text")
    )
    chunk_id = coalesce(shiftright(turn, PART_BITS), lit(_LAST_CHUNK))
    # Wrap the ID in a struct to make it a null-safe join key.
    grouped = conversations_df.groupBy(
        struct("conv_id").alias("chat"), chunk_id.alias(BUCKET)
    )
    return grouped.agg(sort_array(collect_set(message)).alias("turns"))


def _compute_chunk_metadata(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's ``part`` index, ``turns_before`` offset and total chat ``length``."""
    chat_window = Window.partitionBy("chat")
    return chunks_df.select(*_CHUNK_KEY, size("turns").alias("size")).select(
        *_CHUNK_KEY,
        (row_number().over(chat_window.orderBy(BUCKET)) - 1).alias("part"),
        (F.sum("size").over(chat_window.orderBy(BUCKET)) - col("size")).alias(
            "turns_before"
        ),
        F.sum("size").over(chat_window).alias("length"),
    )


def _hash_prefixes(chunks_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Compute a 128-bit hash for every chat prefix; ``is_whole`` flags the complete chat."""
    position = (col("turns_before") + col("place") + 1).alias("position")
    hash_exprs = (
        xxhash64(lit(name), position, "said.role", "said.text")
        .cast("decimal(20)")
        .alias(name)
        for name in _HASH_COLUMNS
    )
    turn_hashes_df = (
        chunks_df.join(metadata_df, _CHUNK_KEY)
        .select("*", posexplode("turns").alias("place", "said"))
        .select(
            *_CHUNK_KEY,
            position,
            (position == col("length")).alias("is_whole"),
            *hash_exprs,
        )
    )
    sum_columns = {name: name for name in _HASH_COLUMNS}
    prefixes_df = with_running_sums(
        turn_hashes_df, ["chat"], ["position"], **sum_columns
    )
    return prefixes_df.select("chat", "is_whole", *_HASH_COLUMNS)


def _find_maximal_chats(prefixes_df: DataFrame) -> DataFrame:
    """Return the lowest ``chat`` and ``n_copies`` per distinct chat, excluding proper prefixes."""
    # Deduplicate both sides before joining, so a greeting that opens most chats is a single row.
    proper_prefixes_df = (
        prefixes_df.filter(~col("is_whole")).select(_HASH_COLUMNS).distinct()
    )
    return (
        prefixes_df.filter("is_whole")
        .groupBy(_HASH_COLUMNS)
        .agg(struct(F.min("chat.conv_id").alias("conv_id")), count("*"))
        .join(proper_prefixes_df, _HASH_COLUMNS, "left_anti")
        .drop(*_HASH_COLUMNS)
        .toDF("chat", "n_copies")
    )


def format_chats(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one as ``text`` and ``trained_spans``.

    The output also has ``conv_id``, ``part``, ``n_turns`` and ``n_copies``. Each range of 1,024
    turn numbers becomes a separate zero-indexed part, which bounds row size without truncation.
    Conversations are compared by role and text, not by turn number. Among duplicates, the lowest
    ID is kept.

    Null text becomes an empty string and a null role becomes ``unknown``. Unnumbered turns go in a
    separate final part. Ties on turn number are ordered by role and text, and duplicate rows are
    dropped. Rows with a null ID form one conversation. Empty input produces empty output.
    """
    spark = conversations_df.sparkSession
    with scratch_folder(spark, "prefixes") as scratch_dir, cached(
        _chunk_conversations(conversations_df)
    ) as chunks_df:
        metadata_df = materialize(_compute_chunk_metadata(chunks_df), scratch_dir)
        prefixes_df = materialize(_hash_prefixes(chunks_df, metadata_df), scratch_dir)
        deduplicated_df = chunks_df.join(
            metadata_df.join(_find_maximal_chats(prefixes_df), "chat"), _CHUNK_KEY
        )
        rendered_df = deduplicated_df.select(
            "chat.conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            "n_copies",
            template.render(col("turns")).alias("text"),
            template.trained_spans(col("turns")).alias("trained_spans"),
        )
        return materialize(rendered_df, create_unique_dir(spark, "chats"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the corpus's conversations by prefix, render them and mark assistant spans."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))

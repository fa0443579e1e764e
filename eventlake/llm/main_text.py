"""Extract the main text of web pages by removing site boilerplate.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings
shared by distinct pages. Blocks covered by these substrings are boilerplate, regardless of markup.
Repetition cannot detect user comments or dynamic ads, so the remaining unique text is then
filtered by its markup.

To bound memory, large hosts are split into groups, each with its own suffix array. Page counts for
the LCP intervals are then summed per host, so every page is compared with every other and grouping
does not affect the result. The shuffled data is the compressed visible text, a short fingerprint
per token n-gram, and full hashes for the n-grams whose total count can affect the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from eventlake.functions.columns import hash_bucket
from eventlake.llm.batches import (
    count_unique,
    hash_ngrams,
    offsets_to_row_indices,
    iter_batch_slices,
)
from eventlake.llm.corpus import let, coalesce_empty, read_corpus, url_host
from eventlake.llm.fingerprints import (
    COUNTS_SCHEMA,
    LIST_SCHEMA,
    SUMS_SCHEMA,
    candidate_lists,
    build_count_lists,
    build_fingerprint_lists,
    has_candidate_fingerprint,
    sum_lists,
    lookup_total_counts,
)
from eventlake.llm.markup import (
    ARTICLE,
    BLOCK_SCHEMA,
    FURNITURE,
    MAIN,
    make_block_extractor,
)
from eventlake.llm.packed_pages import (
    PACKED_SCHEMA,
    pack_pages,
    unpack_pages,
    hash_words,
)
from eventlake.llm.suffixes import (
    max_covering_counts,
    count_pages_sharing_substring,
    compute_lcp_intervals,
)
from eventlake.workspace import create_unique_dir, materialize

GROUP_PAGES = 256
GROUPS_PER_BUCKET = 8
MOST_BROADCAST_HOSTS = 4_000_000
MAX_LINK_DENSITY = 0.7

_PAGE_SCHEMA = f"page_id long, url string, blocks array<{BLOCK_SCHEMA}>"
_PACKED_SCHEMA = f"page_id long, url string, {PACKED_SCHEMA}"
_GROUP_KEYS = ["host", "group"]
_GROUP_SCHEMA = "host long, group int"

# Sentinel hash for an n-gram present on every page, so its total is the host's page count.
_EVERY_PAGE = -1


@dataclass(frozen=True)
class RepetitionThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's pages for template text."""

    pages: int
    share: float

    def needed(self) -> Column:
        return greatest(lit(self.pages), self.share * col("n_pages"))


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as boilerplate.

    Articles get syndicated and quoted, so text marked up as content has a higher threshold.
    Elsewhere two pages are enough (e.g. a rotating ad), provided that such rare repeats are a
    minority of the page. If they are the majority, the page is treated as a near-duplicate.
    """

    least_tokens: int = 6
    elsewhere: RepetitionThreshold = RepetitionThreshold(pages=2, share=0.3)
    in_content: RepetitionThreshold = RepetitionThreshold(pages=5, share=0.8)


def _parse_pages(pages: DataFrame) -> DataFrame:
    column_names = DataType.fromDDL(_PACKED_SCHEMA).names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_blocks = make_block_extractor()
        for batch in batches:
            for row_slice in iter_batch_slices(batch["html"]):
                blocks = [
                    list(extract_blocks(html))
                    for html in batch["html"][row_slice].to_pylist()
                ]
                yield pa.record_batch(
                    [*batch[row_slice].columns[:2], *pack_pages(blocks)], column_names
                )

    id_columns = [col("page_id").cast("long"), col("url").cast("string")]
    return pages.select(*id_columns, coalesce_empty("html").alias("html")).mapInArrow(
        parse_batches, _PACKED_SCHEMA
    )


def _partition_by_host(pages: DataFrame, group_pages: int) -> DataFrame:
    """Parse pages and repartition by ``host`` and ``group``, with up to about ``group_pages`` each.

    ``n_groups`` is the host's group count. Pages with identical tokens share a ``content`` hash.
    """
    host = xxhash64(url_host()).alias("host")
    host_sizes_df = pages.groupBy(host).agg(
        ceil(count("*") / group_pages).alias("n_groups")
    )
    large_hosts_df = materialize(
        host_sizes_df.where("n_groups > 1"),
        create_unique_dir(pages.sparkSession, "hosts"),
    )
    if large_hosts_df.count() <= MOST_BROADCAST_HOSTS:
        large_hosts_df = broadcast(large_hosts_df)
    return (
        _parse_pages(pages)
        .select("*", host)
        .join(large_hosts_df, "host", "left")
        .withColumn("n_groups", coalesce("n_groups", lit(1)))
        .withColumn("group", hash_bucket(col("n_groups"), "page_id", "url"))
        .repartition(*_GROUP_KEYS)
    )


class _TokenStreams:
    """Concatenated token streams of a group's pages, each ending in a unique sentinel.

    A block's tokens are its words, enclosed by two markers for its element. Pages with identical
    tokens are deduplicated, so a page served at several URLs is not mistaken for a template.
    """

    def __init__(self, group: pa.Table) -> None:
        self.contents, first_indices, self.page_of_row = np.unique(
            group["content"].to_numpy(), return_index=True, return_inverse=True
        )
        self.row_blocks = unpack_pages(group["packed"])
        blocks = self.row_blocks.take(first_indices)
        self.first_blocks = blocks.offsets.to_numpy()
        word_hashes, self.word_offsets = hash_words(blocks.values.field("text"))
        self.block_of_word = offsets_to_row_indices(self.word_offsets)
        block_offsets = self.word_offsets + 2 * np.arange(len(self.word_offsets))
        element_markers = blocks.values.field("element").to_numpy().view(np.uint64)
        tokens = np.repeat(element_markers, np.diff(block_offsets))
        word_positions = np.arange(len(word_hashes)) + 2 * self.block_of_word + 1
        tokens[word_positions] = word_hashes

        page_offsets = block_offsets[self.first_blocks]
        self.tokens = np.insert(
            tokens, page_offsets[1:], ~np.arange(len(blocks), dtype=np.uint64)
        )
        self.page_offsets = page_offsets + np.arange(len(page_offsets))
        self.word_places = (
            word_positions
            + offsets_to_row_indices(self.first_blocks)[self.block_of_word]
        )

    def runs(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every n-gram that lies within a single page."""
        stops = np.repeat(self.page_offsets[1:], np.diff(self.page_offsets))
        starts = np.flatnonzero(np.arange(len(self.tokens)) + ngram_size < stops)
        return starts, hash_ngrams(self.tokens, ngram_size)[starts].view(np.int64)

    def reach_outside_content(self, starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a mask of the n-grams that have a word outside the content zones in any row."""
        is_outside = np.zeros(self.first_blocks[-1], bool)
        block_indices = self._by_row(np.arange(len(is_outside))).values.to_numpy()
        is_outside[
            block_indices[self.row_blocks.values.field("zone").to_numpy() < MAIN]
        ] = True
        prefix_sums = np.zeros(len(self.tokens) + 1, np.int64)
        prefix_sums[self.word_places + 1] = is_outside[self.block_of_word]
        np.cumsum(prefix_sums, out=prefix_sums)
        return prefix_sums[starts + ngram_size] > prefix_sums[starts]

    def block_medians(self, token_counts: np.ndarray) -> pa.ListArray:
        """Return the median of ``token_counts`` over each block's words, grouped by row."""
        base = token_counts.max() + 1
        sorted_keys = np.sort(
            self.block_of_word * base + token_counts[self.word_places]
        )
        medians = (
            sorted_keys[(self.word_offsets[:-1] + self.word_offsets[1:] - 1) // 2]
            % base
        )
        return self._by_row(medians)

    def _by_row(self, block_values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.first_blocks, block_values).take(
            self.page_of_row
        )


def _find_cross_group_duplicates(partitioned_df: DataFrame) -> DataFrame:
    """Return each group's ``contents`` that are already counted by an earlier group of its host."""

    # A plain projection would be pushed below the shuffle, causing the pages to be parsed again.
    def get_distinct_contents(group: pa.Table) -> pa.Table:
        return group.group_by([*_GROUP_KEYS, "content"], use_threads=False).aggregate(
            []
        )

    return (
        partitioned_df.groupBy(*_GROUP_KEYS)
        .applyInArrow(get_distinct_contents, "host long, group int, content long")
        .withColumn(
            "first_group", F.min("group").over(Window.partitionBy("host", "content"))
        )
        .where(col("group") > col("first_group"))
        .groupBy(*_GROUP_KEYS)
        .agg(collect_list("content").alias("contents"))
    )


def _non_duplicate_mask(streams: _TokenStreams, duplicates: pa.Table) -> np.ndarray:
    return ~np.isin(
        streams.contents, pc.list_flatten(duplicates["contents"]).to_numpy()
    )


def _n_buckets(group: pa.Table) -> int:
    return math.ceil(group["n_groups"][0].as_py() / GROUPS_PER_BUCKET)


def _with_group_keys(group: pa.Table, lists: pa.Table) -> pa.Table:
    keys = group.select(_GROUP_KEYS).take(np.zeros(len(lists), int))
    return pa.table(
        [*keys.columns, *lists.columns], [*_GROUP_KEYS, *lists.column_names]
    )


def _find_candidate_fingerprints(
    partitioned_df: DataFrame, duplicates_df: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Find the n-gram fingerprints that need a host-wide count, for each group of a large host.

    Outside content zones, a match on any other page of the host matters. Inside them, a count only
    matters if it reaches a fraction of the host's pages, which implies it does so in some group.
    Both kinds of n-gram are flagged as requested and matched against all n-grams of the host.
    """
    schema = f"{_GROUP_SCHEMA}, {LIST_SCHEMA}"
    empty_table = to_arrow_schema(DataType.fromDDL(schema)).empty_table()
    ngram_size = config.least_tokens
    min_share = config.in_content.share

    def build_group_fingerprints(group: pa.Table, duplicates: pa.Table) -> pa.Table:
        if group["n_groups"][0].as_py() == 1:
            return empty_table
        streams = _TokenStreams(group)
        starts, ngram_hashes = streams.runs(ngram_size)
        hashes, counts = count_unique(ngram_hashes)
        is_requested = counts >= np.floor(
            min_share * _non_duplicate_mask(streams, duplicates).sum()
        )
        non_content_hashes = np.sort(
            ngram_hashes[streams.reach_outside_content(starts, ngram_size)]
        )
        is_requested[np.searchsorted(hashes, non_content_hashes)] = True

        # Emit a requested n-gram twice if it repeats within the group, so that it matches itself.
        requested_hashes = np.append(hashes[is_requested], _EVERY_PAGE)
        other_hashes = np.append(hashes[~is_requested | (counts > 1)], _EVERY_PAGE)
        return _with_group_keys(
            group,
            build_fingerprint_lists(requested_hashes, other_hashes, _n_buckets(group)),
        )

    return (
        partitioned_df.groupBy(*_GROUP_KEYS)
        .cogroup(duplicates_df.groupBy(*_GROUP_KEYS))
        .applyInArrow(build_group_fingerprints, schema)
        .groupBy("host", "bucket")
        .applyInArrow(candidate_lists, schema)
    )


def _count_candidates_by_host(
    partitioned_df: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Compute host-wide page counts for the candidate n-grams in each group of a large host.

    Any other n-gram is on a single page, or is in a content zone and too rare to be template text.
    Counts are shuffled as lists, and the number of buckets scales with the size of the host.
    """
    ngram_size = config.least_tokens
    schema = f"{_GROUP_SCHEMA}, {COUNTS_SCHEMA}"
    empty_table = to_arrow_schema(DataType.fromDDL(schema)).empty_table()

    def count_group_candidates(
        group: pa.Table, duplicates_and_candidates: pa.Table
    ) -> pa.Table:
        if group["n_groups"][0].as_py() == 1:
            return empty_table
        streams = _TokenStreams(group)
        is_counted = _non_duplicate_mask(streams, duplicates_and_candidates)
        intervals, n_pages = compute_lcp_intervals(
            streams.tokens, streams.page_offsets, ngram_size, is_counted
        )
        starts, ngram_hashes = streams.runs(ngram_size)
        candidates = duplicates_and_candidates.select(
            ["bucket", "fingerprints"]
        ).drop_null()
        candidate_indices = np.flatnonzero(
            has_candidate_fingerprint(ngram_hashes, candidates, _n_buckets(group))
        )
        ngram_by_interval = np.full(len(n_pages), -1)
        ngram_by_interval[intervals[starts[candidate_indices]]] = candidate_indices
        has_candidate = ngram_by_interval >= 0
        hashes = np.append(ngram_hashes[ngram_by_interval[has_candidate]], _EVERY_PAGE)
        counts = np.append(n_pages[has_candidate], is_counted.sum())
        return _with_group_keys(
            group, build_count_lists(hashes, counts, _n_buckets(group))
        )

    duplicates_df = _find_cross_group_duplicates(partitioned_df)
    candidates_df = _find_candidate_fingerprints(partitioned_df, duplicates_df, config)
    return (
        partitioned_df.groupBy(*_GROUP_KEYS)
        .cogroup(
            duplicates_df.unionByName(candidates_df, allowMissingColumns=True).groupBy(
                *_GROUP_KEYS
            )
        )
        .applyInArrow(count_group_candidates, schema)
        .groupBy("host", "bucket")
        .applyInArrow(sum_lists, f"{_GROUP_SCHEMA}, {SUMS_SCHEMA}")
    )


def _count_repeats(
    group: pa.Table, streams: _TokenStreams, host_counts: pa.Table, ngram_size: int
) -> tuple[pa.ListArray, int]:
    """Return the median page count over each block's words, and the host's total page count.

    Counts may be underestimated for content that is too rare to be template text.
    """
    if group["n_groups"][0].as_py() == 1:
        token_counts = count_pages_sharing_substring(
            streams.tokens, streams.page_offsets, ngram_size
        )
        return streams.block_medians(token_counts), len(streams.contents)

    starts, hashes = streams.runs(ngram_size)
    n_pages = np.maximum(
        lookup_total_counts(
            np.append(hashes, _EVERY_PAGE), host_counts, _n_buckets(group)
        ),
        1,
    )
    counts_by_start = np.ones(len(streams.tokens), np.int64)
    counts_by_start[starts] = n_pages[:-1]
    return streams.block_medians(max_covering_counts(counts_by_start, ngram_size)), int(
        n_pages[-1]
    )


def _filter_content_blocks(config: BoilerplateConfig) -> Column:
    """Remove boilerplate from a page's ``blocks`` based on their ``repeats`` counts."""

    def is_below_threshold(entry: Column) -> Column:
        threshold = when(entry.blocks.zone >= MAIN, config.in_content.needed())
        return entry.repeats < threshold.otherwise(config.elsewhere.needed())

    def is_content_or_unique(entry: Column) -> Column:
        return (entry.blocks.zone >= MAIN) | (entry.repeats == 1)

    def add_signed_length(acc: Column, entry: Column) -> Column:
        length = when(
            entry.blocks.zone != FURNITURE, F.length(entry.blocks.text)
        ).otherwise(0)
        return acc + when(is_content_or_unique(entry), length).otherwise(-length)

    def drop_rare_repeats(entries: Column) -> Column:
        is_near_duplicate = aggregate(entries, lit(0), add_signed_length) < 0
        return (
            when(is_near_duplicate, entries)
            .otherwise(F.filter(entries, is_content_or_unique))
            .blocks
        )

    return let(
        F.filter(arrays_zip("blocks", "repeats"), is_below_threshold), drop_rare_repeats
    )


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    group_pages: int = GROUP_PAGES,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_template_blocks`` per row.

    Blocks are kept or dropped whole, then joined with a space in page order. Unique blocks are also
    dropped if they are in the ``FURNITURE`` zone or are link-heavy and outside the article. If the
    markup identifies an article or main area containing unique text, only that area is kept.

    Null or empty HTML produces empty text; long or malformed HTML is parsed in full. Pages without
    a host are compared with each other. Single-page hosts are filtered by markup alone. Duplicate
    rows and rows with a null ID each produce a result, and empty input produces empty output.
    ``group_pages`` bounds task memory and does not affect the result.
    """

    def add_repeat_counts(group: pa.Table, host_counts: pa.Table) -> pa.Table:
        streams = _TokenStreams(group)
        repeats, n_pages = _count_repeats(
            group, streams, host_counts, config.least_tokens
        )
        table = group.select(["page_id", "url"]).append_column(
            "blocks", streams.row_blocks
        )
        table = table.append_column("repeats", repeats)
        return table.append_column("n_pages", pa.repeat(n_pages, len(group)))

    def is_prose(block: Column) -> Column:
        passes_link_filter = (block.zone == ARTICLE) | (
            block.link_share <= MAX_LINK_DENSITY
        )
        return (block.zone != FURNITURE) & passes_link_filter

    def filter_to_best_zone(blocks: Column) -> Column:
        best_zone = array_max(blocks.zone)
        return let(
            best_zone, lambda zone: F.filter(blocks, lambda block: block.zone == zone)
        )

    partitioned_df = _partition_by_host(pages, group_pages)
    filtered_df = (
        partitioned_df.groupBy(*_GROUP_KEYS)
        .cogroup(
            _count_candidates_by_host(partitioned_df, config).groupBy(*_GROUP_KEYS)
        )
        .applyInArrow(
            add_repeat_counts, f"{_PAGE_SCHEMA}, repeats array<long>, n_pages long"
        )
        .withColumn("unique", _filter_content_blocks(config))
    )
    text = array_join(let(F.filter("unique", is_prose), filter_to_best_zone).text, " ")
    return filtered_df.withColumn("text", text).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        (size("blocks") - size("unique")).alias("n_template_blocks"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in the corpus, removing site boilerplate."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))

"""Assign documents to balanced shards that co-locate linked documents, using label propagation.

Based on balanced label propagation (Ugander and Backstrom, 2013). Linked documents are first
clustered by their minimum neighbour id and split into shards of equal byte size. Each iteration
joins documents to their neighbours' shards and proposes moves that reduce the edge cut. Proposals
are aggregated into a fixed number of batches per shard pair (the ``lot`` column), which are accepted
subject to shard capacity. Unlinked documents can go anywhere, so they are assigned last to even out
the shard sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from eventlake.functions.columns import hash_bucket, sum_if
from eventlake.llm.corpus import read_corpus, select_texts
from eventlake.operators.split_groups import (
    BUCKET,
    split_by_hash,
    with_group_aggregates,
    with_running_sums,
)
from eventlake.workspace import cached, create_unique_dir, scratch_folder, materialize

SHARDS = 8

_RANGE_BITS = 12
_GAIN_LEVELS, _LOTS_PER_LEVEL = 4, 16
_SORT_KEYS = ["cluster", "doc_id"]


@dataclass(frozen=True)
class BalanceConfig:
    """Balancing settings. No move may push a shard more than ``tolerance`` from the mean size."""

    shards: int = SHARDS
    tolerance: float = 0.01
    most_steps: int = 20


def assign_shards(
    sizes: DataFrame,
    links: DataFrame,
    config: BalanceConfig = BalanceConfig(),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, ``shard`` and zero-based ``slot`` in that shard.

    ``links`` holds undirected edges as ``source`` and ``target``. Every iteration reduces the edge
    cut. Final shard sizes differ from the mean by at most the tolerance or the size of the largest
    document. Groups of linked documents larger than a shard are split. The ``extra_cols`` of
    ``sizes`` are passed through, using the minimum value per document.

    Rows with the same id, including null, are merged and their sizes summed; a size that is null or
    below 1 counts as 1. Links are deduplicated. Self-loops and links with a null or unknown endpoint
    impose no constraint. A document stays in its current shard when neighbour counts are tied.
    Empty input produces empty output.
    """
    spark = sizes.sparkSession
    size = F.sum(greatest(col("size").cast("long"), lit(1))).alias("size")
    documents = sizes.groupBy("doc_id").agg(
        size, *(F.min(name).alias(name) for name in extra_cols)
    )
    with scratch_folder(spark, "propagation") as scratch_dir:
        symmetric_edges = (
            links.filter("source != target")
            .select(inline(_bidirectional_edges()))
            .distinct()
        )
        edges = materialize(symmetric_edges, scratch_dir)
        with cached(_with_clusters(documents, edges)) as clustered:
            n_documents, total_bytes, unlinked_bytes, max_cluster_bytes = (
                _compute_size_stats(clustered)
            )
            with_offsets = materialize(
                _with_byte_offsets(clustered, n_documents), scratch_dir
            )
        # Spread linked documents evenly to leave headroom for moves. If a cluster must be split,
        # pack the shards to capacity instead.
        capacity = (
            total_bytes
            if max_cluster_bytes * config.shards > total_bytes
            else total_bytes - unlinked_bytes
        )
        initial_shard = floor(col("middle") * config.shards / max(capacity, 1)).cast(
            "int"
        )
        linked = with_offsets.filter("is_linked").withColumn("shard", initial_shard)
        linked, loads = _propagate_labels(
            linked, edges, unlinked_bytes, config, scratch_dir
        )
        unlinked = with_offsets.filter("NOT is_linked").withColumn(
            "shard", _assign_unlinked_shard(loads, unlinked_bytes)
        )
        assignments = linked.unionByName(unlinked)
        numbered = with_running_sums(
            assignments.withColumn("n", lit(1)), ["shard"], _SORT_KEYS, n="n"
        )
        slots = numbered.select(
            "doc_id", "size", "shard", (col("n") - 1).alias("slot"), *extra_cols
        )
        return materialize(slots, create_unique_dir(spark, "shards"))


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    unlinked_bytes: int,
    config: BalanceConfig,
    scratch_dir: str,
) -> tuple[DataFrame, list[int]]:
    """Iterate until convergence or the step limit. Return the assignments and bytes per shard."""
    bytes_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    loads = [bytes_by_shard.get(shard, 0) for shard in range(config.shards)]
    for step in range(config.most_steps):
        proposals = materialize(
            _propose_moves(assignments, edges, step, config.shards), scratch_dir
        )
        if proposals.isEmpty():
            break
        with cached(_drop_conflicting_moves(proposals, edges)) as moves:
            totals = (F.sum(name).alias(name) for name in ("size", "gain"))
            batches = moves.groupBy("lot", "shard", "target").agg(*totals).collect()
            accepted_ids, loads = _select_moves_within_capacity(
                batches, loads, unlinked_bytes, config.tolerance
            )
            if not accepted_ids:
                break
            accepted_moves = moves.filter(col("lot").isin(accepted_ids)).select(
                "doc_id", "target"
            )
            updated = assignments.join(accepted_moves, "doc_id", "left")
            updated = updated.withColumn("shard", coalesce("target", "shard"))
            assignments = materialize(updated.drop("target"), scratch_dir)
    return assignments, loads


def _bidirectional_edges() -> Column:
    def make_edge(src: str, dst: str) -> Column:
        return struct(col(src).alias("doc_id"), col(dst).alias("neighbour"))

    return array(make_edge("source", "target"), make_edge("target", "source"))


def _with_clusters(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``cluster`` key, from the minimum id of a document and its neighbours, and its size."""
    min_neighbours = edges.groupBy("doc_id").agg(F.min("neighbour").alias("neighbour"))
    cluster = xxhash64(least("doc_id", "neighbour")).alias("cluster")
    is_linked = col("neighbour").isNotNull().alias("is_linked")
    joined = documents.join(min_neighbours, "doc_id", "left")
    bucketed = split_by_hash(
        joined.select(*documents.columns, cluster, is_linked), "doc_id"
    )
    aggregates = {"n_members": (F.sum, lit(1)), "cluster_size": (F.sum, "size")}
    return with_group_aggregates(bucketed, ["cluster"], **aggregates).drop(BUCKET)


def _compute_size_stats(documents: DataFrame) -> Row:
    """Return the document count, total bytes, unlinked bytes and bytes of the largest cluster."""
    unlinked_bytes = sum_if(~col("is_linked"), "size")
    stats = (count("*"), F.sum("size"), unlinked_bytes, F.max("cluster_size"))
    return documents.agg(*map(zeroifnull, stats)).first()


def _with_byte_offsets(documents: DataFrame, n_documents: int) -> DataFrame:
    """Add ``middle``, the byte offset of each document's midpoint, partitioned by ``is_linked``."""
    # A bucket is a hash range of clusters. Clusters larger than an average range are salted.
    n_salts = ceil(col("n_members") * 2**_RANGE_BITS / max(n_documents, 1))
    bucket = struct(
        shiftright("cluster", 64 - _RANGE_BITS).alias("range"),
        when(n_salts > 1, col("cluster")).alias("large_cluster"),
        hash_bucket(n_salts, "doc_id").alias("share"),
    )
    bucketed = documents.withColumn(BUCKET, bucket)
    with_offsets = with_running_sums(bucketed, ["is_linked"], _SORT_KEYS, end="size")
    midpoint = (col("end") - col("size") / 2).alias("middle")
    return with_offsets.select("*", midpoint).drop("end", "n_members", "cluster_size")


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, step: int, n_shards: int
) -> DataFrame:
    """Return documents that have ``gain`` more neighbours in a ``target`` shard than their own."""
    votes = (
        edges.join(
            assignments.selectExpr("doc_id AS neighbour", "shard AS target"),
            "neighbour",
        )
        .groupBy("doc_id", "target")
        .agg(count("*").alias("votes"))
    )
    current_votes = F.max(
        when(col("target") == col("shard"), col("votes")).otherwise(0)
    )
    gain = (F.max("votes") - current_votes).alias("gain")
    preference = struct("votes", xxhash64("target", lit(step)))
    shard_pair = col("shard").cast("long") * n_shards + col("target")
    gain_bucket = shard_pair * _GAIN_LEVELS + least("gain", lit(_GAIN_LEVELS)) - 1
    return (
        votes.join(assignments, "doc_id")
        .groupBy("doc_id", "shard", "size")
        .agg(max_by("target", preference).alias("target"), gain)
        .filter("gain > 0")
        .withColumn("luck", xxhash64("doc_id", lit(step)))
        .withColumn(
            "lot", gain_bucket * _LOTS_PER_LEVEL + pmod("luck", lit(_LOTS_PER_LEVEL))
        )
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep only the higher-gain move when two neighbours' moves would cancel each other's gain."""
    proposal = struct("gain", "luck", "shard", "target")
    own, other = col("own"), col("other")
    rejected = (
        edges.join(proposals.select("doc_id", proposal.alias("own")), "doc_id")
        .join(
            proposals.select(col("doc_id").alias("neighbour"), proposal.alias("other")),
            "neighbour",
        )
        .filter(
            (own < other) & ((own.target == other.shard) | (own.shard == other.target))
        )
    )
    # The tie-break hash ``luck`` is also unique. Using it as the join key puts this step in a
    # separate stage from the joins above, so skewed partitions of high-degree nodes can be split.
    return proposals.join(rejected.select("own.luck").distinct(), "luck", "left_anti")


def _select_moves_within_capacity(
    batches: list[Row], loads: list[int], unlinked_bytes: int, tolerance: float
) -> tuple[list[int], list[int]]:
    """Return the ids of the accepted move batches and the resulting shard sizes.

    All batches are applied first, so that moves in opposite directions offset each other. Batches
    are then rolled back, lowest gain per byte first, if they overfill a shard or leave a deficit
    that the unlinked documents cannot fill.
    """
    mean_load = (sum(loads) + unlinked_bytes) / len(loads)
    min_load = mean_load * (1 - tolerance)
    max_load = mean_load * (1 + tolerance)
    accepted = {
        batch.lot: batch
        for batch in sorted(
            batches, key=lambda batch: (batch.gain / batch.size, batch.lot)
        )
    }
    new_loads = loads.copy()

    def update_loads(batch: Row, direction: int) -> None:
        new_loads[batch.target] += direction * batch.size
        new_loads[batch.shard] -= direction * batch.size

    def violates_balance(batch: Row) -> bool:
        overfills = new_loads[batch.target] > max(max_load, loads[batch.target])
        underfills = new_loads[batch.shard] < min(min_load, loads[batch.shard])
        return overfills or (
            underfills and _compute_fill_level(new_loads, unlinked_bytes) < min_load
        )

    for batch in batches:
        update_loads(batch, 1)
    while any(map(violates_balance, accepted.values())):
        for batch in filter(violates_balance, list(accepted.values())):
            update_loads(accepted.pop(batch.lot), -1)
    return list(accepted), new_loads


def _compute_fill_level(loads: list[int], unlinked_bytes: int) -> float:
    """Return the size the smallest shards reach when water-filled with the unlinked bytes."""
    cumulative_loads = accumulate(sorted(loads))
    return min(
        (total + unlinked_bytes) / n_shards
        for n_shards, total in enumerate(cumulative_loads, start=1)
    )


def _assign_unlinked_shard(loads: list[int], unlinked_bytes: int) -> Column:
    """Return an unlinked document's shard. Each shard gets a byte range equal to its deficit."""
    fill_level = _compute_fill_level(loads, unlinked_bytes)
    boundaries = accumulate(max(fill_level - load, 0.0) for load in loads[:-1])
    preceding = F.filter(
        lit(list(boundaries)).cast("array<double>"), lambda end: end <= col("middle")
    )
    return F.size(preceding)


def link_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Link each ``doc_id`` to the minimum id with the same ``key``: a star graph, not all pairs."""
    bucketed = split_by_hash(df.select("doc_id", key), "doc_id")
    linked = with_group_aggregates(bucketed, [key], target=(F.min, "doc_id"))
    return linked.selectExpr("doc_id AS source", "target")


def shard_documents(
    documents: DataFrame, config: BalanceConfig = BalanceConfig()
) -> DataFrame:
    """Shard documents with ``assign_shards``, linking identical texts, and add ``text_crc32``.

    A document's size is its UTF-8 byte length plus one for a terminator; null text is treated as
    empty. An id with multiple texts gets the minimum of their checksums.
    """
    metadata = select_texts(documents).select(
        "doc_id",
        (octet_length("text") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        struct(xxhash64("text").alias("hash"), crc32("text").alias("crc")).alias(
            "content"
        ),
    )
    with scratch_folder(documents.sparkSession, "sizes") as scratch_dir:
        metadata = materialize(metadata, scratch_dir)
        return assign_shards(
            metadata,
            link_duplicates_by_key(metadata, "content"),
            config,
            ["text_crc32"],
        )


def build_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards of similar byte size, co-locating identical texts."""
    shards = shard_documents(read_corpus(spark, data_dir, "documents"))
    law = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )

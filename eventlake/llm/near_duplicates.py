"""Near-duplicate detection using MinHash LSH, exact verification and connected components.

A bucket can hold a third of the corpus, so its candidate pairs are never enumerated. Every pair in
a bucket still ends up either in the same component or proven dissimilar:

1. Documents with identical shingle sets are reduced to one representative.
2. Each bucket member is compared with the bucket's leader, the document with the smallest id. This
   takes linear time and usually puts all other members in one component, resolving the bucket.
3. In unresolved buckets, only members outside the largest component are compared with the rest, in
   block pairs of bounded size. Each block pair emits only the edges needed to merge its matching
   components.

When a common passage fills a bucket with unrelated documents, those with too many unique shingles
are pruned in linear time before step 3.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from eventlake.functions.columns import hash_bucket
from eventlake.llm.corpus import read_corpus, select_texts
from eventlake.llm.minhash import MinHashConfig, sketch_documents
from eventlake.operators.graphs import connected_components
from eventlake.operators.split_groups import split_by_hash, with_group_aggregates
from eventlake.workspace import create_unique_dir, scratch_folder, materialize

# Approximate number of shingles per block. A bucket's blocks are compared two at a time.
BLOCK_SHINGLES = 250_000


def group_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Every
    edge is verified on the full shingle sets of untruncated texts, and the threshold is inclusive.
    Rows with a null id, a null text or no words never match. Rows that share an id are treated as
    one document with the edges of all its texts. Empty input produces empty output.
    """
    spark = documents.sparkSession
    with scratch_folder(spark, "minhash") as scratch:
        sketches = materialize(sketch_documents(documents, config), scratch)
        duplicates = materialize(_link_exact_duplicates(sketches), scratch)
        members = materialize(_get_bucket_members(sketches, duplicates), scratch)
        candidates = members.select("doc_id").distinct()
        texts = materialize(
            select_texts(documents).join(candidates, "doc_id", "left_semi"), scratch
        )

        edges = materialize(_link_to_bucket_leaders(members, texts, config), scratch)
        non_leaders = members.filter(col("doc_id") != col("leader")).drop("leader")
        unresolved = materialize(
            _assign_blocks(_with_components(non_leaders, edges), block_shingles),
            scratch,
        )
        unresolved = _assign_blocks(
            _prune_low_overlap_members(unresolved, texts, config), block_shingles
        )
        block_edges = materialize(_link_block_pairs(unresolved, texts, config), scratch)

        edges = edges.union(block_edges).union(duplicates.select("source", "target"))
        groups = _with_components(sketches.select("doc_id", "n_shingles"), edges)
        is_kept = col("doc_id").eqNullSafe(col("component_id"))
        return materialize(
            groups.withColumn("kept", is_kept),
            create_unique_dir(spark, "near-duplicates"),
        )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each duplicate (``source``, ``digest``) to the smallest id with the same shingle set."""
    digests = split_by_hash(sketches.select("doc_id", "digest").dropna(), "doc_id")
    with_targets = with_group_aggregates(digests, ["digest"], target=(F.min, "doc_id"))
    return with_targets.filter("doc_id != target").selectExpr(
        "doc_id AS source", "target", "digest"
    )


def _get_bucket_members(sketches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return deduplicated members of non-singleton buckets, with the smallest id as ``leader``."""
    duplicates = duplicates.withColumnRenamed("source", "doc_id")
    deduplicated = sketches.filter("doc_id IS NOT NULL").join(
        duplicates, ["doc_id", "digest"], "left_anti"
    )
    members = deduplicated.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    id_ranges = _aggregate_by_bucket(
        members, F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return members.join(id_ranges.filter("leader != last").drop("last"), "bucket")


def _aggregate_by_bucket(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``bucket``, keeping downstream joins eligible for skew join optimization.

    Spark can't split a skewed partition when the join and the aggregate share a stage. Computing
    the key as an aggregate hides the partitioning and forces a separate shuffle of the small result.
    """
    grouped = df.groupBy(col("bucket").alias("key"))
    return grouped.agg(F.min("bucket").alias("bucket"), *aggregates).drop("key")


def _with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).selectExpr("node AS doc_id", "least_node")
    component_id = coalesce("least_node", "doc_id").alias("component_id")
    return df.join(components, "doc_id", "left").select(*df.columns, component_id)


def _link_to_bucket_leaders(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Link each member to the bucket leaders it matches, comparing each distinct pair once."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(
                *(
                    config.shingle_sets(batch[column])
                    for column in ("text", "leader_text")
                )
            )
            is_match = [
                config.links(
                    len(np.intersect1d(left, right, True)), len(left), len(right)
                )
                for left, right in set_pairs
            ]
            yield batch.select(["source", "target"]).filter(
                pa.array(is_match, pa.bool_())
            )

    pairs = (
        members.filter("doc_id != leader")
        .select("doc_id", "leader")
        .toDF("source", "target")
    )
    return (
        pairs.distinct()
        .join(texts.toDF("target", "leader_text"), "target")
        .join(texts.toDF("source", "text"), "source")
        .mapInArrow(verify_pairs, "source long, target long")
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition the members of each multi-component bucket into ``n_blocks`` blocks.

    The first ``outer_blocks`` blocks hold the members outside the bucket's largest component.
    """
    members = members.select("bucket", "doc_id", "n_shingles", "component_id")
    outer_blocks = ceil((F.sum("weight") - F.max("weight")) / block_shingles)
    layouts = _aggregate_by_bucket(
        members.groupBy("bucket", "component_id").agg(
            F.sum("n_shingles").alias("weight")
        ),
        max_by("component_id", struct("weight", "component_id")).alias("largest"),
        outer_blocks.alias("outer_blocks"),
        (outer_blocks + ceil(F.max("weight") / block_shingles)).alias("n_blocks"),
    ).filter("outer_blocks > 0")
    n_outer = col("outer_blocks")
    inner_block = n_outer + hash_bucket(col("n_blocks") - n_outer, "doc_id")
    block = when(col("component_id") == col("largest"), inner_block)
    block = block.otherwise(hash_bucket(n_outer, "doc_id"))
    return members.join(layouts, "bucket").withColumn("block", block)


def _prune_low_overlap_members(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Prune members of oversized buckets that have too many unique shingles to match.

    A match requires at least the threshold fraction of a document's shingles to occur in a single
    other document. Its overlap with all other members of these buckets is an upper bound on that.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, shingles in zip(
                batch["doc_id"], config.shingle_sets(batch["text"])
            ):
                size = len(shingles)
                columns = [
                    pa.repeat(doc_id, size),
                    pa.repeat(size, size),
                    shingles.view(np.int64),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "shingle"])

    members = members.withColumn("is_crowded", col("outer_blocks") > 1)
    oversized_bucket_texts = texts.join(
        members.filter("is_crowded").select("doc_id").distinct(), "doc_id"
    )
    low_overlap_docs = (
        oversized_bucket_texts.mapInArrow(
            explode_shingles, "doc_id long, n_shingles long, shingle long"
        )
        .groupBy("shingle")
        .agg(count("*"), F.min("doc_id"), F.min("n_shingles"))
        .toDF("shingle", "holders", "doc_id", "n_shingles")
        .filter("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(100 * col("count") > (100 - config.percent) * col("n_shingles"))
        .withColumn("is_crowded", lit(True))
    )
    return members.join(
        low_overlap_docs, ["doc_id", "n_shingles", "is_crowded"], "left_anti"
    )


def _link_block_pairs(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare each outer block with every block in its bucket and emit edges between components."""

    def merge_components(block_pair: pa.Table) -> pa.Table:
        shingle_sets = list(config.shingle_sets(block_pair["text"].combine_chunks()))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingles = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
        starts = np.cumsum(sizes) - sizes
        components = block_pair["component_id"].to_numpy().copy()
        edges = []
        for row in np.flatnonzero(block_pair["is_outer"].to_numpy() & (sizes > 0)):
            shingle_mask = np.zeros(len(vocabulary), bool)
            shingle_mask[shingles[starts[row] :][: sizes[row]]] = True
            overlaps = np.bincount(
                row_indices[shingle_mask[shingles]], minlength=len(shingle_sets)
            )
            matched_ids = np.unique(
                components[config.links(overlaps, sizes, sizes[row])]
            )
            edges += [
                (component_id, matched_ids[0]) for component_id in matched_ids[1:]
            ]
            components[np.isin(components, matched_ids)] = matched_ids[0]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
        )

    is_outer = col("block") < col("outer_blocks")
    n_pairs = when(is_outer, col("n_blocks")).otherwise(col("outer_blocks"))
    return (
        members.join(texts, "doc_id")
        .withColumn("partner", explode(sequence(lit(0), n_pairs - 1)))
        .select(
            "bucket",
            least("block", "partner").alias("first_block"),
            greatest("block", "partner").alias("second_block"),
            is_outer.alias("is_outer"),
            "component_id",
            "text",
        )
        .groupBy("bucket", "first_block", "second_block")
        .applyInArrow(merge_components, "source long, target long")
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one document per near-duplicate group, with all columns unchanged.

    The result is also deduplicated on ``doc_id`` and ``text``.
    """
    groups = group_near_duplicates(documents, config)
    duplicate_ids = groups.filter("NOT kept").selectExpr("doc_id AS dropped_id")
    retained_docs = documents.join(
        duplicate_ids, col("doc_id") == duplicate_ids.dropped_id, "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 75% Jaccard similarity on five-word shingles, keeping each smallest id."""
    return group_near_duplicates(read_corpus(spark, data_dir, "documents"))

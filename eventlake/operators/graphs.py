"""Graph algorithms on a table of edges with integer ``source`` and ``target`` columns.

A superstep sends one value per node along the edges: a join and an aggregate. Several supersteps
make up one Spark query, whose result is materialized in the workspace before the next query begins.
This truncates lineage, so a lost executor costs at most the supersteps since the last write.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventlake.functions.columns import hash_bucket
from eventlake.operators.split_groups import split_by_hash, with_group_aggregates
from eventlake.session import session_with, shuffle_partitions
from eventlake.sources.tables import empty_dataframe
from eventlake.workspace import cached, create_unique_dir, scratch_folder, materialize

EDGES_PER_TASK = 50_000

HOPS_PER_QUERY = 12
QUERIES_BEFORE_SHORTCUTS = 3
HOPS_PER_CONTRACTION = 4


@contextmanager
def wired(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache materialized edges by source and yield a function that joins ``node`` rows to them.

    The edges are shuffled and sorted once, so a superstep shuffles only the node values. Hubs
    (nodes with too many edges for one task) are salted to avoid skew: their edges are spread over
    all tasks, and their values are replicated to each. There are fewer hubs than tasks.

    The joined DataFrame belongs to a session tuned for supersteps. Materialize it with the
    caller's session to switch back.
    """
    edge_count = edges.count()
    max_tasks = shuffle_partitions(edges.sparkSession)
    tasks = max(2, min(math.ceil(edge_count / edges_per_task), max_tasks))
    is_skewed = col("count") > max(edge_count / tasks, edges_per_task)
    hubs = [
        row.source
        for row in edges.groupBy("source").count().filter(is_skewed).collect()
    ]

    join_keys = ["source", "shard"] if hubs else ["source"]
    is_hub = col("source").isin(hubs)
    if hubs:
        edges = edges.withColumn(
            "shard", when(is_hub, hash_bucket(tasks, "target")).otherwise(0)
        )

    # A union or a join runs in the session of its left side.
    edges = empty_dataframe(
        _create_superstep_session(edges.sparkSession, tasks), edges.schema
    ).union(edges)
    with cached(
        edges.repartition(tasks, *join_keys).sortWithinPartitions(*join_keys)
    ) as cached_edges:

        def join_edges(nodes: DataFrame) -> DataFrame:
            source_nodes = nodes.withColumnRenamed("node", "source")
            if hubs:
                shards = sequence(lit(0), when(is_hub, tasks - 1).otherwise(0))
                source_nodes = source_nodes.withColumn("shard", explode(shards))
            return cached_edges.join(source_nodes, join_keys)

        yield join_edges


def _create_superstep_session(spark: SparkSession, tasks: int) -> SparkSession:
    """Copy the session so that a superstep is one shuffle, co-partitioned with the cached edges."""
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        # AQE or broadcast joins would replan each superstep and redistribute the edges.
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # There are many similar supersteps: cut planning time and reuse one generated class.
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return session_with(spark, settings)


def hop_distances(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the minimum hop count (``depth``) from any ``node`` in ``roots`` to each ``node``.

    Unreachable nodes are omitted. The search runs until no depth improves.

    Slow convergence indicates long chains. Shortcuts spanning 4, 16, 64 and more edges are then
    added, at most two per node and length. Each represents a real path and is weighted by its
    length, so the depths stay exact while a chain takes a logarithmic number of supersteps.
    """
    spark = edges.sparkSession
    source, target = col("source"), col("target")
    # Self-loops carry each node's depth forward, so a superstep reads its input only once.
    looped_edges = edges.select(explode(array(source, target)).alias("source"), target)
    looped_edges = looped_edges.union(roots.select("node", "node")).distinct()
    reached = roots.selectExpr("node", "0L AS depth", "true AS is_new")

    with scratch_folder(spark, "search") as folder:
        graph = materialize(
            looped_edges.withColumn("length", (source != target).cast("long")), folder
        )
        reached, converged = _search(graph, reached, QUERIES_BEFORE_SHORTCUTS, folder)
        if not converged:
            unvisited_edges = graph.join(reached, target == col("node"), "left_anti")
            for shortcuts in _generate_shortcuts(unvisited_edges, folder):
                graph = graph.union(shortcuts)
                reached, converged = _search(graph, reached, 1, folder)
                if converged:
                    break
        if not converged:
            reached, _ = _search(graph, reached, None, folder)
        depths = reached.select("node", col("depth").cast("int"))
        return materialize(depths, create_unique_dir(spark, "distances"))


def _search(
    graph: DataFrame, reached: DataFrame, queries: int | None, folder: str
) -> tuple[DataFrame, bool]:
    """Run up to ``queries`` queries (unlimited if None) and return ``(depths, converged)``."""
    is_self_loop = col("source") == col("target")
    min_depth = F.min(col("depth") + col("length"))
    is_new = ~min_depth.eqNullSafe(F.min(when(is_self_loop, col("depth"))))
    is_active = is_self_loop | col("is_new")
    target_node = col("target").alias("node")
    agg_exprs = [min_depth.alias("depth"), is_new.alias("is_new")]
    with wired(graph) as join_edges:
        for _ in count() if queries is None else range(queries):
            for _ in range(HOPS_PER_QUERY):
                reached = (
                    join_edges(reached)
                    .filter(is_active)
                    .groupBy(target_node)
                    .agg(*agg_exprs)
                )
            reached = materialize(reached, folder, graph.sparkSession)
            if reached.filter("is_new").isEmpty():
                return reached, True
    return reached, False


def _generate_shortcuts(edges: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield shortcut edges of 4, 16, 64 and more hops, along up to two paths from each node.

    A path is stored as its first and last edge: ``source`` to ``second``, ``last`` to ``target``.
    """
    is_not_self_loop = col("source") != col("target")
    paths = (
        edges.filter(is_not_self_loop)
        .groupBy("source")
        .agg(array_distinct(array(F.min("target"), F.max("target"))).alias("picked"))
        .select("source", explode("picked").alias("second"))
        .selectExpr("source", "second", "source AS last", "second AS target")
    )
    paths = materialize(paths, folder)
    length, max_length = 1, paths.count()
    while length * 4 <= max_length and not paths.isEmpty():
        for _ in range(2):
            paths = materialize(_double_paths(paths), folder)
            length = length * 2
        yield paths.filter(is_not_self_loop).selectExpr(
            "source", "target", f"{length}L AS length"
        )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with one that starts at its target and doesn't immediately backtrack."""
    extensions = paths.select("source", "second", struct("last", "target"))
    return (
        paths.join(extensions.toDF("target", "turn", "far_end"), "target")
        .filter(col("turn") != col("last"))
        .groupBy("source", "second")
        .agg(F.min("far_end").alias("far_end"))
        .select("source", "second", "far_end.*")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the ``least_node`` and ``size`` of its component.

    Uses randomized contraction (after Bögeholz, Brand and Todor, 2020): each node takes the
    minimum hash within a few hops as its label, and nodes with the same label are merged. Even a
    long chain shrinks by a constant factor per round, so the number of rounds is
    logarithmic. The 64-bit hash of a 64-bit number never collides, which makes the result exact.
    """
    spark = edges.sparkSession
    with scratch_folder(spark, "contraction") as folder:
        node_labels, *later_labels = _contract(edges, folder)
        # Map each node through the labels of every round. A component that converged early is
        # rehashed like the others, which keeps its label distinct from theirs.
        for labels in later_labels:
            joined = node_labels.join(
                labels.toDF("label", "next_label"), "label", "left"
            )
            label = coalesce("next_label", xxhash64("label"))
            node_labels = joined.select("node", label.alias("label"))
        node_labels = materialize(node_labels, create_unique_dir(spark, "components"))
    aggregates = {"least_node": (F.min, "node"), "size": (F.sum, lit(1))}
    components = with_group_aggregates(
        split_by_hash(node_labels, "node"), ["label"], **aggregates
    )
    return components.select("node", *aggregates)


def _contract(edges: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield the ``label`` of each ``node`` in each contraction round, until no edges remain."""
    graph = materialize(_to_undirected(edges), folder)
    while True:
        labels = _propagate_min_hash(graph, folder)
        yield labels
        for endpoint in ("source", "target"):
            labelled = graph.join(labels.withColumnRenamed("node", endpoint), endpoint)
            graph = labelled.withColumn(endpoint, col("label")).drop("label")
        graph = materialize(_to_undirected(graph), folder)
        if graph.isEmpty():
            return


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct non-loop edges in both directions, plus a self-loop on each endpoint."""
    endpoints = array(col("source").cast("long"), col("target").cast("long"))
    return (
        edges.filter(col("source") != col("target"))
        .select(endpoints.alias("ends"), explode(endpoints).alias("source"))
        .select("source", explode("ends").alias("target"))
        .distinct()
    )


def _propagate_min_hash(graph: DataFrame, folder: str) -> DataFrame:
    self_loops = graph.filter(col("source") == col("target"))
    labels = self_loops.select(
        col("source").alias("node"), xxhash64("source").alias("label")
    )
    with wired(graph) as join_edges:
        for _ in range(HOPS_PER_CONTRACTION):
            by_target = join_edges(labels).groupBy(col("target").alias("node"))
            labels = by_target.agg(F.min("label").alias("label"))
        return materialize(labels, folder, graph.sparkSession)

"""Fixed-point solver where each node's value is its ``base`` plus a weighted sum of other nodes.

PageRank and random walk absorption probabilities both have this form. Plain iteration always
converges, but can take as many steps as the walks are long. Two techniques speed it up:

* After each query's steps, the last few iterates are extrapolated towards their limit (reduced
  rank extrapolation). The weights come from a 4 x 4 Gram matrix aggregated in Spark.
* If the values have not converged after a few queries, the graph has long chains or slowly
  decaying cycles. Their nodes are then eliminated, a constant fraction at a time, and recovered
  later by back-substitution.
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from eventlake.operators.graphs import wired
from eventlake.workspace import create_unique_dir, scratch_folder, materialize

TOLERANCE = 1e-10

STEPS_PER_QUERY = 12
QUERIES_BEFORE_ELIMINATION = 6

_NEGLIGIBLE_VALUE = 1e-4
_FLOATING_POINT_NOISE = 1e-13
_HISTORY = ("value", "value_1", "value_2", "value_3", "value_4")


def solve_fixed_point(terms: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Solve ``value[target] = sum(base + weight * value[source])`` for each ``node``.

    Args:
        terms: rows of ``source``, ``target``, ``weight`` and ``base``, all non-negative. Every
            node must be the target of some row, and contributions around any cycle must decay
            to zero.
        tolerance: the estimated relative error at which to stop.
    """
    spark = terms.sparkSession
    with scratch_folder(spark, "iteration") as scratch_dir:
        values = _solve(
            materialize(_normalise_terms(terms), scratch_dir), tolerance, scratch_dir
        )
        return materialize(values, create_unique_dir(spark, "fixed-point"))


def _solve(terms: DataFrame, tolerance: float, scratch_dir: str) -> DataFrame:
    values = (
        terms.filter(_is_self_loop()).select("target", "base").toDF("node", "value")
    )
    values, converged = _iterate(
        terms, values, QUERIES_BEFORE_ELIMINATION, tolerance, scratch_dir
    )

    substitutions = []
    while not converged:
        eliminated_df = materialize(
            _select_terms_to_eliminate(terms, seed=len(substitutions)), scratch_dir
        )
        if eliminated_df.isEmpty():
            values, converged = _iterate(terms, values, None, tolerance, scratch_dir)
        else:
            substitutions.append(eliminated_df)
            terms = _substitute_terms(terms, eliminated_df, scratch_dir)
            values, converged = _iterate(terms, values, 1, tolerance, scratch_dir)

    for eliminated_df in reversed(substitutions):
        joined_df = eliminated_df.join(
            values.withColumnRenamed("node", "source"), "source", "left"
        )
        restored_df = (
            joined_df.fillna({"value": 0.0}).groupBy("target").agg(_next_value())
        )
        values = materialize(values.union(restored_df), scratch_dir)
    return values


def _is_self_loop() -> Column:
    return col("source") == col("target")


def _next_value() -> Column:
    return F.sum(col("base") + col("weight") * col("value")).alias("value")


def _normalise_terms(terms: DataFrame) -> DataFrame:
    """Aggregate terms to one row per edge, plus a self-loop row per node that holds its base."""
    zero = lit(0.0)
    split_terms = array(
        struct("source", "weight", zero.alias("base")),
        struct(col("target").alias("source"), zero.alias("weight"), "base"),
    )
    return (
        terms.select("target", inline(split_terms))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"), F.sum("base").alias("base"))
    )


@dataclass(frozen=True)
class _Movement:
    """Convergence statistics for the deltas of the last four iterations, newest first."""

    products: np.ndarray
    largest_relative_change: float

    @classmethod
    def of(cls, history_df: DataFrame) -> "_Movement":
        deltas = [f"({new} - {old})" for new, old in pairwise(_HISTORY)]
        *dot_products, max_relative_change = history_df.selectExpr(
            *(f"zeroifnull(sum({a} * {b}))" for a in deltas for b in deltas),
            f"zeroifnull(max(abs({deltas[0]}) / (abs(value) + {_NEGLIGIBLE_VALUE})))",
        ).first()
        return cls(
            np.reshape(dot_products, (len(deltas), len(deltas))), max_relative_change
        )

    def is_settled(self, tolerance: float) -> bool:
        """Check convergence, estimating the error as the geometric sum ``change / (1 - rate)``."""
        if self.largest_relative_change <= _FLOATING_POINT_NOISE:
            return True
        rate = math.sqrt(self.products[0, 0] / self.products[1, 1])
        return self.largest_relative_change <= tolerance * (1 - rate)

    def steadiest_mix(self) -> tuple[np.ndarray, float]:
        """Return the weights, summing to 1, that minimise the squared residual, and its value."""
        scale = 1 / np.sqrt(np.diag(self.products))
        cosines = self.products * np.outer(scale, scale)
        regularised = cosines + _FLOATING_POINT_NOISE * np.eye(len(scale))
        weights = scale * np.linalg.solve(regularised, scale)
        return weights / weights.sum(), 1 / weights.sum()


def _iterate(
    terms: DataFrame,
    values: DataFrame,
    max_queries: int | None,
    tolerance: float,
    scratch_dir: str,
) -> tuple[DataFrame, bool]:
    """Run up to ``max_queries`` queries (unlimited if None) and return ``(values, converged)``."""
    target_node = col("target").alias("node")
    next_value = _next_value()
    lag_cols = [
        F.sum(when(_is_self_loop(), col(new))).alias(old)
        for new, old in pairwise(_HISTORY)
    ]
    min_residual = math.inf
    with wired(terms) as join_edges:
        for _ in count() if max_queries is None else range(max_queries):
            for steps_left in reversed(range(STEPS_PER_QUERY)):
                required_lag_cols = lag_cols[: max(0, len(lag_cols) - steps_left)]
                values = (
                    join_edges(values)
                    .groupBy(target_node)
                    .agg(next_value, *required_lag_cols)
                )
            history_df = materialize(values, scratch_dir, terms.sparkSession)
            values = history_df.select("node", "value")
            convergence_stats = _Movement.of(history_df)
            if convergence_stats.is_settled(tolerance):
                return values, True
            # To guarantee convergence, extrapolate only if the residual is well below its prior best.
            weights, residual = convergence_stats.steadiest_mix()
            if 0 < residual <= 0.8 * min_residual:
                min_residual = residual
                extrapolated = sum(
                    col(_HISTORY[n]) * w for n, w in enumerate(weights.tolist())
                )
                values = history_df.select("node", extrapolated.alias("value"))
    return values, False


def _select_terms_to_eliminate(terms: DataFrame, seed: int) -> DataFrame:
    """Return the terms defining a set of non-adjacent nodes whose elimination adds no edges."""
    source, target = col("source"), col("target")
    is_edge = (~_is_self_loop()).cast("int")
    endpoints = array(
        struct(target.alias("node"), is_edge.alias("ins"), lit(0).alias("outs")),
        struct(source.alias("node"), lit(0).alias("ins"), is_edge.alias("outs")),
    )
    in_degree = F.sum("ins")
    out_degree = F.sum("outs")
    candidates_df = (
        terms.select(inline(endpoints))
        .groupBy("node")
        .agg(
            (
                (in_degree * out_degree <= in_degree + out_degree)
                & (in_degree + out_degree > 0)
            ).alias("is_thin")
        )
        .filter("is_thin")
        .select("node")
    )
    # When two candidates are adjacent, a hash decides which one is deferred.
    conflicts_df = terms.filter(~_is_self_loop())
    for endpoint in ("source", "target"):
        conflicts_df = conflicts_df.join(
            candidates_df.toDF(endpoint), endpoint, "left_semi"
        )
    is_source_deferred = xxhash64(lit(seed), source) > xxhash64(lit(seed), target)
    deferred_df = conflicts_df.select(
        when(is_source_deferred, source).otherwise(target)
    ).distinct()
    return terms.join(
        candidates_df.subtract(deferred_df).toDF("target"), "target", "left_semi"
    )


def _substitute_terms(
    terms: DataFrame, eliminated_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the remaining nodes' terms, replacing each eliminated source with its definition."""
    definitions_df = eliminated_df.select(
        col("target").alias("source"),
        when(~_is_self_loop(), col("source")).alias("origin"),
        col("weight").alias("origin_weight"),
        col("base").alias("origin_base"),
    )
    is_replaced = col("origin_weight").isNotNull()
    remaining_df = terms.join(
        eliminated_df.filter(_is_self_loop()).select("target"), "target", "left_anti"
    )
    expanded_df = remaining_df.join(definitions_df, "source", "left").select(
        when(is_replaced, coalesce("origin", "target"))
        .otherwise(col("source"))
        .alias("source"),
        "target",
        (col("weight") * coalesce("origin_weight", lit(1.0))).alias("weight"),
        (col("base") + col("weight") * zeroifnull("origin_base")).alias("base"),
    )
    expanded_df = materialize(_normalise_terms(expanded_df), scratch_dir)

    # Substitution can turn a cycle into a self-loop. Solve x = w * x + rest as x = rest / (1 - w).
    gains_df = expanded_df.filter(_is_self_loop()).select(
        "target", (1 / (1 - col("weight"))).alias("gain")
    )
    solved_df = expanded_df.join(gains_df, "target").select(
        "source",
        "target",
        when(_is_self_loop(), 0.0)
        .otherwise(col("weight") * col("gain"))
        .alias("weight"),
        (col("base") * col("gain")).alias("base"),
    )
    return materialize(solved_df, scratch_dir)

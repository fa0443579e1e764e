"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Learners apply the per-example updates of McMahan et al. (2013) in parallel, each on its own shard,
and Spark averages their states after every epoch (McDonald, Hall and Mann, 2010). The model has a
fixed size, so scoring is one sparse dot product per text and needs no shuffle.

The per-feature state is ``neg_z``, the negated FTRL ``z`` accumulator, and ``grad_sq``, the sum of
squared gradients. Their updates are carried in the ``pull`` and ``energy`` columns, respectively.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32, xxhash64

from eventlake.functions.columns import hash_bucket
from eventlake.llm.batches import (
    WHITESPACE_BYTE_CLASSES,
    count_unique,
    hash_ngrams,
    offsets_to_row_indices,
    iter_batch_slices,
    hash_tokens,
)
from eventlake.llm.corpus import coalesce_empty, read_corpus, row_key, select_texts
from eventlake.workspace import cached

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
NGRAM_LENGTHS = (1, 2)
MIN_QUALITY_SCORE = 0.7

_FTRL_UPDATE_SCHEMA = "feature long, pull double, energy double"

_TARGET_TASKS = 8
_SMALLEST_TEAM, _LARGEST_TEAM = 2, 4

_BIAS = 0
_REPEAT_TOKEN_HASH = np.uint64(1)
_WORD_PUNCT_BYTE_CLASSES = WHITESPACE_BYTE_CLASSES + np.isin(
    np.arange(256), list(punctuation.encode())
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Labelled documents are downsampled to at most ``most_examples``."""

    most_examples: int = 50_000
    examples_per_learner: int = 2_000
    passes: int = 3
    rate: float = 3.0
    smoothing: float = 0.05
    l1: float = 0.001
    l2: float = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: row ``i`` holds entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray


def extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Encode each text as a bias term and a unit vector of square-rooted n-gram frequencies.

    Punctuation runs count as tokens. A token that repeats the previous one is replaced with a
    special repeat token, so keyword stuffing is detected regardless of the word used.
    """
    tokens, offsets = hash_tokens(pc.ascii_lower(texts), _WORD_PUNCT_BYTE_CLASSES)
    rows = offsets_to_row_indices(offsets)
    tokens[1:][
        (tokens[1:] == tokens[:-1]) & (rows[1:] == rows[:-1])
    ] = _REPEAT_TOKEN_HASH
    flat_indices = [np.arange(len(texts)) << FEATURE_BITS | _BIAS]
    for length in NGRAM_LENGTHS:
        features = (hash_ngrams(tokens, length) >> np.uint64(64 - FEATURE_BITS)).view(
            np.int64
        )
        start_rows = rows[: len(features)]
        end_rows = rows[length - 1 :]
        flat_indices.append(
            (start_rows << FEATURE_BITS | np.maximum(features, _BIAS + 1))[
                start_rows == end_rows
            ]
        )
    flat_indices, counts = count_unique(np.concatenate(flat_indices))
    rows = flat_indices >> FEATURE_BITS
    features = flat_indices & (NUM_FEATURES - 1)
    starts = np.flatnonzero(features == _BIAS)
    values = np.sqrt(counts / np.add.reduceat(counts, starts)[rows])
    values[starts] = 1.0
    return SparseRows(np.append(starts, len(flat_indices)), features, values)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel:
    """A trained model: one weight per hashed n-gram, and the number of training examples."""

    weights: np.ndarray
    n_examples: int

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the full ``text`` is high quality.

        Null or empty text is scored on the bias term alone.
        """
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for batch_slice in iter_batch_slices(texts):
                offsets, features, values = extract_ngram_features(texts[batch_slice])
                margins[batch_slice] = np.add.reduceat(
                    broadcast_weights.value[features] * values, offsets[:-1]
                )
            return pa.array(_logistic(margins))

        return quality_score(coalesce_empty("text"))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Other label values, null ids and labels with no matching document are ignored. Multiple labels
    for one document are averaged. With no examples, all weights are 0 and every score is 0.5.
    """
    sample = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(config.most_examples)
    )
    neg_z = np.zeros(NUM_FEATURES)
    grad_sq = np.zeros(NUM_FEATURES)
    with cached(sample):
        n_examples = sample.count()
        n_learners = max(1, math.ceil(n_examples / config.examples_per_learner))
        learners_per_task = _learners_per_task(n_learners)
        examples = (
            select_texts(documents)
            .join(broadcast(sample), "doc_id")
            .withColumns(
                {"learner": hash_bucket(n_learners, "doc_id"), "turn": row_key()}
            )
            .withColumn("team", (col("learner") / learners_per_task).cast("int"))
            .repartitionById(math.ceil(n_learners / learners_per_task), "team")
            .dropDuplicates(["team", "learner", "turn"])
        )
        with cached(examples):
            for _ in range(config.passes):
                neg_z_delta, grad_sq_delta = _compute_epoch_updates(
                    examples, neg_z, grad_sq, config
                )
                neg_z, grad_sq = (
                    neg_z + neg_z_delta / n_learners,
                    grad_sq + grad_sq_delta / n_learners,
                )
    return QualityModel(_compute_ftrl_weights(neg_z, grad_sq, config), n_examples)


def _learners_per_task(n_learners: int) -> int:
    """Return how many learners run sequentially in one task, each from the same initial state.

    A learner updates most weights, and Spark pre-aggregates a task's updates, so an epoch shuffles
    about one model per task. The count is kept small because a task sorts all its learners' texts.
    """
    return min(
        max(math.ceil(n_learners / _TARGET_TASKS), _SMALLEST_TEAM), _LARGEST_TEAM
    )


def _inverse_learning_rate(grad_sq: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Return each feature's inverse learning rate, given its sum of squared gradients."""
    return (config.smoothing + np.sqrt(grad_sq)) / config.rate + config.l2


def _compute_ftrl_weights(
    neg_z: np.ndarray, grad_sq: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimize the regularized FTRL objective over all examples so far."""
    return (
        np.sign(neg_z)
        * np.maximum(np.abs(neg_z) - config.l1, 0)
        / _inverse_learning_rate(grad_sq, config)
    )


def _iter_feature_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch_slice in iter_batch_slices(texts):
        offsets, features, values = extract_ngram_features(texts[batch_slice])
        yield from (
            (features[start:stop], values[start:stop])
            for start, stop in pairwise(offsets)
        )


def _compute_epoch_updates(
    examples: DataFrame, neg_z: np.ndarray, grad_sq: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each learner for one epoch from the given state and return the summed state deltas."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((neg_z, grad_sq))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        local_neg_z, local_grad_sq = (state.copy() for state in broadcast_state.value)
        vectors = _iter_feature_vectors(shard["text"].combine_chunks())
        for (features, values), label in zip(vectors, shard["label"].to_pylist()):
            old_grad_sq = local_grad_sq[features]
            weights = _compute_ftrl_weights(local_neg_z[features], old_grad_sq, config)
            gradient = (_logistic((weights * values).sum()) - label) * values
            local_grad_sq[features] = new_grad_sq = old_grad_sq + gradient**2
            sigma = _inverse_learning_rate(
                new_grad_sq, config
            ) - _inverse_learning_rate(old_grad_sq, config)
            local_neg_z[features] += sigma * weights - gradient
        neg_z_delta = local_neg_z - broadcast_state.value[0]
        grad_sq_delta = local_grad_sq - broadcast_state.value[1]
        updated_ids = np.flatnonzero(grad_sq_delta)
        return pa.table(
            {
                "feature": updated_ids,
                "pull": neg_z_delta[updated_ids],
                "energy": grad_sq_delta[updated_ids],
            }
        )

    updates = examples.groupBy("team", "learner").applyInArrow(
        train_shard, _FTRL_UPDATE_SCHEMA
    )
    summed_updates = updates.groupBy("feature").sum("pull", "energy").toArrow()
    broadcast_state.destroy()
    updated_ids, *sparse_deltas = (
        column.to_numpy() for column in summed_updates.columns
    )
    deltas = np.zeros((2, NUM_FEATURES))
    deltas[:, updated_ids] = sparse_deltas
    return deltas


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged.

    Each row is scored on its text alone, including duplicates. An untrained model keeps every row.
    """
    if not model.n_examples:
        return documents
    return documents.filter(model.score(documents.sparkSession) >= min_score)


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus labels, excluding the holdout set."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on 75% of the labels."""
    documents = select_texts(read_corpus(spark, data_dir, "documents"))
    model = train_quality_model(documents, read_training_labels(spark, data_dir))
    scored = documents.withColumns(
        {"held_out": is_held_out(), "score": model.score(spark)}
    )
    is_high_quality = col("score") >= MIN_QUALITY_SCORE
    return scored.select(
        "doc_id", "held_out", "score", is_high_quality.cast("int").alias("predicted")
    )

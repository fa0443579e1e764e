"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the
last return a subset of the ``documents`` rows unchanged. Each result is materialized to shared
storage before the next stage starts, so losing an executor recomputes at most one stage.

The quality stages drop null and empty texts, and duplicate rows are reduced to one. Texts are
never truncated, extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm.byte_pairs import (
    RANKS_FILE,
    Vocabulary,
    encode_documents,
    with_round_trip_digests,
    with_truncated_plans,
)
from eventlake.llm.corpus import read_corpus, select_texts, get_tokenizer_path
from eventlake.llm.decontamination import drop_contaminated
from eventlake.llm.near_duplicates import drop_near_duplicates
from eventlake.llm.quality_model import (
    drop_low_quality,
    train_quality_model,
    read_training_labels,
)
from eventlake.llm.quality_rules import filter_by_quality_rules
from eventlake.workspace import create_unique_dir, scratch_folder, materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the corpus labels, if there are any."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short or too repetitive texts, and outliers for their language and source."""
    return filter_by_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the lowest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text) and digests to verify the round trip."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(RANKS_FILE))
    encoded = encode_documents(with_truncated_plans(select_texts(docs)), vocabulary)
    return with_round_trip_digests(encoded, vocabulary)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the encoded documents that pass every filter."""
    docs = read_corpus(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with scratch_folder(spark, "corpus-stages") as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(
            last_stage(spark, docs, sf_dir), create_unique_dir(spark, "corpus")
        )

"""Tests for intermediate table storage in the shared directory and session config isolation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from eventlake.session import session_with, shuffle_partitions
from eventlake.workspace import (
    create_unique_dir,
    scratch_folder,
    get_shared_root,
    materialize,
)


def make_session_without_shared_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_materialized_df_is_read_from_shared_dir(spark):
    materialized_df = materialize(spark.range(3), create_unique_dir(spark, "test"))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_cleanup_removes_only_its_own_dir(spark):
    sibling_dir = create_unique_dir(spark, "test")
    with scratch_folder(spark, "test") as scratch_dir:
        materialize(spark.range(3), scratch_dir)
    assert not Path(scratch_dir).exists()
    assert Path(sibling_dir).exists()


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.invalid", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_session_without_shared_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_shared_root(make_session_without_shared_dir("local[4]"))).is_dir()


def test_cloned_session_inherits_conf_without_modifying_parent(spark):
    SparkSession.builder.config("spark.executor.memory", "3g").config(
        "own.key", "1"
    ).getOrCreate()
    original_conf = spark.conf.getAll
    cloned_session = session_with(spark, {"spark.sql.shuffle.partitions": "3"})
    assert (shuffle_partitions(cloned_session), cloned_session.conf.get("own.key")) == (
        3,
        "1",
    )
    assert spark.conf.getAll == original_conf
    assert SparkSession.active().conf.getAll == original_conf

"""Tests for the storage location and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from tierlake.filesystem import HadoopPath
from tierlake.scratch import (
    materialize_with_count,
    create_scratch_folder,
    scratch_scope,
)


def test_results_are_materialized_in_shared_checkpoint_dir(spark):
    materialized_df, count = materialize_with_count(spark.range(5))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert count == 5
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
        assert HadoopPath(spark, scoped_folder).exists()
    assert HadoopPath(spark, unscoped_folder).exists()
    assert not HadoopPath(spark, scoped_folder).exists()


def test_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
